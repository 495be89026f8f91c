"""Periodic re-scoring of the CRM customer table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from stayward.models.base import PROBABILITY, Model
from stayward.operators.snapshots import get_latest_snapshots
from stayward.sources.keyed_table import KeyedTable

CRM_SCHEMA = (
    "customer_id bigint, branch_code string, geography string, churn_proba double, "
    "scored_at timestamp_ntz, merge_action string"
)

_CRM_OWNED_COLUMNS = ("branch_code", "geography")


def get_crm_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/crm", CRM_SCHEMA, ["customer_id"])


def _can_overwrite(existing_scored_at: Column) -> Column:
    return existing_scored_at.isNull() | (existing_scored_at <= col("scored_at"))


def build_score_updates(crm: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Build the CRM upsert rows, with their ``merge_action``, from each customer's latest scored snapshot.

    New customers are 'inserted'. Existing ones are 'updated' unless the CRM has a newer score. The CRM remains the
    source of truth for branch and geography.
    """
    latest_df = get_latest_snapshots(scored_df, [*_CRM_OWNED_COLUMNS, PROBABILITY])
    existing_df = crm.select(
        "customer_id", struct(*_CRM_OWNED_COLUMNS, "scored_at").alias("old")
    )
    old = col("old")
    return (
        latest_df.withColumnRenamed("snapshot_at", "scored_at")
        .join(existing_df, "customer_id", "left")
        .filter(_can_overwrite(old["scored_at"]))
        .select(
            "customer_id",
            *[
                when(old.isNull(), col(name)).otherwise(old[name]).alias(name)
                for name in _CRM_OWNED_COLUMNS
            ],
            PROBABILITY,
            "scored_at",
            when(old.isNull(), "inserted").otherwise("updated").alias("merge_action"),
        )
    )


def _filter_pending_updates(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop updates that an earlier run has already applied or superseded with a newer score."""
    old = col("old")
    joined_df = updates_df.join(
        existing_df.select("customer_id", struct(*updates_df.columns).alias("old")),
        "customer_id",
        "left",
    )
    return joined_df.filter(
        _can_overwrite(old["scored_at"]) & ~old.eqNullSafe(struct(*updates_df.columns))
    ).drop("old")


def rescore_crm(
    crm: DataFrame, snapshots: DataFrame, model: Model, output_dir: str
) -> DataFrame:
    """Upsert new scores into the stored CRM table, which is initialized from ``crm`` with all rows marked 'kept'.

    Only changed rows are written, and they are committed atomically, so an interrupted run leaves the previous
    version intact. ``merge_action`` is relative to the input ``crm``, so reruns are idempotent.
    """
    table = get_crm_table(crm.sparkSession, output_dir)
    updates_df = build_score_updates(crm, model.transform(snapshots))
    if table.last_version() < 0:
        table.replace(crm.withColumn("merge_action", lit("kept")))
    else:
        updates_df = _filter_pending_updates(updates_df, table.read())
    table.upsert(updates_df, table.last_version() + 1)
    return table.read()
