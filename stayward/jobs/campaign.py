"""Retention campaigns and per-branch call lists."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, left, lit, md5, regexp_replace
from pyspark.sql.types import StructType

from stayward.models.base import PROBABILITY, Model
from stayward.operators.economics import (
    BASELINE,
    Scenario,
    campaign_total,
    with_expected_value,
)
from stayward.operators.snapshots import get_latest_snapshots
from stayward.operators.targeting import (
    TopFraction,
    top_fraction_per_branch,
    with_target,
)
from stayward.session import checkpoint
from stayward.sources.files import write_json
from stayward.sources.tables import write_table

CALL_LIST_SCHEMA = "customer_id bigint, branch_code string, branch_size bigint, branch_rank bigint, churn_proba double"


def run_campaign(
    snapshots: DataFrame,
    model: Model,
    output_dir: str,
    fraction: float = 0.1,
    save_rate: float = BASELINE.save_rate,
    customer_value: float = BASELINE.customer_value,
    contact_cost: float = BASELINE.contact_cost,
) -> DataFrame:
    """Score each customer's latest snapshot, target the highest-risk fraction, and compute the expected value.

    Writes the ``targets`` table and ``campaign_total.json``. Returns all customers, targeted or not.
    """
    scenario = Scenario("campaign", save_rate, customer_value, contact_cost)
    strategy = TopFraction(fraction)
    customers = checkpoint(
        get_latest_snapshots(model.transform(snapshots), [PROBABILITY]).drop(
            "snapshot_at"
        )
    )
    campaign_df = with_expected_value(with_target(customers, strategy), scenario)
    write_table(
        campaign_df.filter(col("target") == 1).drop("target"), f"{output_dir}/targets"
    )
    summary = {
        **asdict(scenario),
        **asdict(strategy),
        **campaign_total(campaign_df).first().asDict(),
    }
    write_json(snapshots.sparkSession, f"{output_dir}/campaign_total.json", summary)
    return campaign_df


def _branch_partition_name(branch_code: Column) -> Column:
    """Build a filesystem-safe partition value. Null, '' and codes that differ only in case all stay distinct."""
    sanitized_prefix = regexp_replace(left(branch_code, lit(32)), "[^A-Za-z0-9]", "_")
    return coalesce(concat(sanitized_prefix, lit("-"), md5(branch_code)), lit("none"))


def write_call_lists(
    customers: DataFrame, output_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write each branch's highest-risk customers to ``call_lists``, partitioned by branch, and return all lists."""
    call_lists = top_fraction_per_branch(
        customers.select("customer_id", "branch_code", PROBABILITY), fraction
    )
    call_lists = call_lists.to(StructType.fromDDL(CALL_LIST_SCHEMA))
    output_df = call_lists.withColumn(
        "branch", _branch_partition_name(col("branch_code"))
    )
    write_table(output_df, f"{output_dir}/call_lists", partition_by=["branch"])
    return call_lists


def read_call_list(
    spark: SparkSession, output_dir: str, branch_code: str | None
) -> DataFrame:
    """Read one branch's call list using partition pruning. Pass ``None`` for customers without a branch."""
    call_lists = spark.read.schema(f"{CALL_LIST_SCHEMA}, branch string").parquet(
        f"{output_dir}/call_lists"
    )
    return call_lists.filter(
        col("branch") == _branch_partition_name(lit(branch_code).cast("string"))
    ).drop("branch")
