"""Operators on snapshots: a customer's features as of ``snapshot_at``, identified by ``snapshot_id``.

Snapshots may arrive late or be delivered twice, in which case the duplicates match in every column. A
correction has the same ``snapshot_at`` and a higher ``snapshot_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, spark_partition_id, when

from stayward.functions.expressions import days_interval
from stayward.functions.ordering import get_latest_per_group
from stayward.functions.running import with_running_values
from stayward.session import checkpoint

SNAPSHOT_ORDER = ("snapshot_at", "snapshot_id")

# Prediction horizon: a score applies to exits within this many days after it.
HORIZON_DAYS = 90


def deduplicate_snapshots(snapshots_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``snapshot_id``. Only the ID and ``columns`` are read and shuffled."""
    return snapshots_df.select("snapshot_id", *columns).distinct()


def get_latest_snapshots(
    snapshots_df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest snapshot per non-null ``customer_id``, optionally also grouped by ``group_cols``."""
    valid_df = snapshots_df.filter(col("customer_id").isNotNull())
    key_cols = ["customer_id", *group_cols]
    return get_latest_per_group(
        valid_df.select(*key_cols, *SNAPSHOT_ORDER, *columns), key_cols, SNAPSHOT_ORDER
    )


def detect_risk_changes(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Return the snapshots where a customer's ``churn_proba`` crosses the threshold, marked 'flagged' or 'cleared'.

    No deduplication is needed: duplicates sort next to each other, so they never register as a change.
    Breaking ties by source partition ID spreads even heavily duplicated snapshots across many tasks.
    """
    valid_df = scored_df.filter(col("customer_id").isNotNull())
    history_df = valid_df.select(
        *SNAPSHOT_ORDER,
        "customer_id",
        "churn_proba",
        spark_partition_id().alias("source")
    )
    is_flagged = col("churn_proba") >= threshold
    return (
        with_running_values(
            history_df,
            [*SNAPSHOT_ORDER, "source"],
            by=["customer_id"],
            previous=["snapshot_id", "churn_proba"],
        )
        .filter(is_flagged != (col("previous_churn_proba") >= threshold))
        .select(
            "snapshot_id",
            "customer_id",
            "snapshot_at",
            "churn_proba",
            "previous_snapshot_id",
            col("previous_churn_proba").alias("previous_proba"),
            when(is_flagged, "flagged").otherwise("cleared").alias("direction"),
        )
    )


def compute_exit_warnings(
    exits_df: DataFrame, scored_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the snapshot count, flagged count and first flagged time in each distinct exit's lookback window.

    Joining exits to snapshots would produce a per-customer cross product, which explodes on skewed keys.
    Instead, the start and end of each window are unioned into the customer's timeline as boundary rows, and
    the counts are the differences between the running sums at the two boundaries.
    """
    exited_at = col("exited_at")
    window_start = exited_at - days_interval(horizon_days)
    boundaries_df = (
        exits_df.filter(exited_at.isNotNull())
        .select("customer_id", "exited_at")
        .distinct()
        .withColumn("at", explode(array(window_start, exited_at)))
    )
    snapshot_counts_df = (
        deduplicate_snapshots(scored_df, ["customer_id", "snapshot_at", "churn_pred"])
        .groupBy("customer_id", col("snapshot_at").alias("at"))
        .agg(count("*").alias("seen"), F.sum("churn_pred").alias("flagged"))
    )
    events_df = boundaries_df.unionByName(
        snapshot_counts_df, allowMissingColumns=True
    ).fillna(0, ["seen", "flagged"])
    # Boundaries sort before snapshots with the same timestamp, so each window is half-open: [start, end).
    order_by = ["at", exited_at.isNull(), exited_at]
    timeline_df = checkpoint(
        with_running_values(
            events_df, order_by, by=["customer_id"], sums=["seen", "flagged"]
        )
    )
    window_counts_df = (
        timeline_df.filter(exited_at.isNotNull())
        .groupBy("customer_id", "exited_at")
        .agg(
            (F.max("running_seen") - F.min("running_seen")).alias("n_snapshots"),
            (F.max("running_flagged") - F.min("running_flagged")).alias("n_flagged"),
            F.min("running_flagged").alias("flagged_before"),
        )
    )
    flagged_df = timeline_df.filter(col("flagged") > 0).select(
        "customer_id",
        (col("running_flagged") - col("flagged")).alias("flagged_before"),
        "at",
    )
    return window_counts_df.join(
        flagged_df, ["customer_id", "flagged_before"], "left"
    ).select(
        "customer_id",
        "exited_at",
        "n_snapshots",
        "n_flagged",
        when(col("n_flagged") > 0, col("at")).alias("first_flagged_at"),
    )
