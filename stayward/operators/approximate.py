"""Approximate ranking metrics with bounded error, computed in two scans without shuffling the scores.

A quantile sketch of each group's *positives* provides the split points. Each split point gets its own bucket, as
does each interval between two splits. Bucket counts are exact; only the ordering within an interval is lost. An
interval holds at most 0.06% of the positives, regardless of ties or skew in the scores, which bounds the error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    desc,
    explode,
    expr,
    get,
    percentile_approx,
    sequence,
    struct,
    when,
)

from stayward.functions.binning import with_bin_index
from stayward.functions.bounded import limit_sketch_partitions, prepare_lookup
from stayward.functions.expressions import ceil_div
from stayward.operators.metrics import auc_aggregates, label_counts

QUANTILE_STEPS = 2000


def _cumulative_bucket_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute label counts per bucket and their cumulative sums in descending score order."""
    positives_df = limit_sketch_partitions(scored_df.filter(col("label") == 1))
    quantile_probs = expr(
        f"array({', '.join(f'{step / QUANTILE_STEPS}D' for step in range(QUANTILE_STEPS + 1))})"
    )
    splits = array_distinct(
        percentile_approx(F.abs("score"), quantile_probs, 10 * QUANTILE_STEPS)
    ).alias("cuts")
    if by:
        splits_df = prepare_lookup(
            positives_df.groupBy(*by)
            .agg(splits)
            .select(struct(*by).alias("group"), "cuts")
        )
        with_splits_df = scored_df.select(*by, "label", "score").join(
            splits_df, struct(*by) == col("group"), "left"
        )
    else:
        with_splits_df = scored_df.select(
            "label", "score", positives_df.agg(splits).scalar().alias("cuts")
        )

    def get_split(position: Column) -> Column:
        return get("cuts", position - 1)

    bin_index = col("reached")
    score = col("score")
    bucket = 2 * bin_index - get_split(bin_index).eqNullSafe(score).cast("int")
    # Each group has at most 2 * QUANTILE_STEPS + 3 buckets, so ordinary window functions are safe.
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("cell")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_bin_index(
            with_splits_df,
            "reached",
            score,
            get_split,
            array_size("cuts"),
            QUANTILE_STEPS + 1,
        )
        .groupBy(*by, bucket.alias("cell"))
        .agg(*label_counts())
        .withColumns(
            {
                "tp": F.sum("positives").over(cumulative_window),
                "fp": F.sum("negatives").over(cumulative_window),
                "total_positives": F.sum("positives").over(group_window),
                "total_negatives": F.sum("negatives").over(group_window),
            }
        )
    )


def approximate_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact label counts, ``roc_auc`` within 0.001 and ``pr_auc`` (average precision) within 0.005."""
    count_aggs = [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]
    return (
        _cumulative_bucket_counts(scored_df, by)
        .groupBy(*by)
        .agg(*count_aggs, *auc_aggregates())
    )


def approximate_roc_curve(
    scored_df: DataFrame, by: Sequence[str] = (), n_steps: int = 100
) -> DataFrame:
    """Estimate ``tpr`` within 0.001 at ``n_steps + 1`` evenly spaced ``fpr`` values, for groups with both labels."""
    fp = col("fp")
    negatives = col("negatives")
    total_negatives = col("total_negatives")
    # Each bucket with negatives spans an fpr interval and emits the curve points within that interval.
    first_point = ceil_div((fp - negatives) * n_steps, total_negatives)
    last_point = when(fp == total_negatives, n_steps).otherwise(
        ceil_div(fp * n_steps, total_negatives) - 1
    )
    point_no = col("point_no")
    remaining_fraction = (fp * n_steps - point_no * total_negatives) / (
        negatives * n_steps
    )
    tpr = (col("tp") - col("positives") * remaining_fraction) / col("total_positives")
    return (
        _cumulative_bucket_counts(scored_df, by)
        .filter((negatives > 0) & (col("total_positives") > 0))
        .withColumn(
            "point_no",
            explode(when(first_point <= last_point, sequence(first_point, last_point))),
        )
        .select(
            *by,
            point_no.cast("int").alias("point_no"),
            (point_no / n_steps).alias("fpr"),
            when(point_no == n_steps, 1.0).otherwise(tpr).alias("tpr"),
        )
    )
