"""Skew-resistant ranking, top-k and latest-row selection for groups of any size.

A standard window function processes each group in a single task. Here rows are range-partitioned by both group
*and* sort keys, so a skewed group spans as many tasks as it needs. A *run* is the part of a group within one range
partition. Rows are numbered within their run and then adjusted using an offset table with one row per run.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from stayward.functions.bounded import prepare_lookup
from stayward.functions.running import (
    unpack_group_key,
    sum_preceding,
    unbounded_frame,
    pack_group_key,
)
from stayward.session import checkpoint

N_SCORE_BUCKETS = 4096

_RANGE_GROUP_KEYS = ["_range", "_group"]


def _partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Range-partition, sort and checkpoint. Range bounds are sampled, so they would change on recomputation."""
    sort_keys = [*by, *order_by]
    position_cols = [
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_position"),
    ]
    return checkpoint(
        pack_group_key(
            df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            by,
            *position_cols,
        )
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    rank: str = "rank",
    size: str = "size",
) -> DataFrame:
    """Add the 1-based row number within each group and the group size, shuffling the input once.

    End ``order_by`` with a unique tiebreaker: it makes the result deterministic and lets large ties span tasks.
    """
    partitioned_df = _partition_by_range(df, order_by, by)
    run_window = Window.partitionBy(*_RANGE_GROUP_KEYS).orderBy("_position")
    group_window = Window.partitionBy("_group").orderBy("_range")
    if partitioned_df.filter(col("_range") > 0).isEmpty():
        return partitioned_df.select(
            *unpack_group_key(df, by),
            row_number().over(run_window).cast("long").alias(rank),
            F.count("*").over(unbounded_frame(run_window)).alias(size),
        )
    run_stats = partitioned_df.groupBy(*_RANGE_GROUP_KEYS).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offsets = run_stats.select(
        *_RANGE_GROUP_KEYS,
        (sum_preceding("_rows", group_window) - col("_first") + 1).alias("_shift"),
        F.sum("_rows").over(unbounded_frame(group_window)).alias("_size"),
    )
    # Ungrouped data has one run per partition, which is safe to broadcast; grouped data needs a size check first.
    return partitioned_df.join(
        prepare_lookup(offsets) if by else broadcast(offsets), _RANGE_GROUP_KEYS
    ).select(
        *unpack_group_key(df, by),
        (col("_position") + col("_shift")).alias(rank),
        col("_size").alias(size),
    )


def build_top_k_filters(
    df: DataFrame, score_col: str, key_col: str, k_funcs: Sequence[Callable[[int], int]]
) -> list[Column]:
    """Build one filter per function, matching exactly the top ``k_func(n)`` of ``n`` scores. Lower keys win ties.

    The full table is neither sorted nor shuffled. A histogram over [0, 1] locates each cutoff's bucket, and only
    that bucket's rows are ranked to find the boundary row. A skewed bucket is slower, but the result stays exact.
    """
    score = col(score_col)
    bucket = floor(greatest(lit(0.0), least(lit(1.0), score)) * N_SCORE_BUCKETS)
    bucket_counts = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = list(
        accumulate((count for _, count in bucket_counts), initial=0)
    )
    k_values = [k_func(cumulative_counts[-1]) for k_func in k_funcs]
    k_by_cutoff = {}
    for k in k_values:
        if 0 < k < cumulative_counts[-1]:
            index = bisect_left(cumulative_counts, k) - 1
            k_by_cutoff[bucket_counts[index][0], k - cumulative_counts[index]] = k

    conditions = {}
    if k_by_cutoff:
        candidates_df = df.select(score_col, key_col, bucket.alias("_band")).filter(
            col("_band").isin([bucket_id for bucket_id, _ in k_by_cutoff])
        )
        ranked_df = with_rank(
            candidates_df,
            [score.desc(), key_col],
            by=["_band"],
            rank="_rank",
            size="_size",
        )
        is_boundary = reduce(
            or_,
            [
                (col("_band") == bucket_id) & (col("_rank") == rank)
                for bucket_id, rank in k_by_cutoff
            ],
        )
        for boundary in ranked_df.filter(is_boundary).collect():
            wins_tiebreak = (score == boundary[score_col]) & (
                col(key_col) <= boundary[key_col]
            )
            conditions[k_by_cutoff[boundary["_band"], boundary["_rank"]]] = (
                score > boundary[score_col]
            ) | wins_tiebreak
    return [conditions.get(k, lit(k > 0)) for k in k_values]


def get_latest_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group. Partial aggregation reduces skewed groups before the shuffle."""
    value_cols = [name for name in df.columns if name not in by]
    latest_df = df.groupBy(*by).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    )
    return latest_df.select(
        *[name if name in by else col("_last")[name].alias(name) for name in df.columns]
    )
