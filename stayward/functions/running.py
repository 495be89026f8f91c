"""Running sums and lag/lead values over groups of any size, shuffling the input once.

Sampled boundaries are inlined as literals and range-partition the rows by both group *and* sort keys, so a skewed
group spans as many tasks as it needs. A *run* is the part of a group within one range. Runs are processed
independently, and the few that belong to a split group are then adjusted. Boundaries affect only load balancing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    ntile,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stayward.functions.binning import with_bin_index
from stayward.session import checkpoint

MIN_RANGE_ROWS_CONF = "spark.stayward.fewestRangeRows"
DEFAULT_MIN_RANGE_ROWS = 500_000
SAMPLES_PER_RANGE = 30

_RANGE_GROUP_KEYS = ["_range", "_group"]


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_preceding(name: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def pack_group_key(df: DataFrame, by: Sequence[str], *extra_cols: Column) -> DataFrame:
    """Pack the ``by`` columns into a ``_group`` struct, which serves as a null-safe join key."""
    value_cols = [name for name in df.columns if name not in by]
    return df.select(*value_cols, struct(*by or [lit(0)]).alias("_group"), *extra_cols)


def unpack_group_key(df: DataFrame, by: Sequence[str]) -> list[Column | str]:
    """Return the select list that restores the columns of ``df`` after ``pack_group_key``."""
    return [
        col("_group")[name].alias(name) if name in by else name for name in df.columns
    ]


def with_running_values(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and lag/lead values within each group, in ascending order with nulls first.

    A column ``x`` in ``sums`` adds ``running_x`` (including the current row) and ``total_x``. In ``previous``
    it adds ``previous_x``, and in ``following`` it adds ``next_x``. These input columns must not contain nulls.
    """
    order_cols = [f"_order_{i}" for i in range(len(order_by))]
    order_exprs = [
        (col(key) if isinstance(key, str) else key).alias(order_cols[i])
        for i, key in enumerate(order_by)
    ]
    keyed_df = checkpoint(pack_group_key(df, by, *order_exprs))
    conf = df.sparkSession.conf
    n_rows = keyed_df.count()
    min_range_rows = int(conf.get(MIN_RANGE_ROWS_CONF, str(DEFAULT_MIN_RANGE_ROWS)))
    n_ranges = min(
        int(conf.get("spark.sql.shuffle.partitions")), n_rows // min_range_rows
    )

    run_window = Window.partitionBy(
        *_RANGE_GROUP_KEYS if n_ranges > 1 else ["_group"]
    ).orderBy(*order_cols)
    cumulative_window, window_cols = (
        run_window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        {},
    )
    for name in sums:
        window_cols |= {
            f"running_{name}": F.sum(name).over(cumulative_window),
            f"total_{name}": F.sum(name).over(unbounded_frame(run_window)),
        }
    window_cols |= {f"previous_{name}": lag(name).over(run_window) for name in previous}
    window_cols |= {f"next_{name}": lead(name).over(run_window) for name in following}
    output_cols = [*unpack_group_key(df, by), *window_cols]
    if n_ranges <= 1:
        return keyed_df.withColumns(window_cols).select(output_cols)

    ranged_df = _assign_ranges(
        keyed_df.withColumn("_key", struct("_group", *order_cols)), n_rows, n_ranges
    )
    return (
        ranged_df.repartitionById(n_ranges, "_range")
        .withColumns(window_cols)
        .join(
            broadcast(
                _compute_range_carries(
                    ranged_df.filter("_is_cut"), sums, previous, following
                )
            ),
            _RANGE_GROUP_KEYS,
            "left",
        )
        .withColumns({name: _apply_carry(name) for name in window_cols})
        .select(output_cols)
    )


def _assign_ranges(keyed_df: DataFrame, n_rows: int, n_ranges: int) -> DataFrame:
    """Assign each ``_key`` to a ``_range``, and set ``_is_cut`` if its group may span multiple ranges."""
    sample_df = keyed_df.filter(
        xxhash64("_key") % math.ceil(n_rows / (n_ranges * SAMPLES_PER_RANGE)) == 0
    )
    tiles_df = sample_df.select(
        "_key", ntile(n_ranges).over(Window.orderBy("_key")).alias("tile")
    )
    json_bounds = [
        key
        for _, key in tiles_df.filter(col("tile") > 1)
        .groupBy("tile")
        .agg(to_json(F.min("_key")))
        .collect()
    ]
    bounds = sort_array(
        from_json(
            lit(f"[{','.join(json_bounds)}]"),
            ArrayType(keyed_df.schema["_key"].dataType),
        )
    )
    ranged_df = with_bin_index(
        keyed_df,
        "_range",
        col("_key"),
        lambda i: get(bounds, i - 1),
        len(json_bounds),
        len(json_bounds),
    )
    at_lower_bound, at_upper_bound = (
        get(bounds, col("_range") + offset)["_group"] == col("_group")
        for offset in (-1, 0)
    )
    return ranged_df.withColumn("_is_cut", at_lower_bound | at_upper_bound)


def _compute_range_carries(
    ranged_df: DataFrame,
    sums: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    """Compute the values carried between the runs of each split group. Returns at most two rows per range."""
    group_window = Window.partitionBy("_group").orderBy("_range")
    run_aggs, carry_cols = [], []
    for name in sums:
        run_aggs.append(F.sum(name).alias(f"sum_{name}"))
        carry_cols.append(
            sum_preceding(f"sum_{name}", group_window).alias(f"running_{name}")
        )
        carry_cols.append(
            F.sum(f"sum_{name}")
            .over(unbounded_frame(group_window))
            .alias(f"total_{name}")
        )
    for name in previous:
        run_aggs.append(max_by(name, "_key").alias(f"last_{name}"))
        carry_cols.append(
            lag(f"last_{name}").over(group_window).alias(f"previous_{name}")
        )
    for name in following:
        run_aggs.append(min_by(name, "_key").alias(f"first_{name}"))
        carry_cols.append(
            lead(f"first_{name}").over(group_window).alias(f"next_{name}")
        )
    return (
        ranged_df.groupBy(*_RANGE_GROUP_KEYS)
        .agg(*run_aggs)
        .select(*_RANGE_GROUP_KEYS, struct(*carry_cols).alias("_carry"))
    )


def _apply_carry(name: str) -> Column:
    local_value = col(name)
    carry = col("_carry")[name]
    if name.startswith("running_"):
        return local_value + coalesce(carry, lit(0))
    return (
        coalesce(carry, local_value)
        if name.startswith("total_")
        else coalesce(local_value, carry)
    )
