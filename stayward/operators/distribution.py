"""Order statistics of numeric columns."""

import json
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    when,
)

from stayward.functions.bounded import limit_sketch_partitions, create_local_df
from stayward.functions.expressions import number, explode_records
from stayward.functions.running import with_running_values
from stayward.session import spread

BRACKET_RANK_ERROR = 0.001


def unpivot_numeric_features(features: Sequence[str]) -> Column:
    """Return a generator expression that emits ``feature_no`` and ``value`` (null if missing) for each feature."""
    return posexplode(array(*map(number, features)).cast("array<double>")).alias(
        "feature_no", "value"
    )


def feature_name(features: Sequence[str], index_col: str = "feature_no") -> Column:
    return get(lit(list(features)).cast("array<string>"), col(index_col))


def _compute_exact_medians(
    values_df: DataFrame, summaries: Mapping[int, Row]
) -> dict[int, float]:
    """Compute each group's median by ranking only values within its bounds. Lower values are clipped to the lower bound."""
    medians = {
        group_id: row.bracket[0]
        for group_id, row in summaries.items()
        if row.n and len(set(row.bracket)) == 1
    }
    unresolved = {
        group_id: [*row.bracket, row.n]
        for group_id, row in summaries.items()
        if row.n and group_id not in medians
    }
    if not unresolved:
        return medians
    bounds_lookup = from_json(
        lit(json.dumps(list(map(unresolved.get, range(max(unresolved) + 1))))),
        "array<array<double>>",
    )
    value, (low, high, n) = col("value"), (
        get(bounds_lookup, "cell")[i] for i in range(3)
    )
    counts_df = (
        values_df.filter(value <= high)
        .groupBy("cell", greatest(value, low).alias("value"))
        .count()
    )
    running_count = col("running_count")
    median_low = F.min(when(2 * running_count >= n, value))
    median_high = F.min(when(2 * running_count > n, value))
    ranked_df = with_running_values(counts_df, ["value"], by=["cell"], sums=["count"])
    return medians | dict(
        ranked_df.groupBy("cell").agg(median_low / 2 + median_high / 2).collect()
    )


def summarise_numeric_features(
    df: DataFrame, features: Sequence[str], subsets: Mapping[int, Column]
) -> DataFrame:
    """Compute exact summary statistics for each feature within each subset of rows. Subsets may overlap.

    Returns one row per non-empty ``subset`` and ``feature`` with ``n``, ``n_missing``, ``min_value``, ``mean_value``,
    ``std_value`` (population), ``max_value`` and ``median_value``. Spark's built-in exact median holds a column's
    distinct values in one task. To avoid that, a quantile sketch bounds the median and a second scan finds it exactly.
    """
    groups = list(product(subsets, features))
    value = col("value")
    subset_offsets = array(
        *[
            when(condition, i * len(features))
            for i, condition in enumerate(subsets.values())
        ]
    )
    values_df = (
        spread(df.select(*features, subset_offsets.alias("_first_cells")))
        .withColumn("_first_cell", explode("_first_cells"))
        .filter(col("_first_cell").isNotNull())
        .select("_first_cell", unpivot_numeric_features(features))
        .select((col("_first_cell") + col("feature_no")).alias("cell"), "value")
    )
    # In a small group the two middle ranks are further apart than the sketch's error, so all values are ranked.
    bound_probs = [0.5 - 3 * BRACKET_RANK_ERROR, 0.5 + 3 * BRACKET_RANK_ERROR]
    approx_bounds = percentile_approx(value, bound_probs, round(1 / BRACKET_RANK_ERROR))
    median_bounds = when(
        count(value) * BRACKET_RANK_ERROR >= 1, approx_bounds
    ).otherwise(array(F.min(value), F.max(value)))
    is_constant = F.min(value) == F.max(value)
    summary_df = (
        limit_sketch_partitions(values_df)
        .groupBy("cell")
        .agg(
            median_bounds.alias("bracket"),
            count(value).alias("n"),
            count_if(value.isNull()),
            F.min(value),
            when(is_constant, F.min(value)).otherwise(avg(value)),
            when(is_constant, 0.0).otherwise(stddev_pop(value)),
            F.max(value),
        )
    )
    summaries = {row.cell: row for row in summary_df.collect()}
    medians = _compute_exact_medians(values_df, summaries)
    return create_local_df(
        df.sparkSession,
        [
            (*groups[group_id], *statistics, medians.get(group_id))
            for group_id, _, *statistics in summaries.values()
        ],
        "subset int, feature string, n bigint, n_missing bigint, min_value double, mean_value double, "
        "std_value double, max_value double, median_value double",
    )


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles in one pass, each within ``rank_error * n`` ranks. Returns ``feature, pct, n, estimate``."""
    quantile_probs = [pct / 100 for pct in percentiles]
    quantiles_df = limit_sketch_partitions(df).agg(
        *[
            struct(
                count(number(feature)).alias("n"),
                percentile_approx(
                    number(feature), quantile_probs, round(1 / rank_error)
                ).alias("estimates"),
            ).alias(feature)
            for feature in features
        ]
    )
    return quantiles_df.select(
        explode_records(
            {
                "feature": feature,
                "pct": pct,
                "n": col(feature)["n"],
                "estimate": col(feature)["estimates"][i],
            }
            for feature in features
            for i, pct in enumerate(percentiles)
        )
    )
