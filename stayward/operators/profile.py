"""Exploratory profiling of a labelled table: churn rates, feature distributions and correlations.

All aggregations ignore rows whose label is not 0 or 1.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product, starmap
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    grouping,
    least,
    lit,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from stayward.functions.binning import with_bin_index
from stayward.functions.bounded import prepare_lookup, create_local_df
from stayward.functions.expressions import number, explode_records
from stayward.functions.ordering import with_rank
from stayward.operators.distribution import (
    feature_name,
    summarise_numeric_features,
    unpivot_numeric_features,
)
from stayward.operators.labels import LABELS, filter_valid_labels
from stayward.roles import ColumnRoles
from stayward.session import checkpoint

# A histogram of m values has floor(sqrt(m)) bins, clamped to these limits.
FEWEST_BINS, MOST_BINS = 10, 30


def class_balance(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return ``label, n_rows, share`` for each label present in the data."""
    counts_df = filter_valid_labels(df, roles).agg(
        count("*").alias("n"), F.sum(roles.label).alias("ones")
    )
    n, n_positive = col("n"), col("ones")
    return (
        counts_df.select(
            "n",
            explode_records(
                [
                    {"label": 0, "n_rows": n - n_positive},
                    {"label": 1, "n_rows": n_positive},
                ]
            ),
        )
        .filter(col("n_rows") > 0)
        .select("label", "n_rows", (col("n_rows") / n).alias("share"))
    )


def unpivot_categories(features: Sequence[str], overall: bool = False) -> Column:
    """Build a generator column that unpivots to ``feature, category``. ``overall`` adds the segment ('all', '')."""
    segments = [
        {"feature": name, "category": col(name).cast("string")} for name in features
    ]
    segments += [{"feature": "all", "category": ""}] if overall else []
    return explode_records(segments, if_none="feature string, category string")


def segment_counts(
    df: DataFrame, roles: ColumnRoles, overall: bool = False
) -> DataFrame:
    """Return ``feature, category, n, n_churned, churn_rate`` per non-null category. Supports streaming input."""
    return (
        filter_valid_labels(df, roles)
        .select(
            col(roles.label).alias("label"),
            unpivot_categories(roles.categorical, overall),
        )
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(count("*").alias("n"), F.sum("label").alias("n_churned"))
        .withColumn("churn_rate", col("n_churned") / col("n"))
    )


def segment_rates(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return ``segment_counts`` with ``rate_rank``, where 1 is the highest churn rate within each feature."""
    ranked_df = with_rank(
        segment_counts(df, roles), [desc("churn_rate"), "category"], by=["feature"]
    )
    return ranked_df.withColumn("rate_rank", col("rank").cast("int")).drop(
        "rank", "size"
    )


def crossed_segment_rates(
    df: DataFrame, roles: ColumnRoles, dimensions: Sequence[str]
) -> DataFrame:
    """Compute churn rate and lift for every segment in the cube over ``dimensions``.

    ``grouped_by`` names the grouping set, and dimensions outside it are ''. The cube expands counts
    pre-aggregated at the finest grain rather than the raw rows.
    """
    counts_df = checkpoint(
        filter_valid_labels(df, roles)
        .groupBy(*dimensions)
        .agg(count("*").alias("n"), F.sum(roles.label).alias("n_churned"))
    )
    overall_rate = counts_df.agg(F.sum("n_churned") / F.sum("n")).scalar()
    in_grouping_set = {name: grouping(name) == 0 for name in dimensions}
    cube_df = counts_df.cube(*dimensions).agg(
        concat_ws(
            ",", *[when(in_grouping_set[name], name) for name in dimensions]
        ).alias("grouped_by"),
        reduce(
            and_,
            [~in_grouping_set[name] | col(name).isNotNull() for name in dimensions],
        ).alias("complete"),
        F.sum("n").alias("n"),
        F.sum("n_churned").alias("n_churned"),
    )
    churn_rate = col("n_churned") / col("n")
    return cube_df.filter("complete").select(
        "grouped_by",
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in dimensions
        ],
        "n",
        "n_churned",
        churn_rate.alias("churn_rate"),
        try_divide(churn_rate, overall_rate).alias("lift"),
    )


def _bin_edge(index: Column) -> Column:
    low = col("low")
    high = col("high")
    n_bins = col("n_bins")
    return when(index == n_bins, high).otherwise(index * ((high - low) / n_bins) + low)


def _compute_equal_width_bins(
    df: DataFrame, roles: ColumnRoles, group_cols: Sequence[str]
) -> DataFrame:
    """Count values in equal-width bins, including empty bins. Each group's last bin is closed at both ends."""
    values_df = (
        filter_valid_labels(df, roles)
        .select(
            col(roles.label).alias("label"), unpivot_numeric_features(roles.numeric)
        )
        .filter(col("value").isNotNull())
    )
    padding = when(col("low") == col("high"), 0.5).otherwise(0.0)
    sqrt_count = floor(sqrt(F.sum("m").over(Window.partitionBy("feature_no"))))
    ranges_df = checkpoint(
        values_df.groupBy(*group_cols)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("m"),
        )
        .select(
            *group_cols,
            (col("low") - padding).alias("low"),
            (col("high") + padding).alias("high"),
            least(lit(MOST_BINS), greatest(lit(FEWEST_BINS), sqrt_count))
            .cast("int")
            .alias("n_bins"),
        )
    )
    # Safe to broadcast: there are at most two ranges per feature.
    joined_df = values_df.join(broadcast(ranges_df), list(group_cols))
    counts_df = (
        with_bin_index(
            joined_df, "bin", col("value"), _bin_edge, col("n_bins") - 1, MOST_BINS - 1
        )
        .groupBy(*group_cols, "bin")
        .agg(count("*").alias("n"), F.sum("label").alias("n_churned"))
    )
    return (
        ranges_df.withColumn("bin", explode(sequence(lit(0), col("n_bins") - 1)))
        .join(counts_df, [*group_cols, "bin"], "left")
        .fillna(0, ["n", "n_churned"])
        .withColumns(
            {
                "feature": feature_name(roles.numeric),
                "lo": _bin_edge(col("bin")),
                "hi": _bin_edge(col("bin") + 1),
            }
        )
    )


def compute_class_histograms(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute a histogram per numeric feature and label, each over that label's own value range."""
    return _compute_equal_width_bins(df, roles, ["feature_no", "label"]).select(
        "feature", "label", "bin", "lo", "hi", "n"
    )


def compute_churn_rates_by_bin(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute class counts and churn rate per bin of each numeric feature, using the same bins for both labels."""
    return _compute_equal_width_bins(df, roles, ["feature_no"]).select(
        "feature",
        "bin",
        "lo",
        "hi",
        (col("n") - col("n_churned")).alias("n_stayed"),
        "n_churned",
        try_divide("n_churned", "n").alias("churn_rate"),
    )


def summarize_cohorts(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute the count, range, exact median, mean and standard deviation of each numeric feature per label."""
    cohort_filters = {label: col(roles.label) == label for label in LABELS}
    summary_df = summarise_numeric_features(
        filter_valid_labels(df, roles), roles.numeric, cohort_filters
    )
    stat_cols = [
        "n",
        "n_missing",
        "min_value",
        "median_value",
        "mean_value",
        "std_value",
        "max_value",
    ]
    return summary_df.select("feature", col("subset").alias("label"), *stat_cols)


def _compute_pairwise_moments(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute means, ranges and centred sums of products for each ``pair``, grouped by the rows' null pattern.

    There are few null patterns, so only their aggregates are exploded per pair. Computing the means in a
    separate pass keeps the sums numerically stable and both aggregations narrow enough for whole-stage codegen.
    """
    columns = df.columns
    df = df.withColumn(
        "_gaps", concat(*[when(col(x).isNull(), "-").otherwise("+") for x in columns])
    )
    means_df = prepare_lookup(
        df.groupBy("_gaps").agg(*[avg(x).alias(f"_mean_{x}") for x in columns])
    )

    def sum_centred_products(a: str, b: str) -> Column:
        return F.sum((col(a) - col(f"_mean_{a}")) * (col(b) - col(f"_mean_{b}")))

    def summarise_column(x: str) -> Column:
        mean = F.max(f"_mean_{x}").alias("mean")
        sum_squares = sum_centred_products(x, x).alias("squares")
        return struct(
            F.min(x).alias("low"), F.max(x).alias("high"), mean, sum_squares
        ).alias(x)

    pattern_stats_df = (
        df.join(means_df, "_gaps")
        .groupBy("_gaps")
        .agg(
            count("*").alias("_n"),
            array(*starmap(sum_centred_products, pairs)).alias("_products"),
            *map(summarise_column, columns),
        )
    )
    pair_records = explode_records(
        {
            "pair": i,
            "n": col("_n"),
            "a": col(a),
            "b": col(b),
            "products": col("_products")[i],
        }
        for i, (a, b) in enumerate(pairs)
    )
    return pattern_stats_df.select(pair_records).filter(col("products").isNotNull())


def compute_correlation_matrix(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute Pearson correlations among the numeric features and the label, using pairwise-complete rows.

    ``r`` is null where either column is constant on those rows.
    """
    columns = [*roles.numeric, roles.label]
    n = col("n")
    pairs = list(combinations_with_replacement(columns, 2))
    moments_df = checkpoint(
        _compute_pairwise_moments(
            filter_valid_labels(df, roles).select(
                [number(x).alias(x) for x in columns]
            ),
            pairs,
        )
    )
    pair_means_df = moments_df.groupBy("pair").agg(
        *[(F.sum(n * col(x)["mean"]) / F.sum(n)).alias(f"mean_{x}") for x in "ab"]
    )
    delta_a, delta_b = (col(x)["mean"] - col(f"mean_{x}") for x in "ab")
    denominator = sqrt(F.sum(col("a.squares") + n * delta_a**2)) * sqrt(
        F.sum(col("b.squares") + n * delta_b**2)
    )
    r = try_divide(F.sum(col("products") + n * delta_a * delta_b), denominator)
    both_non_constant = (F.min("a.low") < F.max("a.high")) & (
        F.min("b.low") < F.max("b.high")
    )
    # Safe to broadcast: there is one row of means per column pair.
    correlations_df = (
        moments_df.join(broadcast(pair_means_df), "pair")
        .groupBy("pair")
        .agg(F.sum(n).alias("n_pairs"), when(both_non_constant, r).alias("r"))
    )
    pair_index = {frozenset(pair): i for i, pair in enumerate(pairs)}
    all_pairs_df = create_local_df(
        df.sparkSession,
        [(x, y, pair_index[frozenset((x, y))]) for x, y in product(columns, repeat=2)],
        "feature_a string, feature_b string, pair int",
    )
    is_perfect_correlation = (col("feature_a") == col("feature_b")) | (F.abs("r") > 1)
    return all_pairs_df.join(correlations_df, "pair", "left").select(
        "feature_a",
        "feature_b",
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
        when(is_perfect_correlation, signum("r")).otherwise(col("r")).alias("r"),
    )
