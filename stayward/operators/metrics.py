"""Exact evaluation metrics for binary classifiers.

A *scored* table has ``label`` (0 or 1), ``score`` and, where rows are ranked, a unique ``key`` as a tiebreaker.
Every metric is computed per group of the ``by`` columns. Curves and AUCs are computed from counts per distinct
score, so tied scores share a threshold and are pre-aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from stayward.functions.expressions import (
    DEFAULT_THRESHOLD,
    ceil_div,
    explode_records,
    prediction,
    ratio_or_zero,
)
from stayward.functions.ordering import with_rank
from stayward.functions.running import with_running_values
from stayward.operators.labels import LABELS, is_valid_label
from stayward.operators.profile import unpivot_categories

SUMMARY_METRICS = (
    "roc_auc",
    "pr_auc",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "top_10pct_recall",
    "top_05pct_recall",
)


def with_valid_score(df: DataFrame, score_col: str) -> DataFrame:
    """Keep the rows with a score in [0, 1], labelled or not, and add it as ``score``."""
    return df.filter(col(score_col).between(0.0, 1.0)).withColumn(
        "score", col(score_col).cast("double")
    )


def to_scored_table(
    df: DataFrame, label_col: str, score_col: str, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows with a 0/1 label and a score in [0, 1], and add the columns of a scored table."""
    columns = {"label": col(label_col).cast("int")}
    if key_cols:
        columns["key"] = struct(*key_cols) if len(key_cols) > 1 else col(key_cols[0])
    return with_valid_score(
        df.filter(is_valid_label(label_col)), score_col
    ).withColumns(columns)


def with_prediction(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a ``predicted`` column that is 1 where the score is at or above the threshold."""
    return scored_df.withColumn("predicted", prediction(col("score"), threshold))


def label_counts() -> list[Column]:
    return [
        F.sum("label").alias("positives"),
        F.sum(1 - col("label")).alias("negatives"),
    ]


def classification_metrics(
    tp: Column, fp: Column, positives: Column, negatives: Column
) -> dict[str, Column]:
    """Return accuracy and the positive class's precision, recall and F1. A metric is 0 if its denominator is 0."""
    return {
        "accuracy": ratio_or_zero(tp + negatives - fp, positives + negatives),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, positives),
        "f1": ratio_or_zero(2 * tp, tp + fp + positives),
    }


def _sum_where_flagged(count_col: str, threshold: float) -> Column:
    return F.sum(col(count_col) * prediction(col("score"), threshold))


def _count_concordant_pairs() -> Column:
    """Count pairs where the positive outscores the negative, with ties as 0.5. Uses double to avoid bigint overflow."""
    return F.sum(col("negatives") * (col("tp") - col("positives") / 2))


def _count_all_pairs() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def auc_aggregates() -> list[Column]:
    """Return ``roc_auc`` and ``pr_auc`` aggregates over per-threshold rows with ``positives, negatives, tp, fp``."""
    precision = col("tp") / (col("tp") + col("fp"))
    return [
        try_divide(_count_concordant_pairs(), _count_all_pairs()).alias("roc_auc"),
        ratio_or_zero(F.sum(col("positives") * precision), F.sum("positives")).alias(
            "pr_auc"
        ),
    ]


def _cumulative_counts_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, with the ``tp`` and ``fp`` counts of rows at or above that score."""
    counts_df = scored_df.groupBy(*by, "score").agg(*label_counts())
    count_cols = ["positives", "negatives"]
    cumulative_df = with_running_values(
        counts_df, [-col("score")], by, sums=count_cols, following=count_cols
    )
    return cumulative_df.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )


def roc_auc_from_ranges() -> Column:
    """Return a ``roc_auc`` aggregate over disjoint score ranges, numbered by ``range_no`` in descending score order.

    Each range provides its ``positives``, ``negatives`` and internal concordant ``pairs``. Cross-range pairs
    are derived from the totals.
    """

    def merge_range(acc: Column, score_range: Column) -> Column:
        pairs = (
            acc["pairs"]
            + score_range["pairs"]
            + acc["positives"] * score_range["negatives"]
        )
        return struct(
            (acc["positives"] + score_range["positives"]).alias("positives"),
            pairs.alias("pairs"),
        )

    ranges = sort_array(
        collect_list(struct("range_no", "positives", "negatives", "pairs"))
    )
    pairs = aggregate(
        ranges,
        struct(lit(0.0).alias("positives"), lit(0.0).alias("pairs")),
        merge_range,
    )["pairs"]
    return try_divide(pairs, _count_all_pairs()).alias("roc_auc")


def _compute_auc_and_counts(
    scored_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute ROC AUC and counts with one score range per partition. Nothing is joined back, so no checkpoint is needed."""
    range_window = Window.partitionBy("range_no", *by).orderBy(desc("score"))
    ranges_df = (
        scored_df.groupBy(*by, "score")
        .agg(*label_counts())
        .repartitionByRange(*by, desc("score"))
        .withColumn("range_no", spark_partition_id())
        .withColumn(
            "tp",
            F.sum("positives").over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("range_no", *by)
        .agg(
            _count_concordant_pairs().alias("pairs"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _sum_where_flagged("positives", threshold).alias("hits"),
            _sum_where_flagged("negatives", threshold).alias("false_alarms"),
        )
    )
    return ranges_df.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        roc_auc_from_ranges(),
        F.sum("hits").alias("tp"),
        F.sum("false_alarms").alias("fp"),
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_positive, n_negative, roc_auc``. The AUC is null unless both classes are present."""
    return _compute_auc_and_counts(scored_df, by, DEFAULT_THRESHOLD).drop("tp", "fp")


def evaluate_classifier(
    scored_df: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ``n, n_positive, n_flagged, precision, recall, roc_auc`` in a single scan."""
    tp, fp, positives, negatives = map(col, ("tp", "fp", "n_positive", "n_negative"))
    return (
        _compute_auc_and_counts(scored_df, by, threshold)
        .withColumns({"n": positives + negatives, "n_flagged": tp + fp})
        .withColumns(classification_metrics(tp, fp, positives, negatives))
        .select(*by, "n", "n_positive", "n_flagged", "precision", "recall", "roc_auc")
    )


def evaluate_by_segment(
    scored_df: DataFrame,
    segment_cols: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run ``evaluate_classifier`` for each non-null value of each column in ``segment_cols``."""
    unpivoted_df = scored_df.select(
        *by, "label", "score", unpivot_categories(segment_cols)
    ).filter(col("category").isNotNull())
    return evaluate_classifier(unpivoted_df, [*by, "feature", "category"], threshold)


def average_precision(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n, n_positive, pr_auc`` using a step-wise sum. MLlib's trapezoidal ``areaUnderPR`` gives higher values."""
    count_aggs = [
        F.sum(col("positives") + col("negatives")).alias("n"),
        F.sum("positives").alias("n_positive"),
    ]
    return (
        _cumulative_counts_by_score(scored_df, by)
        .groupBy(*by)
        .agg(*count_aggs, *auc_aggregates())
        .drop("roc_auc")
    )


def _is_highest_score() -> Column:
    return col("tp") + col("fp") == col("positives") + col("negatives")


def _build_curve_points(cumulative_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``tp, fp, threshold`` per distinct score, plus an origin point per group with no predicted positives."""
    point = struct("tp", "fp", col("score").alias("threshold"))
    origin = struct(lit(0), lit(0), lit(None)).cast(
        "struct<tp: bigint, fp: bigint, threshold: double>"
    )
    points = when(_is_highest_score(), array(origin, point)).otherwise(array(point))
    return cumulative_df.select(
        *by, inline(points), "total_positives", "total_negatives"
    )


def roc_curve(
    scored_df: DataFrame, by: Sequence[str] = (), thin: bool = True
) -> DataFrame:
    """Return ``tp, fp, threshold, fpr, tpr``. ``thin`` drops intermediate points between two identical steps."""
    cumulative_df = _cumulative_counts_by_score(scored_df, by)
    if thin:
        matches_next_step = struct("positives", "negatives") == struct(
            col("next_positives").alias("positives"),
            col("next_negatives").alias("negatives"),
        )
        cumulative_df = cumulative_df.filter(_is_highest_score() | ~matches_next_step)
    rates = {
        "fpr": try_divide("fp", "total_negatives"),
        "tpr": try_divide("tp", "total_positives"),
    }
    return (
        _build_curve_points(cumulative_df, by)
        .withColumns(rates)
        .drop("total_positives", "total_negatives")
    )


def pr_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``tp, fp, threshold, precision, recall``, including an endpoint at precision 1 and recall 0."""
    is_endpoint = col("threshold").isNull()
    rates = {
        "precision": when(is_endpoint, 1.0).otherwise(
            try_divide("tp", col("tp") + col("fp"))
        ),
        "recall": when(is_endpoint, 0.0).otherwise(try_divide("tp", "total_positives")),
    }
    return (
        _build_curve_points(_cumulative_counts_by_score(scored_df, by), by)
        .withColumns(rates)
        .drop("total_positives", "total_negatives")
    )


def confusion_matrix(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the confusion matrix as ``actual, predicted, n``, always with four rows per group."""
    cells = {
        f"n_{actual}{predicted}": (actual, predicted)
        for actual in LABELS
        for predicted in LABELS
    }
    count_aggs = [
        count_if((col("label") == a) & (col("predicted") == p)).alias(name)
        for name, (a, p) in cells.items()
    ]
    counts_df = with_prediction(scored_df, threshold).groupBy(*by).agg(*count_aggs)
    return counts_df.select(
        *by,
        explode_records(
            {"actual": a, "predicted": p, "n": col(name)}
            for name, (a, p) in cells.items()
        ),
    )


def cumulative_gains(
    scored_df: DataFrame, top_pcts: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and lift for the highest-scoring ``top_pct`` percent, rounded up to ``k`` rows.

    The top ``k`` rows contain ``n_captured`` of the ``n_positive`` churners; ``lift`` is relative to random targeting.
    """
    ranked_df = with_rank(
        scored_df.select(*by, "key", "label", "score"),
        [desc("score"), "key"],
        by,
        size="n",
    )
    totals_df = ranked_df.groupBy(*by, "n").agg(
        F.sum("label").alias("n_positive"),
        *[
            count_if(
                (col("label") == 1) & (col("rank") <= ceil_div(col("n") * pct, 100))
            ).alias(f"top_{pct}")
            for pct in top_pcts
        ],
    )
    top_k_counts = explode_records(
        {
            "top_pct": pct,
            "k": ceil_div(col("n") * pct, 100),
            "n_captured": col(f"top_{pct}"),
        }
        for pct in top_pcts
    )
    precision = col("n_captured") / col("k")
    metrics = {
        "precision": precision,
        "recall": ratio_or_zero(col("n_captured"), col("n_positive")),
        "lift": try_divide(precision, col("n_positive") / col("n")),
    }
    return (
        totals_df.select(*by, top_k_counts, "n_positive", "n")
        .withColumns(metrics)
        .drop("n")
    )


def metrics_summary(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``n``, ``threshold`` and the ``SUMMARY_METRICS``, with one row per non-empty group."""
    threshold_metrics = classification_metrics(
        _sum_where_flagged("positives", threshold),
        _sum_where_flagged("negatives", threshold),
        F.sum("positives"),
        F.sum("negatives"),
    )
    score_metrics_df = (
        _cumulative_counts_by_score(scored_df, by)
        .groupBy(*by)
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n"),
            *auc_aggregates(),
            *[value.alias(name) for name, value in threshold_metrics.items()],
        )
    )
    top_pcts = (10, 5)
    top_k_recall_df = cumulative_gains(scored_df, top_pcts, by).select(
        *by,
        *[
            when(col("top_pct") == pct, col("recall")).alias(f"top_{pct:02d}pct_recall")
            for pct in top_pcts
        ],
    )
    return (
        score_metrics_df.unionByName(top_k_recall_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*[F.max(name).alias(name) for name in ("n", *SUMMARY_METRICS)])
        .filter(col("n") > 0)
        .select(*by, "n", lit(threshold).alias("threshold"), *SUMMARY_METRICS)
    )


def calibration_curve(
    scored_df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed churn rate and Brier score in equal-width score bins."""
    bin_index = least(floor(col("score") * n_bins), lit(n_bins - 1)).cast("int")
    return scored_df.groupBy(*by, bin_index.alias("band")).agg(
        count("*").alias("n"),
        avg("score").alias("mean_proba"),
        avg("label").alias("churn_rate"),
        avg((col("score") - col("label")) ** 2).alias("brier"),
    )
