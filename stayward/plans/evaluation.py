"""Evaluation queries for candidate models, computed from holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayward.functions.bounded import create_local_df
from stayward.jobs.evaluate import evaluate, read_report
from stayward.operators import approximate, metrics, recalibration, thresholds
from stayward.plans.inputs import HOLDOUT_SQL, unpivot_categorical_sql, holdout_scores
from stayward.roles import BANK
from stayward.session import new_run_path
from stayward.sources.tables import read_table

_MODEL = ("model_name",)
_GROUP = ("model_name", "split_name")

_VALID_SQL = f"(FROM {HOLDOUT_SQL} WHERE split_name = 'valid')"
_TEST_SQL = f"(FROM {HOLDOUT_SQL} WHERE split_name = 'test')"
_THRESHOLD_GRID_SQL = """(
    SELECT i::INT AS grid_index, i * ((0.95::DOUBLE - 0.05::DOUBLE) / 180) + 0.05::DOUBLE AS threshold
    FROM range(181) t(i))"""
_AUC_SQL = """(sum(y_true * mid_rank) - sum(y_true) * (sum(y_true) + 1) / 2)
              / nullif(sum(y_true) * sum(1 - y_true), 0)"""


def _read_holdout_split(
    spark: SparkSession, data_dir: str, split_name: str
) -> DataFrame:
    return holdout_scores(spark, data_dir).filter(col("split_name") == split_name)


def _read_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_valid_score(
        read_table(spark, data_dir, "holdout_scores"), "y_prob"
    )


def _ranked_sql(table: str, group_cols: str = "model_name, split_name") -> str:
    """Build SQL that ranks rows by score within each group.

    Adds ``place`` (descending row number), ``size`` (group row count), ``mid_rank`` (ascending rank,
    with ties averaged) and ``precision_here`` (precision with the row's score as the threshold).
    """
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {group_cols} ORDER BY y_prob DESC, score_id) AS place,
               count(*) OVER (PARTITION BY {group_cols}) AS size,
               rank() OVER (PARTITION BY {group_cols} ORDER BY y_prob)
                   + (count(*) OVER (PARTITION BY {group_cols}, y_prob) - 1) / 2 AS mid_rank,
               avg(y_true) OVER (PARTITION BY {group_cols} ORDER BY y_prob DESC) AS precision_here
        FROM {table})"""


def _summary_sql(threshold: str) -> str:
    return f"""
    SELECT model_name, split_name, count(*) AS n, threshold, {_AUC_SQL} AS roc_auc,
           sum(y_true * precision_here) / greatest(sum(y_true), 1) AS pr_auc,
           avg((flag = y_true)::INT) AS accuracy, sum(flag * y_true) / greatest(sum(flag), 1) AS precision,
           sum(flag * y_true) / greatest(sum(y_true), 1) AS recall,
           2 * sum(flag * y_true) / greatest(sum(flag + y_true), 1) AS f1,
           count(*) FILTER (y_true = 1 AND place <= ceil(size / 10)) / greatest(sum(y_true), 1) AS top_10pct_recall,
           count(*) FILTER (y_true = 1 AND place <= ceil(size / 20)) / greatest(sum(y_true), 1) AS top_05pct_recall
    FROM (SELECT *, (y_prob >= threshold)::INT AS flag
          FROM (SELECT *, {threshold}::DOUBLE AS threshold FROM {_ranked_sql(HOLDOUT_SQL)}))
    GROUP BY model_name, split_name, threshold"""


_THRESHOLD_COUNTS_SQL = f"""(
    SELECT model_name, split_name, y_prob AS threshold, [sum(y_true), sum(1 - y_true)] AS step,
           sum(sum(y_true)) OVER w::BIGINT AS tp, sum(sum(1 - y_true)) OVER w::BIGINT AS fp,
           sum(sum(y_true)) OVER whole AS positives, sum(sum(1 - y_true)) OVER whole AS negatives,
           row_number() OVER w = 1 OR lead(step) OVER w IS DISTINCT FROM step AS corner
    FROM {HOLDOUT_SQL} GROUP BY model_name, split_name, y_prob
    WINDOW w AS (PARTITION BY model_name, split_name ORDER BY y_prob DESC),
           whole AS (PARTITION BY model_name, split_name))"""


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation ROC-AUC for each candidate model and flag the best one."""
    return thresholds.compare_models(_read_holdout_split(spark, data_dir, "valid"))


MODEL_SELECTION_SQL = f"""
SELECT *, valid_auc IS NOT NULL AND row_number() OVER (
           ORDER BY valid_auc DESC, list_position(['logreg', 'random_forest', 'hgb'], model_name), model_name) = 1
           AS selected
FROM (SELECT model_name, count(*) AS n_valid, {_AUC_SQL} AS valid_auc FROM {_ranked_sql(_VALID_SQL)} GROUP BY ALL)"""


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert holdout scores to binary predictions at the default threshold, including unlabelled rows."""
    return metrics.with_prediction(_read_all_scores(spark, data_dir)).select(
        "score_id", "y_true", "y_prob", "predicted"
    )


THRESHOLD_LABEL_SQL = """
SELECT score_id, y_true, y_prob, (y_prob >= 0.5)::INT AS predicted
FROM holdout_scores WHERE y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob)"""


def recalibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores using isotonic regression fitted on each model's validation split."""
    scores_df = _read_all_scores(spark, data_dir).select(
        "score_id", "model_name", "split_name", "customer_id", "y_prob"
    )
    return recalibration.with_calibrated_score(
        scores_df,
        recalibration.fit_isotonic_mappings(
            _read_holdout_split(spark, data_dir, "valid")
        ),
        "y_prob",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by actual and predicted class at the default threshold, per model and split."""
    return metrics.confusion_matrix(holdout_scores(spark, data_dir), _GROUP)


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, split_name, actual, predicted,
       count(*) FILTER (y_true = actual AND (y_prob >= 0.5)::INT = predicted) AS n
FROM {HOLDOUT_SQL}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) GROUP BY ALL"""


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 at each candidate threshold."""
    return thresholds.threshold_sweep(
        thresholds.grid_counts(holdout_scores(spark, data_dir), _GROUP), _GROUP
    )


THRESHOLD_METRICS_SQL = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT model_name, split_name, grid_index, threshold,
             count(*) FILTER (y_prob >= threshold AND y_true = 1) AS tp,
             count(*) FILTER (y_prob >= threshold AND y_true = 0) AS fp,
             count(*) FILTER (y_prob < threshold AND y_true = 1) AS fn,
             count(*) FILTER (y_prob < threshold AND y_true = 0) AS tn
      FROM {HOLDOUT_SQL}, {_THRESHOLD_GRID_SQL} GROUP BY ALL)"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the decision threshold that maximizes validation F1 for each model."""
    counts_df = thresholds.grid_counts(
        _read_holdout_split(spark, data_dir, "valid"), _MODEL
    )
    return thresholds.best_f1_threshold(counts_df, _MODEL).select(
        "model_name", "grid_index", "threshold", "f1"
    )


BEST_F1_RECORD_SQL = f"""
SELECT model_name, tp + fp + fn + tn AS n, grid_index, threshold, precision, recall, f1
FROM ({THRESHOLD_METRICS_SQL}) WHERE split_name = 'valid'
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, grid_index) = 1"""
BEST_F1_THRESHOLD_SQL = (
    f"SELECT model_name, grid_index, threshold, f1 FROM ({BEST_F1_RECORD_SQL})"
)


def profit_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes validation profit per model and scenario, and report its test profit."""
    scenarios_df = read_table(spark, data_dir, "campaign_scenarios")
    return thresholds.best_profit_threshold(
        holdout_scores(spark, data_dir), scenarios_df, _MODEL
    )


PROFIT_THRESHOLD_SQL = f"""
WITH profits AS (
    SELECT model_name, split_name, scenario, grid_index, threshold, tp + fp AS contacted,
           tp * save_rate * customer_value - (tp + fp) * contact_cost AS profit
    FROM ({THRESHOLD_METRICS_SQL}), campaign_scenarios)
SELECT model_name, scenario, grid_index, v.threshold, v.profit AS valid_profit,
       coalesce(t.contacted, 0) AS n_test_contacted, coalesce(t.profit, 0) AS test_profit
FROM (FROM profits WHERE split_name = 'valid') v
LEFT JOIN (FROM profits WHERE split_name = 'test') t USING (model_name, scenario, grid_index)
QUALIFY row_number() OVER (PARTITION BY model_name, scenario ORDER BY v.profit DESC, grid_index) = 1"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per model and split, dropping redundant intermediate points."""
    return metrics.roc_curve(holdout_scores(spark, data_dir), _GROUP)


ROC_CURVE_SQL = f"""
SELECT model_name, split_name, tp, fp, threshold, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM (FROM {_THRESHOLD_COUNTS_SQL} WHERE corner UNION ALL BY NAME
      SELECT DISTINCT model_name, split_name, 0 AS tp, 0 AS fp, positives, negatives FROM {_THRESHOLD_COUNTS_SQL})"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve per model and split."""
    return metrics.pr_curve(holdout_scores(spark, data_dir), _GROUP)


PR_CURVE_SQL = f"""
SELECT model_name, split_name, tp, fp, threshold, tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall
FROM {_THRESHOLD_COUNTS_SQL} UNION ALL SELECT DISTINCT model_name, split_name, 0, 0, NULL, 1, 0 FROM {HOLDOUT_SQL}"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC per model and split."""
    return metrics.roc_auc(holdout_scores(spark, data_dir), _GROUP)


ROC_AUC_SQL = f"""
SELECT model_name, split_name, sum(y_true)::BIGINT AS n_positive, sum(1 - y_true)::BIGINT AS n_negative,
       {_AUC_SQL} AS roc_auc
FROM {_ranked_sql(HOLDOUT_SQL)} GROUP BY ALL"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision, a ranking metric suited to imbalanced classes."""
    return metrics.average_precision(holdout_scores(spark, data_dir), _GROUP)


AVERAGE_PRECISION_SQL = f"""
SELECT model_name, split_name, count(*) AS n, sum(y_true)::BIGINT AS n_positive,
       coalesce(avg(precision_here) FILTER (y_true = 1), 0) AS pr_auc
FROM {_ranked_sql(HOLDOUT_SQL)} GROUP BY ALL"""


def top_k_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall for the top 5% and 10% of customers by churn score."""
    return metrics.cumulative_gains(
        holdout_scores(spark, data_dir), (5, 10), _GROUP
    ).drop("precision", "lift")


TOP_K_RECALL_SQL = f"""
SELECT model_name, split_name, top_pct, k, count(*) FILTER (y_true = 1 AND place <= k) AS n_captured,
       sum(y_true)::BIGINT AS n_positive, n_captured / greatest(n_positive, 1) AS recall
FROM (SELECT *, ceil(size * top_pct / 100)::BIGINT AS k FROM {_ranked_sql(HOLDOUT_SQL)}, (VALUES (5), (10)) t(top_pct))
GROUP BY model_name, split_name, top_pct, k"""


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift over random targeting at each score decile."""
    gains_df = metrics.cumulative_gains(
        holdout_scores(spark, data_dir), range(10, 101, 10), _GROUP
    )
    decile = (col("top_pct") / 10).cast("int").alias("decile")
    return gains_df.select(
        *_GROUP, decile, "k", "n_captured", "precision", "recall", "lift"
    )


GAINS_BY_DECILE_SQL = f"""
SELECT model_name, split_name, decile::INT AS decile, k, count(*) FILTER (y_true = 1 AND place <= k) AS n_captured,
       n_captured / k AS precision, n_captured / greatest(sum(y_true), 1) AS recall,
       n_captured / k / nullif(avg(y_true), 0) AS lift
FROM (SELECT *, (size * decile + 9) // 10 AS k FROM {_ranked_sql(HOLDOUT_SQL)}, range(1, 11) t(decile))
GROUP BY model_name, split_name, decile, k"""


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all summary metrics per model and split at the default threshold."""
    return metrics.metrics_summary(holdout_scores(spark, data_dir), _GROUP)


METRICS_SUMMARY_SQL = _summary_sql("0.5")


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics by region and by gender to compare performance across segments."""
    return metrics.evaluate_by_segment(
        _read_holdout_split(spark, data_dir, "test"), BANK.categorical, _MODEL
    )


_SEGMENT_MEMBERS_SQL = (
    f"({unpivot_categorical_sql(_TEST_SQL, 'score_id, model_name, y_true, y_prob')})"
)
METRICS_BY_SEGMENT_SQL = f"""
SELECT model_name, feature, category, count(*) AS n, sum(y_true)::BIGINT AS n_positive,
       count(*) FILTER (y_prob >= 0.5) AS n_flagged,
       count(*) FILTER (y_prob >= 0.5 AND y_true = 1) / greatest(n_flagged, 1) AS precision,
       count(*) FILTER (y_prob >= 0.5 AND y_true = 1) / greatest(n_positive, 1) AS recall, {_AUC_SQL} AS roc_auc
FROM {_ranked_sql(_SEGMENT_MEMBERS_SQL, "model_name, feature, category")}
WHERE category IS NOT NULL GROUP BY model_name, feature, category"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn per score bin, since the profit formula assumes calibrated scores."""
    return metrics.calibration_curve(holdout_scores(spark, data_dir), _GROUP)


CALIBRATION_TABLE_SQL = f"""
SELECT model_name, split_name, least(floor(10 * y_prob), 9)::INT AS band, count(*) AS n, avg(y_prob) AS mean_proba,
       avg(y_true) AS churn_rate, avg((y_prob - y_true) ** 2) AS brier
FROM {HOLDOUT_SQL} GROUP BY ALL"""


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC and average precision with error bounds, for quick comparisons on very large tables."""
    return approximate.approximate_auc(holdout_scores(spark, data_dir), _GROUP)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC curve with 101 points for plotting."""
    return approximate.approximate_roc_curve(holdout_scores(spark, data_dir), _GROUP)


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model and its threshold, write the test report, and return that model's summary row."""
    output_dir = new_run_path(spark, "evaluation")
    evaluate(holdout_scores(spark, data_dir), output_dir)
    report = read_report(spark, output_dir)
    test_metrics = [
        report["test_metrics"][name]
        for name in ("threshold", "n_test", *metrics.SUMMARY_METRICS)
    ]
    best_model_rows = [
        (name, entry["valid_roc_auc"], *test_metrics)
        for name, entry in report["model_comparison"].items()
        if name == report["best_model_name"]
    ]
    metric_fields = ", ".join(f"{name} double" for name in metrics.SUMMARY_METRICS)
    schema = f"model_name string, valid_auc double, threshold double, n_test bigint, {metric_fields}"
    return create_local_df(spark, best_model_rows, schema)


WINNER_REPORT_SQL = f"""
WITH winner AS (
    SELECT model_name, valid_auc, threshold
    FROM ({MODEL_SELECTION_SQL}) JOIN ({BEST_F1_THRESHOLD_SQL}) USING (model_name) WHERE selected)
SELECT winner.*, coalesce(n, 0) AS n_test, {", ".join(metrics.SUMMARY_METRICS)}
FROM winner
LEFT JOIN (FROM ({_summary_sql("(SELECT threshold FROM winner)")}) WHERE split_name = 'test') USING (model_name)"""


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON report and flatten it to one row per metric, for tracking runs over time."""
    output_dir = new_run_path(spark, "report")
    evaluate(holdout_scores(spark, data_dir), output_dir)
    report = read_report(spark, output_dir)
    entries = [
        ("model_comparison", name, entry)
        for name, entry in report["model_comparison"].items()
    ]
    if report["best_model_name"] is not None:
        entries.append(
            ("test_metrics", report["best_model_name"], report["test_metrics"])
        )
    metric_rows = [
        (section, name, *metric)
        for section, name, entry in entries
        for metric in entry.items()
    ]
    return create_local_df(
        spark,
        metric_rows,
        "section string, model_name string, measure string, figure double",
    )


RUN_REPORT_SQL = f"""
SELECT 'model_comparison' AS section, model_name, measure, figure
FROM (SELECT model_name, n_valid, valid_auc AS valid_roc_auc FROM ({MODEL_SELECTION_SQL}))
     UNPIVOT INCLUDE NULLS (figure FOR measure IN (n_valid, valid_roc_auc))
UNION ALL
SELECT 'test_metrics', model_name, measure, figure
FROM ({WINNER_REPORT_SQL})
     UNPIVOT INCLUDE NULLS (figure FOR measure IN (n_test, threshold, {", ".join(metrics.SUMMARY_METRICS)}))"""
