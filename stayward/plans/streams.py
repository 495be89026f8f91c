"""Streaming jobs that process all available input files, then stop. Each returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayward.operators.metrics import to_scored_table
from stayward.plans.evaluation import BEST_F1_RECORD_SQL
from stayward.plans.inputs import (
    DISTINCT_SNAPSHOTS_SQL,
    LABELLED_SQL,
    LATEST_SNAPSHOTS_SQL,
    LIVE_MODEL_SQL,
    unpivot_categorical_sql,
    load_live_model,
    scored_sql,
)
from stayward.roles import BANK
from stayward.session import new_run_path
from stayward.sources.tables import table_path
from stayward.streaming import outcomes, risk
from stayward.streaming.runtime import (
    CUSTOMER_SCHEMA,
    EXIT_SCHEMA,
    HOLDOUT_SCHEMA,
    SNAPSHOT_SCHEMA,
    Sink,
    read_parquet_stream,
)


def _read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "customer_snapshots"), SNAPSHOT_SCHEMA
    )


def _create_sink(spark: SparkSession) -> Sink:
    return Sink(new_run_path(spark, "stream"))


def score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming snapshot with the live model."""
    snapshots_df = _read_snapshot_stream(spark, data_dir)
    stream = risk.start_scoring_stream(
        snapshots_df, load_live_model(spark, data_dir), _create_sink(spark)
    )
    return stream.result().select(
        "snapshot_id", "customer_id", "snapshot_at", "churn_proba", "churn_pred"
    )


SCORED_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, customer_id, snapshot_at, churn_proba, churn_pred
FROM {scored_sql("customer_snapshots", LIVE_MODEL_SQL)}"""


def latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest score per customer, handling late and duplicate snapshots."""
    stream = risk.start_latest_risk_stream(
        _read_snapshot_stream(spark, data_dir),
        load_live_model(spark, data_dir),
        _create_sink(spark),
    )
    return stream.result()


LATEST_RISK_SQL = f"""
SELECT customer_id, snapshot_id, snapshot_at, churn_proba, churn_pred
FROM {scored_sql(LATEST_SNAPSHOTS_SQL, LIVE_MODEL_SQL)}"""


def monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of scored and flagged snapshots per month and branch."""
    stream = risk.start_monthly_risk_stream(
        _read_snapshot_stream(spark, data_dir),
        load_live_model(spark, data_dir),
        _create_sink(spark),
    )
    return stream.result()


MONTHLY_RISK_SQL = f"""
SELECT snapshot_month, coalesce(branch_code, '') AS branch_code, count(*) AS n, sum(churn_pred)::BIGINT AS n_flagged,
       avg(churn_proba) AS mean_proba
FROM {scored_sql(DISTINCT_SNAPSHOTS_SQL, LIVE_MODEL_SQL)} GROUP BY ALL"""


def exit_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each exit, report whether the live model flagged the customer in advance and when it first did."""
    exits_df = read_parquet_stream(
        spark, table_path(data_dir, "customer_exits"), EXIT_SCHEMA
    )
    snapshots_df = _read_snapshot_stream(spark, data_dir)
    return risk.start_exit_warnings_stream(
        exits_df, snapshots_df, load_live_model(spark, data_dir), _create_sink(spark)
    ).result()


EXIT_WARNINGS_SQL = f"""
SELECT e.customer_id, exited_at, count(snapshot_id) AS n_snapshots, count(*) FILTER (churn_pred = 1) AS n_flagged,
       min(snapshot_at) FILTER (churn_pred = 1) AS first_flagged_at
FROM (SELECT DISTINCT customer_id, exited_at FROM customer_exits WHERE exited_at IS NOT NULL) e
LEFT JOIN {scored_sql(DISTINCT_SNAPSHOTS_SQL, LIVE_MODEL_SQL)} s
       ON s.customer_id = e.customer_id AND snapshot_at < exited_at AND snapshot_at >= exited_at - INTERVAL 90 DAY
GROUP BY ALL"""


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the overall and per-segment churn rates as labelled customers arrive."""
    customers_df = read_parquet_stream(
        spark, table_path(data_dir, "bank_customers"), CUSTOMER_SCHEMA
    )
    return outcomes.start_segment_rates_stream(
        customers_df, BANK, _create_sink(spark)
    ).result()


RUNNING_SEGMENT_RATES_SQL = f"""
SELECT feature, category, count(*) AS n, sum(exited)::BIGINT AS n_churned, avg(exited) AS churn_rate
FROM ({unpivot_categorical_sql(LABELLED_SQL, "exited")} UNION ALL SELECT exited, 'all', '' FROM {LABELLED_SQL})
WHERE category IS NOT NULL GROUP BY ALL"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's best-F1 threshold as labelled validation scores arrive."""
    scores_df = read_parquet_stream(
        spark, table_path(data_dir, "holdout_scores"), HOLDOUT_SCHEMA
    )
    validation_df = to_scored_table(
        scores_df.filter(col("split_name") == "valid"), "y_true", "y_prob"
    )
    return outcomes.start_best_threshold_stream(
        validation_df, _create_sink(spark)
    ).result()


RUNNING_BEST_THRESHOLD_SQL = BEST_F1_RECORD_SQL
