"""Batch scoring, explainability and monitoring queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayward.jobs.rescore import rescore_crm
from stayward.jobs.score import export_scores, score_table
from stayward.models.bundle import save_bundle
from stayward.models.scorecard import load_saved_scorers, score_with_models
from stayward.operators import explain, monitoring
from stayward.operators import snapshots as history
from stayward.operators.targeting import TopFraction
from stayward.plans.inputs import (
    DISTINCT_SNAPSHOTS_SQL,
    LABELLED_SQL,
    LATEST_SNAPSHOTS_SQL,
    LIVE_MODEL_SQL,
    bank_customers,
    unpivot_categorical_sql,
    crm_scores,
    load_live_model,
    nan_to_null_sql,
    unpivot_numeric_sql,
    scored_sql,
    read_snapshots,
)
from stayward.roles import BANK
from stayward.session import new_run_path
from stayward.sources.tables import read_table


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's margin, churn probability and prediction for every customer."""
    scorers = load_saved_scorers(read_table(spark, data_dir, "saved_models"))
    return score_with_models(bank_customers(spark, data_dir), scorers, keep=["row_num"])


POSITIVE_PROBABILITY_SQL = f"""
SELECT row_num, model_name, margin, churn_proba, churn_pred FROM {scored_sql("bank_customers", "saved_models")}"""


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the live model as a bundle, then score the customers with the reloaded model."""
    output_dir = new_run_path(spark, "bundle")
    save_bundle(spark, load_live_model(spark, data_dir), BANK, f"{output_dir}/models")
    scored_df = score_table(
        bank_customers(spark, data_dir), f"{output_dir}/models", output_dir
    )
    return scored_df.select("row_num", "churn_proba", "churn_pred")


SCORED_CUSTOMERS_SQL = f"SELECT row_num, churn_proba, churn_pred FROM {scored_sql('bank_customers', LIVE_MODEL_SQL)}"


def scored_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all scored snapshots to CSV, including free-text columns, and read them back."""
    return export_scores(
        read_snapshots(spark, data_dir),
        load_live_model(spark, data_dir),
        new_run_path(spark, "export"),
    )


SCORED_EXPORT_SQL = f"""
SELECT snapshot_id, customer_id, snapshot_at, sent_at, nullif(branch_code, '') AS branch_code,
       nullif(surname, '') AS surname, credit_score, nullif(geography, '') AS geography, nullif(gender, '') AS gender,
       age, tenure, {nan_to_null_sql("balance")} AS balance, num_of_products, has_cr_card, is_active_member,
       {nan_to_null_sql("estimated_salary")} AS estimated_salary, nullif(crm_note, '') AS crm_note,
       churn_proba, churn_pred
FROM {scored_sql("customer_snapshots", LIVE_MODEL_SQL)}"""


def crm_rescore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest score into the CRM table, without overwriting newer scores."""
    model = load_live_model(spark, data_dir).model
    output_dir = new_run_path(spark, "rescore")
    return rescore_crm(
        crm_scores(spark, data_dir), read_snapshots(spark, data_dir), model, output_dir
    )


RESCORED_CRM_SQL = f"""
WITH fresh AS {scored_sql(LATEST_SNAPSHOTS_SQL, LIVE_MODEL_SQL)},
updated AS (
    SELECT customer_id, c.branch_code, c.geography, f.churn_proba, snapshot_at AS scored_at, 'updated' AS merge_action
    FROM crm_scores c JOIN fresh f USING (customer_id) WHERE c.scored_at IS NULL OR c.scored_at <= snapshot_at)
SELECT * FROM updated
UNION ALL SELECT customer_id, branch_code, geography, churn_proba, snapshot_at, 'inserted'
FROM fresh ANTI JOIN crm_scores USING (customer_id)
UNION ALL SELECT customer_id, branch_code, geography, churn_proba, scored_at, 'kept'
FROM crm_scores ANTI JOIN updated USING (customer_id)"""


def scoring_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the missing values the live model silently imputes and the unseen categories it ignores."""
    return monitoring.input_audit(
        read_snapshots(spark, data_dir), load_live_model(spark, data_dir).model, BANK
    )


SCORING_INPUT_AUDIT_SQL = f"""
SELECT snapshot_month, feature, count(*) AS n, count(*) - count(x) AS n_missing, 0::BIGINT AS n_unseen,
       0::BIGINT AS n_unseen_values
FROM ({unpivot_numeric_sql(DISTINCT_SNAPSHOTS_SQL, "snapshot_month")}) GROUP BY snapshot_month, feature
UNION ALL
SELECT snapshot_month, feature, count(*), count(*) - count(category), count(category) FILTER (coef IS NULL),
       count(DISTINCT category) FILTER (coef IS NULL)
FROM ({unpivot_categorical_sql(DISTINCT_SNAPSHOTS_SQL, "snapshot_month")})
LEFT JOIN (SELECT unnest(category_terms, recursive := true) FROM {LIVE_MODEL_SQL}) USING (feature, category)
GROUP BY snapshot_month, feature"""


def risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots at which a customer's score crosses the live model's threshold."""
    scorer = load_live_model(spark, data_dir)
    return history.detect_risk_changes(
        scorer.score(read_snapshots(spark, data_dir)), scorer.threshold
    )


RISK_CHANGES_SQL = f"""
SELECT snapshot_id, customer_id, snapshot_at, churn_proba, lag(snapshot_id) OVER w AS previous_snapshot_id,
       lag(churn_proba) OVER w AS previous_proba, if(churn_pred = 1, 'flagged', 'cleared') AS direction
FROM {scored_sql(DISTINCT_SNAPSHOTS_SQL, LIVE_MODEL_SQL)} WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_at, snapshot_id)
QUALIFY churn_pred <> lag(churn_pred) OVER w"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each month's snapshots and the training data, as a retraining signal."""
    return monitoring.feature_drift(
        bank_customers(spark, data_dir), read_snapshots(spark, data_dir), BANK
    )


FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT snapshot_month, 1 AS fresh, {", ".join(BANK.features)} FROM {DISTINCT_SNAPSHOTS_SQL}
    UNION ALL SELECT snapshot_month, 0, {", ".join(BANK.features)}
    FROM {LABELLED_SQL}, (SELECT DISTINCT snapshot_month FROM {DISTINCT_SNAPSHOTS_SQL})),
counts AS (
    SELECT snapshot_month, feature, x, category, count(coalesce(x::VARCHAR, category)) FILTER (fresh = 0) AS t,
           count(coalesce(x::VARCHAR, category)) FILTER (fresh = 1) AS m
    FROM (({unpivot_numeric_sql("sides", "snapshot_month, fresh")})
          UNION ALL BY NAME ({unpivot_categorical_sql("sides", "snapshot_month, fresh")}))
    GROUP BY snapshot_month, feature, x, category),
gaps AS (
    SELECT *, sum(t) OVER whole AS all_t, sum(m) OVER whole AS all_m,
           abs(t / nullif(all_t, 0) - m / nullif(all_m, 0)) AS share_gap,
           abs(sum(t) OVER upto / nullif(all_t, 0) - sum(m) OVER upto / nullif(all_m, 0)) AS running_gap
    FROM counts
    WINDOW whole AS (PARTITION BY snapshot_month, feature), upto AS (PARTITION BY snapshot_month, feature ORDER BY x))
SELECT snapshot_month, feature, sum(t)::BIGINT AS n_train, sum(m)::BIGINT AS n_month,
       if(feature IN {BANK.categorical}, sum(share_gap) / 2, max(running_gap)) AS distance
FROM gaps GROUP BY snapshot_month, feature"""


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's monthly precision, recall and ROC-AUC against subsequent exits."""
    scorer = load_live_model(spark, data_dir)
    exits_df = read_table(spark, data_dir, "customer_exits")
    return monitoring.backtest(
        scorer.score(read_snapshots(spark, data_dir)), exits_df, scorer.threshold
    )


MONTHLY_BACKTEST_SQL = f"""
WITH latest AS (
    SELECT * FROM {scored_sql(DISTINCT_SNAPSHOTS_SQL, LIVE_MODEL_SQL)} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_month
                               ORDER BY snapshot_at DESC, snapshot_id DESC) = 1),
cases AS (
    SELECT snapshot_month, churn_pred, coalesce(left_at <= snapshot_at + INTERVAL 90 DAY, false)::INT AS churned,
           rank() OVER (PARTITION BY snapshot_month ORDER BY churn_proba)
               + (count(*) OVER (PARTITION BY snapshot_month, churn_proba) - 1) / 2 AS mid_rank
    FROM latest
    LEFT JOIN (SELECT customer_id, min(exited_at) AS left_at FROM customer_exits GROUP BY ALL) USING (customer_id)
    WHERE left_at IS NULL OR snapshot_at < left_at)
SELECT snapshot_month, count(*) AS n, sum(churned)::BIGINT AS n_churned, sum(churn_pred)::BIGINT AS n_flagged,
       sum(churned * churn_pred) / greatest(n_flagged, 1) AS precision,
       sum(churned * churn_pred) / greatest(n_churned, 1) AS recall,
       (sum(churned * mid_rank) - n_churned * (n_churned + 1) / 2) / nullif(n_churned * (n - n_churned), 0) AS roc_auc
FROM cases GROUP BY snapshot_month"""


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's flagged customers and top-decile list with those of the live model."""
    scorers = load_saved_scorers(read_table(spark, data_dir, "saved_models"))
    return monitoring.swap_impact(
        read_snapshots(spark, data_dir), scorers, TopFraction(0.1), BANK
    )


MODEL_SWAP_IMPACT_SQL = f"""
WITH judged AS (
    SELECT model_name, customer_id, churn_pred,
           row_number() OVER (PARTITION BY model_name ORDER BY churn_proba DESC, customer_id)
               <= count(*) OVER (PARTITION BY model_name) // 10 AS listed
    FROM {scored_sql(LATEST_SNAPSHOTS_SQL, "saved_models")}),
live AS (SELECT * EXCLUDE (model_name) FROM judged SEMI JOIN {LIVE_MODEL_SQL} USING (model_name))
SELECT model_name, count(customer_id) AS n, n // 10 AS k, count(*) FILTER (j.churn_pred = 1) AS n_flagged,
       count(*) FILTER (j.churn_pred > live.churn_pred) AS n_added,
       count(*) FILTER (j.churn_pred < live.churn_pred) AS n_dropped,
       count(*) FILTER (j.listed AND live.listed) AS n_list_shared
FROM saved_models LEFT JOIN judged j USING (model_name) LEFT JOIN live USING (customer_id) GROUP BY model_name"""


def approx_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of scored and flagged customers, per month and overall, for staffing plans."""
    return monitoring.approximate_reach(
        load_live_model(spark, data_dir).score(read_snapshots(spark, data_dir))
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's permutation feature importance on the labelled customers."""
    return explain.permutation_importance(
        bank_customers(spark, data_dir), BANK, load_live_model(spark, data_dir).model
    )


def customer_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three feature contributions to each flagged customer's risk, for use in retention calls."""
    scorer = load_live_model(spark, data_dir)
    latest_df = scorer.score(
        history.get_latest_snapshots(
            read_snapshots(spark, data_dir), scorer.model.features
        )
    )
    reasons_df = explain.with_top_contributions(
        latest_df.filter(col("churn_pred") == 1), scorer.model
    )
    return reasons_df.select(
        "customer_id", "driver_rank", "feature", "contribution", "churn_proba"
    )


CUSTOMER_RISK_REASONS_SQL = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY contribution DESC, feature)::INT AS driver_rank,
       feature, contribution, churn_proba
FROM (SELECT customer_id, churn_proba, unnest({list(BANK.features)}) AS feature,
             unnest([{", ".join(f"{name}_part" for name in BANK.features)}]) AS contribution
      FROM {scored_sql(LATEST_SNAPSHOTS_SQL, LIVE_MODEL_SQL)} WHERE churn_pred = 1)
QUALIFY driver_rank <= 3"""
