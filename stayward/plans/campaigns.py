"""Campaign targeting and expected profit queries."""

from pyspark.sql import DataFrame, SparkSession

from stayward.jobs.campaign import run_campaign, write_call_lists
from stayward.operators import economics, targeting
from stayward.operators.targeting import AboveThreshold, Capacity, TopFraction
from stayward.plans.inputs import (
    LATEST_SNAPSHOTS_SQL,
    LIVE_MODEL_SQL,
    RANKED_CRM_SQL,
    crm_scores,
    load_live_model,
    scored_sql,
    read_snapshots,
)
from stayward.session import new_run_path
from stayward.sources.tables import read_table


def _read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm_scores(spark, data_dir).select("customer_id", "churn_proba")


def _with_top_decile_expected_value(customers_df: DataFrame) -> DataFrame:
    return economics.with_expected_value(
        targeting.with_target(customers_df, TopFraction(0.1))
    )


def target_top_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored customers by churn risk and flag the top 5%, 10% and 20% for contact."""
    return targeting.with_risk_rank(
        _read_risk_scores(spark, data_dir),
        {"target_05": 0.05, "target_10": 0.1, "target_20": 0.2},
    )


TARGET_TOP_FRACTION_SQL = f"""
SELECT customer_id, churn_proba, risk_rank, (risk_rank <= n // 20)::INT AS target_05,
       (risk_rank <= n // 10)::INT AS target_10, (risk_rank <= n // 5)::INT AS target_20
FROM {RANKED_CRM_SQL}"""


def target_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked call list for a capacity of 1,000 contacts."""
    return targeting.with_risk_rank(
        targeting.target_list(_read_risk_scores(spark, data_dir), Capacity(1000))
    )


TARGET_CAPACITY_SQL = f"SELECT customer_id, churn_proba, risk_rank FROM {RANKED_CRM_SQL} WHERE risk_rank <= 1000"


def target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose churn probability is above 0.5."""
    targeted_df = targeting.target_list(crm_scores(spark, data_dir), AboveThreshold())
    return targeted_df.select("customer_id", "branch_code", "geography", "churn_proba")


TARGET_THRESHOLD_SQL = f"""
SELECT customer_id, branch_code, geography, churn_proba FROM {RANKED_CRM_SQL} WHERE churn_proba > 0.5"""


def approx_top_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top decile by churn risk, for campaigns that do not need an exact size."""
    return targeting.approximate_top_fraction(_read_risk_scores(spark, data_dir), 0.1)


def branch_call_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each branch's top decile by churn risk so that each branch's list can be read independently."""
    return write_call_lists(
        crm_scores(spark, data_dir), new_run_path(spark, "call-lists")
    )


BRANCH_CALL_LISTS_SQL = f"""
SELECT customer_id, branch_code, count(*) OVER (PARTITION BY branch_code) AS branch_size,
       row_number() OVER (PARTITION BY branch_code ORDER BY risk_rank) AS branch_rank, churn_proba
FROM {RANKED_CRM_SQL} QUALIFY branch_rank <= branch_size // 10"""


def expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-customer expected value of a top-decile campaign under the baseline assumptions."""
    return _with_top_decile_expected_value(_read_risk_scores(spark, data_dir))


EXPECTED_VALUE_SQL = f"""
SELECT customer_id, churn_proba, (risk_rank <= n // 10)::INT AS target, target * churn_proba * 0.2 AS expected_saved,
       expected_saved * 200 AS expected_revenue, target * 5::DOUBLE AS cost, expected_revenue - cost AS expected_profit
FROM {RANKED_CRM_SQL}"""


def campaign_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected profit of the top-decile campaign, overall and by region."""
    return economics.campaign_total_by_region(
        _with_top_decile_expected_value(crm_scores(spark, data_dir)), "geography"
    )


CAMPAIGN_PROFIT_SQL = f"""
SELECT CASE WHEN grouping(place) = 1 THEN 'total' WHEN place IS NULL THEN 'unknown' ELSE 'region' END AS scope,
       coalesce(place, '') AS geography, count(*) AS n_scored, count(targeted_risk) AS n_targeted,
       0.2 * coalesce(sum(targeted_risk), 0) AS expected_saved, 200 * expected_saved AS expected_revenue,
       5::DOUBLE * n_targeted AS cost, expected_revenue - cost AS profit
FROM (SELECT geography AS place, if(risk_rank <= n // 10, churn_proba, NULL) AS targeted_risk FROM {RANKED_CRM_SQL})
GROUP BY ROLLUP (place)"""


def scenario_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected profit of five targeting strategies in baseline, conservative and optimistic scenarios."""
    return economics.compare_strategies(
        crm_scores(spark, data_dir), targeting.STANDARD_STRATEGIES
    )


SCENARIO_PROFIT_SQL = f"""
WITH lists AS (
    SELECT strategy, count(churn_proba) AS n_targeted, coalesce(sum(churn_proba), 0) AS risk
    FROM (VALUES ('top_05'), ('top_10'), ('top_20'), ('capacity'), ('threshold')) s(strategy)
    LEFT JOIN {RANKED_CRM_SQL} ON CASE strategy
        WHEN 'top_05' THEN risk_rank <= n // 20 WHEN 'top_10' THEN risk_rank <= n // 10
        WHEN 'top_20' THEN risk_rank <= n // 5 WHEN 'capacity' THEN risk_rank <= 1000 ELSE churn_proba > 0.5 END
    GROUP BY strategy)
SELECT strategy, scenario, n_targeted, risk * save_rate * customer_value AS expected_revenue,
       n_targeted * 5::DOUBLE AS cost, expected_revenue - cost AS profit
FROM lists, (VALUES ('baseline', 0.2, 200), ('conservative', 0.1, 150), ('optimistic', 0.3, 250))
            s(scenario, save_rate, customer_value)"""


def profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, cost and profit for every campaign size, with random targeting as the baseline."""
    return economics.profit_curve(crm_scores(spark, data_dir))


PROFIT_CURVE_SQL = f"""
WITH whole AS (
    SELECT coalesce(sum(churn_proba), 0) AS all_risk, coalesce(avg(churn_proba), 0) AS mean_risk,
           count(*) FILTER (churn_proba > 0.125) AS best
    FROM {RANKED_CRM_SQL})
SELECT k, coalesce(risk / nullif(all_risk, 0), 0) AS expected_recall, 5::DOUBLE * k AS cost, 40 * risk - cost AS profit,
       k * (40 * mean_risk - 5) AS random_profit, k = best AS is_best
FROM (SELECT risk_rank AS k, sum(churn_proba) OVER (ORDER BY risk_rank) AS risk FROM {RANKED_CRM_SQL}
      UNION ALL SELECT 0, 0), whole"""


def best_campaign_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the profit-maximising campaign size and its expected profit for each row of ``campaign_scenarios``."""
    return economics.find_best_campaign_size(
        crm_scores(spark, data_dir), read_table(spark, data_dir, "campaign_scenarios")
    )


BEST_CAMPAIGN_SIZE_SQL = f"""
SELECT scenario, count(*) FILTER (gain > 0) AS best_size, min(churn_proba) FILTER (gain > 0) AS min_proba,
       coalesce(sum(gain) FILTER (gain > 0), 0) AS profit, coalesce(best_size * avg(gain), 0) AS random_profit
FROM (SELECT scenario, churn_proba, churn_proba * save_rate * customer_value - contact_cost AS gain
      FROM campaign_scenarios LEFT JOIN {RANKED_CRM_SQL} ON true)
GROUP BY scenario"""


def campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's latest snapshot, write the top-decile list and totals, and return per-customer values."""
    expected_value_df = run_campaign(
        read_snapshots(spark, data_dir),
        load_live_model(spark, data_dir).model,
        new_run_path(spark, "campaign"),
    )
    return expected_value_df.drop("expected_profit")


VALUED_CAMPAIGN_SQL = f"""
SELECT *, target * churn_proba * 0.2 AS expected_saved, expected_saved * 200 AS expected_revenue,
       target * 5::DOUBLE AS cost
FROM (SELECT customer_id, snapshot_id, churn_proba,
             (row_number() OVER (ORDER BY churn_proba DESC, customer_id) <= count(*) OVER () // 10)::INT AS target
      FROM {scored_sql(LATEST_SNAPSHOTS_SQL, LIVE_MODEL_SQL)})"""
