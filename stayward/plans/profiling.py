"""Profiling queries for exploratory churn analysis of the labelled customers."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from stayward.functions.bounded import prepare_lookup
from stayward.jobs.profile import profile_cells, write_profile
from stayward.operators import profile
from stayward.operators.distribution import approximate_quantiles
from stayward.operators.labels import filter_class_cohort, filter_valid_labels
from stayward.plans.inputs import (
    LABELLED_SQL,
    bank_customers,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
)
from stayward.roles import BANK, ColumnRoles
from stayward.session import new_run_path
from stayward.sources.tables import read_table

# A retail customer is considered lapsed if they have no orders on or after this date.
LAPSE_DATE = "2000-08-01"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and retained customers to measure class imbalance."""
    return profile.class_balance(bank_customers(spark, data_dir), BANK)


CLASS_BALANCE_SQL = f"""
SELECT exited AS label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM {LABELLED_SQL} GROUP BY exited"""


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions and genders by churn rate."""
    return profile.segment_rates(bank_customers(spark, data_dir), BANK)


SEGMENT_RATES_SQL = f"""
SELECT feature, category, count(*) AS n, sum(exited)::BIGINT AS n_churned, n_churned / n AS churn_rate,
       row_number() OVER (PARTITION BY feature ORDER BY churn_rate DESC, category)::INT AS rate_rank
FROM ({unpivot_categorical_sql(LABELLED_SQL, "exited")}) WHERE category IS NOT NULL GROUP BY feature, category"""


def _bins_sql(group_cols: str) -> str:
    return f"""
    WITH v AS (SELECT * FROM ({unpivot_numeric_sql(LABELLED_SQL, "exited")}) WHERE x IS NOT NULL),
    ranges AS (
        SELECT {group_cols}, min(x) - if(min(x) = max(x), 0.5, 0) AS a, max(x) + if(min(x) = max(x), 0.5, 0) AS b,
               least(30, greatest(10, floor(sqrt(sum(count(*)) OVER (PARTITION BY feature)))))::INT AS n_bins
        FROM v GROUP BY {group_cols}),
    bins AS (
        SELECT *, bin * ((b - a) / n_bins) + a AS lo, if(bin = n_bins - 1, b, (bin + 1) * ((b - a) / n_bins) + a) AS hi
        FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM ranges))
    SELECT {group_cols}, bin, lo, hi, count(*) FILTER (x >= lo AND (x < hi OR bin = n_bins - 1)) AS n,
           count(*) FILTER (exited = 1 AND x >= lo AND (x < hi OR bin = n_bins - 1)) AS n_churned
    FROM bins JOIN v USING ({group_cols}) GROUP BY ALL"""


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric feature, separately for churned and retained customers."""
    return profile.compute_class_histograms(bank_customers(spark, data_dir), BANK)


CLASS_HISTOGRAMS_SQL = f"SELECT feature, exited AS label, bin, lo, hi, n FROM ({_bins_sql('feature, exited')})"


def shared_bin_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per bin of each numeric feature, using the same bins for both classes."""
    return profile.compute_churn_rates_by_bin(bank_customers(spark, data_dir), BANK)


SHARED_BIN_CHURN_RATES_SQL = f"""
SELECT feature, bin, lo, hi, n - n_churned AS n_stayed, n_churned, n_churned / nullif(n, 0) AS churn_rate
FROM ({_bins_sql("feature")})"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and label to screen for signal and collinearity."""
    return profile.compute_correlation_matrix(bank_customers(spark, data_dir), BANK)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_pairs,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
    FROM {LABELLED_SQL} WHERE NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE)"""
    for a, b in product([*BANK.numeric, BANK.label], repeat=2)
)


def leaver_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned customers with a non-missing balance, for drilling down into their balance histogram."""
    return filter_class_cohort(
        bank_customers(spark, data_dir), BANK, 1, "balance"
    ).select("row_num", "customer_id", "balance")


LEAVER_BALANCES_SQL = "SELECT row_num, customer_id, balance FROM bank_customers WHERE exited = 1 AND NOT isnan(balance)"


def class_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric feature, separately for churned and retained customers."""
    return profile.summarize_cohorts(bank_customers(spark, data_dir), BANK)


CLASS_COHORT_SUMMARY_SQL = f"""
SELECT feature, exited AS label, count(x) AS n, count(*) - count(x) AS n_missing, min(x) AS min_value,
       median(x) AS median_value, avg(x) AS mean_value, stddev_pop(x) AS std_value, max(x) AS max_value
FROM ({unpivot_numeric_sql(LABELLED_SQL, "exited")}) GROUP BY feature, exited"""


def crossed_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift over a cube of region, age band, product count and activity to rank segments."""
    customers_df = bank_customers(spark, data_dir).withColumn(
        "age_band", 10 * floor(col("age") / 10)
    )
    dimensions = ["geography", "age_band", "num_of_products", "is_active_member"]
    return profile.crossed_segment_rates(customers_df, BANK, dimensions)


CROSSED_SEGMENT_RATES_SQL = f"""
SELECT concat_ws(',', if(grouping(g) = 0, 'geography', NULL), if(grouping(a) = 0, 'age_band', NULL),
                 if(grouping(p) = 0, 'num_of_products', NULL), if(grouping(m) = 0, 'is_active_member', NULL))
           AS grouped_by,
       coalesce(g, '') AS geography, coalesce(a, '') AS age_band, coalesce(p, '') AS num_of_products,
       coalesce(m, '') AS is_active_member, count(*) AS n, sum(exited)::BIGINT AS n_churned,
       avg(exited) AS churn_rate, avg(exited) / (SELECT nullif(avg(exited), 0) FROM {LABELLED_SQL}) AS lift
FROM (SELECT geography AS g, (10 * floor(age / 10))::BIGINT::VARCHAR AS a, num_of_products::VARCHAR AS p,
             is_active_member::VARCHAR AS m, exited FROM {LABELLED_SQL})
GROUP BY CUBE (g, a, p, m)
HAVING count(*) > 0 AND (grouping(g) = 1 OR g IS NOT NULL) AND (grouping(a) = 1 OR a IS NOT NULL)
   AND (grouping(p) = 1 OR p IS NOT NULL) AND (grouping(m) = 1 OR m IS NOT NULL)"""


def lapse_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lapse rates by segment for a retail dataset, reusing the churn segment profile."""
    customer_df, orders_df, nation_df, region_df = (
        read_table(spark, data_dir, name)
        for name in ("customer", "orders", "nation", "region")
    )
    active_keys_df = (
        orders_df.filter(col("o_orderdate") >= LAPSE_DATE)
        .select("o_custkey")
        .distinct()
    )
    nation_region_df = nation_df.join(
        region_df, col("n_regionkey") == col("r_regionkey"), "left"
    )
    labelled_df = (
        customer_df.join(active_keys_df, col("c_custkey") == col("o_custkey"), "left")
        .join(
            prepare_lookup(nation_region_df),
            col("c_nationkey") == col("n_nationkey"),
            "left",
        )
        .withColumn("lapsed", col("o_custkey").isNull().cast("int"))
    )
    roles = ColumnRoles(
        label="lapsed", categorical=("c_mktsegment", "n_name", "r_name")
    )
    rates_df = profile.segment_rates(labelled_df, roles)
    return rates_df.withColumnsRenamed(
        {"n_churned": "n_lapsed", "churn_rate": "lapse_rate"}
    )


LAPSE_RATES_BY_SEGMENT_SQL = f"""
WITH customers AS (
    SELECT c_mktsegment, n_name, r_name,
           NOT EXISTS (FROM orders WHERE o_custkey = c_custkey AND o_orderdate >= DATE '{LAPSE_DATE}') AS lapsed
    FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey)
SELECT feature, category, count(*) AS n, count(*) FILTER (lapsed) AS n_lapsed, n_lapsed / n AS lapse_rate,
       row_number() OVER (PARTITION BY feature ORDER BY lapse_rate DESC, category)::INT AS rate_rank
FROM customers UNPIVOT (category FOR feature IN (c_mktsegment, n_name, r_name)) GROUP BY feature, category"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and 1st/99th percentiles, for cheap imputation and range checks on large tables."""
    return approximate_quantiles(
        filter_valid_labels(bank_customers(spark, data_dir), BANK),
        BANK.numeric,
        (1, 25, 50, 75, 99),
    )


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four profile tables and return their metrics as a single long-format DataFrame."""
    return profile_cells(
        write_profile(
            bank_customers(spark, data_dir), BANK, new_run_path(spark, "profile")
        ),
        BANK,
    )


PROFILE_CELLS_SQL = f"""
SELECT 'balance' AS section, 'exited' AS feature, label::VARCHAR AS item, n_rows::DOUBLE AS measure
FROM ({CLASS_BALANCE_SQL})
UNION ALL SELECT 'segment', feature, category, churn_rate FROM ({SEGMENT_RATES_SQL})
UNION ALL SELECT 'histogram', feature, label || ':' || bin, n FROM ({CLASS_HISTOGRAMS_SQL})
UNION ALL SELECT 'correlation', feature_a, feature_b, r FROM ({CORRELATION_MATRIX_SQL})"""
