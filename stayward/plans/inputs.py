"""Readers for the bank's input tables, with the equivalent DuckDB SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from stayward.models.base import Scorer
from stayward.models.scorecard import Scorecard, load_live_scorer
from stayward.operators.metrics import to_scored_table
from stayward.roles import BANK
from stayward.sources.tables import read_table


def bank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read last year's customers with their churn labels."""
    return read_table(spark, data_dir, "bank_customers")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled customer snapshots that branches submitted for scoring."""
    return read_table(spark, data_dir, "customer_snapshots")


def crm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CRM table, which has one risk score per customer."""
    return read_table(spark, data_dir, "crm_scores")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate models' holdout predictions as a scored table."""
    return to_scored_table(
        read_table(spark, data_dir, "holdout_scores"), "y_true", "y_prob", ["score_id"]
    )


def load_live_model(spark: SparkSession, data_dir: str) -> Scorer[Scorecard]:
    return load_live_scorer(read_table(spark, data_dir, "saved_models"))


def nan_to_null_sql(column: str) -> str:
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def unpivot_numeric_sql(table: str, id_cols: str) -> str:
    """Build SQL that unpivots the numeric features into ``feature`` and ``x`` (null if missing)."""
    return " UNION ALL ".join(
        f"SELECT {id_cols}, '{name}' AS feature, {nan_to_null_sql(name)} AS x FROM {table}"
        for name in BANK.numeric
    )


def unpivot_categorical_sql(table: str, id_cols: str) -> str:
    """Build SQL that unpivots the categorical features into ``feature`` and ``category``."""
    return " UNION ALL ".join(
        f"SELECT {id_cols}, '{name}' AS feature, {name} AS category FROM {table}"
        for name in BANK.categorical
    )


def scored_sql(table: str, models_table: str) -> str:
    """Build SQL that adds ``model_name``, each ``<feature>_part``, ``margin``, ``churn_proba`` and ``churn_pred``."""
    terms = [
        f"list_filter(numeric_terms, lambda e: e.feature = '{name}')[1] AS {name}_term"
        for name in BANK.numeric
    ]
    contributions = [
        f"""m.{name}_term.coef * (coalesce({nan_to_null_sql(name)}, m.{name}_term.fill)
            - m.{name}_term.center) / m.{name}_term.spread AS {name}_part"""
        for name in BANK.numeric
    ]
    contributions += [
        f"""coalesce(list_filter(m.category_terms, lambda e: e.feature = '{name}'
            AND e.category = coalesce(t.{name}, m.{name}_fill))[1].coef, 0) AS {name}_part"""
        for name in BANK.categorical
    ]
    return f"""(
        SELECT *, intercept + {" + ".join(f"{name}_part" for name in BANK.features)} AS margin,
               1 / (1 + exp(-margin)) AS churn_proba, (churn_proba >= cutoff)::INT AS churn_pred
        FROM (SELECT t.*, m.model_name, m.intercept, coalesce(m.threshold, 0.5) AS cutoff, {", ".join(contributions)}
              FROM {table} t, (SELECT *, {", ".join(terms)} FROM {models_table}) m))"""


LABELLED_SQL = "(SELECT * FROM bank_customers WHERE exited IN (0, 1))"
DISTINCT_SNAPSHOTS_SQL = "(SELECT DISTINCT *, strftime(snapshot_at, '%Y-%m') AS snapshot_month FROM customer_snapshots)"
LATEST_SNAPSHOTS_SQL = """(
    SELECT * FROM customer_snapshots WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_at DESC, snapshot_id DESC) = 1)"""
LIVE_MODEL_SQL = (
    "(SELECT * FROM saved_models ORDER BY saved_at DESC, model_name DESC LIMIT 1)"
)
HOLDOUT_SQL = "(SELECT * FROM holdout_scores WHERE y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob))"
RANKED_CRM_SQL = """(
    SELECT *, row_number() OVER (ORDER BY churn_proba DESC, customer_id) AS risk_rank, count(*) OVER () AS n
    FROM crm_scores WHERE churn_proba BETWEEN 0 AND 1 AND NOT isnan(churn_proba))"""
