"""Check the physical plan properties that determine performance on large tables."""

import re

import pytest

from stayward.plans import campaigns, evaluation, features, profiling, scoring
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query: get_physical_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        scoring.positive_probability,
        features.features_and_label,
        features.class_weights,
        campaigns.expected_value,
        campaigns.approx_top_fraction,
    ],
)
def test_row_wise_queries_avoid_shuffles_joins_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Join|Python|Arrow", plan_of(query))


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (profiling.class_balance, ["exited"], "In(exited, [0,1])"),
        (
            evaluation.best_f1_threshold,
            ["model_name", "split_name", "y_true", "y_prob"],
            "EqualTo(split_name,valid)",
        ),
        (
            campaigns.scenario_profit,
            ["customer_id", "churn_proba"],
            "LessThanOrEqual(churn_proba,1.0)",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, query, columns, pushed
):
    [(filters, schema)] = re.findall(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan_of(query)
    )
    assert pushed in filters
    assert re.findall(r"(\w+):", schema) == columns


@pytest.mark.parametrize(
    "query",
    [
        scoring.scoring_input_audit,
        scoring.monthly_backtest,
        scoring.customer_risk_reasons,
    ],
)
def test_unused_free_text_columns_are_pruned(plan_of, query):
    assert not re.search("crm_note|surname", plan_of(query))
