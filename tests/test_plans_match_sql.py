"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

from functools import partial

import pytest

from stayward.plans import (
    campaigns,
    evaluation,
    features,
    files,
    profiling,
    scoring,
    streams,
)
from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.concurrency import run_cases_concurrently
from tests.support import assert_same_rows, run_sql, settings

QUERIES = [
    (files.validated_scan, files.VALIDATED_SCAN_SQL),
    (files.csv_schema_inference, files.CSV_SCHEMA_INFERENCE_SQL),
    (files.load_training_files, files.TRAINING_RECORDS_SQL),
    (files.score_job, files.SCORED_RECORDS_SQL),
    (profiling.profile_job, profiling.PROFILE_CELLS_SQL),
    (profiling.class_balance, profiling.CLASS_BALANCE_SQL),
    (profiling.segment_rates, profiling.SEGMENT_RATES_SQL),
    (profiling.class_histograms, profiling.CLASS_HISTOGRAMS_SQL),
    (profiling.shared_bin_churn_rates, profiling.SHARED_BIN_CHURN_RATES_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.leaver_balances, profiling.LEAVER_BALANCES_SQL),
    (profiling.class_cohort_summary, profiling.CLASS_COHORT_SUMMARY_SQL),
    (profiling.crossed_segment_rates, profiling.CROSSED_SEGMENT_RATES_SQL),
    (profiling.lapse_rates_by_segment, profiling.LAPSE_RATES_BY_SEGMENT_SQL),
    (features.features_and_label, features.FEATURES_AND_LABEL_SQL),
    (features.drop_identifiers, features.DROP_IDENTIFIERS_SQL),
    (features.impute_median, features.IMPUTE_MEDIAN_SQL),
    (features.standardize, features.STANDARDIZE_SQL),
    (features.impute_mode, features.IMPUTE_MODE_SQL),
    (features.one_hot, features.ONE_HOT_SQL),
    (features.prepare_features, features.PREPARE_FEATURES_SQL),
    (features.class_weights, features.CLASS_WEIGHTS_SQL),
    (features.fold_statistics, features.FOLD_STATISTICS_SQL),
    (evaluation.evaluation_job, evaluation.WINNER_REPORT_SQL),
    (evaluation.run_report, evaluation.RUN_REPORT_SQL),
    (evaluation.model_selection, evaluation.MODEL_SELECTION_SQL),
    (evaluation.threshold_label, evaluation.THRESHOLD_LABEL_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.threshold_metrics, evaluation.THRESHOLD_METRICS_SQL),
    (evaluation.best_f1_threshold, evaluation.BEST_F1_THRESHOLD_SQL),
    (evaluation.profit_threshold, evaluation.PROFIT_THRESHOLD_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
    (evaluation.top_k_recall, evaluation.TOP_K_RECALL_SQL),
    (evaluation.gains_by_decile, evaluation.GAINS_BY_DECILE_SQL),
    (evaluation.metrics_summary, evaluation.METRICS_SUMMARY_SQL),
    (evaluation.metrics_by_segment, evaluation.METRICS_BY_SEGMENT_SQL),
    (evaluation.calibration_table, evaluation.CALIBRATION_TABLE_SQL),
    (scoring.positive_probability, scoring.POSITIVE_PROBABILITY_SQL),
    (scoring.model_bundle, scoring.SCORED_CUSTOMERS_SQL),
    (scoring.scored_sink, scoring.SCORED_EXPORT_SQL),
    (scoring.crm_rescore_job, scoring.RESCORED_CRM_SQL),
    (scoring.scoring_input_audit, scoring.SCORING_INPUT_AUDIT_SQL),
    (scoring.risk_changes, scoring.RISK_CHANGES_SQL),
    (scoring.feature_drift, scoring.FEATURE_DRIFT_SQL),
    (scoring.monthly_backtest, scoring.MONTHLY_BACKTEST_SQL),
    (scoring.model_swap_impact, scoring.MODEL_SWAP_IMPACT_SQL),
    (scoring.customer_risk_reasons, scoring.CUSTOMER_RISK_REASONS_SQL),
    (campaigns.campaign_job, campaigns.VALUED_CAMPAIGN_SQL),
    (campaigns.target_top_fraction, campaigns.TARGET_TOP_FRACTION_SQL),
    (campaigns.target_capacity, campaigns.TARGET_CAPACITY_SQL),
    (campaigns.target_threshold, campaigns.TARGET_THRESHOLD_SQL),
    (campaigns.branch_call_lists, campaigns.BRANCH_CALL_LISTS_SQL),
    (campaigns.expected_value, campaigns.EXPECTED_VALUE_SQL),
    (campaigns.campaign_profit, campaigns.CAMPAIGN_PROFIT_SQL),
    (campaigns.scenario_profit, campaigns.SCENARIO_PROFIT_SQL),
    (campaigns.profit_curve, campaigns.PROFIT_CURVE_SQL),
    (campaigns.best_campaign_size, campaigns.BEST_CAMPAIGN_SIZE_SQL),
    (streams.score_snapshots, streams.SCORED_SNAPSHOTS_SQL),
    (streams.latest_risk, streams.LATEST_RISK_SQL),
    (streams.monthly_risk, streams.MONTHLY_RISK_SQL),
    (streams.exit_warnings, streams.EXIT_WARNINGS_SQL),
    (streams.segment_rates, streams.RUNNING_SEGMENT_RATES_SQL),
    (streams.best_threshold, streams.RUNNING_BEST_THRESHOLD_SQL),
]

pytestmark = pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES,
    ids=[
        f"{query.__module__.rpartition('.')[2]}.{query.__name__}"
        for query, _ in QUERIES
    ],
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory, data_dir):
    return write_tables(
        build_edge_case_tables(), tmp_path_factory.mktemp("awkward"), like=data_dir
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, data_dir):
    config_tables = ("saved_models", "campaign_scenarios")
    tables = {
        name: rows if name in config_tables else []
        for name, rows in build_edge_case_tables().items()
    }
    return write_tables(tables, tmp_path_factory.mktemp("empty"), like=data_dir)


def compare(spark, input_dir, query, sql):
    assert_same_rows(query(spark, input_dir), run_sql(sql, input_dir))


def test_matches_sql_on_typical_tables(request, spark, data_dir, query, sql):
    run_cases_concurrently(request, partial(compare, spark, data_dir))


def test_matches_sql_on_edge_cases_with_large_table_code_paths(
    request, spark, as_if_large, awkward_dir, query, sql
):
    with settings(spark, {"spark.sql.session.timeZone": "America/Havana"}):
        run_cases_concurrently(request, partial(compare, spark, awkward_dir))


def test_matches_sql_on_empty_tables(request, spark, empty_dir, query, sql):
    run_cases_concurrently(request, partial(compare, spark, empty_dir))
