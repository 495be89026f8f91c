"""Test the training queries at their full settings against exact reference solutions or holdout metrics."""

import json

import numpy as np
import pytest

from stayward import BANK
from stayward.operators.metrics import SUMMARY_METRICS
from stayward.plans import files, scoring, training
from stayward.plans.inputs import (
    LABELLED_SQL,
    LATEST_SNAPSHOTS_SQL,
    LIVE_MODEL_SQL,
    scored_sql,
)
from tests.concurrency import run_cases_concurrently
from tests.support import (
    fit_reference_logistic,
    full_search,
    compute_pairwise_auc,
    run_sql,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def customers(data_dir):
    return run_sql(f"FROM {LABELLED_SQL}", data_dir).to_pandas()


@pytest.fixture
def result(request, spark, data_dir, query):
    return run_cases_concurrently(
        request, lambda query, **_: query(spark, data_dir).toPandas()
    )


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query])


def test_logistic_coefficients(spark, data_dir, customers):
    coefs, min_objective, _ = fit_reference_logistic(customers, BANK)
    terms = training.fit_logistic(spark, data_dir).collect()
    assert {row.term: row.coef for row in terms} == pytest.approx(coefs, abs=1e-5)
    assert terms[0].objective == pytest.approx(min_objective, rel=1e-10)


def test_odds_ratios(spark, data_dir, customers):
    coefs = fit_reference_logistic(customers, BANK)[0]
    top_terms = sorted(
        coefs.keys() - {"intercept"}, key=lambda term: -abs(coefs[term])
    )[:15]
    effects = training.odds_ratios(spark, data_dir).orderBy("effect_rank").toPandas()
    assert effects.term.tolist() == top_terms
    assert effects.odds_ratio.tolist() == pytest.approx(
        [np.exp(coefs[term]) for term in top_terms], rel=1e-5
    )


def test_logistic_scores_on_raw_snapshots(spark, data_dir, customers):
    snapshots = run_sql(
        "SELECT DISTINCT * FROM customer_snapshots ORDER BY snapshot_id", data_dir
    ).to_pandas()
    scores = (
        training.fit_and_apply_logistic(spark, data_dir)
        .orderBy("snapshot_id")
        .toPandas()
    )
    assert scores.churn_proba.to_numpy() == pytest.approx(
        fit_reference_logistic(customers, BANK)[2](snapshots), abs=1e-6
    )


def get_holdout_rows(scored, customers):
    assert (
        sorted(scored.row_num) == sorted(customers.row_num)
        and scored.churn_proba.between(0, 1).all()
    )
    assert scored.held_out.sum() == np.ceil(0.3 * len(customers))
    return scored[scored.held_out]


@parametrize_query(training.fit_forest)
def test_random_forest_holdout_metrics(result, customers):
    holdout = get_holdout_rows(result, customers)
    assert 0.80 < compute_pairwise_auc(holdout.label, holdout.churn_proba) < 0.93
    assert holdout.churn_proba.mean() > customers.exited.mean()


@parametrize_query(training.fit_boosted)
def test_gradient_boosting_holdout_metrics(result, customers):
    holdout = get_holdout_rows(result, customers)
    assert 0.81 < compute_pairwise_auc(holdout.label, holdout.churn_proba) < 0.93
    assert holdout.churn_proba.mean() == pytest.approx(
        customers.exited.mean(), abs=0.03
    )


@parametrize_query(training.fit_mllib_classifier)
def test_mllib_classifier_holdout_metrics(result, customers):
    holdout = get_holdout_rows(result, customers)
    assert 0.80 < compute_pairwise_auc(holdout.label, holdout.churn_proba) < 0.93


@parametrize_query(training.out_of_fold_scores)
def test_out_of_fold_scores(result, customers):
    assert (
        sorted(result.row_num) == sorted(customers.row_num)
        and np.ptp(np.bincount(result.fold)) <= 1
    )
    assert 0.82 < compute_pairwise_auc(result.label, result.churn_proba) < 0.92
    assert result.churn_proba.mean() == pytest.approx(customers.exited.mean(), abs=0.02)


@pytest.mark.parametrize(
    ("query", "low", "high"),
    [
        (training.search_logistic, 0.72, 0.82),
        pytest.param(training.search_forest, 0.82, 0.92, marks=full_search),
        pytest.param(training.search_boosted, 0.82, 0.92, marks=full_search),
        (training.search_decision_tree, 0.78, 0.90),
    ],
)
def test_hyperparameter_search(result, customers, low, high):
    by_setting = result.groupby("setting_no")
    assert (
        by_setting.size().tolist() == [5] * 12
        and (by_setting.n_fold.sum() == len(customers)).all()
    )
    assert np.allclose(by_setting.fold_auc.mean(), by_setting.cv_auc.first())
    assert set(result.setting_no[result.is_best]) == {
        by_setting.cv_auc.first().idxmax()
    }
    assert low < result.cv_auc.max() < high


@parametrize_query(training.fitted_model_importance)
def test_fitted_model_permutation_importance(result):
    importances = result.set_index("feature")
    assert set(importances.importance_rank[["age", "num_of_products"]]) == {1, 2}
    assert (importances.mean_drop[["age", "num_of_products"]] > 0.05).all()
    assert (
        importances.mean_drop[["has_cr_card", "estimated_salary"]].abs() < 0.015
    ).all()


def test_live_model_permutation_importance_matches_numpy_reference(spark, data_dir):
    rng = np.random.default_rng(0)
    scored = run_sql(
        f"FROM {scored_sql(LABELLED_SQL, LIVE_MODEL_SQL)}", data_dir
    ).to_pandas()
    baseline_auc = compute_pairwise_auc(scored.exited, scored.churn_proba)
    importances = scoring.permutation_importance(spark, data_dir).collect()
    assert {row.feature for row in importances} == set(BANK.features)
    for row in importances:
        contrib = scored[f"{row.feature}_part"]
        permuted_aucs = [
            compute_pairwise_auc(
                scored.exited, scored.margin - contrib + rng.permutation(contrib)
            )
            for _ in range(6)
        ]
        assert row.baseline_auc == pytest.approx(baseline_auc)
        assert row.mean_drop == pytest.approx(
            baseline_auc - np.mean(permuted_aucs),
            abs=0.5 / np.sqrt(scored.exited.sum()),
        )


@full_search
def test_train_job_on_csv_files(spark, data_dir):
    n_records = len(run_sql(files.TRAINING_RECORDS_SQL, data_dir))
    report = training.train_job(spark, data_dir).toPandas().set_index("model_name")
    assert (report.n_train + report.n_valid + report.n_test == n_records).all()
    assert (report.n_train == n_records - np.ceil(0.3 * n_records)).all()
    assert report.index[report.selected].tolist() == [report.valid_auc.idxmax()]
    assert (report[["threshold", *SUMMARY_METRICS]].notna().T == report.selected).all(
        axis=None
    )
    assert (report.cv_auc[["random_forest", "hgb"]] > 0.70).all()
    assert json.loads(report.best_params["hgb"]).keys() == {
        "learning_rate",
        "max_leaves",
        "min_leaf_rows",
    }


@parametrize_query(training.train_then_score)
def test_saved_model_predicts_next_year_churn(result, data_dir):
    scored = result.set_index("snapshot_id", verify_integrity=True)
    assert (scored.churn_pred == (scored.churn_proba >= scored.threshold)).all()
    latest = run_sql(
        f"""SELECT snapshot_id, customer_id IN (SELECT customer_id FROM customer_exits) AS gone
            FROM {LATEST_SNAPSHOTS_SQL}""",
        data_dir,
    ).to_pandas()
    assert (
        compute_pairwise_auc(latest.gone, scored.churn_proba[latest.snapshot_id])
        >= 0.76
    )


@parametrize_query(training.retrain_job)
def test_retrain_job_with_time_based_split(result, data_dir):
    scored = result.set_index("snapshot_id", verify_integrity=True)
    backtest = run_sql(scoring.MONTHLY_BACKTEST_SQL, data_dir).to_pandas()
    test_split = scored[scored.split_name == "test"]
    assert (len(scored), scored.label.sum()) == (
        backtest.n.sum(),
        backtest.n_churned.sum(),
    )
    assert len(test_split) == backtest.n[backtest.snapshot_month >= "2025-10"].sum()
    [decision] = (
        scored[["live_auc", "new_auc", "promoted"]].drop_duplicates().itertuples()
    )
    assert decision.live_auc == pytest.approx(
        compute_pairwise_auc(test_split.label, test_split.live_proba)
    )
    assert decision.new_auc == pytest.approx(
        compute_pairwise_auc(test_split.label, test_split.new_proba)
    )
    assert 0.65 < decision.new_auc < 0.90 and decision.promoted == (
        decision.new_auc > decision.live_auc
    )
