"""Check that each approximation stays within its documented error bound, including on adversarial distributions."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif

from stayward import BANK
from stayward.functions.bounded import create_local_df
from stayward.operators.approximate import approximate_auc, approximate_roc_curve
from stayward.operators.distribution import approximate_quantiles
from stayward.plans import campaigns, evaluation, profiling, scoring, streams
from stayward.plans.inputs import LABELLED_SQL, RANKED_CRM_SQL
from stayward.session import checkpoint
from tests.support import run_sql, create_scored_df

N = 120_000


def generate_labels_and_scores(shape):
    rng = np.random.default_rng(4)
    risk = rng.random(N)
    labels = rng.random(N) < (0.9 * risk**300 if shape == "rare" else 0.6 * risk**2)
    scores_by_shape = {
        "crowded": 0.5 + risk * 1e-9,
        "tied": np.where(risk < 0.8, risk.round(1), risk),
        "equal": 0 * risk,
    }
    return labels, scores_by_shape.get(shape, risk)


def compute_exact_roc_counts(labels, scores):
    """Return cumulative true and false positive counts at each distinct score, starting from (0, 0)."""
    _, score_ranks = np.unique(-scores, return_inverse=True)
    return (
        np.append(0, np.cumsum(np.bincount(score_ranks, weights)))
        for weights in (labels, ~labels)
    )


def assert_near_curve(points, fpr, tpr):
    assert points.fpr.tolist() == [step / 100 for step in range(101)]
    assert points.tpr.is_monotonic_increasing and points.tpr.iloc[-1] == 1
    lower_bound, upper_bound = (
        np.interp(points.fpr + shift, fpr, tpr) for shift in (-1e-9, 1e-9)
    )
    assert (
        (lower_bound - 0.001 <= points.tpr) & (points.tpr <= upper_bound + 0.001)
    ).all()


@pytest.mark.parametrize("shape", ["smooth", "crowded", "tied", "equal", "rare"])
def test_approx_auc_and_roc_curve_are_within_tolerance(spark, shape):
    labels, scores = generate_labels_and_scores(shape)
    scored_df, (tp, fp) = checkpoint(
        create_scored_df(spark, labels, scores)
    ), compute_exact_roc_counts(labels, scores)
    auc_metrics = approximate_auc(scored_df).first()
    assert (auc_metrics.n_positive, auc_metrics.n_negative) == (tp[-1], fp[-1])
    assert auc_metrics.roc_auc == pytest.approx(
        np.trapezoid(tp / tp[-1], fp / fp[-1]), abs=0.001
    )
    assert auc_metrics.pr_auc == pytest.approx(
        (np.diff(tp) * tp[1:] / (tp + fp)[1:]).sum() / tp[-1], abs=0.005
    )
    assert_near_curve(
        approximate_roc_curve(scored_df).orderBy("point_no").toPandas(),
        fp / fp[-1],
        tp / tp[-1],
    )


def test_single_class_groups_have_null_roc_auc_and_empty_curve(spark, any_size):
    scored_df = create_scored_df(spark, [0, 0, 1], [0.1, 0.2, 0.3]).withColumn(
        "side", nullif("label", lit(1))
    )
    assert set(approximate_auc(scored_df, ["side"]).collect()) == {
        (0, 0, 2, None, 0.0),
        (None, 1, 0, None, 1.0),
    }
    assert approximate_roc_curve(scored_df, ["side"]).isEmpty()


def test_approx_auc_and_roc_curves_match_sql_on_held_out_scores(spark, data_dir):
    group_cols = ["model_name", "split_name"]
    exact = (
        run_sql(evaluation.METRICS_SUMMARY_SQL, data_dir)
        .to_pandas()
        .set_index(group_cols)
        .sort_index()
    )
    estimated = (
        evaluation.approx_ranking_metrics(spark, data_dir)
        .toPandas()
        .set_index(group_cols)
        .sort_index()
    )
    assert np.allclose(estimated.roc_auc, exact.roc_auc, atol=0.001) and np.allclose(
        estimated.pr_auc, exact.pr_auc, atol=0.005
    )
    points = (
        evaluation.approx_roc_curve(spark, data_dir)
        .orderBy("point_no")
        .toPandas()
        .groupby(group_cols)
    )
    for group_key, curve in (
        run_sql(evaluation.ROC_CURVE_SQL, data_dir)
        .to_pandas()
        .sort_values(["tp", "fp"])
        .groupby(group_cols)
    ):
        assert_near_curve(points.get_group(group_key), curve.fpr, curve.tpr)


def assert_top_decile(selected, scores):
    assert abs(len(selected) - len(scores) // 10) <= math.ceil(0.002 * len(scores))
    assert (
        sorted(selected.churn_proba, reverse=True)
        == sorted(scores, reverse=True)[: len(selected)]
    )
    assert (
        selected.cutoff == selected.churn_proba.min()
    ).all() and selected.customer_id.is_unique


def test_approx_top_fraction_selects_top_crm_decile(spark, data_dir):
    scores = run_sql(f"FROM {RANKED_CRM_SQL}", data_dir)["churn_proba"].to_pylist()
    assert_top_decile(campaigns.approx_top_fraction(spark, data_dir).toPandas(), scores)


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    customers = run_sql(f"FROM {LABELLED_SQL}", data_dir).to_pandas()
    estimates = profiling.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(BANK.numeric)
    for feature, pct, n, estimate in estimates:
        values = customers[feature].dropna().to_numpy()
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_quantile_is_null_when_all_values_are_missing(spark):
    df = create_local_df(spark, [(None,), (math.nan,)], "x double")
    assert approximate_quantiles(df, ["x"], [50]).collect() == [("x", 50, 0, None)]


def test_approx_distinct_customer_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""
        SELECT coalesce(month, 'all') AS period, count(*), count(DISTINCT customer_id),
               count(DISTINCT customer_id) FILTER (churn_pred = 1)
        FROM (SELECT *, strftime(snapshot_at, '%Y-%m') AS month FROM ({streams.SCORED_SNAPSHOTS_SQL}))
        WHERE customer_id IS NOT NULL GROUP BY ROLLUP (month) ORDER BY period""",
        data_dir,
    ).to_pandas()
    estimated = (
        scoring.approx_flagged_customers(spark, data_dir).orderBy("period").toPandas()
    )
    assert (estimated.iloc[:, :2].to_numpy() == exact.iloc[:, :2].to_numpy()).all()
    assert np.allclose(estimated.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.05)
