import numpy as np
import pytest

from stayward.operators import metrics
from tests.support import (
    compute_average_precision,
    compute_pairwise_auc,
    create_scored_df,
)

LABELS = [1, 0, 1, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.3, 0.2, 0.1]


def test_summary_matches_hand_computed_values(spark, any_size):
    summary = metrics.metrics_summary(create_scored_df(spark, LABELS, SCORES)).first()
    assert tuple(summary) == pytest.approx(
        (10, 0.5, 19 / 24, 35 / 48, 0.7, 0.6, 0.75, 2 / 3, 0.25, 0.25)
    )


def test_precision_recall_and_f1_are_zero_without_positive_predictions(spark):
    summary = metrics.metrics_summary(
        create_scored_df(spark, LABELS, SCORES), threshold=0.95
    ).first()
    assert (summary.precision, summary.recall, summary.f1) == (0, 0, 0)


def test_all_negative_labels_give_null_roc_auc_and_zero_recall(spark):
    summary = metrics.metrics_summary(
        create_scored_df(spark, [0, 0], [0.2, 0.7])
    ).first()
    assert (summary.roc_auc, summary.pr_auc, summary.top_10pct_recall) == (None, 0, 0)


def test_cumulative_gains_rounds_k_up_and_breaks_ties_by_key(spark):
    gains = metrics.cumulative_gains(
        create_scored_df(spark, LABELS, SCORES), [1, 20, 25]
    ).collect()
    assert [(row.k, row.recall) for row in gains] == [(1, 0.25), (2, 0.25), (3, 0.5)]


def test_metrics_match_known_confusion_matrix(spark):
    score_buckets = [(0.9, 72, 3), (0.7, 55, 20), (0.4, 84, 117), (0.1, 94, 1055)]
    labels = [
        label
        for _, n_positive, n_negative in score_buckets
        for label in [1] * n_positive + [0] * n_negative
    ]
    scores = [
        score
        for score, n_positive, n_negative in score_buckets
        for _ in range(n_positive + n_negative)
    ]
    scored_df = create_scored_df(spark, labels, scores)
    assert [
        cell.n
        for cell in metrics.confusion_matrix(scored_df, threshold=0.275).collect()
    ] == [1055, 140, 94, 211]
    summary = metrics.metrics_summary(scored_df, threshold=0.275).first()
    assert summary[4:] == pytest.approx(
        (0.844, 0.601140, 0.691803, 0.643293, 0.416393, 0.236066), abs=1e-6
    )


@pytest.mark.parametrize("decimals", [1, 12])
def test_roc_auc_and_average_precision_match_reference(spark, as_if_large, decimals):
    rng = np.random.default_rng(decimals)
    scores = rng.random(1500).round(decimals)
    labels = rng.random(1500) < scores
    scored_df = create_scored_df(spark, labels, scores)
    assert metrics.roc_auc(scored_df).first().roc_auc == compute_pairwise_auc(
        labels, scores
    )
    assert metrics.average_precision(scored_df).first().pr_auc == pytest.approx(
        compute_average_precision(labels, scores)
    )


def test_roc_curve_thinning_drops_points_and_preserves_auc(spark, any_size):
    scored_df = create_scored_df(spark, LABELS, SCORES)
    full_curve, thinned_curve = (
        metrics.roc_curve(scored_df, thin=thin).orderBy("tp", "fp").toPandas()
        for thin in (False, True)
    )
    assert (len(full_curve), len(thinned_curve)) == (9, 7)
    assert (
        np.trapezoid(thinned_curve.tpr, thinned_curve.fpr)
        == pytest.approx(19 / 24)
        == np.trapezoid(full_curve.tpr, full_curve.fpr)
    )
