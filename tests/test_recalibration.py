import numpy as np
import pytest

from stayward.functions.bounded import create_local_df
from stayward.operators.recalibration import (
    fit_isotonic_mappings,
    with_calibrated_score,
)
from stayward.plans import evaluation
from tests.support import run_sql

SCHEMA = "model_name string, score double, label int"


def pool_adjacent_violators(totals, counts):
    """Return each group's isotonic rate by merging adjacent groups until the rates are non-decreasing."""
    pools = []
    for pool in zip(totals, counts, [1] * len(counts), strict=True):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = np.add(pool, pools.pop())
        pools.append(pool)
    return [
        total / count for total, count, n_groups in pools for _ in range(int(n_groups))
    ]


def test_isotonic_mapping_matches_hand_computed_values(spark, any_size):
    labels_by_score = {0.2: [0], 0.4: [1, 1, 0], 0.6: [0], 0.8: [1]}
    rows = [
        *(
            ("m", score, label)
            for score, labels in labels_by_score.items()
            for label in labels
        ),
        ("single", 0.5, 1),
    ]
    mappings = fit_isotonic_mappings(create_local_df(spark, rows, SCHEMA))
    expected = {
        ("m", 0.0): 0,
        ("m", 0.3): 0.25,
        ("m", 0.4): 0.5,
        ("m", 0.5): 0.5,
        ("m", 0.7): 0.75,
        ("m", 1.0): 1,
    }
    expected |= {("single", 0.1): 1, ("M", 0.5): None, ("m", None): None}
    actual_df = with_calibrated_score(
        create_local_df(spark, expected, "model_name string, risk double"),
        mappings,
        "risk",
    )
    assert {
        row[:2]: row.calibrated_proba for row in actual_df.collect()
    } == pytest.approx(expected)


def test_calibrated_score_is_null_without_calibration_data(spark):
    df = create_local_df(spark, [("m", 0.5, None)], SCHEMA)
    assert (
        with_calibrated_score(df, fit_isotonic_mappings(df.limit(0)), "score")
        .first()
        .calibrated_proba
        is None
    )


def test_holdout_scores_are_calibrated_on_validation_split(
    spark, data_dir, as_if_large
):
    actual = (
        evaluation.recalibrated_scores(spark, data_dir).toPandas().set_index("score_id")
    )
    scores = (
        run_sql("FROM holdout_scores", data_dir)
        .to_pandas()
        .query("0 <= y_prob <= 1")
        .set_index("score_id")
    )
    assert len(actual) == len(scores)
    for _, group in scores.groupby("model_name"):
        val_labels = (
            group[(group.split_name == "valid") & group.y_true.isin([0, 1])]
            .groupby("y_prob")
            .y_true
        )
        expected = np.interp(
            group.y_prob,
            val_labels.sum().index,
            pool_adjacent_violators(val_labels.sum(), val_labels.size()),
        )
        assert actual.calibrated_proba[group.index].to_numpy() == pytest.approx(
            expected, abs=1e-12
        )
