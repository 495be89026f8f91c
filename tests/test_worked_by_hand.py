"""Small test cases with expected results computed by hand, independently of the queries' reference SQL."""

from datetime import datetime

import pytest
from pyspark.sql.functions import get, lit

from stayward import ColumnRoles
from stayward.functions.bounded import create_local_df
from stayward.models.base import Scorer
from stayward.models.scorecard import CategoricalTerm, NumericTerm, Scorecard
from stayward.operators import metrics, profile, snapshots
from stayward.plans import evaluation
from tests.support import create_scored_df

ROLES = ColumnRoles("left", ("x",), ("plan",))
MODEL = Scorecard(
    0.0,
    [NumericTerm("x", 0.0, 0.0, 1.0, 1.0)],
    [CategoricalTerm("plan", "a", {"a": 0.0, "b": 0.5})],
)


def make_datetime(month, day):
    return datetime(2025, month, day)


@pytest.fixture
def history(spark):
    """Snapshots 1 to 6, with ``MODEL`` margins of -1, 2, 0.5, -3, 1 and -2. Snapshot 2 is duplicated."""
    rows = [
        (1, 1, make_datetime(1, 5), -1.0, "a"),
        *[(2, 1, make_datetime(1, 20), 2.0, "new")] * 2,
        (3, 2, make_datetime(1, 9), None, "b"),
        (4, 3, make_datetime(1, 9), -3.0, None),
        (5, 3, make_datetime(2, 1), 1.0, "a"),
        (6, 1, make_datetime(2, 2), -2.0, "a"),
    ]
    schema = "snapshot_id long, customer_id long, snapshot_at timestamp_ntz, x double, plan string"
    return create_local_df(spark, rows, schema)


@pytest.fixture
def exits(spark):
    """Exit events: customer 1 churns exactly 90 days after snapshot 2, and customer 3 at the timestamp of snapshot 5."""
    rows = [
        (1, make_datetime(4, 20)),
        (1, make_datetime(4, 20)),
        (3, make_datetime(2, 1)),
        (9, make_datetime(3, 1)),
        (2, None),
    ]
    return create_local_df(spark, rows, "customer_id long, exited_at timestamp_ntz")


@pytest.fixture
def scored(spark):
    return create_scored_df(spark, [1, 0, 1, 0], [0.75, 0.75, 0.5, 0.25])


def test_risk_changes(history):
    changes_df = snapshots.detect_risk_changes(MODEL.transform(history), 0.5)
    actual_df = changes_df.select("snapshot_id", "previous_snapshot_id", "direction")
    assert sorted(actual_df.collect()) == [
        (2, 1, "flagged"),
        (5, 4, "flagged"),
        (6, 2, "cleared"),
    ]


def test_exit_warnings(history, exits):
    actual_df = snapshots.compute_exit_warnings(
        exits, Scorer("live", MODEL).score(history)
    )
    assert sorted(actual_df.collect()) == [
        (1, make_datetime(4, 20), 2, 1, make_datetime(1, 20)),
        (3, make_datetime(2, 1), 1, 0, None),
        (9, make_datetime(3, 1), 0, 0, None),
    ]


def test_precision_recall_curve(scored):
    expected_points = [
        (0, 0, None, 1, 0),
        (1, 1, 0.75, 0.5, 0.5),
        (2, 1, 0.5, 2 / 3, 1),
        (2, 2, 0.25, 0.5, 1),
    ]
    assert sorted(metrics.pr_curve(scored).collect()) == expected_points


def test_calibration_curve(scored):
    expected_bins = [
        (2, 1, 0.25, 0, 1 / 16),
        (5, 1, 0.5, 1, 1 / 4),
        (7, 2, 0.75, 0.5, 5 / 16),
    ]
    assert sorted(metrics.calibration_curve(scored).collect()) == expected_bins


def test_evaluate_by_segment(scored):
    segmented_df = scored.withColumn("plan", get(lit(["a", "b", "b", "a"]), "key"))
    actual_df = metrics.evaluate_by_segment(segmented_df, ["plan"])
    assert sorted(actual_df.collect()) == [
        ("plan", "a", 2, 1, 1, 1, 1, 1),
        ("plan", "b", 2, 1, 2, 0.5, 1, 0),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    df = create_local_df(
        spark, [(1.0, 0), (2.0, 0), (3.0, 1), (None, 1)], "x double, left int"
    )
    actual = (
        profile.compute_correlation_matrix(df, ColumnRoles("left", ("x",)))
        .filter("feature_a <> feature_b")
        .collect()
    )
    assert [row.r for row in actual] == pytest.approx([3**0.5 / 2] * 2)


def test_prediction_does_not_require_valid_label(spark, tmp_path):
    rows = [(1, None, 0.5), (2, 7, 0.4), (3, 1, None), (4, 1, float("nan"))]
    scores_df = create_local_df(spark, rows, "score_id long, y_true int, y_prob double")
    scores_df.write.parquet(f"{tmp_path}/holdout_scores.parquet")
    assert sorted(evaluation.threshold_label(spark, str(tmp_path)).collect()) == [
        (1, None, 0.5, 1),
        (2, 7, 0.4, 0),
    ]


def test_crossed_segment_rates(spark):
    customers = [("a", "n", 1), ("a", "n", 0), ("b", "n", 0), (None, "n", 0)]
    df = create_local_df(spark, customers, "plan string, area string, left int")
    actual_df = profile.crossed_segment_rates(df, ColumnRoles("left"), ["plan", "area"])
    assert sorted(actual_df.collect()) == [
        ("", "", "", 4, 1, 0.25, 1),
        ("area", "", "n", 4, 1, 0.25, 1),
        ("plan", "a", "", 2, 1, 0.5, 2),
        ("plan", "b", "", 1, 0, 0, 0),
        ("plan,area", "a", "n", 2, 1, 0.5, 2),
        ("plan,area", "b", "n", 1, 0, 0, 0),
    ]
