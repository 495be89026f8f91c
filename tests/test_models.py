from dataclasses import replace
from itertools import groupby
from math import ceil
from threading import get_ident

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.regression import LinearRegression, RandomForestRegressionModel

from stayward.functions.bounded import create_local_df
from stayward.models import mllib
from stayward.models.base import FEATURES, TrainingSet
from stayward.session import get_num_partitions
from tests.support import (
    TOY_ROLES,
    TOY_SCHEMA,
    settings,
    generate_toy_customers,
)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(generate_toy_customers(spark, 2000), TOY_ROLES)


@pytest.fixture(scope="module")
def unseen(spark):
    """Return held-out customers plus three edge cases: two equivalent null/NaN rows and one with extreme and unknown values."""
    edge_cases = [
        (-3, None, None, None, None, 0),
        (-2, np.nan, np.nan, np.nan, None, 0),
        (-1, 1e300, -1e300, -0.0, "new", 1),
    ]
    return generate_toy_customers(spark, 1000, seed=2).union(
        create_local_df(spark, edge_cases, TOY_SCHEMA)
    )


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both labels"):
        TrainingSet.of(generate_toy_customers(spark, 50).filter("left = 0"), TOY_ROLES)


def test_probability_falls_back_to_sigmoid_of_margin(training, unseen):
    model = mllib.fit(training, LinearSVC(maxIter=3))
    svc_model = model.pipeline.stages[0]
    row = training.preparation.with_vector(model.transform(unseen), "vector").first()
    assert row.churn_proba == pytest.approx(
        1 / (1 + np.exp(-svc_model.coefficients.dot(row.vector) - svc_model.intercept))
    )


def test_rejects_model_without_probability_or_margin(training, unseen):
    with pytest.raises(TypeError, match="neither probabilities nor margins"):
        mllib.fit(training, LinearRegression(regParam=0.1)).transform(unseen)


def fit_reference_tree(gradient, split_masks, node_mask, depth):
    """Fit a greedy regression tree with at least 20 rows per leaf and return each row's leaf mean."""
    splits = [
        (node_mask & split_mask, node_mask & ~split_mask) for split_mask in split_masks
    ]
    splits = [
        children
        for children in splits
        if depth and min(child.sum() for child in children) >= 20
    ]
    if not splits:
        return node_mask * gradient[node_mask].mean()
    best_split = max(
        splits,
        key=lambda children: sum(
            gradient[child].sum() ** 2 / child.sum() for child in children
        ),
    )
    return sum(
        fit_reference_tree(gradient, split_masks, child, depth - 1)
        for child in best_split
    )


def are_grouped_by_signs(rows):
    runs = [
        signs
        for signs, _ in groupby(tuple(row[FEATURES].toArray() > 0) for row in rows)
    ]
    return len(runs) == len(set(runs))


@pytest.fixture
def cores(spark, monkeypatch):
    """Return the core count, and lower the minimum partition size so that small training sets use every core."""
    monkeypatch.setattr("stayward.models.base.FEWEST_FIT_ROWS", 1)
    return spark.sparkContext.defaultParallelism


def test_single_fit_uses_all_cores_and_concurrent_fits_respect_task_row_limit(
    spark, cores, monkeypatch
):
    training = TrainingSet.of(generate_toy_customers(spark, 300), TOY_ROLES)
    assert get_num_partitions(training.shared_by(1).design) == cores
    monkeypatch.setattr("stayward.models.base.MOST_TASK_ROWS", 1)
    assert get_num_partitions(training.shared_by(8).design) == cores


@pytest.fixture
def votes(monkeypatch):
    """Record the thread ID and row count of each ``transform`` call that sends a batch of trees to the executors."""
    calls = []
    original_transform = RandomForestRegressionModel.transform

    def spy_transform(model, df):
        calls.append((get_ident(), df.count()))
        return original_transform(model, df)

    monkeypatch.setattr(RandomForestRegressionModel, "transform", spy_transform)
    return calls
