"""Shared test helpers and simple, unoptimized reference implementations."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from stayward import ColumnRoles
from stayward.functions.bounded import create_local_df

TOY_ROLES = ColumnRoles(
    label="left",
    numeric=("x", "y", "noise"),
    categorical=("plan",),
    identifiers=("id",),
    key=("id",),
)
TOY_SCHEMA = "id bigint, x double, y double, noise double, plan string, left int"

full_search = pytest.mark.skipif(
    not os.environ.get("FULL_SEARCHES"),
    reason="fits many models and takes minutes; set FULL_SEARCHES=1",
)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def generate_toy_customers(spark: SparkSession, n: int, seed: int = 1) -> DataFrame:
    """Generate customers whose churn risk rises with large ``x``, extreme ``y`` or plan 'b'. Some values are missing."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    y = rng.integers(-3, 4, n).astype(float)
    noise = rng.normal(size=n)
    plan = rng.choice(
        np.array(["a", "b", "", "É", None]), n, p=[0.45, 0.3, 0.1, 0.1, 0.05]
    )
    margin = 1.5 * x + 2.5 * (np.abs(y) == 3) + 1.2 * (plan == "b") - 2.8
    churned = (rng.random(n) < 1 / (1 + np.exp(-margin))).astype(int)
    x[rng.random(n) < 0.03] = np.nan
    return create_local_df(
        spark,
        zip(range(n), x, y, noise, plan, churned.tolist(), strict=True),
        TOY_SCHEMA,
    )


def create_scored_df(spark: SparkSession, labels, scores) -> DataFrame:
    rows = [
        (key, int(label), float(score))
        for key, (label, score) in enumerate(zip(labels, scores, strict=True))
    ]
    return create_local_df(spark, rows, "key int, label int, score double")


def collect_scores_by_id(scored_df: DataFrame) -> np.ndarray:
    return (
        scored_df.select("id", "churn_proba")
        .toArrow()
        .sort_by("id")["churn_proba"]
        .to_numpy()
    )


def compute_pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(
        ((differences > 0).sum() + (differences == 0).sum() / 2) / differences.size
    )


def compute_average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def fit_reference_logistic(
    train_pdf: pd.DataFrame, roles: ColumnRoles, c: float = 1.0
) -> tuple[dict[str, float], float, Callable[[pd.DataFrame], np.ndarray]]:
    """Fit class-balanced logistic regression by Newton's method and return (coefficients, objective, scoring function)."""
    numeric_cols = list(roles.numeric)
    fill_values = {
        **train_pdf[numeric_cols].median(),
        **{name: min(train_pdf[name].mode()) for name in roles.categorical},
    }
    imputed_pdf = train_pdf.fillna(fill_values)
    categories = [
        (name, value) for name in roles.categorical for value in set(imputed_pdf[name])
    ]

    def build_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.fillna(fill_values)
        scaled = (pdf[numeric_cols] - imputed_pdf[numeric_cols].mean()) / imputed_pdf[
            numeric_cols
        ].std(ddof=0)
        indicators = {
            f"{name}_{value}": pdf[name] == value for name, value in categories
        }
        return scaled.assign(**indicators, intercept=1).astype(float)

    x = build_design_matrix(train_pdf).to_numpy()
    y = train_pdf[roles.label].to_numpy(int)
    sample_weight = c * len(y) / (2 * np.bincount(y)[y])
    penalty_mask = build_design_matrix(train_pdf).columns != "intercept"
    coefs = np.zeros(x.shape[1])
    for _ in range(25):
        proba = 1 / (1 + np.exp(-x @ coefs))
        hessian = x.T * (sample_weight * proba * (1 - proba)) @ x + np.diag(
            penalty_mask
        )
        coefs -= np.linalg.solve(
            hessian, x.T @ (sample_weight * (proba - y)) + penalty_mask * coefs
        )
    objective = (
        sample_weight @ np.logaddexp(0, (1 - 2 * y) * (x @ coefs))
        + (penalty_mask * coefs**2).sum() / 2
    )
    coefs_by_name = dict(
        zip(build_design_matrix(train_pdf).columns, coefs, strict=True)
    )
    return (
        coefs_by_name,
        objective,
        lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf).to_numpy() @ coefs)),
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance, as summation order varies."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = (
        table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)
        for table in (actual, expected)
    )
    float_cols = actual.select_dtypes("float").columns
    pd.testing.assert_frame_equal(
        actual.drop(columns=float_cols),
        expected.drop(columns=float_cols),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual[float_cols], expected[float_cols], rtol=1e-9, atol=1e-9
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
