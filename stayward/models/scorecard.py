"""Logistic models as native column expressions, and loaders for the table of models saved by earlier runs."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import log
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    lit,
    try_element_at,
    when,
)

from stayward.functions.bounded import collect_bounded
from stayward.functions.expressions import (
    DEFAULT_THRESHOLD,
    number,
    explode_records,
    prediction,
    sigmoid,
)
from stayward.models.base import PREDICTION, PROBABILITY, Scorer
from stayward.roles import require_columns


@dataclass(frozen=True)
class NumericTerm:
    feature: str
    fill: float
    center: float
    spread: float
    coef: float

    def contribution(self) -> Column:
        return (
            self.coef
            * (coalesce(number(self.feature), lit(self.fill)) - self.center)
            / self.spread
        )


@dataclass(frozen=True)
class CategoricalTerm:
    feature: str
    fill: str
    coefs: Mapping[str, float]

    def _coef_of(self, category: Column) -> Column:
        return try_element_at(
            from_json(lit(json.dumps(self.coefs)), "map<string, double>"), category
        )

    def contribution(self) -> Column:
        """Look up the category's coefficient by exact match after imputing nulls. Unseen categories contribute 0."""
        category = coalesce(col(self.feature).cast("string"), lit(self.fill))
        return coalesce(self._coef_of(category), lit(0.0))

    def unseen_value(self) -> Column:
        """Return the category if the model has no coefficient for it, otherwise null."""
        category = col(self.feature).cast("string")
        return when(self._coef_of(category).isNull(), category)


@dataclass(frozen=True)
class Scorecard:
    """A logistic model with built-in preprocessing. Scoring is a single projection for both batch and streaming."""

    intercept: float
    numbers: Sequence[NumericTerm]
    categories: Sequence[CategoricalTerm]

    @classmethod
    def constant(cls, probability: float) -> Self:
        """Create an intercept-only model, which any estimator reduces to when all features are constant."""
        return cls(log(probability / (1 - probability)), [], [])

    @property
    def features(self) -> list[str]:
        return [term.feature for term in (*self.numbers, *self.categories)]

    def coefficients(self) -> list[tuple[str, float]]:
        """Return the name and coefficient of each encoded feature, with names like 'age' and 'gender_Female'."""
        one_hot_coefs = [
            (f"{term.feature}_{category}", coef)
            for term in self.categories
            for category, coef in term.coefs.items()
        ]
        return [(term.feature, term.coef) for term in self.numbers] + one_hot_coefs

    def contributions(self) -> dict[str, Column]:
        """Return each raw feature's contribution to the margin."""
        return {
            term.feature: term.contribution()
            for term in (*self.numbers, *self.categories)
        }

    def margin(self) -> Column:
        return sum(self.contributions().values(), lit(self.intercept))

    def probability(self) -> Column:
        return sigmoid(self.margin())

    def transform(self, df: DataFrame) -> DataFrame:
        return require_columns(df, self.features).withColumn(
            PROBABILITY, self.probability()
        )

    def with_unseen(self, df: DataFrame, feature: str, output_col: str) -> DataFrame:
        terms = {term.feature: term for term in self.categories}
        return df.withColumn(
            output_col,
            terms.get(feature, CategoricalTerm(feature, "", {})).unseen_value(),
        )

    def to_parts(self) -> tuple[dict[str, Any], dict[str, Any]]:
        return asdict(self), {}

    @classmethod
    def from_parts(cls, record: Mapping[str, Any], parts: Mapping[str, Any]) -> Self:
        numeric_terms = [NumericTerm(**term) for term in record["numbers"]]
        return cls(
            record["intercept"],
            numeric_terms,
            [CategoricalTerm(**term) for term in record["categories"]],
        )


def _scorer_from_row(row: Row) -> Scorer[Scorecard]:
    categorical_terms = []
    for column, fill_value in row.asDict().items():
        if column.endswith("_fill"):
            feature = column.removesuffix("_fill")
            coefs = {
                term.category: term.coef
                for term in row.category_terms
                if term.feature == feature
            }
            categorical_terms.append(CategoricalTerm(feature, fill_value, coefs))
    model = Scorecard(
        row.intercept,
        [NumericTerm(**term.asDict()) for term in row.numeric_terms],
        categorical_terms,
    )
    return Scorer(
        row.model_name,
        model,
        DEFAULT_THRESHOLD if row.threshold is None else row.threshold,
    )


def _sort_newest_first(saved_models_df: DataFrame) -> DataFrame:
    return saved_models_df.orderBy(desc("saved_at"), desc("model_name"))


def load_saved_scorers(saved_models_df: DataFrame) -> list[Scorer[Scorecard]]:
    """Load a scorer from each row of the saved models table, starting with the live (most recent) model.

    The table must have ``model_name, saved_at, threshold, intercept, numeric_terms, category_terms`` and a
    ``<feature>_fill`` column for each categorical feature.
    """
    return [
        _scorer_from_row(row)
        for row in collect_bounded(_sort_newest_first(saved_models_df), "saved models")
    ]


def load_live_scorer(saved_models_df: DataFrame) -> Scorer[Scorecard]:
    """Load the most recently saved model, breaking ties by descending model name."""
    row = _sort_newest_first(saved_models_df).first()
    if row is None:
        raise ValueError("No model has been saved.")
    return _scorer_from_row(row)


def score_with_models(
    df: DataFrame, scorers: Sequence[Scorer[Scorecard]], keep: Sequence[str]
) -> DataFrame:
    """Return ``model_name, margin, churn_proba, churn_pred`` for every row and model in a single scan."""
    margins = explode_records(
        {
            "model_name": scorer.name,
            "margin": scorer.model.margin(),
            "threshold": scorer.threshold,
        }
        for scorer in scorers
    )
    return (
        df.select(*keep, margins)
        .withColumn(PROBABILITY, sigmoid(col("margin")))
        .withColumn(PREDICTION, prediction(col(PROBABILITY), col("threshold")))
        .drop("threshold")
    )
