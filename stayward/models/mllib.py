"""Adapt any MLlib binary classifier to the preprocessing, scoring and persistence interface shared by all models."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stayward.functions.expressions import DEFAULT_SEED, sigmoid
from stayward.models.base import FEATURES, PROBABILITY, WEIGHT, TrainingSet
from stayward.operators.preparation import Preprocessor

# Use private names for MLlib's columns to avoid collisions with the input columns.
_COLUMN_PARAMS = {
    "featuresCol": FEATURES,
    "predictionCol": "_prediction",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_margins",
}


def positive_probability(predictions_df: DataFrame) -> Column:
    """Return the probability of label 1, or the sigmoid of the margin if the classifier outputs no probabilities."""
    if "_probability" in predictions_df.columns:
        return vector_to_array(col("_probability"))[1]
    if "_margins" in predictions_df.columns:
        return sigmoid(vector_to_array(col("_margins"))[1])
    raise TypeError("The model gives neither probabilities nor margins.")


@dataclass(frozen=True)
class MLlibModel:
    preparation: Preprocessor
    pipeline: PipelineModel

    def _probability(self, predictions_df: DataFrame) -> Column:
        return positive_probability(predictions_df)

    def transform(self, df: DataFrame) -> DataFrame:
        predictions_df = self.pipeline.transform(
            self.preparation.with_vector(df, FEATURES)
        )
        temp_cols = [name for name in predictions_df.columns if name not in df.columns]
        return predictions_df.withColumn(
            PROBABILITY, self._probability(predictions_df)
        ).drop(*temp_cols)

    def with_unseen(self, df: DataFrame, feature: str, output_col: str) -> DataFrame:
        return self.preparation.with_unseen(df, feature, output_col)

    def to_parts(self) -> tuple[dict[str, Any], dict[str, Any]]:
        parts = {"vocabulary": self.preparation.vocabulary, "pipeline": self.pipeline}
        return {"preparation": self.preparation.to_record()}, parts

    @classmethod
    def from_parts(cls, record: Mapping[str, Any], parts: Mapping[str, Any]) -> Self:
        return cls(
            Preprocessor.from_record(record["preparation"], parts["vocabulary"]),
            parts["pipeline"],
        )


def with_params(classifier: Estimator, params: Mapping[str, Any]) -> Estimator:
    """Return a copy of the classifier with parameters set by name."""
    return classifier.copy(
        {classifier.getParam(name): value for name, value in params.items()}
    )


def fit(
    training_set: TrainingSet,
    classifier: Estimator,
    balanced: bool = False,
    seed: int = DEFAULT_SEED,
) -> MLlibModel:
    """Fit a copy of the classifier on the preprocessed training data. ``balanced`` weights both classes equally."""
    candidate_params = {
        **_COLUMN_PARAMS,
        "labelCol": training_set.roles.label,
        "seed": seed,
    }
    params = {
        name: value
        for name, value in candidate_params.items()
        if classifier.hasParam(name)
    }
    if balanced:
        params["weightCol"] = WEIGHT
    return MLlibModel(
        training_set.preparation,
        Pipeline(stages=[with_params(classifier, params)]).fit(training_set.design),
    )
