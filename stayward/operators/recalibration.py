"""Isotonic calibration: map scores inflated by class balancing back to observed churn rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from stayward.functions.binning import with_bin_index
from stayward.functions.bounded import prepare_lookup, create_local_df
from stayward.functions.expressions import number, ratio_or_zero
from stayward.session import checkpoint, run_in_parallel

MAPPING_SCHEMA = "model_name string, scores array<double>, rates array<double>"


def fit_isotonic_mappings(scored_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression of label on score for each ``model_name``.

    Each mapping is defined by its breakpoints: the ascending ``scores`` and their ``rates``. MLlib pools
    adjacent scores on the executors, so only the pool boundaries are collected.
    """
    spark = scored_df.sparkSession
    rates_df = checkpoint(
        scored_df.groupBy("model_name", "score").agg(
            avg("label").alias("rate"), count("*").alias("n")
        )
    )

    def fit_mapping(
        model_name: str | None,
    ) -> tuple[str | None, list[float], list[float]]:
        model_rates_df = rates_df.filter(col("model_name").eqNullSafe(model_name))
        isotonic_model = IsotonicRegression(
            featuresCol="score", labelCol="rate", weightCol="n"
        ).fit(model_rates_df)
        return (
            model_name,
            isotonic_model.boundaries.toArray().tolist(),
            isotonic_model.predictions.toArray().tolist(),
        )

    model_names = [
        model_name
        for (model_name,) in rates_df.select("model_name").distinct().collect()
    ]
    return create_local_df(
        spark, run_in_parallel(spark, fit_mapping, model_names), MAPPING_SCHEMA
    )


def with_calibrated_score(
    df: DataFrame,
    mappings_df: DataFrame,
    score_col: str,
    output_col: str = "calibrated_proba",
) -> DataFrame:
    """Add the score calibrated by the row's ``model_name`` mapping, or null if the score or mapping is missing.

    Interpolates linearly between breakpoints and clamps to the end rates outside them. No label is required.
    """
    [max_breakpoints] = mappings_df.agg(F.max(size("scores"))).first()
    lookup_df = prepare_lookup(
        mappings_df.select("model_name", struct("scores", "rates").alias("_mapping"))
    )
    scores = col("_mapping.scores")
    rates = col("_mapping.rates")
    raw_score = number(score_col)
    binned_df = with_bin_index(
        df.join(lookup_df, "model_name", "left"),
        "_reached",
        raw_score,
        lambda index: get(scores, index - 1),
        size(scores),
        max_breakpoints or 0,
    )
    left = greatest(col("_reached") - 1, lit(0))
    right = least("_reached", size(scores) - 1)
    low = get(rates, left)
    high = get(rates, right)
    weight = ratio_or_zero(
        raw_score - get(scores, left), get(scores, right) - get(scores, left)
    )
    return binned_df.select(
        *df.columns,
        when(raw_score.isNotNull(), least(low + weight * (high - low), high)).alias(
            output_col
        )
    )
