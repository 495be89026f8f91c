"""Streaming jobs that incrementally update reports from labelled rows."""

from pyspark.sql import DataFrame

from stayward.operators.profile import segment_counts
from stayward.operators.thresholds import best_f1_threshold, grid_counts
from stayward.roles import ColumnRoles
from stayward.streaming.runtime import RunningStream, Sink


def start_segment_rates_stream(
    customers: DataFrame, roles: ColumnRoles, sink: Sink
) -> RunningStream:
    """Maintain the churn rate per categorical value, plus the overall rate under the feature 'all'."""
    schema = (
        "feature string, category string, n bigint, n_churned bigint, churn_rate double"
    )
    return sink.upsert(
        segment_counts(customers, roles, overall=True), schema, ["feature", "category"]
    )


def start_best_threshold_stream(validation_df: DataFrame, sink: Sink) -> RunningStream:
    """Maintain the best-F1 threshold per ``model_name`` from a scored stream. State holds 182 counts per model."""
    keys = ["model_name"]
    schema = "model_name string, n bigint, grid_index int, threshold double, precision double, recall double, f1 double"
    counts_df = grid_counts(validation_df, keys)
    return sink.upsert(
        counts_df,
        schema,
        keys,
        lambda batch_df, _: best_f1_threshold(batch_df, keys),
        mode="complete",
    )
