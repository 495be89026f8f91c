"""Label validation, model input selection and class weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnan, lit, when

from stayward.functions.expressions import number
from stayward.roles import ColumnRoles, require_columns

LABELS = (0, 1)


def is_valid_label(label_col: str) -> Column:
    """Check whether a numeric or boolean column is exactly 0 or 1. Evaluates to null for null input."""
    return col(label_col).cast("double").isin(*LABELS)


def filter_valid_labels(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Keep rows labelled 0 or 1 and cast the label to int. Raises if the label or a feature column is missing."""
    require_columns(df, [*roles.features, roles.label])
    return df.filter(is_valid_label(roles.label)).withColumn(
        roles.label, col(roles.label).cast("int")
    )


def filter_invalid_labels(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the rows with a null or invalid label, which ``filter_valid_labels`` drops."""
    return df.filter(col(roles.label).isNull() | ~is_valid_label(roles.label))


def drop_identifiers(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Drop any identifier columns that are present, except key columns."""
    return df.drop(*[name for name in roles.identifiers if name not in roles.key])


def select_model_input(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Select the key and features (in schema order) and the label of validly labelled rows, replacing NaN with null."""
    input_cols = [name for name in df.columns if name in (*roles.key, *roles.features)]
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in roles.numeric and dtype in ("float", "double")
    ]
    nan_to_null = {name: when(~isnan(name), col(name)) for name in float_cols}
    return (
        filter_valid_labels(require_columns(df, roles.key), roles)
        .select(*input_cols, roles.label)
        .withColumns(nan_to_null)
    )


def filter_class_cohort(
    df: DataFrame, roles: ColumnRoles, label: int, feature: str
) -> DataFrame:
    """Keep the rows of one class where the given numeric feature is not missing."""
    return df.filter((col(roles.label) == label) & number(feature).isNotNull())


def count_by_class(df: DataFrame, roles: ColumnRoles) -> dict[int, int]:
    """Return the row count for each valid label present in the data."""
    return dict(filter_valid_labels(df, roles).groupBy(roles.label).count().collect())


def compute_class_weights(class_counts: dict[int, int]) -> list[float]:
    """Compute balanced weights for labels 0 and 1, so class totals are equal and the mean row weight is 1."""
    n = sum(class_counts.values())
    return [
        n / (len(class_counts) * class_counts[label]) if label in class_counts else 0.0
        for label in LABELS
    ]


def with_class_weight(
    df: DataFrame,
    roles: ColumnRoles,
    class_counts: dict[int, int] | None = None,
    output_col: str = "weight",
) -> DataFrame:
    """Add a balanced class weight column. Pass ``class_counts``, if known, to avoid recomputing them."""
    weights = compute_class_weights(
        count_by_class(df, roles) if class_counts is None else class_counts
    )
    return filter_valid_labels(df, roles).withColumn(
        output_col, get(lit(weights), col(roles.label))
    )
