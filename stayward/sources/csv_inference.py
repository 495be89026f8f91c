"""Schema inference for CSV files whose columns are not known in advance."""

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    col,
    concat,
    count_if,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from stayward.functions.bounded import collect_bounded
from stayward.sources.csv_lines import as_number, file_headers, is_integer, present
from stayward.sources.csv_records import (
    accepted_headers,
    split_data_lines,
    why_unreadable,
)
from stayward.session import checkpoint

MAX_COLUMNS = 20_000

# Field kinds from narrowest to widest. A column's inferred type is that of its widest field kind.
TYPE_BY_FIELD_KIND = {
    "missing": "empty",
    "integer": "integer",
    "decimal": "double",
    "text": "string",
}
_MISSING, _INTEGER, _DECIMAL, _TEXT = range(len(TYPE_BY_FIELD_KIND))


def _classify_field(field: Column) -> Column:
    non_numeric_kind = when(present(field).isNull(), _MISSING).otherwise(_TEXT)
    return (
        when(as_number(field).isNull(), non_numeric_kind)
        .when(is_integer(field), _INTEGER)
        .otherwise(_DECIMAL)
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, with counts for each field kind."""
    headers_df = file_headers(lines_df)
    padded_fields = concat(
        "fields", array_repeat(lit(""), size("names") - size("fields"))
    )
    kind_counts = [
        count_if(col("kind") == i).alias(kind)
        for i, kind in enumerate(TYPE_BY_FIELD_KIND)
    ]
    counts_df = (
        split_data_lines(lines_df, headers_df)
        .select(
            "file_name",
            posexplode(when(~col("malformed"), padded_fields)).alias(
                "column_no", "field"
            ),
        )
        .withColumn("kind", _classify_field(col("field")))
        .groupBy("file_name", "column_no")
        .agg(F.max("kind").alias("widest"), *kind_counts)
    )
    return (
        headers_df.select(
            "file_name", posexplode("names").alias("column_no", "column_name")
        )
        .join(counts_df, ["file_name", "column_no"], "left")
        .fillna(0)
        .select(
            "file_name",
            "column_no",
            "column_name",
            get(lit(list(TYPE_BY_FIELD_KIND.values())), "widest").alias(
                "inferred_type"
            ),
            *[col(kind).alias(f"n_{kind}") for kind in TYPE_BY_FIELD_KIND],
        )
    )


def _get_field(name: str, occurrence: int) -> Column:
    """Look up a field by header name. The zero-based ``occurrence`` selects among duplicate names."""
    if not occurrence:
        return get("fields", array_position("names", name).cast("int") - 1)
    positions = array_compact(
        transform(
            "names", lambda header_name, position: when(header_name == name, position)
        )
    )
    return get("fields", get(positions, occurrence))


def build_column_expressions(
    headers_df: DataFrame, reserved: Sequence[str]
) -> dict[str, Column]:
    """Map each column in any file to an expression over ``names`` and ``fields``, ordered by its usual position.

    Columns with a ``reserved`` name are excluded. Duplicate names (compared case-insensitively) get a
    numeric suffix, because Spark's writers require unique column names.
    """
    occurrence = size(
        F.filter(F.slice("names", 1, col("position")), lambda name: name == col("name"))
    )
    columns_df = (
        headers_df.groupBy("names")
        .count()
        .select("names", "count", posexplode("names").alias("position", "name"))
        .filter(~col("name").isin(*reserved))
        .groupBy("name", occurrence.alias("repeat"))
        .agg(max_by("position", struct("count", -col("position"))).alias("position"))
        .select("position", "name", "repeat")
    )
    column_exprs = {}
    used_names = {name.lower() for name in reserved}
    for _, name, occurrence in sorted(
        collect_bounded(columns_df, "columns", MAX_COLUMNS),
        key=lambda row: (row.repeat, row),
    ):
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        column_exprs[unique_name] = _get_field(name, occurrence)
    return column_exprs


def read_with_inferred_schema(
    lines_df: DataFrame,
    required_cols: Iterable[str] = (),
    numeric_cols: Iterable[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Parse the files that have all ``required_cols`` and return the typed records and the rejected lines.

    Columns are matched by name and inferred as bigint, double or string from all their values. Malformed lines,
    repeated headers and lines with text in ``numeric_cols`` are rejected first, with a ``reason``, so that one bad
    line does not widen a column to string.
    """
    headers_df = accepted_headers(lines_df, required_cols)
    lineage_cols = ["file_name", "line_no"]
    column_exprs = build_column_expressions(headers_df, reserved=lineage_cols)
    is_rejected = col("reason").isNotNull()
    reject_reason = why_unreadable(
        {
            name: (_get_field(name, 0), as_number(_get_field(name, 0)))
            for name in numeric_cols
        }
    )
    checked_df = split_data_lines(lines_df, headers_df).withColumn(
        "reason", reject_reason
    )
    checked_df = checkpoint(
        checked_df.withColumn("line_text", when(is_rejected, col("line_text")))
    )
    valid_df = checked_df.filter(~is_rejected)

    def infer_widest_kind(field: Column) -> Column:
        overflows_long = when(is_integer(field), field.try_cast("long").isNull())
        return F.max(greatest(_classify_field(field), when(overflows_long, _DECIMAL)))

    def cast_field(field: Column, kind: int | None) -> Column:
        if kind == _INTEGER:
            return present(field).try_cast("long")
        return present(field) if kind == _TEXT else as_number(field)

    [kinds] = valid_df.agg(
        array(*map(infer_widest_kind, column_exprs.values()))
    ).first()
    typed_cols = [
        cast_field(field, kind).alias(name)
        for (name, field), kind in zip(column_exprs.items(), kinds, strict=True)
    ]
    return valid_df.select(*lineage_cols, *typed_cols), checked_df.filter(
        is_rejected
    ).select(*lineage_cols, "reason", "line_text")
