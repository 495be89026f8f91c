"""Write and read CSV exports with a header row, preserving text values exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DoubleType, FloatType, StructType

# Spark's defaults would trim whitespace, escape with backslashes and truncate timestamps to milliseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path``, one file per task. Nulls, NaNs and empty strings become empty fields."""
    nan_to_null_exprs = {
        field.name: when(~isnan(field.name), col(field.name))
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    df.withColumns(nan_to_null_exprs).write.mode("overwrite").options(
        **CSV_OPTIONS, emptyValue=""
    ).csv(path)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a ``write_csv`` export using its original ``schema``, or with all columns as strings if omitted."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(
        path, schema
    )
