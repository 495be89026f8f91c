"""Helpers for reading and writing Parquet tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayward.session import run_in_parallel
from stayward.sources.files import require_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(require_path(spark, table_path(data_dir, name)))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written files."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables in parallel, each to a subdirectory of ``output_dir`` named after it."""
    written_dfs = run_in_parallel(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written_dfs, strict=True))
