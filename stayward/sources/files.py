"""Helpers for small files on any Hadoop-compatible file system."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(f"No such input: {path}")
    return path


def resolve_directory(spark: SparkSession, path: str) -> str:
    """Return the absolute path of a directory, or of a file's parent, without scheme, host or trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return (
        (hadoop_path.getParent() if fs.isFile(hadoop_path) else hadoop_path)
        .toUri()
        .getPath()
        .rstrip("/")
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: Mapping[str, Any]) -> None:
    """Write ``record`` as a JSON document, overwriting any existing file."""
    write_text(spark, path, json.dumps(record, indent=2, allow_nan=False) + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    fs, hadoop_path = _get_filesystem_and_path(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
