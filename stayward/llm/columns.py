"""Column expressions and literal DataFrames that need no Python workers on the executors."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    transform,
)

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def doc_id_bucket(n_buckets: int) -> Column:
    """Return the CRC32 of ``doc_id`` modulo ``n_buckets``, a split that is reproducible outside Spark."""
    return crc32(col("doc_id").cast("string")) % n_buckets


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records embedded as a literal in the query plan."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>"))
    )
