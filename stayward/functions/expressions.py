"""Reusable column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_format,
    exp,
    inline,
    lit,
    make_dt_interval,
    nanvl,
    struct,
    try_divide,
    xxhash64,
)

DEFAULT_SEED = 42
DEFAULT_THRESHOLD = 0.5


def number(name: str) -> Column:
    """Cast the column to double and convert NaN to null, so that missing values have one representation."""
    return nanvl(col(name).cast("double"), lit(None).cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers and round up, without converting to double."""
    return call_function("div", numerator + denominator - 1, lit(denominator))


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def prediction(probability: Column, threshold: Column | float) -> Column:
    """Return 1 where the probability is at or above the threshold, otherwise 0."""
    return (probability >= threshold).cast("int")


def format_month(name: str) -> Column:
    return date_format(col(name).cast("date"), "yyyy-MM")


def days_interval(n_days: int) -> Column:
    """Return a day-time interval of ``n_days`` 24-hour days."""
    return make_dt_interval(lit(n_days))


def seeded_hash(seed: int, salt: str, *columns: Column | str) -> Column:
    """Return a 64-bit hash per row that, unlike ``rand()``, is stable across repartitioning and task retries."""
    return xxhash64(lit(f"{salt}:{seed}"), *columns)


def explode_records(
    records: Iterable[Mapping[str, object]], if_none: str = ""
) -> Column:
    """Return a generator that explodes each input row into one row per record of columns or literals.

    ``if_none`` is the DDL schema to use when ``records`` is empty and the schema cannot be inferred.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(
        array(*structs) if structs else array().cast(f"array<struct<{if_none}>>")
    )
