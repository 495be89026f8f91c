"""Size limits for data that is broadcast, collected to the driver or merged in a single task."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayward.session import checkpoint

BROADCAST_BYTES_CONF = "spark.stayward.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SKETCH_TASKS_CONF = "spark.stayward.sketchTasks"
DEFAULT_SKETCH_TASKS = 4000


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, serialized as JSON, is within the broadcast limit."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= get_broadcast_limit(df.sparkSession)


def apply_join_hint(df: DataFrame, is_small: bool) -> DataFrame:
    """Hint a broadcast join for a small side, otherwise a sort-merge join so that AQE can split skewed keys."""
    return df.hint("broadcast" if is_small else "merge")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and choose the join strategy from its measured size."""
    df = checkpoint(df)
    return apply_join_hint(df, fits_broadcast(df))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since each partition yields a sketch per group and one task merges them all."""
    return df.coalesce(
        int(df.sparkSession.conf.get(SKETCH_TASKS_CONF, str(DEFAULT_SKETCH_TASKS)))
    )


def collect_bounded(df: DataFrame, description: str, most: int = 1000) -> list[Row]:
    """Collect a small, manually maintained table (e.g. saved models). Raise above ``most`` rows; never truncate."""
    rows = df.take(most + 1)
    if len(rows) > most:
        raise ValueError(f"Expected at most {most} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows. Reading it needs no Spark job or Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
