"""An append-only, partitioned Parquet log whose readers scan only the partitions they request."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayward.functions.bounded import create_local_df
from stayward.sources.files import list_directory, read_json, write_json
from stayward.sources.tables import write_table

MAX_SEGMENTS = 8

_MANIFEST_FILE = "_cells.json"


def collect_partition_keys(df: DataFrame, partition_expr: Column) -> list[str]:
    return [key for (key,) in df.select(partition_expr).distinct().collect()]


@dataclass(frozen=True)
class EventLog:
    """The log as of a given batch. Each batch has a directory with one *segment* per partition (``cell``) it writes.

    The ``segments`` manifest maps each partition to the batches that contain it, so reads need no directory listing.
    A partition that reaches ``MAX_SEGMENTS`` is compacted into one deduplicated segment on its next write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    segments: Mapping[str, list[int]]

    @classmethod
    def before(
        cls, batch_id: int, spark: SparkSession, path: str, schema: StructType
    ) -> Self:
        """Load the log as it was before ``batch_id``, even if that batch is being replayed."""
        return cls(
            spark,
            path,
            schema,
            (
                read_json(spark, f"{path}/{batch_id - 1}/{_MANIFEST_FILE}")
                if batch_id
                else {}
            ),
        )

    def _folders(self, partition_keys: Iterable[str]) -> list[str]:
        return [
            f"{self.path}/{batch_id}/cell={key}"
            for key in partition_keys
            for batch_id in self.segments.get(key, [])
        ]

    def read(self, partition_keys: Iterable[str]) -> DataFrame:
        if segment_paths := self._folders(partition_keys):
            return self.spark.read.schema(self.schema).parquet(*segment_paths)
        return create_local_df(self.spark, [], self.schema.toDDL())

    def append(self, df: DataFrame, partition_expr: Column, batch_id: int) -> Self:
        """Append ``df``, partitioned by ``partition_expr``, and return the updated log."""
        affected_keys = collect_partition_keys(df, partition_expr)
        keys_to_compact = {
            key
            for key in affected_keys
            if len(self.segments.get(key, [])) >= MAX_SEGMENTS
        }
        merged_df = (
            df.unionByName(self.read(keys_to_compact))
            .distinct()
            .withColumn("cell", partition_expr)
        )
        write_table(
            merged_df.hint("rebalance", "cell"),
            f"{self.path}/{batch_id}",
            partition_by=["cell"],
        )
        updated_segments = {
            key: [
                *([] if key in keys_to_compact else self.segments.get(key, [])),
                batch_id,
            ]
            for key in affected_keys
        }
        write_json(
            self.spark,
            f"{self.path}/{batch_id}/{_MANIFEST_FILE}",
            {**self.segments, **updated_segments},
        )
        return replace(self, segments={**self.segments, **updated_segments})

    def superseded_paths(self) -> list[str]:
        """List segments replaced by compaction. Call this on the log before the last batch, which a replay needs."""
        last_batch_id = max(
            (batch_ids[-1] for batch_ids in self.segments.values()), default=0
        )
        batch_dirs = [f"{self.path}/{batch_id}" for batch_id in range(last_batch_id)]
        stored_paths = {
            f"{batch_dir}/{name}"
            for batch_dir in batch_dirs
            for name in list_directory(self.spark, batch_dir)
            if "=" in name
        }
        return sorted(stored_paths.difference(self._folders(self.segments)))
