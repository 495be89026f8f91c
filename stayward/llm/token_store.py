"""Parquet storage for token ids, as a list column sorted by document and laid out for selective reads.

A store is a directory with two tables. ``tokens`` has one row per document, in consecutive partitions (*parts*)
that are each written by one task. ``parts`` has one row per partition, with its global token offset. Texts are
therefore shuffled once and tokenized once, and computing global offsets needs no second pass over the ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Literal
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from stayward.llm.tokenizing import Encoder
from stayward.llm.words import iter_text_blocks
from stayward.session import broadcast_object

TOKENS_SCHEMA = (
    "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"
)


@dataclass(frozen=True)
class TokenStoreLayout:
    """Parquet encoding and sizing options for a token store.

    Dictionary encoding bit-packs each id to the width that a row group's vocabulary needs; delta encoding suits
    steadily increasing ids. Row groups have statistics and pages are indexed, so smaller sizes improve data
    skipping for reads by document or position.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_rows: int = 128

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "compression": "zstd",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.enable.dictionary": str(self.encoding == "dictionary").lower(),
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
        }


def _encode_part(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for block in iter_text_blocks(batches):
        ids = encoder.value.encode(block["text"], end_id)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        yield (
            block.drop_columns("text")
            .append_column("part_start", pa.array(tokens_written + offsets[:-1]))
            .append_column("n_tokens", pa.array(np.diff(offsets)))
            .append_column("ids", ids)
        )
        tokens_written += offsets[-1]
        pa.default_memory_pool().release_unused()


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenStoreLayout = TokenStoreLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to a new directory, sorted by ``doc_id``.

    A null or empty text yields only ``end_id``. Every row is written: null ``doc_id`` values sort first, and ties
    are broken by text hash. Other columns are ignored, and empty input produces an empty store. The ``parts``
    table is written last, so an incomplete store cannot be read.
    """
    spark = docs_df.sparkSession
    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    encoder = broadcast_object(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    sorted_df = (
        docs_df.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .select("doc_id", spark_partition_id().alias("part"), "text")
    )
    encoded_df = sorted_df.mapInArrow(
        partial(_encode_part, encoder=encoder, end_id=end_id), TOKENS_SCHEMA
    )
    encoded_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
    encoder.unpersist()

    part_sizes_df = (
        _read_raw_tokens(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_offset = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    part_sizes_df.withColumn("tokens_before", part_offset).write.parquet(
        f"{path}/parts"
    )


def _read_raw_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _with_global_offsets(tokens_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Add the global ``start`` offset. ``parts_df`` has one row per write task, so it is safe to broadcast."""
    start = col("tokens_before") + col("part_start")
    return tokens_df.join(broadcast(parts_df), "part").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids``. Filters on ``doc_id`` skip pages, and ``ids`` is read only if selected."""
    return _with_global_offsets(
        _read_raw_tokens(spark, path), spark.read.parquet(f"{path}/parts")
    )


def read_token_range(
    spark: SparkSession, path: str, range_start: int, range_end: int
) -> DataFrame:
    """Like ``read_tokens``, for positions in ``[range_start, range_end)``. Parts outside the range are skipped."""
    part_offset = col("tokens_before")
    start = col("start")
    parts_df = spark.read.parquet(f"{path}/parts").filter(
        (part_offset < range_end) & (part_offset + col("part_tokens") > range_start)
    )
    min_part, max_part = parts_df.agg(F.min("part"), F.max("part")).first()
    tokens_df = _with_global_offsets(
        _read_raw_tokens(spark, path).filter(
            col("part").between(lit(min_part), lit(max_part))
        ),
        parts_df,
    )
    slice_start = greatest(start, lit(range_start))
    length = least(start + col("n_tokens"), lit(range_end)) - slice_start
    ids = F.slice("ids", (slice_start - start + 1).cast("int"), length.cast("int"))
    return tokens_df.filter(length > 0).select(
        "doc_id", slice_start.alias("start"), length.alias("n_tokens"), ids.alias("ids")
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def compute_token_digests(tokens_df: DataFrame) -> DataFrame:
    """Replace ``ids`` in the output of ``read_tokens`` with their CRC-32, computed over little-endian 32-bit integers."""
    return tokens_df.mapInArrow(
        _compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )
