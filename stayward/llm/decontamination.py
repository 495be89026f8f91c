"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item has almost no Jaccard similarity to a long document that contains it. Items are therefore partitioned
by size, as in LSH Ensemble (Zhu et al., 2016), and documents are sketched in windows about as large as the items
in a partition. If a document contains a fraction ``t`` of an item's ``q`` shingles, at any positions, a given
MinHash of the item matches that of some ``w``-shingle window with probability at least ``t * q / (q + w - 1)``.
This bound sets the number of hash functions per partition. Each candidate is then verified on the full document.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from math import ceil, log, log1p
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from stayward.functions.bounded import prepare_lookup
from stayward.functions.expressions import DEFAULT_SEED
from stayward.llm.words import (
    ROW_BYTES,
    Shingles,
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    iter_text_blocks,
)
from stayward.session import broadcast_object, checkpoint

MIN_WINDOW_SIZE = 16
PREFILTER_BITS = 22
BENCHMARK_BLOCK_BYTES = 16 << 20
DOCUMENT_BLOCK_BYTES = 512 << 10


@dataclass(frozen=True)
class ContainmentRule:
    """Match an item when a document contains at least ``threshold`` of its distinct ``width``-word shingles."""

    width: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    seed: int = DEFAULT_SEED

    def n_hashes(self, item_size: int, window_size: int) -> int:
        return ceil(
            log(self.miss_chance)
            / log1p(-self.threshold * item_size / (item_size + window_size - 1))
        )


def _prefilter_slots(minhashes: np.ndarray) -> np.ndarray:
    return minhashes.view(np.int64) & ((1 << PREFILTER_BITS) - 1)


@dataclass(frozen=True)
class _SizePartition:
    """Sorted MinHash values for items of similar size, with the item index of each value."""

    width: int
    window: int
    multipliers: np.ndarray
    minima: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls,
        width: int,
        window_size: int,
        sets: dict[int, np.ndarray],
        rule: ContainmentRule,
    ) -> Self:
        n_hashes = rule.n_hashes(min(map(len, sets.values())), window_size)
        multipliers = np.random.default_rng(rule.seed).integers(
            0, 1 << 64, n_hashes, np.uint64
        ) | np.uint64(1)
        values = np.concatenate(list(sets.values()))
        starts = lengths_to_offsets(list(map(len, sets.values())))[:-1]
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        order = np.argsort(minhashes)
        return cls(
            width,
            window_size,
            multipliers,
            minhashes[order],
            np.tile(list(sets), n_hashes)[order],
        )

    def candidates(
        self, shingles: Shingles, prefilter: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text, item) index pairs that share a MinHash value.

        The last window of each text is padded by repeating its last shingle.
        """
        window_offsets = lengths_to_offsets(
            -(-np.diff(shingles.offsets) // self.window)
        )
        text_idx = offsets_to_parent_indices(window_offsets)
        starts = (
            shingles.offsets[text_idx]
            + (np.arange(len(text_idx)) - window_offsets[text_idx]) * self.window
        )
        windows = shingles.values[
            np.minimum(
                starts + np.arange(self.window)[:, None],
                shingles.offsets[text_idx + 1] - 1,
            )
        ]
        sketches = np.stack(
            [(windows * multiplier).min(axis=0) for multiplier in self.multipliers]
        )
        hash_idx, window_idx = np.nonzero(prefilter[_prefilter_slots(sketches)])
        left, right = (
            self.minima.searchsorted(sketches[hash_idx, window_idx], side)
            for side in ("left", "right")
        )
        return set(
            zip(
                np.repeat(text_idx[window_idx], right - left),
                self.items[concat_ranges(left, right - left)],
                strict=True,
            )
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Index over one benchmark block. ``screen`` is a prefilter that skips the binary search for most sketch values."""

    item_ids: pa.Array
    sets: list[np.ndarray]
    partitions: list[_SizePartition]
    screen: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, rule: ContainmentRule) -> Self:
        words = Words.plain(items["text"].combine_chunks())
        sets = words.shingles(rule.width).sets()
        sets_by_size = defaultdict(dict)
        for item_idx, (n_words, shingle_set) in enumerate(
            zip(words.lengths, sets, strict=True)
        ):
            if n_words:
                window_size = max(
                    MIN_WINDOW_SIZE, 1 << (len(shingle_set) - 1).bit_length()
                )
                sets_by_size[min(int(n_words), rule.width), window_size][
                    item_idx
                ] = shingle_set
        partitions = [
            _SizePartition.of(width, window_size, group, rule)
            for (width, window_size), group in sets_by_size.items()
        ]
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        for partition in partitions:
            prefilter[_prefilter_slots(partition.minima)] = True
        return cls(items["item_id"].combine_chunks(), sets, partitions, prefilter)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield the text index, item index and exact containment of each candidate pair."""
        get_shingles = cache(Words.plain(texts).shingles)
        for partition in self.partitions:
            shingles = get_shingles(partition.width)
            get_shingle_set = cache(shingles.set_of)
            for text_idx, item_idx in sorted(
                partition.candidates(shingles, self.screen)
            ):
                text_set = get_shingle_set(text_idx)
                item_set = self.sets[item_idx]
                yield text_idx, item_idx, np.mean(
                    text_set.take(text_set.searchsorted(item_set), mode="clip")
                    == item_set
                )


def _search_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, DOCUMENT_BLOCK_BYTES):
        if matches := [
            match
            for match in index.value.search(block["text"])
            if match[2] >= threshold
        ]:
            text_idx, item_idx, containments = map(np.array, zip(*matches, strict=True))
            yield (
                block.drop_columns("text")
                .take(text_idx)
                .append_column("item_id", index.value.item_ids.take(item_idx))
                .append_column("containment", pa.array(containments))
            )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("version")).alias("key")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule, block_bytes: int
) -> DataFrame:
    """Index the benchmark in blocks of bounded size, then broadcast each index and scan the documents against it."""
    if rule.width < 1 or not 0 < rule.threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]."
        )
    items = benchmark.select("item_id", "text").distinct()
    texts = docs.select(_row_key(), "text")
    n_blocks = (
        items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // block_bytes + 1
    schema = (
        f"key {texts.dtypes[0][1]}, item_id {items.dtypes[0][1]}, containment double"
    )

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            col("text").isNotNull()
            & (pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id)
        )
        index = broadcast_object(
            docs.sparkSession, _BenchmarkIndex.of(block_items.toArrow(), rule)
        )
        block_matches = checkpoint(
            texts.mapInArrow(
                partial(_search_batches, index=index, threshold=rule.threshold), schema
            )
        )
        index.unpersist()
        return block_matches

    matches = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    return matches.groupBy("key", "item_id").agg(
        F.max("containment").alias("containment")
    )


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` for each document and each benchmark item it contains.

    Matching ignores case, punctuation and whitespace. An item shorter than one shingle must occur as a phrase.
    Null texts and texts without words never match. IDs may be null, duplicate rows count once in both inputs,
    and other columns are ignored. The result is empty if either input is empty.
    """
    return _find_matches(docs, benchmark, rule, block_bytes).select(
        "key.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return a ``contaminated`` flag, the matched item count and the maximum containment for every row of ``docs``."""
    matches_by_doc = _find_matches(
        docs, benchmark, rule, BENCHMARK_BLOCK_BYTES
    ).groupBy("key")
    summary = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return (
        docs.select(_row_key())
        .join(prepare_lookup(summary), "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            zeroifnull("containment").alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving all columns."""
    contaminated_keys = prepare_lookup(
        _find_matches(docs, benchmark, rule, BENCHMARK_BLOCK_BYTES)
        .select("key")
        .distinct()
    )
    return (
        docs.select(_row_key(), struct("*").alias("row"))
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )
