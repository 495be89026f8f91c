"""LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree reads the signature from a different offset, giving every document one label per tree. Sorting the
labels flattens the trees, so that adjacent entries share the longest common prefixes. A *region* is a contiguous
range of entries. Where documents are sparse, it is a whole subtree at the minimum depth; where they are dense,
the subtree is split on progressively longer prefixes until its regions are small enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    sequence,
    substring,
    xxhash64,
)

from stayward.functions.batches import coalesce_batches
from stayward.functions.expressions import DEFAULT_SEED
from stayward.llm.words import lengths_to_offsets

HASH_BYTES = 2
MAX_TOLERATED_SPLITS = 2
ENTRIES_PER_BATCH = 200_000
SHINGLES_PER_BATCH = 1 << 17

REGION_SCHEMA = "doc_id bigint, subtree bigint, leader bigint, depth int, split boolean"


@dataclass(frozen=True)
class LSHForest:
    """LSH forest that finds pairs at or above ``similarity`` with a false negative rate of at most ``miss_chance``."""

    similarity: float
    miss_chance: float = 1e-5
    least_depth: int = 5
    most_depth: int = 15
    region_size: int = 64
    seed: int = DEFAULT_SEED

    @cached_property
    def n_trees(self) -> int:
        """Number of trees needed for a similar pair to share a subtree in more than ``MAX_TOLERATED_SPLITS`` trees."""
        collision_prob = self.similarity**self.least_depth

        def miss_probability(n: int) -> float:
            return sum(
                comb(n, k) * collision_prob**k * (1 - collision_prob) ** (n - k)
                for k in range(MAX_TOLERATED_SPLITS + 1)
            )

        min_trees = max(
            MAX_TOLERATED_SPLITS + 1, -(-self.most_depth // self.least_depth)
        )
        return next(
            n for n in count(min_trees) if miss_probability(n) <= self.miss_chance
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of 16-bit MinHash values per fingerprint set. An empty set produces all zeros."""
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, self.n_trees * self.least_depth, np.uint32
        )
        minhashes = np.zeros((len(multipliers), len(sets)), np.uint32)
        sizes = np.array([len(fingerprints) for fingerprints in sets])
        batch_ids = np.cumsum(sizes) // SHINGLES_PER_BATCH
        for batch_id in np.unique(batch_ids[sizes > 0]):
            set_idx = np.flatnonzero((batch_ids == batch_id) & (sizes > 0))
            values = np.concatenate([sets[i] for i in set_idx]).astype(np.uint32)
            starts = lengths_to_offsets(sizes[set_idx])[:-1]
            minhashes[:, set_idx] = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers | 1
            ]
        # MinHash values skew small, so rehash them to distribute the retained 16 bits uniformly.
        return (minhashes.T * np.uint32(0x9E3779B1) >> 16).astype(np.uint16)

    def regions(self, signatures_df: DataFrame) -> DataFrame:
        """Assign ``doc_id, signature`` rows to regions, with one row per document and tree where it may have neighbours.

        A region is identified by ``subtree`` and ``leader``, its smallest ID. ``depth`` is the length of the
        document's longest common prefix with a neighbour. ``split`` flags subtrees that may span several regions.
        All trees share one range-partitioned sort, since their prefixes are too long to collide by chance. This
        lets a subtree of any size be distributed over as many tasks as needed.
        """
        start = col("tree") * self.least_depth * HASH_BYTES + 1
        label = substring(
            concat("signature", "signature"), start, lit(self.most_depth * HASH_BYTES)
        )
        sort_cols = ["label", "doc_id"]
        return (
            signatures_df.withColumn(
                "tree", explode(sequence(lit(0), lit(self.n_trees - 1)))
            )
            .select("doc_id", label.alias("label"))
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn(
                "subtree",
                xxhash64(substring("label", 1, self.least_depth * HASH_BYTES)),
            )
            .mapInArrow(self._find_regions, REGION_SCHEMA)
        )

    def _region_starts(
        self, prefix_lengths: np.ndarray, subtree_starts: np.ndarray
    ) -> np.ndarray:
        """Return region start offsets, splitting oversized subtrees at the shortest common prefix within size limits."""
        split_points = []
        ends = np.append(subtree_starts[1:], len(prefix_lengths))
        is_oversized = ends - subtree_starts > self.region_size
        for start, end in zip(
            subtree_starts[is_oversized], ends[is_oversized], strict=True
        ):
            while end - start > self.region_size:
                search_start = start + (self.region_size + 1) // 2
                start = (
                    search_start
                    + prefix_lengths[
                        search_start : start + self.region_size + 1
                    ].argmin()
                )
                split_points.append(start)
        return np.sort(np.append(subtree_starts, np.array(split_points, np.int64)))

    def _find_regions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(batches, ENTRIES_PER_BATCH):
            n = len(entries)
            doc_ids = entries["doc_id"].to_numpy()
            packed_labels = (
                entries["label"]
                .combine_chunks()
                .cast(pa.binary(self.most_depth * HASH_BYTES))
            )
            labels = np.frombuffer(
                packed_labels.buffers()[1], np.uint16, n * self.most_depth
            ).reshape(n, -1)
            prefix_lengths = np.append(
                0,
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
                    axis=1
                ),
            )

            subtree_starts = np.flatnonzero(prefix_lengths < self.least_depth)
            subtree_sizes = np.diff(subtree_starts, append=n)
            is_split = subtree_sizes > self.region_size
            # The first and last subtrees may continue in another batch or task.
            is_split[[0, -1]] = True
            split_mask = np.repeat(is_split, subtree_sizes)

            region_starts = self._region_starts(prefix_lengths, subtree_starts)
            region_sizes = np.diff(region_starts, append=n)
            assignments = (
                entries.select(["doc_id", "subtree"])
                .append_column(
                    "leader",
                    pa.array(
                        np.repeat(
                            np.minimum.reduceat(doc_ids, region_starts), region_sizes
                        )
                    ),
                )
                .append_column(
                    "depth",
                    pa.array(
                        np.maximum(prefix_lengths, np.append(prefix_lengths[1:], 0)),
                        pa.int32(),
                    ),
                )
                .append_column("split", pa.array(split_mask))
            )
            yield from assignments.filter(
                split_mask | np.repeat(region_sizes > 1, region_sizes)
            ).to_batches()
