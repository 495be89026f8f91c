"""Exact Jaccard similarity matching within groups of candidate documents.

A task processes one *tile* at a time: at most two blocks of a group, each bounded in document and shingle count.
It emits a spanning forest of the tile's similarity graph, so the full list of pairs is never shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stayward.functions.expressions import ceil_div
from stayward.llm.words import concat_ranges, find_run_starts
from stayward.session import checkpoint

BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 19
COLUMNS_PER_BATCH = 2048


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, as the incidence matrix times its transpose.

    Elements that occur in only one set are skipped, and those in exactly the same sets share one weighted column.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    run_starts = find_run_starts(values[order])
    run_lengths = np.diff(run_starts, append=len(values))
    set_hashes = np.random.default_rng(0).integers(0, 1 << 64, len(sets), np.uint64)
    shared_elements = np.flatnonzero(run_lengths > 1)
    membership_hashes = np.add.reduceat(set_hashes[set_indices], run_starts)[
        shared_elements
    ]
    _, first_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    counts = np.zeros((len(sets), len(sets)))
    for offset in range(0, len(first_indices), COLUMNS_PER_BATCH):
        elements = shared_elements[first_indices[offset : offset + COLUMNS_PER_BATCH]]
        columns = np.repeat(np.arange(len(elements)), run_lengths[elements])
        incidence = np.zeros((len(sets), len(elements)))
        incidence[
            set_indices[concat_ranges(run_starts[elements], run_lengths[elements])],
            columns,
        ] = 1
        counts += (
            incidence * weights[offset : offset + COLUMNS_PER_BATCH]
        ) @ incidence.T
    return counts.astype(np.int64)


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(node, root)`` for each non-root node, where ``root`` is the first node of its connected component."""
    visited = np.zeros(len(adjacency), bool)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [] if visited[root] else [root]
        while len(frontier):
            visited[frontier] = True
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
            yield from ((node, root) for node in frontier)


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["tile"].to_pylist(),
            batch["doc_id"].to_numpy(),
            batch["shingles"],
            strict=True,
        )
    )
    for _, tile_rows in groupby(rows, itemgetter(0)):
        _, doc_ids, serialized_sets = zip(*tile_rows, strict=True)
        sets = [
            np.frombuffer(shingles.as_buffer(), np.uint64)
            for shingles in serialized_sets
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = compute_intersection_sizes(sets)
        adjacency = (
            intersections * similarity.denominator
            >= (sizes[:, None] + sizes - intersections) * similarity.numerator
        )
        if edges := [
            {"a": doc_ids[node], "b": doc_ids[root]}
            for node, root in _spanning_forest(adjacency)
        ]:
            yield pa.RecordBatch.from_pylist(edges)


def _assign_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Hash-partition each group into blocks, unsettled ones first, and replicate each block to the tiles that compare it."""
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // block_docs))
    is_settled = col("settled")
    n_open = col("n_open")
    n_settled = col("n_settled")
    group_stats = checkpoint(
        members.groupBy("group")
        .agg(
            count("*").alias("n_docs"),
            ceil_div(
                F.sum(when(~is_settled, weight).otherwise(0)), BLOCK_SHINGLES
            ).alias("n_open"),
            ceil_div(
                F.sum(when(is_settled, weight).otherwise(0)), BLOCK_SHINGLES
            ).alias("n_settled"),
        )
        .filter((col("n_docs") > 1) & (n_open > 0))
    )
    doc_hash = xxhash64("doc_id")
    return (
        members.join(group_stats, "group")
        .withColumn(
            "block",
            when(is_settled, n_open + pmod(doc_hash, n_settled)).otherwise(
                pmod(doc_hash, n_open)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), n_open + when(is_settled, 0).otherwise(n_settled) - 1)
            ),
        )
        .select(
            "doc_id",
            xxhash64(
                "group", least("block", "other"), greatest("block", "other")
            ).alias("tile"),
        )
    )


def confirmed_links(
    members: DataFrame, sets: DataFrame, similarity: float, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the graph of similar pairs within each group.

    ``members`` has ``group, doc_id, n_shingles, settled``; settled members of a group are known to be connected
    and need not be compared with each other. ``sets`` has each ``doc_id`` with its serialized ``shingles``.
    """
    tiles = _assign_tiles(checkpoint(members), block_docs).join(
        sets.select("doc_id", "shingles").hint("merge"), "doc_id"
    )
    find_edges = partial(
        _find_tile_edges, similarity=Fraction(similarity).limit_denominator(10**6)
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )
