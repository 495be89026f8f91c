"""Near-duplicate detection: an LSH forest generates candidates, which are verified on their full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative, regardless of their number.
2. The forest's regions of longest-common-prefix neighbours form the candidate groups, whose pairs are verified.
3. Splitting a dense subtree can separate two similar documents. Documents split in enough trees to risk a false
   negative are *dense-region documents*. They are compared block by block with the rest of their subtrees, unless
   step 2 already connected them. This step is only expensive when many documents are similar but below the threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from stayward.functions.bounded import prepare_lookup
from stayward.llm.components import connected_components, with_component_root
from stayward.llm.lsh_forest import MAX_TOLERATED_SPLITS, LSHForest
from stayward.llm.set_links import BLOCK_DOCS, confirmed_links
from stayward.llm.words import Words, iter_text_blocks
from stayward.session import checkpoint

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
MAX_DEEPEST_REGIONS = 2


def _build_shingle_sets(block: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return Words.split(pc.ascii_lower(block["text"])).shingles(width).sets()


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingle_sets = _build_shingle_sets(block, width)
        yield (
            block.drop_columns("text")
            .append_column(
                "n_shingles",
                pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
            )
            .append_column(
                "digest",
                pa.array([xxh3_128_digest(shingles) for shingles in shingle_sets]),
            )
            .append_column(
                "signature",
                pa.array([row.tobytes() for row in forest.signatures(shingle_sets)]),
            )
        )


def _serialize_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        serialized = pa.array(
            [shingles.tobytes() for shingles in _build_shingle_sets(block, width)]
        )
        yield block.select(["doc_id"]).append_column("shingles", serialized)


def _get_text_versions(docs: DataFrame) -> DataFrame:
    """Return the texts with a non-null id. ``version`` is a hash that distinguishes texts sharing an id."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )


def _build_signature_table(
    texts: DataFrame, width: int, forest: LSHForest
) -> DataFrame:
    """Compute signatures and return one row per id, keeping its lowest version."""
    columns = ["version", "n_shingles", "digest", "signature"]
    signatures = texts.mapInArrow(
        partial(_compute_signatures, width=width, forest=forest),
        "doc_id bigint, version bigint, n_shingles bigint, digest binary, signature binary",
    )
    per_id = signatures.groupBy("doc_id").agg(
        F.min(struct(*columns)).alias("first"), count("*").alias("n_rows")
    )
    return per_id.select("doc_id", "n_rows", "first.*")


def _assign_regions(representatives: DataFrame, forest: LSHForest) -> DataFrame:
    """Assign documents to forest regions, at most one per tree, and add per-document window statistics."""
    doc_window = Window.partitionBy("doc_id")
    return (
        forest.regions(representatives)
        .join(representatives.select("doc_id", "version", "n_shingles"), "doc_id")
        .withColumn("n_splits", count_if("split").over(doc_window))
        .withColumn(
            "first_leader", F.min(when(~col("split"), col("leader"))).over(doc_window)
        )
        .withColumn(
            "depth_rank",
            row_number().over(
                doc_window.orderBy(desc("split"), desc("depth"), "subtree")
            ),
        )
    )


def _find_dense_region_docs(regions: DataFrame) -> DataFrame:
    """Return dense-region documents per split subtree. A subtree's ``hub`` is its member with the most splits."""
    dense_docs = regions.filter(col("split") & (col("n_splits") > MAX_TOLERATED_SPLITS))
    hub = min_by(struct("doc_id", "n_shingles"), struct(-col("n_splits"), "doc_id"))
    hubs = dense_docs.groupBy("subtree").agg(
        hub.alias("hub"), count("*").alias("n_members")
    )
    return dense_docs.join(checkpoint(hubs.filter(col("n_members") > 1)), "subtree")


def _build_candidate_groups(regions: DataFrame, dense_docs: DataFrame) -> DataFrame:
    """Build the groups of candidate documents to compare.

    Most trees yield the same few candidates, so unsplit regions are merged under the smallest leader id of any of
    their members. A dense-region document is included in its deepest regions, each extended with the subtree's hub.
    """
    region_key = xxhash64("subtree", "leader").alias("group")
    merged_key = F.min("first_leader").over(Window.partitionBy("subtree"))
    unsplit_groups = regions.filter(~col("split")).select(
        merged_key.alias("group"), "doc_id", "n_shingles"
    )
    deepest_regions = dense_docs.filter(col("depth_rank") <= MAX_DEEPEST_REGIONS)
    dense_groups = deepest_regions.select(
        region_key, inline(array(struct("doc_id", "n_shingles"), "hub"))
    )
    return (
        unsplit_groups.unionByName(dense_groups)
        .distinct()
        .withColumn("settled", lit(False))
    )


def _build_hub_groups(dense_docs: DataFrame, components: DataFrame) -> DataFrame:
    """Group split subtrees by hub, marking documents already in the hub's component as ``settled``."""
    members = dense_docs.select(
        col("hub.doc_id").alias("group"), "doc_id", "n_shingles"
    ).distinct()
    with_roots = with_component_root(
        with_component_root(members, components, "doc_id", "own"),
        components,
        "group",
        "hubs",
    )
    return with_roots.select(
        "group", "doc_id", "n_shingles", (col("own") == col("hubs")).alias("settled")
    )


def _find_components(
    texts: DataFrame,
    representatives: DataFrame,
    width: int,
    forest: LSHForest,
    block_docs: int,
) -> DataFrame:
    regions = checkpoint(_assign_regions(representatives, forest))
    dense_docs = checkpoint(_find_dense_region_docs(regions))
    candidates = texts.join(
        prepare_lookup(regions.select("doc_id", "version").distinct()),
        ["doc_id", "version"],
        "left_semi",
    )
    shingle_sets = checkpoint(
        candidates.dropDuplicates(["doc_id"]).mapInArrow(
            partial(_serialize_shingle_sets, width=width),
            "doc_id bigint, shingles binary",
        )
    )
    find_edges = partial(
        confirmed_links,
        sets=shingle_sets,
        similarity=forest.similarity,
        block_docs=block_docs,
    )
    components = checkpoint(
        connected_components(find_edges(_build_candidate_groups(regions, dense_docs)))
    )
    if dense_docs.isEmpty():
        return components
    return checkpoint(
        connected_components(
            components.union(find_edges(_build_hub_groups(dense_docs, components)))
        )
    )


def _assign_clusters(
    docs: DataFrame, width: int, forest: LSHForest, block_docs: int
) -> DataFrame:
    if width < 1 or not 0 < forest.similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must lie in (0, 1]."
        )
    texts = _get_text_versions(docs)
    signatures = checkpoint(_build_signature_table(texts, width, forest))
    first_doc = F.min(struct("doc_id", "version", "n_shingles", "signature")).alias(
        "first"
    )
    representatives = checkpoint(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )
    components = _find_components(texts, representatives, width, forest, block_docs)
    clusters = with_component_root(
        representatives, components, "doc_id", "component_id"
    ).select("digest", "component_id")
    return (
        signatures.join(clusters, "digest", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    forest: LSHForest = LSHForest(SIMILARITY_THRESHOLD),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` per document.

    A shingle set holds the 64-bit hashes of a document's ``width``-word n-grams, with A-Z lower-cased; a shorter
    text is one shingle. Two documents match when the Jaccard similarity of their sets reaches the forest's threshold.
    Every match is verified on the full sets, and the false negative probability is at most the forest's ``miss_chance``.

    A null text, or one without words, has an empty set and matches nothing. Rows that share a ``doc_id`` count as one
    document, represented by the text with the lowest hash. Rows with a null id are dropped. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _assign_clusters(docs, width, forest, block_docs).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    forest: LSHForest = LSHForest(SIMILARITY_THRESHOLD),
) -> DataFrame:
    """Keep one row, with all columns, per cluster of ``cluster_near_duplicates``. Rows with a null id are all kept."""
    clusters = _assign_clusters(docs, width, forest, BLOCK_DOCS)
    is_kept = col("kept")
    has_duplicate_id = col("n_rows") > 1
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    passthrough_rows = rows.join(
        prepare_lookup(clusters.filter(~is_kept | has_duplicate_id).select("doc_id")),
        "doc_id",
        "left_anti",
    )
    join_keys = ["doc_id", "version"]
    duplicate_id_rows = rows.join(
        prepare_lookup(clusters.filter(is_kept & has_duplicate_id).select(join_keys)),
        join_keys,
        "left_semi",
    )
    deduplicated_rows = duplicate_id_rows.groupBy("doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return passthrough_rows.select("row.*").union(deduplicated_rows.select("row.*"))
