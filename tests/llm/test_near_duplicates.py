import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stayward.functions.bounded import create_local_df
from stayward.llm.components import connected_components
from stayward.llm.lsh_forest import LSHForest
from stayward.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from stayward.llm.set_links import compute_intersection_sizes
from stayward.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)


def build_near_duplicate_corpus() -> list[str | None]:
    """Return variants above and below the similarity threshold, a chain of edits, exact duplicates and edge cases."""
    base_text = generate_text(0, 120)
    long_text = generate_text(1, 40_000)
    variants = [
        apply_random_edits(base_text, 1 + seed % 8, seed) for seed in range(150)
    ]
    edited_variants = [
        apply_random_edits(variant, 3, 500 + seed)
        for seed, variant in enumerate(variants[:40])
    ]
    chain = [generate_text(2, 100)]
    for seed in range(20):
        chain.append(apply_random_edits(chain[-1], 2, seed))
    boundary_texts = [" ".join(f"w{i}" for i in range(n)) for n in (22, 19, 16)]
    unrelated_texts = [generate_text(seed, 50) for seed in range(10, 60)]
    duplicates = [unrelated_texts[0].upper().replace(" ", "\n ")] * 100 + [
        "ÉCOLE",
        "école",
        "two  WORDS",
    ]
    near_duplicates = [*variants, base_text, *edited_variants, *chain, *boundary_texts]
    return [
        *near_duplicates,
        *unrelated_texts,
        *duplicates,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text[50:],
    ]


@pytest.mark.parametrize(("region_size", "block_docs"), [(64, 512), (4, 16)])
def test_clusters_match_brute_force_pairwise_comparison(
    spark, request, region_size, block_docs
):
    if region_size < 64:
        request.getfixturevalue("as_if_large")
    corpus = build_near_duplicate_corpus()
    texts = dict(
        zip(
            random.Random(1).sample(range(-100, 1000), len(corpus)), corpus, strict=True
        )
    )
    forest = LSHForest(0.85, region_size=region_size)
    clusters_df = cluster_near_duplicates(
        create_text_df(spark, texts.items()), 3, forest, block_docs
    )
    assert sorted(clusters_df.collect()) == brute_force.find_near_duplicate_clusters(
        texts, 3, 85
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(3, 200)
    rows = [
        (5, text),
        (5, text),
        (6, apply_random_edits(text, 2, 1)),
        (7, "one id"),
        (7, "two texts"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        create_text_df(spark, [*rows, (None, text)]), "row", "kept", "version", "digest"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, 7, 8, 9, None]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_text_df(spark, [])).isEmpty()


def test_region_depth_increases_with_document_density(spark):
    forest = LSHForest(0.85, region_size=8)
    similar_texts = [
        apply_random_edits(generate_text(0, 100), 1, seed) for seed in range(300)
    ]
    texts = [
        *similar_texts,
        generate_text(1, 100),
        apply_random_edits(generate_text(1, 100), 5, 0),
    ]
    signatures = forest.signatures(Words.split(pa.array(texts)).shingles(3).sets())
    signatures_df = create_local_df(
        spark,
        enumerate(map(bytes, signatures.copy())),
        "doc_id bigint, signature binary",
    )
    grouped_by_region = forest.regions(signatures_df).groupBy("subtree", "leader")
    regions_df = grouped_by_region.agg(
        count("*").alias("n"), F.min("depth").alias("depth")
    )
    stats = regions_df.toPandas()
    assert stats.n.max() <= 8
    assert (
        stats.depth[stats.leader < 300].median()
        == forest.most_depth
        > stats.depth[stats.leader == 300].median()
    )


def test_intersection_sizes_match_python_sets():
    rng = random.Random(0)
    sets = [set(rng.sample(range(5000), rng.randint(1, 3000))) for _ in range(25)]
    counts = compute_intersection_sizes(
        [np.array(sorted(members), np.uint64) for members in sets]
    )
    assert all(
        counts[i, j] == len(a & b)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if i != j
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    star = [(500, i) for i in range(100, 200)]
    ring = [(60, 61), (61, 62), (62, 60)]
    edges = [*zip(chain, chain[1:], strict=False), *star, *ring, (7, 7)]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
