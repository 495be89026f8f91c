import re
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stayward.llm import sharding
from stayward.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_text_df, with_conflicting_columns
from tests.support import get_physical_plan


def assert_balanced_and_gapless(assignments, n_shards):
    capacities = compute_shard_capacities(len(assignments), n_shards, 0)
    expected = [
        (shard, slot) for shard in range(n_shards) for slot in range(capacities[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected


def test_keys_map_to_next_ring_node_and_skip_only_full_shards(spark, any_size):
    keys_df = (
        spark.range(600)
        .toDF("doc_id")
        .withColumn("at", sharding._ring_point(42, "key", "doc_id"))
    )
    assignments = assign_shards(keys_df, 7, virtual_nodes=3, slack=0.1).collect()
    nodes = build_hash_ring(spark, 7, 3).orderBy("node").collect()
    loads, [capacity] = Counter(row.shard for row in assignments), set(
        compute_shard_capacities(600, 7, 0.1)
    )
    assert (
        len(assignments) == 600
        and max(loads.values()) == capacity
        and any(row.shard != row.home_shard for row in assignments)
    )
    for row in assignments:
        start_index = bisect_left([node.point for node in nodes], row.at)
        probe_order = [
            node.home_shard for node in nodes[start_index:] + nodes[:start_index]
        ]
        assert row.home_shard == probe_order[0]
        assert all(
            loads[skipped_shard] == capacity
            for skipped_shard in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_a_shard_moves_few_keys_and_repartitioning_moves_none(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        assign_shards(keys_df, n).orderBy("doc_id").collect() for n in (10, 11)
    )
    assert_balanced_and_gapless(after, 11)
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after, strict=True))
        < 0.16 * 20_000
    )
    assert (
        assign_shards(keys_df.repartition(3), 10).orderBy("doc_id").collect() == before
    )


def test_handles_nulls_hot_key_and_conflicting_columns(spark, as_if_large):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id")] * 3,
        *[(7, "copy")] * 40,
        (7, "long " * 100_000),
    ]
    docs = with_conflicting_columns(
        create_text_df(spark, rows), "row", "rank", "size", "node", "position", "shard"
    )
    result = assign_shards(docs, 4)
    assignments = result.collect()
    assert_balanced_and_gapless(assignments, 4)
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert result.columns == [*docs.columns, "slot", "home_shard"] and {
        row["rank"] for row in assignments
    } == {"extra"}
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, n_rows):
    assignments = assign_shards(
        spark.range(n_rows).select(col("id").alias("doc_id")), 5
    ).collect()
    assert len(assignments) == n_rows
    assert_balanced_and_gapless(assignments, 5)
