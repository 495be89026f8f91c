"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns virtual nodes on a hash ring, and a key maps to the next node clockwise. If that shard is full,
the key overflows clockwise to the first node whose shard has spare capacity. Placement depends only on the
number of keys per node, so overflow is resolved from those counts, whose size is bounded by the ring. The rows
themselves are shuffled once, to rank them in ring order.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from stayward.functions.expressions import DEFAULT_SEED, seeded_hash
from stayward.functions.ordering import with_rank
from stayward.llm.columns import create_literal_df
from stayward.session import checkpoint

RING_BITS = 62


@dataclass(frozen=True)
class _Placement:
    """Assignment of one node's keys with ranks ``first_rank`` to ``end_rank - 1`` to consecutive slots of a shard."""

    node: int
    first_rank: int
    end_rank: int
    shard: int
    first_slot: int


def _ring_point(seed: int, namespace: str, *values: Column | str) -> Column:
    return shiftrightunsigned(seeded_hash(seed, namespace, *values), 64 - RING_BITS)


def build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each ``node`` (numbered clockwise), its ``point`` and ``home_shard``. Adding shards never moves a point."""
    shard = (col("id") % n_shards).cast("int")
    replica = floor(col("id") / n_shards)
    points_df = spark.range(0, n_shards * virtual_nodes, 1, 1).select(
        shard.alias("home_shard"),
        _ring_point(seed, "node", shard, replica).alias("point"),
    )
    return points_df.withColumn(
        "node", row_number().over(Window.orderBy("point", "home_shard")) - 1
    )


def _with_home_shard(
    keys_df: DataFrame, nodes_df: DataFrame, n_nodes: int
) -> DataFrame:
    """Join each key to the next node clockwise. Bucketing the ring turns the range join into an equi-join."""
    shift = RING_BITS - n_nodes.bit_length()
    arcs_df = nodes_df.withColumn(
        "after", lag("point", default=-1).over(Window.orderBy("node"))
    )
    wraparound_df = nodes_df.agg(
        min_by("home_shard", "node").alias("home_shard"),
        lit((1 << RING_BITS) - 1).alias("point"),
        lit(0).alias("node"),
        F.max("point").alias("after"),
    )
    buckets_df = arcs_df.unionByName(wraparound_df).withColumn(
        "cell",
        explode(sequence(shiftright("after", shift), shiftright("point", shift))),
    )
    on_arc = (col("position") > col("after")) & (col("position") <= col("point"))
    return keys_df.join(
        broadcast(buckets_df), (shiftright("position", shift) == col("cell")) & on_arc
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard. With zero slack, the capacities sum to exactly ``n_rows``."""
    if slack:
        return [ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _plan_placements(
    node_shards: Sequence[int], key_counts: Mapping[int, int], capacities: Sequence[int]
) -> Iterator[_Placement]:
    """Assign keys to their home shard up to its capacity, then move the overflow clockwise.

    Two passes around the ring suffice, because by then each pending key has been offered to every shard.
    """
    loads = [0] * len(capacities)

    def fill_shard(
        pending: deque[tuple[int, range]], shard: int
    ) -> Iterator[_Placement]:
        while pending and (free_slots := capacities[shard] - loads[shard]):
            node, ranks = pending.popleft()
            assigned = ranks[:free_slots]
            remaining = ranks[free_slots:]
            if assigned:
                yield _Placement(
                    node, assigned.start, assigned.stop, shard, loads[shard]
                )
            loads[shard] += len(assigned)
            if remaining:
                pending.appendleft((node, remaining))

    node_queues = [
        deque([(node, range(1, key_counts.get(node, 0) + 1))])
        for node in range(len(node_shards))
    ]
    for node_queue, shard in zip(node_queues, node_shards, strict=True):
        yield from fill_shard(node_queue, shard)
    overflow = deque()
    for node_queue, shard in zip(node_queues, node_shards, strict=True):
        overflow.extend(node_queue)
        yield from fill_shard(overflow, shard)
    for shard in node_shards:
        yield from fill_shard(overflow, shard)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 within the shard) and ``home_shard`` (the shard before overflow).

    No shard exceeds ``1 + slack`` times the mean row count, rounded up; with zero slack, row counts differ by at
    most one. Adding a shard reassigns roughly that shard's share of the rows, plus part of the overflow.

    Every row gets a unique slot. Null keys are hashed like any other key. Rows with duplicate keys map to the same
    node, are ordered by a content hash, and overflow like other rows. Empty input returns an empty DataFrame.
    Existing columns with the three names above are overwritten.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs at least one shard and one virtual node, and no negative slack."
        )
    spark = df.sparkSession
    nodes_df = checkpoint(build_hash_ring(spark, n_shards, virtual_nodes, seed))
    node_shards = [
        node.home_shard
        for node in nodes_df.orderBy("node").select("home_shard").collect()
    ]
    keys_df = df.select(
        struct("*").alias("row"), _ring_point(seed, "key", key).alias("position")
    )
    home_shard_df = _with_home_shard(keys_df, nodes_df, len(node_shards)).select(
        "row",
        "position",
        "node",
        "home_shard",
        xxhash64(to_json("row")).alias("content"),
    )
    ranked_df = with_rank(home_shard_df, ["position", "content"], by=["node"])
    key_counts = dict(ranked_df.groupBy("node").count().collect())
    placements_df = create_literal_df(
        spark,
        map(
            asdict,
            _plan_placements(
                node_shards,
                key_counts,
                compute_shard_capacities(sum(key_counts.values()), n_shards, slack),
            ),
        ),
        "node int, first_rank bigint, end_rank bigint, shard int, first_slot bigint",
    )
    rank = col("rank")
    in_rank_range = (rank >= col("first_rank")) & (rank < col("end_rank"))
    assigned_df = ranked_df.join(broadcast(placements_df), "node").filter(in_rank_range)
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("first_slot") + rank - col("first_rank"))
        .withField("home_shard", col("home_shard"))
    )
    return assigned_df.select(row.alias("row")).select("row.*")
