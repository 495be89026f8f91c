import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from stayward.functions.bounded import collect_bounded, prepare_lookup, create_local_df
from stayward.functions.ordering import (
    get_latest_per_group,
    build_top_k_filters,
    with_rank,
)
from stayward.functions.running import with_running_values
from tests import support
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with about half the rows in one group and about half the scores tied."""
    rng = random.Random(3)
    groups = ["hot", "hot", "hot", None, ""]
    rows = [
        (i, rng.choice([*groups, f"g{i % 40}"]), rng.choice([0.5, rng.random()]), i % 7)
        for i in range(3000)
    ]
    return create_local_df(
        spark, rows, "id int, group string, score double, amount bigint"
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_rank_matches_window_functions(any_size, skewed, by):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*by)
    expected = skewed.withColumns(
        {
            "rank": row_number().over(window.orderBy(*order_by)).cast("long"),
            "size": count("*").over(window),
        }
    )
    assert_same_rows(with_rank(skewed, order_by, by), expected.toArrow())


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_values_match_window_functions(any_size, skewed, by):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*by)
    expected = skewed.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy(*order_by)),
            "total_amount": F.sum("amount").over(window),
            "previous_id": lag("id").over(window.orderBy(*order_by)),
            "next_score": lead("score").over(window.orderBy(*order_by)),
        }
    )
    result = with_running_values(
        skewed,
        [-col("score"), "id"],
        by,
        sums=["amount"],
        previous=["id"],
        following=["score"],
    )
    assert_same_rows(result, expected.toArrow())


def test_rank_spreads_skewed_group_across_partitions(as_if_large, skewed):
    ranked_df = with_rank(skewed.filter(col("group") == "hot"), [desc("score"), "id"])
    partition_sizes = [
        size for _, size in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_running_sums_shuffle_rows_once_and_split_skewed_group(as_if_large, skewed):
    running_df = with_running_values(
        skewed, ["score", "id"], ["group"], sums=["amount"]
    )
    streamed_side, broadcast_side = get_physical_plan(running_df).split(
        "BroadcastExchange"
    )
    assert streamed_side.count("Exchange") == 1 and "partial_sum" in broadcast_side
    partition_sizes = [
        size for _, size in running_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def _assert_top_k_matches(df, records, k_values):
    ranked_ids = [
        key for key, _ in sorted(records, key=lambda record: (-record[1], record[0]))
    ]
    conditions = build_top_k_filters(
        df, "score", "id", [lambda _, k=k: k for k in k_values]
    )
    selected_ids = df.agg(
        *[collect_list(when(condition, col("id"))) for condition in conditions]
    ).first()
    assert [sorted(ids) for ids in selected_ids] == [
        sorted(ranked_ids[:k]) for k in k_values
    ]


def test_top_k_filters_break_ties_by_key(any_size, skewed):
    _assert_top_k_matches(
        skewed,
        skewed.select("id", "score").collect(),
        [0, 1, 2, 300, 1500, 2999, 3000, 4000],
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.sampled_from([0.0, -0.0, 0.25, 1.0]) | st.floats(0, 1), max_size=25))
def test_top_k_filters_match_sorted_order_for_every_k(spark, scores):
    records = list(enumerate(scores))
    _assert_top_k_matches(
        create_local_df(spark, records, "id int, score double"),
        records,
        range(len(scores) + 1),
    )


def test_latest_per_group_preserves_nulls(spark):
    df = create_local_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (None, 1, "x")],
        "key int, at int, value string",
    )
    assert set(get_latest_per_group(df, ["key"], ["at"]).collect()) == {
        (1, 2, None),
        (None, 1, "x"),
    }


def test_small_lookup_is_broadcast(skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(prepare_lookup(skewed.groupBy("group").count()), "group")
    )


def test_lookup_over_size_limit_is_not_broadcast(as_if_large, skewed):
    assert "Broadcast" not in get_physical_plan(
        skewed.join(prepare_lookup(skewed.groupBy("group").count()), "group")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", most=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), "rows", most=3)


def test_running_sum_plan_grows_logarithmically_with_partition_count(
    spark, as_if_large, skewed
):
    def count_comparisons(n_partitions):
        with support.settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            return get_physical_plan(
                with_running_values(skewed, ["id"], ["group"], sums=["amount"])
            ).count("CASE WHEN")

    small_plan_size = count_comparisons(4)
    large_plan_size = count_comparisons(16)
    assert 0 < small_plan_size < large_plan_size <= 2 * small_plan_size
