import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from stayward.functions.bounded import create_local_df
from stayward.llm.mixing import assign_cyclic_weights, mix, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_physical_plan

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"


def test_targets_are_capped_and_met_within_half_a_document(spark, any_size):
    sources = ["hot"] * 300 + ["Z"] * 40 + ["é"] * 3 + [""] * 20 + [None] * 30
    rows = [(i, source, "w " * (1 + i % 9)) for i, source in enumerate(sources)]
    rows += [(None, "hot", text) for text in EDGE_CASE_TEXTS] + [(999, "blank", None)]
    docs = create_local_df(spark, rows, SCHEMA)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)), fan_in=8).collect()
    expected_doc_sizes = [
        (doc_id, source, len(brute_force.words(text))) for doc_id, source, text in rows
    ]
    assert Counter(row[:3] for row in plan) == Counter(expected_doc_sizes)

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.compute_mix_targets(
        source_sizes, {"": 1, "Z": 2, "blank": 3, "hot": 1, "é": 2, None: 3}
    )
    assert targets["é"] == 3 * source_sizes["é"]
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 4.5
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )


def test_sampling_is_independent_of_document_length_and_partitioning(spark):
    text = repeat(lit("w "), when(col("id") % 2 == 0, 1).otherwise(20))
    docs = spark.range(8000).select(
        col("id").alias("doc_id"), lit("web").alias("source"), text.alias("text")
    )
    weights = create_local_df(spark, [("web", 1.0)], WEIGHTS)
    plan = sorted(plan_mix(docs, weights, budget_share=0.3).collect())
    for size in (1, 20):
        assert sum(
            row.copies for row in plan if row.size == size
        ) / 4000 == pytest.approx(0.3, abs=0.025)
    assert (
        sorted(plan_mix(docs.repartition(3), weights, budget_share=0.3).collect())
        == plan
    )


def test_mix_replicates_full_rows_according_to_plan(spark):
    rows = [(1, "rare", "a b c")] * 2 + [
        (2, "unlisted", "d " * 100_000),
        (3, "zero", "e"),
        (None, None, "f g"),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "unit", "row", "copies", "size", "weight"
    )
    weights = create_local_df(
        spark,
        [("rare", 1.0), ("rare", None), ("zero", float("nan")), (None, 2.0)],
        WEIGHTS,
    )
    mixed_df = mix(docs, weights)
    assert mixed_df.columns == docs.columns
    expected = {(1, "rare", "a b c", "extra"): 6, (None, None, "f g", "extra"): 3}
    assert Counter(row[:4] for row in mixed_df.collect()) == expected
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )


def test_empty_input_returns_empty_mix(spark):
    docs = create_local_df(spark, [], SCHEMA)
    assert mix(docs, assign_cyclic_weights(docs, (1, 2))).isEmpty()
