from collections import Counter

import pytest

from stayward.functions.bounded import create_local_df
from stayward.llm.decontamination import (
    find_contained_items,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_contained_items_match_brute_force(spark, block_bytes):
    items = [
        generate_text(100 + seed, n, "bb")
        for seed, n in enumerate([2, 4, 5, 6, 14, 20, 37, 60, 300])
    ]
    texts = [*EDGE_CASE_TEXTS, *items]
    words = items[7].split()
    for seed, item in enumerate(items):
        variants = [
            item,
            item.title().replace(" ", ",\n"),
            apply_random_edits(item, 1, seed),
            " ".join(item.split()[2:]),
        ]
        texts += [
            f"{generate_text(seed, 7 * seed)} {variant} {generate_text(seed + 1, 300)}"
            for variant in variants
        ]
    texts.append(f"{generate_text(1, 60_000)} {items[4]}")
    texts.append(" ".join([*words[:30], generate_text(2, 500), *words[30:]]))
    docs = dict(enumerate(texts))
    benchmark = dict(enumerate([*items, None, "?!", "zu " * 40]))
    matches_df = find_contained_items(
        create_text_df(spark, docs.items()),
        create_local_df(spark, benchmark.items(), ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = brute_force.contained_items(docs, benchmark, 5, 0.8)
    assert {row[:2]: row.containment for row in matches_df.collect()} == expected
    assert {
        (len(texts) - 2, 4),
        (len(texts) - 1, 7),
    } <= expected.keys() and 0.8 in expected.values()


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark, any_size):
    item = generate_text(1, 20, "bb")
    clean_text = generate_text(2, 50)
    rows = [
        (1, item),
        (1, item),
        (1, clean_text),
        (None, f"{clean_text} {item}"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        create_text_df(spark, rows), "key", "row", "item_id", "containment"
    )
    benchmark = with_conflicting_columns(
        create_local_df(spark, [(None, item), (3, item), (3, item)], ITEM_SCHEMA),
        "doc_id",
    )
    flag_counts = Counter(
        row[:3] for row in flag_contaminated(docs, benchmark).collect()
    )
    assert flag_counts == {
        (1, True, 2): 2,
        (1, False, 0): 1,
        (None, True, 2): 1,
        (None, False, 0): 1,
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and {
        row[:2] for row in clean_df.collect()
    } == {(1, clean_text), (None, None)}


def test_empty_inputs_produce_no_matches(spark):
    assert (
        drop_contaminated(
            create_text_df(spark, [(1, "text")]),
            create_local_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 1
    )
    assert flag_contaminated(
        create_text_df(spark, []), create_local_df(spark, [(1, "text")], ITEM_SCHEMA)
    ).isEmpty()
