"""Tests for conversation selection and formatting. All messages are synthetic."""

import random
import re
from contextlib import redirect_stdout
from hashlib import sha256
from io import StringIO
from statistics import fmean

from stayward.functions.bounded import create_local_df
from stayward.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    format_paths,
    parse_turns,
)
from stayward.llm.reply_trees import select_best_paths, transcripts_to_paths
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_physical_plan

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"


def collect_texts_by_branch(paths_df):
    texts_by_branch = {}
    for row in sorted(paths_df.collect(), key=lambda row: row.turn):
        texts = texts_by_branch.setdefault((row.conv_id, row.branch), [])
        assert row.turn == len(texts)
        texts.append(row.text)
    return texts_by_branch


def test_best_paths_match_brute_force(spark, any_size):
    rng, rows, expected = random.Random(4), [], {}
    for conv_id, size in enumerate([1, 2, 9, 30, 40]):
        parents = [None, *[rng.randint(max(0, i - 3), i) for i in range(size - 1)]]
        scores, paths = [float(rng.randrange(3)) for _ in parents], []
        for message_id, parent_id in enumerate(parents):
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    "user",
                    str(message_id),
                    scores[message_id],
                )
            )
            paths.append([*([] if parent_id is None else paths[parent_id]), message_id])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -fmean(scores[message_id] for message_id in path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): list(map(str, path))
            for rank, path in enumerate(leaf_paths[:3], start=1)
        }
    assert (
        collect_texts_by_branch(
            select_best_paths(create_local_df(spark, rows, MESSAGE_SCHEMA), branches=3)
        )
        == expected
    )


def test_best_paths_handle_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, "assistant", "draft", 0.0),
        *[(1, 6, 5, "assistant", "final", 1.0)] * 2,
        (1, None, 6, "user", "no id", 9.0),
        *[(2, i, (i + 1) % 3, "user", "cycle", 0.0) for i in range(3)],
        (2, 3, 0, "user", "below the cycle", 0.0),
        (2, 4, 4, "user", "its own parent", 0.0),
        (None, 1, None, None, None, float("nan")),
        (None, 2, 1, "user", "no tree", 0.0),
    ]
    messages = with_conflicting_columns(
        create_local_df(spark, rows, MESSAGE_SCHEMA),
        "tree",
        "turn",
        "above",
        "branch",
        "version",
    )
    assert collect_texts_by_branch(select_best_paths(messages, 5)) == {
        (1, 1): ["orphan", "final"],
        (None, 1): [None, "no tree"],
    }


def test_formatting_escapes_delimiters_and_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "\n",
        "### assistant: ",
        ": ",
        "\\h",
        "\\b",
        "e",
        "c",
        "😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "a: b\\c</turn>\n", ""]
    input_turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
        for _ in range(299)
    ]
    input_turns.append(("assistant", "long " * 100_000))
    rows = [(i // 6, i % 6, role, text) for i, (role, text) in enumerate(input_turns)]
    formatted_df = format_paths(
        transcripts_to_paths(
            create_local_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
        )
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(formatted_df)
    )
    formatted_df = formatted_df.checkpoint()
    parsed = dict(
        formatted_df.select("conv_id", parse_turns(formatted_df.text)).collect()
    )
    assert [turn for conv_id in range(50) for turn in parsed[conv_id]] == input_turns
    for digest in compute_conversation_digests(formatted_df).collect():
        turns = parsed[digest.conv_id]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (
            digest.turns_sha256
            == sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest()
        )
        assert (digest.loss_chars, digest.loss_sha256) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


def test_preserves_tied_null_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 4, "assistant", "ok")] * 2,
    ]
    turns = with_conflicting_columns(
        create_local_df(spark, [*rows, (1, 2, None, None)], TURN_SCHEMA),
        "message_id",
        "score",
        "step",
        "end",
    )
    [row] = format_paths(transcripts_to_paths(turns)).collect()
    expected_turns = [
        "user: a",
        "user: b",
        ": ",
        "assistant: ok",
        "assistant: ok",
        "user: z",
    ]
    assert row.text == "".join(f"### {turn}</turn>\n" for turn in expected_turns)
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "ok",
        "ok",
    ]


def test_transcript_output_matches_linear_reply_tree(spark):
    turns, messages = [], []
    for conv_id, turn_numbers in [
        (1, [7]),
        (2, [-3, 0, 10, None]),
        (None, range(0, 40, 2)),
    ]:
        for i, turn in enumerate(turn_numbers):
            role_and_text = ("assistant" if i % 2 else "user", f"said {-i}")
            turns.append((conv_id, turn, *role_and_text))
            messages.append((conv_id, i, i - 1, *role_and_text, 0.0))
    transcript_rows = format_paths(
        transcripts_to_paths(create_local_df(spark, turns[::-1], TURN_SCHEMA))
    ).collect()
    tree_rows = format_conversations(
        create_local_df(spark, messages, MESSAGE_SCHEMA)
    ).collect()
    assert len(tree_rows) == 3 and sorted(transcript_rows, key=str) == sorted(
        tree_rows, key=str
    )


def test_transcript_text_is_shuffled_once(spark):
    turns = create_local_df(
        spark, [(1, 0, "user", "hello"), (1, 1, "assistant", "hi")], TURN_SCHEMA
    )
    formatted_df = format_paths(transcripts_to_paths(turns))
    with redirect_stdout(StringIO()) as explain_output:
        formatted_df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_output.getvalue()
    )
    assert sum("text#" in columns for columns in exchange_inputs) == 1
    assert not any("buf#" in columns for columns in exchange_inputs)


def test_empty_input_returns_no_conversations(spark):
    assert format_paths(
        transcripts_to_paths(create_local_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
    assert format_conversations(create_local_df(spark, [], MESSAGE_SCHEMA)).isEmpty()
