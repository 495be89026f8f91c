"""Format conversations as training text with a loss mask.

Each turn is rendered as ``### role: text</turn>`` followed by a newline. Delimiters inside roles and texts are
escaped, so a message cannot inject a turn and the format round-trips losslessly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from stayward.llm.columns import null_to_empty
from stayward.llm.reply_trees import select_best_paths

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLES = ("assistant",)

# Escape sequence for each reserved string. Order matters: the backslash is escaped first and unescaped last.
TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
ROLE_ESCAPES = TEXT_ESCAPES | {":": r"\c"}


def escape(value: Column, escapes: Mapping[str, str] = TEXT_ESCAPES) -> Column:
    for reserved, escaped in escapes.items():
        value = replace(value, lit(reserved), lit(escaped))
    return value


def unescape(value: Column, escapes: Mapping[str, str] = TEXT_ESCAPES) -> Column:
    for reserved, escaped in reversed(escapes.items()):
        value = replace(value, lit(escaped), lit(reserved))
    return value


def format_conversations(
    messages: DataFrame,
    n_branches: int = 1,
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """Apply ``format_paths`` to each tree's best paths. See ``reply_trees.select_best_paths`` for malformed trees."""
    return format_paths(select_best_paths(messages, n_branches), trained_roles)


def format_paths(
    paths: DataFrame, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Format each path from ``reply_trees`` as one row: ``conv_id, branch, path_score, text, loss_spans``.

    ``loss_spans`` holds the 0-based ``start`` and the ``length``, in code points of ``text``, of each message from
    ``trained_roles``. A null role or text is rendered as empty, and rows with the same turn are ordered by role
    and then text. Nothing is truncated, so row size grows with conversation length.
    """
    turns = paths.withColumns(
        {"role": null_to_empty("role"), "text": null_to_empty("text")}
    )
    header = concat(lit(TURN_START), escape(col("role"), ROLE_ESCAPES), lit(ROLE_END))
    body = escape(col("text"))
    turn_window = Window.partitionBy("conv_id", "branch").orderBy(
        "turn", "role", "text"
    )
    turn_length = length(header) + length(body) + len(TURN_END)
    turns = turns.withColumn(
        "end",
        F.sum(turn_length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    start = (col("end") - len(TURN_END) - length(body)).cast("int")
    span = struct(start.alias("start"), length(body).alias("length"))
    formatted_turn = struct(
        "end", concat(header, body, lit(TURN_END)).alias("text"), "span"
    )
    return (
        turns.withColumn("span", when(col("role").isin(*trained_roles), span))
        .groupBy("conv_id", "branch")
        .agg(
            F.max("path_score").alias("path_score"),
            sort_array(collect_list(formatted_turn)).alias("pieces"),
        )
        .select(
            "conv_id",
            "branch",
            "path_score",
            concat_ws("", "pieces.text").alias("text"),
            array_compact("pieces.span").alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, ROLE_END, 1)
        role = substr(header, lit(len(TURN_START) + 1))
        body = substr(turn, length(header) + len(ROLE_END) + 1)
        return struct(
            unescape(role, ROLE_ESCAPES).alias("role"), unescape(body).alias("text")
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""
    return concat_ws(
        "",
        transform(
            spans,
            lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
        ),
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests for validation against the source."""
    parsed_df = formatted_df.select(
        "conv_id",
        "branch",
        parse_turns(col("text")).alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "branch",
    )
