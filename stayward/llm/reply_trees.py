"""Select the highest-scoring root-to-leaf paths of reply trees.

Paths are built by pointer jumping: each self-join doubles the path length, so depth ``d`` takes about log2(d) joins.
The joins carry only ids and scores, never texts or arrays, and no tree has to fit into a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lag,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from stayward.functions.expressions import number
from stayward.llm.columns import null_to_empty
from stayward.session import checkpoint

_MESSAGE_KEYS = ["tree", "message_id"]
_MAX_TURN = (1 << 63) - 1


def _deduplicate_messages(messages: DataFrame, *content_cols: str) -> DataFrame:
    version = struct(
        coalesce(number("score"), lit(0.0)).alias("score"), "parent_id", *content_cols
    )
    return (
        messages.filter(col("message_id").isNotNull())
        .select(struct("conv_id").alias("tree"), "message_id", version.alias("version"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.max("version").alias("version"))
        .select(*_MESSAGE_KEYS, "version.*")
    )


def _init_paths(messages: DataFrame) -> DataFrame:
    """Initialize a one-turn path for each message, with its parent id in ``above`` and an ``is_leaf`` flag."""
    parents = messages.select(
        "tree", col("parent_id").alias("message_id"), lit(True).alias("answered")
    ).distinct()
    return messages.join(parents, _MESSAGE_KEYS, "left").select(
        *_MESSAGE_KEYS,
        col("parent_id").alias("above"),
        "score",
        lit(1).cast("long").alias("n_turns"),
        col("answered").isNull().alias("is_leaf"),
    )


def _extend_paths_to_root(
    initial_paths: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Extend every path to its root. Also return jump tables: table ``k`` holds the ancestors ``2 ** k`` levels up.

    In a forest, every iteration completes at least one path. If an iteration completes none, only cycles remain.
    """
    ancestor, jump_tables = col("above"), []
    iterations = [checkpoint(initial_paths)]
    prev_n_pending = None
    n_pending = iterations[0].filter(ancestor.isNotNull()).count()
    while n_pending and n_pending != prev_n_pending:
        jump_tables.append(iterations[-1].filter(ancestor.isNotNull()))
        all_paths = reduce(
            DataFrame.unionByName,
            [paths.filter(ancestor.isNull()) for paths in iterations[:-1]],
            iterations[-1],
        )
        path = struct("above", "score", "n_turns")
        ancestor_paths = all_paths.select(
            "tree", col("message_id").alias("above"), path.alias("up")
        )
        extended_paths = (
            jump_tables[-1]
            .join(ancestor_paths, ["tree", "above"], "left")
            .select(
                *_MESSAGE_KEYS,
                "up.above",
                (col("score") + zeroifnull("up.score")).alias("score"),
                (col("n_turns") + zeroifnull("up.n_turns")).alias("n_turns"),
                "is_leaf",
            )
        )
        iterations.append(checkpoint(extended_paths))
        prev_n_pending = n_pending
        n_pending = iterations[-1].filter(ancestor.isNotNull()).count()
    return (
        reduce(DataFrame.unionByName, iterations).filter(ancestor.isNull()),
        jump_tables,
    )


def _with_ancestors(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf to one row per message on its path. The longest jumps are joined first, while the row count is low."""
    path_rows = leaves.withColumn("turn", col("n_turns") - 1)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = struct("message_id", "turn")
        ancestor = struct(
            col("above").alias("message_id"), (col("turn") - (1 << level)).alias("turn")
        )
        path_rows = (
            path_rows.join(
                jump_table.select(*_MESSAGE_KEYS, "above"), _MESSAGE_KEYS, "left"
            )
            .select("tree", "branch", "path_score", inline(array(current, ancestor)))
            .filter(col("turn") >= 0)
        )
    return path_rows


def _select_best_path_messages(edges: DataFrame, branches: int) -> DataFrame:
    """Return the messages on each tree's best paths, without text: ``tree, branch, path_score, message_id, turn``."""
    paths, jump_tables = _extend_paths_to_root(_init_paths(edges))
    rank_window = Window.partitionBy("tree").orderBy(
        desc("path_score"), desc("n_turns"), "message_id"
    )
    top_leaves = (
        paths.filter("is_leaf")
        .select(
            *_MESSAGE_KEYS,
            "n_turns",
            (col("score") / col("n_turns")).alias("path_score"),
        )
        .withColumn("branch", row_number().over(rank_window))
        .filter(col("branch") <= branches)
    )
    return _with_ancestors(top_leaves, jump_tables)


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns of each tree's top ``branches`` paths: ``conv_id, branch, path_score, turn, role, text``.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``. Paths are ranked by mean score to
    avoid length bias; ties are broken by the longer path and then by the lower leaf id. ``branch`` is
    the 1-based rank, and ``turn`` starts at 0 at the root.

    A message whose parent is null or missing is a root. A missing score is 0, and rows with a null ``conv_id`` form
    one tree. Duplicate message ids keep the highest-scoring row. Messages with a null id, and those in or
    descending from a cycle, are excluded. Other columns are ignored, and empty input returns an empty result.
    """
    path_messages = _select_best_path_messages(
        _deduplicate_messages(messages), branches
    )
    turns = path_messages.join(
        _deduplicate_messages(messages, "role", "text"), _MESSAGE_KEYS
    )
    return turns.select("tree.conv_id", "branch", "path_score", "turn", "role", "text")


def transcripts_to_paths(turns: DataFrame) -> DataFrame:
    """Convert linear transcripts (``conv_id, turn, role, text``) to the output format of ``select_best_paths``.

    Each turn replies to the previous one. Turn numbers are integers and may have gaps; nulls sort last. All rows are
    kept, and rows with the same number share an output ``turn``. The whole transcript is on its path, so no text has
    to be filtered out first. Texts are shuffled only once, by ``conv_id``, and matched to the path in that partition.
    """
    message_id = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    messages = turns.select("conv_id", message_id.alias("message_id"), "role", "text")
    edges = (
        messages.select(struct("conv_id").alias("tree"), "message_id")
        .repartition("tree")
        .distinct()
        .withColumn(
            "parent_id",
            lag("message_id").over(Window.partitionBy("tree").orderBy("message_id")),
        )
        .withColumn("score", lit(0.0))
    )
    path_step = struct("branch", "path_score", "turn").alias("step")
    return (
        messages.unionByName(
            _select_best_path_messages(edges, 1).select(
                "tree.conv_id", "message_id", path_step
            ),
            allowMissingColumns=True,
        )
        .repartition("conv_id")
        .withColumn(
            "place", F.max("step").over(Window.partitionBy("conv_id", "message_id"))
        )
        .filter(col("step").isNull())
        .select("conv_id", "place.*", "role", "text")
    )
