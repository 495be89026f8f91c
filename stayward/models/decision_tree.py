"""Tune the depth of an MLlib decision tree with a single fit for all depths.

A node's split does not depend on the maximum depth, so shallower trees can be derived by pruning the deepest one.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, from_json, get, lit

from stayward.functions.expressions import explode_records
from stayward.models.base import FEATURES, PROBABILITY, Fold, TrainingSet
from stayward.models.mllib import MLlibModel
from stayward.session import checkpoint, run_in_parallel, new_run_path, union_all

_LEAF_COLUMN = "_leaf"


def _load_tree_nodes(
    spark: SparkSession, tree: DecisionTreeClassificationModel
) -> dict[int, Row]:
    """Return the tree's nodes by id (the root is 0). PySpark only exposes node statistics in a saved model."""
    model_path = new_run_path(spark, "tree")
    tree.save(model_path)
    return {
        node.id: node for node in spark.read.parquet(f"{model_path}/data").collect()
    }


def _prune_to_depth(nodes: Mapping[int, Row], node: Row, depth: int) -> list[Row]:
    """Map each leaf under ``node``, left to right, to the node that replaces it after pruning to ``depth`` levels.

    As in an MLlib tree trained to that depth, a subtree whose leaves all predict one class collapses to a single leaf.
    """
    if node.leftChild < 0:
        return [node]
    leaves = _prune_to_depth(nodes, nodes[node.leftChild], depth - 1) + _prune_to_depth(
        nodes, nodes[node.rightChild], depth - 1
    )
    return (
        leaves
        if depth > 0 and len({leaf.prediction for leaf in leaves}) > 1
        else [node] * len(leaves)
    )


def _probability(nodes: Mapping[int, Row], depth: int) -> Column:
    leaf_probs = [
        leaf.impurityStats[1] / sum(leaf.impurityStats)
        for leaf in _prune_to_depth(nodes, nodes[0], depth)
    ]
    return get(
        from_json(lit(json.dumps(leaf_probs)), "array<double>"), col(_LEAF_COLUMN)
    )


def score_folds[S](
    fit: Callable[[TrainingSet, S, int], MLlibModel],
    folds: Sequence[Fold],
    settings: Sequence[S],
    seed: int,
) -> DataFrame:
    """Score each fold's held-out rows once per ``setting_no``. Settings differing only in ``maxDepth`` share a tree."""
    spark = folds[0].held_out.sparkSession
    roles = folds[0].training.roles
    passthrough_cols = [*roles.key, roles.label, "fold"]
    depths_by_setting = defaultdict(dict)
    for setting_no, setting in enumerate(settings):
        depths_by_setting[replace(setting, maxDepth=0)][setting_no] = setting.maxDepth

    def score_fold(task: tuple[Fold, S]) -> DataFrame:
        fold, base_setting = task
        depths = depths_by_setting[base_setting]
        model = fit(
            fold.training, replace(base_setting, maxDepth=max(depths.values())), seed
        )
        [tree] = model.pipeline.stages
        nodes = _load_tree_nodes(spark, tree)
        leaf_df = tree.setLeafCol(_LEAF_COLUMN).transform(
            model.preparation.with_vector(fold.held_out, FEATURES)
        )
        scores = explode_records(
            {PROBABILITY: _probability(nodes, depth), "setting_no": setting_no}
            for setting_no, depth in depths.items()
        )
        return checkpoint(
            leaf_df.select(*passthrough_cols, col(_LEAF_COLUMN).cast("int"))
        ).select(*passthrough_cols, scores)

    return union_all(
        run_in_parallel(
            spark,
            score_fold,
            product(folds, depths_by_setting),
            folds[0].training.fits_at_once,
        )
    )
