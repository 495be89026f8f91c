"""Connected components of an edge list (connect, shortcut and alter; Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from stayward.session import checkpoint, compute_num_tasks


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect each parent edge to the grandparent, and every other edge to the parents of its two endpoints."""
    src = col("node")
    dst = col("to")
    parent = col("parent")
    new_dst = coalesce("beyond", "to")
    new_src = when(dst == parent, src).otherwise(parent)
    return (
        edges.join(parents, "node")
        .join(parents.toDF("to", "beyond"), "to", "left")
        .filter(new_src != new_dst)
        .select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("to"),
            ((new_src != src) | (new_dst != dst)).alias("moved"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each non-root ``node`` with its component's smallest id as ``root``.

    The edge count never grows, and the iteration count is logarithmic in the component size. A high-degree
    node is partially aggregated before the shuffle, and AQE splits it as a skewed join key.
    """
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = checkpoint(
        non_loop_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("to")
        ).distinct()
    )
    n_changed = edges.count()
    n_tasks = compute_num_tasks(edges.sparkSession, n_changed)
    while n_changed:
        edges = edges.select("node", "to").coalesce(n_tasks)
        parents = checkpoint(
            edges.groupBy("node").agg(F.min("to").alias("parent")).coalesce(n_tasks)
        )
        edges = checkpoint(_contract_edges(edges, parents))
        n_changed = edges.filter("moved").count()
    return edges.groupBy("node").agg(F.min("to").alias("root"))


def with_component_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of each row's node. A node missing from ``components`` is its own root."""
    joined_df = df.join(components.toDF(node_col, "_root"), node_col, "left")
    return joined_df.withColumn(output_col, coalesce("_root", node_col)).drop("_root")
