"""Exact binning against ascending bin edges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when


def with_bin_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    get_edge: Callable[[Column], Column],
    n_edges: Column | int,
    max_edges: int,
) -> DataFrame:
    """Add a column counting the edges ``get_edge(1) <= ... <= get_edge(n_edges)`` at or below ``value``.

    Dividing by a bin width misassigns values that fall exactly on an edge, so this compares against the edges
    directly. The binary search is unrolled into projections to stay within codegen. The final generator blocks
    predicate pushdown, which would otherwise grow filter expressions severalfold at every step.
    """
    bin_index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_edges.bit_length())):
        probe = bin_index + (1 << power)
        df = df.withColumn(
            output_col,
            when((probe <= n_edges) & (get_edge(probe) <= value), probe).otherwise(
                bin_index
            ),
        )
    return df.withColumn(output_col, explode(array(bin_index)))
