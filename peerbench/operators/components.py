"""Connected components for graphs of any diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step increases the edge count, and the number of
iterations grows only logarithmically with the size of the largest component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.operators.frames import explode_records
from peerbench.operators.joins import lookup
from peerbench.operators.skew import HotKeys
from peerbench.scratch import checkpoint, release, materialize


def link_to_first(
    memberships_df: DataFrame, node_column: str, group_column: str, output_column: str
) -> DataFrame:
    """Link each group's other members to its minimum node, which is added as `output_column`.

    This connects a group of n members with n - 1 edges instead of one edge per pair.
    `memberships_df` is read more than once and should be materialized or checkpointed.
    """
    min_nodes_df = (
        memberships_df.groupBy(group_column)
        .agg(F.min(node_column).alias(output_column), F.max(node_column).alias("_last"))
        .filter(F.col(output_column) != F.col("_last"))
        .drop("_last")
    )
    joined_df = lookup(
        memberships_df, min_nodes_df, [group_column], "inner", HotKeys(memberships_df)
    )
    return joined_df.filter(F.col(node_column) != F.col(output_column))


def connected_components(edges_df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node in its component."""
    current_df = materialize(
        edges_df.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
        .filter("node != root")
        .distinct()
    )
    while not _is_star_forest(current_df):
        previous_df = current_df
        current_df = materialize(_small_star(checkpoint(_large_star(current_df))))
        release(previous_df)
    return current_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = (F.col("node"), F.col("root"))
    return edges_df.select(
        explode_records(
            {"node": a, "neighbour": b} for a, b in (endpoints, endpoints[::-1])
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.expr("bool_or(neighbour < node)").alias("is_leaf"),
        )
        .filter("is_leaf AND degree > 1")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return lookup(edges_df, min_neighbours_df, ["root"], hot=HotKeys(edges_df)).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    new_src = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges_df, min_neighbours_df, ["node"], "inner")
        .select(new_src.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )
