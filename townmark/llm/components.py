"""Compute connected components without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from townmark.operators.joins import join_many_to_one
from townmark.sources.scratch import materialize


def _orient_edges(edges_df: DataFrame, *extra_columns: str) -> DataFrame:
    endpoints = "node", "parent"
    oriented = greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    return edges_df.filter(col("node") != col("parent")).select(
        *oriented, *extra_columns
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in a two-column edge list.

    A component's root is its minimum node. Each iteration redirects the edge to a node's minimum
    parent to its grandparent (pointer jumping), and moves its other edges to the parents of their
    endpoints. The edge count never grows, path lengths halve, and the join distributes the edges
    of high-degree nodes across tasks. Each iteration is materialized.
    """
    edges_df = materialize(_orient_edges(edges_df.toDF("node", "parent")).distinct())
    while True:
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        joined_df = join_many_to_one(edges_df, min_parents_df, ["node"])
        joined_df = join_many_to_one(
            joined_df, min_parents_df.toDF("parent", "grandparent"), ["parent"]
        )
        is_min_parent = col("parent") == col("lowest")
        updated_df = joined_df.select(
            when(is_min_parent, col("node")).otherwise(col("lowest")).alias("node"),
            coalesce("grandparent", "parent").alias("parent"),
            (~is_min_parent | col("grandparent").isNotNull()).alias("moved"),
        )
        grouped_edges = _orient_edges(updated_df, "moved").groupBy("node", "parent")
        edges_df = materialize(grouped_edges.agg(bool_or("moved").alias("moved")))
        if edges_df.filter("moved").isEmpty():
            return edges_df.select("node", col("parent").alias("root"))
