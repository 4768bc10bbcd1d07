"""Distributed connected components for large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.operators.frames import stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has columns ``node`` and ``parent``, with ``parent < node``. Roots are omitted
    from the output.

    Each iteration redirects a node's edge to its smallest parent to that parent's smallest parent,
    and moves its other edges up to merge the trees. This is the connect, shortcut and alter
    scheme of S. Liu and R. Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components" (2019): the edge count never grows, and path lengths halve every iteration. Both
    sides of each join are materialized so adaptive query execution can split the skewed partitions
    of high-degree nodes.
    """
    edges_df = stored(edges_df, "links")
    while True:
        parents_df = stored(_find_min_parents(edges_df), "parents")
        if parents_df.filter("NOT is_settled").isEmpty():
            return parents_df.selectExpr("node", "own AS root")
        grandparents_df = parents_df.selectExpr("node AS parent", "own AS above")
        joined_df = edges_df.join(parents_df, "node").join(
            grandparents_df, "parent", "left"
        )
        endpoints = "if(parent = own, node, own), coalesce(above, parent)"
        updated_df = joined_df.selectExpr(
            f"greatest({endpoints}) AS node", f"least({endpoints}) AS parent"
        )
        edges_df = stored(updated_df.filter("node != parent"), "links")


def _find_min_parents(edges_df: DataFrame) -> DataFrame:
    """Find each node's smallest parent (``own``). ``is_settled`` marks single-parent leaves."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, bigint(NULL)) AS (node, parent)"
    )
    is_settled = F.expr(
        "min(parent) = max(parent) AND count(parent) = count(*) AS is_settled"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("parent").alias("own"), is_settled
    )
    return nodes_df.filter("own IS NOT NULL")
