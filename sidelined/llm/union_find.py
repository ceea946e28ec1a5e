"""Connected components via union-find over an edge table, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from sidelined.llm.corpus import materialize_step
from sidelined.operators.joins import lookup_join
from sidelined.storage import release


def roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node connected to it by the undirected (``a``, ``b``) edges.

    Roots themselves are omitted. In each iteration, a node's parent is its smallest neighbour. The edge to the
    parent is redirected to the grandparent (path halving), and every other edge is moved to the parents of its
    endpoints (union), so long chains shrink geometrically. Each iteration is materialized and uses only
    aggregations and lookup joins, so a high-degree node's edges are never collected in one task.
    """
    edges = materialize_step(
        _canonicalize_edges(input_edges, col("a"), col("b"), moved=lit(True))
    )
    while not edges.where("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = lookup_join(edges, parents, ["node"])
        joined = lookup_join(
            joined, parents.withColumnRenamed("parent", "above"), {"root": "node"}
        )
        is_tree_edge = col("root") == col("parent")
        src = when(is_tree_edge, col("node")).otherwise(col("parent"))
        moved = ~is_tree_edge | col("above").isNotNull()
        edges, prev_edges = (
            materialize_step(
                _canonicalize_edges(joined, src, coalesce("above", "root"), moved)
            ),
            edges,
        )
        release(prev_edges)
    return edges.select("node", "root")


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and deduplicate."""
    edges = df.select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("root"),
        moved.alias("moved"),
    )
    return (
        edges.where("node <> root")
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
