"""Connected components and shortest path lengths, computed with iterative joins.

Each iteration uses only aggregations and lookup joins, so even a node with a third of all edges is
never collected into one task. Each iteration is checkpointed, so losing an executor costs at most
one iteration. Checkpoints are deleted once they are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from sidelined.operators.joins import lookup_join
from sidelined.storage import IterationCheckpoints, materialize, release, row_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by undirected (``src``, ``dst``) edges.

    A component is labelled with one of its nodes. Each iteration relabels every node with the
    lowest-hash node among itself and its neighbours, then drops edges whose endpoints share a label.
    Reseeding the hash contracts any graph by a constant factor per iteration, so even a long chain
    needs only O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_mappings = []
    checkpoints = IterationCheckpoints()
    edges = checkpoints.store(_deduplicate_edges(edges))
    while row_count(edges):
        labels = materialize(_min_hash_neighbours(edges, seed=len(label_mappings)))
        for endpoint in ("src", "dst"):
            edges = (
                lookup_join(edges, labels, {endpoint: "node"})
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = checkpoints.store(_deduplicate_edges(edges))
        label_mappings.append(labels)

    # No edges remain, so this starts empty. Compose the mappings in reverse to resolve the final labels.
    components = edges.select(col("src").alias("node"), col("dst").alias("component"))
    for labels in reversed(label_mappings):
        joined = lookup_join(
            labels,
            components.withColumnRenamed("component", "_final"),
            {"component": "node"},
        )
        components = joined.select(
            "node", coalesce("_final", "component").alias("component")
        )
    components = checkpoints.store(components)
    release(*label_mappings)
    return components


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``component``: the lowest-hash node among itself and its neighbours."""
    symmetric_edges = edges.union(edges.select("dst", "src"))
    src_hash = xxhash64(lit(seed), "src")
    dst_hash = xxhash64(lit(seed), "dst")
    min_hash_node = min_by(
        when(src_hash < dst_hash, col("src")).otherwise(col("dst")),
        least(src_hash, dst_hash),
    )
    return symmetric_edges.groupBy(col("src").alias("node")).agg(
        min_hash_node.alias("component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return normalized.where(col("src") != col("dst")).distinct()


def shortest_path_lengths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` reachable from a root via directed (``src``, ``dst``) edges.

    A known distance is represented as an edge with a null ``src``. Each iteration relaxes all edges,
    until no distance improves. It also shortcuts every node with in-degree 1, which halves the length
    of chains, so a long run of "next page" links does not cost one iteration per page.
    """
    null_src = lit(None).cast(edges.schema["src"].dataType)
    root_paths = roots.select(
        null_src.alias("src"), col("node").alias("dst"), lit(0).alias("hops")
    )
    edge_paths = edges.where(col("src") != col("dst")).select(
        "src", "dst", lit(1).alias("hops")
    )
    paths = root_paths.unionByName(edge_paths).withColumn(
        "hops", col("hops").cast("bigint")
    )
    checkpoints = IterationCheckpoints()
    while True:
        paths = checkpoints.store(_extend_paths(paths))
        if paths.where("_improved").isEmpty():
            return paths.where(col("src").isNull()).select(
                col("dst").alias("node"), "hops"
            )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Run one iteration and return the shortest path per (``src``, ``dst``) with an ``_improved`` flag."""
    is_root_path = col("src").isNull()
    incoming = paths.groupBy(col("dst").alias("node")).agg(
        F.min(when(is_root_path, col("hops"))).alias("_distance"),
        count("src").alias("_ways_in"),
        F.max("src").alias("_via"),
        F.max(when(~is_root_path, col("hops"))).alias("_via_hops"),
    )

    def build_path(
        condition: Column, src: Column, prefix_hops: Column, is_new: bool
    ) -> Column:
        hops = (prefix_hops + col("hops")).alias("hops")
        return when(
            condition, struct(src.alias("src"), hops, lit(is_new).alias("_new"))
        )

    # Each path is handled according to its source's in-degree. At zero, it is no longer needed and is dropped.
    retained = build_path(
        is_root_path | (col("_ways_in") > 1), col("src"), lit(0), is_new=False
    )
    shortcut = build_path(
        col("_ways_in") == 1, col("_via"), col("_via_hops"), is_new=False
    )
    relaxed = build_path(
        col("_distance").isNotNull(), lit(None), col("_distance"), is_new=True
    )
    candidates = lookup_join(paths, incoming, {"src": "node"}).select(
        "dst", inline(array(retained, shortcut, relaxed))
    )
    min_hops = F.min("hops")
    previous_min_hops = F.min(when(~col("_new"), col("hops")))
    return (
        candidates.where(col("hops").isNotNull() & ~col("src").eqNullSafe(col("dst")))
        .groupBy("src", "dst")
        .agg(
            min_hops.alias("hops"),
            (~min_hops.eqNullSafe(previous_min_hops)).alias("_improved"),
        )
    )
