"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

Points are sorted along a Z-order curve and packed into an R-tree: bounding boxes with a fixed number
of points, grouped recursively into parent boxes. A point's leaf box gives an upper bound on its search
radius, but the bound is very loose for outliers and at discontinuities of the curve. A beam search
from the root, with one join per level, therefore tightens the radius first. A second traversal then
visits every box that intersects the radius. Box occupancy stays balanced however the points are
clustered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    transform,
)

from sidelined.functions.arrays import constant_array
from sidelined.operators.joins import lookup_join, anti_join
from sidelined.operators.ordering import with_bucket, with_row_id
from sidelined.operators.rows import repartition_small_scan, top_per_key
from sidelined.storage import materialize

POINTS_PER_BOX = 32
TREE_FANOUT = 16
BEAM_WIDTH = 24
_Z_ORDER_BITS = 40
_MAX_BITS_PER_FEATURE = 12


def nearest_neighbours(
    points: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as (key, ``place``, ``neighbour``, Euclidean ``distance``).

    Keys must be unique and features finite. Ties are broken by the lower key. ``points`` is read twice.
    """
    # Among points with identical features, only those with the lowest keys can be selected as neighbours.
    indexed_points = materialize(
        top_per_key(points.select(key, *features), features, [key], k + 1, "place")
    )
    lowest_keys = indexed_points.where(col("place") <= k).withColumnRenamed(
        key, "neighbour"
    )
    duplicate_matches = lookup_join(
        anti_join(points.select(key, *features), indexed_points, [key]),
        lowest_keys,
        features,
        "inner",
    )

    candidates = find_neighbour_candidates(
        indexed_points.drop("place"), key, features, k
    ).where(col("neighbour") != col(key))
    nearest = top_per_key(candidates, [key], ["distance", "neighbour"], k, "place")
    return nearest.select(key, "place", "neighbour", "distance").union(
        duplicate_matches.select(key, "place", "neighbour", lit(0.0))
    )


def find_neighbour_candidates(
    points: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Pair each point with all points, including itself, within a radius known to contain ``k`` others."""
    leaf_size = max(POINTS_PER_BOX, k + 1)
    num_boxes = max(points.count() // leaf_size, 1)
    numbered = with_row_id(
        materialize(_with_z_order(points, features)), "_place", ["_curve", key], start=0
    )
    # Assign the remainder to the last box, so every box has enough points to bound the radius.
    leaf_box = least(expr(f"_place div {leaf_size}"), lit(num_boxes - 1))
    points = materialize(numbered.select(key, *features, leaf_box.alias("box")))

    # Represent each point as a zero-size bounding box.
    point_bounds = {
        f"{side}_{name}": col(name) for name in features for side in ("low", "high")
    }
    levels = [
        _build_bounding_boxes(
            points.withColumns({"item": col(key), **point_bounds}), features
        )
    ]
    while num_boxes > 1:
        parent_assignment = {"item": col("box"), "box": expr(f"box div {TREE_FANOUT}")}
        levels.append(
            _build_bounding_boxes(levels[-1].withColumns(parent_assignment), features)
        )
        num_boxes = math.ceil(num_boxes / TREE_FANOUT)

    leaf_distances = sort_array(
        transform("contents", lambda box: _distance_to_box(box, features))
    )
    queries = lookup_join(
        repartition_small_scan(points, "box"), levels[0], ["box"]
    ).select(
        key,
        *features,
        coalesce(get(leaf_distances, k), lit(math.inf)).alias("radius"),
        expr(f"box div {TREE_FANOUT ** (len(levels) - 1)}").alias("box"),
    )
    queries = repartition_small_scan(materialize(queries), key)

    def prune_to_beam(frontier: DataFrame) -> DataFrame:
        order_by = ["distance", _distance_to_centre(col("col"), features), "box"]
        return top_per_key(frontier, [key], order_by, max(BEAM_WIDTH, k + 1), "place")

    beam_bounds = _search_tree(queries, levels, features, prune_to_beam).where(
        col("place") == k + 1
    )
    refined = queries.join(beam_bounds.select(key, "distance"), key, "left")
    refined = materialize(
        refined.withColumn("radius", least("radius", "distance")).drop("distance")
    )
    return _search_tree(repartition_small_scan(refined, key), levels, features).select(
        key, col("box").alias("neighbour"), "distance"
    )


def _search_tree(
    queries: DataFrame,
    levels: Sequence[DataFrame],
    features: Sequence[str],
    prune: Callable | None = None,
) -> DataFrame:
    """Traverse the tree top-down to the points within each query's radius, returning their keys in ``box``."""
    frontier = queries
    for level in reversed(levels):
        children = lookup_join(
            frontier.select(*queries.columns), level, ["box"]
        ).select(*queries.columns, explode("contents"))
        frontier = children.withColumns(
            {"box": col("col.item"), "distance": _distance_to_box(col("col"), features)}
        )
        frontier = frontier.where(col("distance") <= col("radius"))
        frontier = prune(frontier) if prune else frontier
    return frontier


def _build_bounding_boxes(children: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per box, with its small list of children in ``contents`` and their enclosing bounds."""
    low_cols = [f"low_{name}" for name in features]
    high_cols = [f"high_{name}" for name in features]
    return materialize(
        children.groupBy("box").agg(
            collect_list(struct("item", *low_cols, *high_cols)).alias("contents"),
            *[F.min(name).alias(name) for name in low_cols],
            *[F.max(name).alias(name) for name in high_cols],
        )
    )


def _distance_to_box(box: Column, features: Sequence[str]) -> Column:
    """Return the minimum Euclidean distance from the row's point to a bounding box."""
    deltas = [
        greatest(
            box[f"low_{name}"] - col(name), col(name) - box[f"high_{name}"], lit(0.0)
        )
        for name in features
    ]
    return sqrt(sum(delta * delta for delta in deltas))


def _distance_to_centre(box: Column, features: Sequence[str]) -> Column:
    deltas = [
        (box[f"low_{name}"] + box[f"high_{name}"]) / 2 - col(name) for name in features
    ]
    return sqrt(sum(delta * delta for delta in deltas))


def _with_z_order(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the Z-order value as ``_curve``. Features are bucketed by quantile for robustness to outliers."""
    bits = min(_Z_ORDER_BITS // len(features), _MAX_BITS_PER_FEATURE)
    probabilities = constant_array((i / 2**bits for i in range(1, 2**bits)), "double")
    feature_quantiles = points.agg(
        *[percentile_approx(name, probabilities) for name in features]
    ).first()
    # Entry n is n with its bits spread out, ready to be interleaved with those of the other features.
    spread_bits = [
        sum((bucket >> bit & 1) << bit * len(features) for bit in range(bits))
        for bucket in range(2**bits)
    ]
    interleave_lookup = constant_array(spread_bits, "bigint")
    points = points.withColumn("_curve", lit(0))
    for name, quantiles in zip(features, feature_quantiles):
        points = with_bucket(points, "_cell", col(name), quantiles or [])
        points = points.withColumn(
            "_curve", 2 * col("_curve") + get(interleave_lookup, "_cell")
        )
    return points.drop("_cell")
