"""Solve a linear system with one equation per graph node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sidelined.errors import SidelinedError
from sidelined.operators.joins import lookup_join
from sidelined.storage import IterationCheckpoints

MAX_ITERATIONS = 1_000
# Absolute tolerance, needed because a value of 0 can never satisfy a relative tolerance.
_EPSILON = 1e-9
_STATE_COLUMNS = ("diagonal", "value", "residual", "direction", "direction_effect")


def solve_on_graph(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    anchor: float,
    anchor_weight: float,
    relative_error: float,
) -> DataFrame:
    """Solve for the ``value`` of each ``node``: a weighted mean of its neighbours and ``anchor``, plus a source term.

    ``nodes`` has (``node``, ``degree``, ``push``), where ``degree`` is the sum of the node's edge weights and
    ``push`` is the source term. ``edges`` has (``src``, ``dst``, ``weight``) in both directions. For every node:

        value * (degree + anchor_weight) = anchor * anchor_weight + sum(weight * neighbour's value) + push

    Uses the Chronopoulos-Gear conjugate gradient method, which needs one join and one reduction per iteration
    and far fewer iterations than repeated averaging. Each value's error is at most the largest residual
    divided by ``anchor_weight``, so the error bound is guaranteed.
    """
    state = nodes.select(
        "node",
        (col("degree") + float(anchor_weight)).alias("diagonal"),
        lit(float(anchor)).alias("value"),
        col("push").cast("double").alias("residual"),
        lit(0.0).alias("direction"),
        lit(0.0).alias("direction_effect"),
    )
    preconditioned_residual = col("residual") / col("diagonal")
    prev_norm_sq = step_size = None
    checkpoints = IterationCheckpoints()
    for _ in range(MAX_ITERATIONS):
        state = checkpoints.store(_with_residual_product(state, edges))
        norm_sq, curvature, max_abs_residual, min_abs_value = state.agg(
            F.sum(col("residual") * preconditioned_residual),
            F.sum(col("effect") * preconditioned_residual),
            F.max(F.abs("residual")),
            F.min(F.abs("value")),
        ).first()
        error_bound = (max_abs_residual or 0.0) / anchor_weight
        if error_bound <= _EPSILON or error_bound <= relative_error * (
            min_abs_value - error_bound
        ):
            return state.select("node", "value")

        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        step_size = norm_sq / (
            curvature - (beta * norm_sq / step_size if step_size else 0.0)
        )
        prev_norm_sq = norm_sq
        direction = preconditioned_residual + beta * col("direction")
        direction_product = col("effect") + beta * col("direction_effect")
        state = state.select(
            "node",
            "diagonal",
            (col("value") + step_size * direction).alias("value"),
            (col("residual") - step_size * direction_product).alias("residual"),
            direction.alias("direction"),
            direction_product.alias("direction_effect"),
        )
    raise SidelinedError(
        f"no solution within {MAX_ITERATIONS} steps; do the edges run in both directions?"
    )


def _with_residual_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``effect``, the product of the system matrix and the Jacobi-preconditioned residual."""
    preconditioned = state.select(
        "node", (col("residual") / col("diagonal")).alias("correction")
    )
    neighbour_terms = lookup_join(
        edges, preconditioned, {"dst": "node"}, "inner"
    ).select(
        col("src").alias("node"), (-col("weight") * col("correction")).alias("effect")
    )
    terms = state.withColumn("effect", col("residual")).unionByName(
        neighbour_terms, allowMissingColumns=True
    )
    return terms.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "effect")]
    )
