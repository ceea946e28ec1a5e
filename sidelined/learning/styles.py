"""Cluster regular players into playing styles using k-means on standardised per-90-minute features."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from sidelined.jobs.run import RunContext
from sidelined.learning.models import (
    MAX_ITERATIONS,
    report_metrics,
    require_convergence,
)
from sidelined.plans.players import PROFILE_FEATURES, playing_profiles
from sidelined.storage import materialize

SCALING = "model_style_scaling"
CENTRES = "model_style_centres"
QUALITY = "quality_player_styles"
STYLES = "player_styles"

STYLE_COUNT = 6
# The fit has converged when no centre moves by more than this many standard deviations.
_TOLERANCE = 0.01


def train(
    run: RunContext, styles: int = STYLE_COUNT, max_iterations: int = MAX_ITERATIONS
) -> None:
    """Publish the feature means and standard deviations, the standardised cluster centres and training metrics.

    Raises an error if the fit does not converge within ``max_iterations``.
    """
    profiles_df = materialize(playing_profiles(run.sources["gameweeks"]))
    with run.warehouse.transaction() as transaction:
        feature_stats = transaction.replace(
            SCALING, profiles_df.agg(*map(_mean_and_stddev, PROFILE_FEATURES))
        ).first()
        centres, iterations = _fit_centres(
            profiles_df, feature_stats, styles, max_iterations
        )
        metrics = {
            "styles": len(centres),
            "iterations": iterations,
            "fitted": float(iterations > 0),
        }
        report_metrics(transaction, QUALITY, metrics)
        style_ids = pa.array(range(1, len(centres) + 1), pa.int32())
        centres_table = pa.table(
            {"style": style_ids, "centre": pa.array(centres, pa.list_(pa.float64()))}
        )
        transaction.replace(CENTRES, run.spark.createDataFrame(centres_table))


def score(run: RunContext) -> DataFrame:
    """Assign each regular player to the nearest cluster centre and publish the resulting styles."""
    with run.warehouse.transaction() as transaction:
        profiles_df = _standardise(
            playing_profiles(run.sources["gameweeks"]),
            transaction.read(SCALING).first(),
        )
        distances = [
            struct(_squared_distance(centre), lit(style).alias("style"))
            for style, centre in transaction.read(CENTRES).collect()
        ]
        nearest_style = array_min(array(*distances))["style"]
        return transaction.replace(
            STYLES,
            profiles_df.select("player_id", "minutes", nearest_style.alias("style")),
        )


def _fit_centres(
    profiles_df: DataFrame, feature_stats: Row, styles: int, max_iterations: int
) -> tuple[list[list[float]], int]:
    if not any(stats["deviation"] for stats in feature_stats):
        # K-means needs at least two distinct profiles, so fall back to a single cluster.
        return [[0.0] * len(PROFILE_FEATURES)], 0
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features")
    features_df = assembler.transform(_standardise(profiles_df, feature_stats))
    model = KMeans(k=styles, seed=0, maxIter=max_iterations, tol=_TOLERANCE).fit(
        features_df
    )
    require_convergence(model.summary.numIter, max_iterations)
    return (
        sorted(centre.tolist() for centre in model.clusterCenters()),
        model.summary.numIter,
    )


def _mean_and_stddev(name: str) -> Column:
    # Rounding error can give a constant feature a tiny standard deviation, which scaling would amplify.
    stddev = when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
    return struct(avg(name).alias("mean"), stddev.alias("deviation")).alias(name)


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (col(name) - coordinate) ** 2
        for name, coordinate in zip(PROFILE_FEATURES, centre)
    )


def _standardise(profiles_df: DataFrame, feature_stats: Row) -> DataFrame:
    def z_score(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    return profiles_df.withColumns({name: z_score(name) for name in PROFILE_FEATURES})
