"""ML queries: each trains and saves a model, then reloads it for scoring."""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from sidelined.jobs.run import RunContext
from sidelined.learning import injury_chance, name_matcher, points, recovery, styles


def predict_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's points per fixture after gameweek 14."""
    return _train_and_score(spark, data_dir, points)


def predict_recovery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each injury from 2022 onward, training on injuries that ended before 2022."""
    return _train_and_score(spark, data_dir, recovery)


def predict_injury_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's probability of injury in 2022, training on earlier years."""
    return _train_and_score(spark, data_dir, injury_chance)


def learned_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability for each recently queued candidate pair of scraped and roster players."""
    return _train_and_score(spark, data_dir, name_matcher)


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each regular player to one of six playing style clusters."""
    return _train_and_score(spark, data_dir, styles)


def _train_and_score(
    spark: SparkSession, data_dir: str, model: ModuleType
) -> DataFrame:
    ctx = RunContext.in_scratch(spark, data_dir)
    model.train(ctx)
    return model.score(ctx)
