"""Forecast each player's mean points per upcoming fixture, for use in the player dimension.

Training uses a time-based split: features come from the earlier gameweeks, and labels are the mean
points in the last few. Scoring uses features computed over the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from sidelined.functions.numbers import finite_or_zero, or_zero
from sidelined.jobs.run import RunContext
from sidelined.learning.models import LinearModel, fit_regression, report_metrics
from sidelined.plans.players import get_latest_match_rows
from sidelined.storage import materialize

MODEL = "model_player_points"
QUALITY = "quality_player_points"
PREDICTIONS = "stage_predictions"

LAST_KNOWN_GAMEWEEK = 14
TARGET_GAMEWEEKS = 4
RECENT_GAMEWEEKS = 3

_AVERAGED_COLUMNS = ("total_points", "minutes", "ict_index", "bps", "value")
FEATURES = (*_AVERAGED_COLUMNS, "recent_minutes")


def train(run: RunContext, last_known_gameweek: int = LAST_KNOWN_GAMEWEEK) -> None:
    """Train the model on gameweeks up to and including ``last_known_gameweek`` and publish it.

    A short history is split at its midpoint. If that leaves fewer than two distinct labels, as with one
    gameweek, the model falls back to each player's historical mean and is stored with ``fitted=False``.
    """
    history = materialize(
        _get_scored_rows(
            run.sources["gameweeks"].where(col("round") <= last_known_gameweek)
        )
    )
    first_gameweek, last_gameweek = (
        gameweek or 0
        for gameweek in history.agg(F.min("round"), F.max("round")).first()
    )
    split_gameweek = max(
        last_gameweek - TARGET_GAMEWEEKS, (first_gameweek + last_gameweek) // 2
    )
    feature_rows = history.where(col("round") <= split_gameweek)
    label_rows = history.where(col("round") > split_gameweek)
    model = fit_regression(
        _build_features(feature_rows, split_gameweek).join(
            _build_labels(label_rows), "player_id"
        ),
        FEATURES,
    )
    if not model.fitted:
        model = LinearModel(0.0, {"total_points": 1.0}, fitted=False)
    with run.warehouse.transaction() as transaction:
        model.store(transaction, MODEL)


def score(run: RunContext, last_known_gameweek: int = LAST_KNOWN_GAMEWEEK) -> DataFrame:
    """Publish the predictions and their RMSE on any later gameweeks, with the overall mean as a baseline."""
    gameweeks = run.sources["gameweeks"]
    history = gameweeks.where(col("round") <= last_known_gameweek)
    player_features = materialize(
        _build_features(
            _get_scored_rows(history), history.agg(F.max("round")).first()[0] or 0
        )
    )
    overall_mean = player_features.agg(
        try_divide(F.sum(col("total_points") * col("fixtures")), F.sum("fixtures"))
    )
    with run.warehouse.transaction() as transaction:
        predicted_points = F.round(
            LinearModel.load(transaction, MODEL).value(), 6
        ).alias("predicted_points")
        predictions = transaction.replace(
            PREDICTIONS, player_features.select("player_id", predicted_points)
        )
        holdout = predictions.join(
            _build_labels(
                _get_scored_rows(gameweeks.where(col("round") > last_known_gameweek))
            ),
            "player_id",
        )
        metrics = holdout.agg(
            count("*").alias("players"),
            sqrt(avg((col("label") - col("predicted_points")) ** 2)).alias("rmse"),
            sqrt(avg((col("label") - overall_mean.first()[0]) ** 2)).alias(
                "baseline_rmse"
            ),
        )
        report_metrics(transaction, QUALITY, metrics.first().asDict())
    return predictions


def _get_scored_rows(gameweeks: DataFrame) -> DataFrame:
    return get_latest_match_rows(gameweeks, "round", *_AVERAGED_COLUMNS).dropna(
        subset="total_points"
    )


def _build_features(rows: DataFrame, last_gameweek: int) -> DataFrame:
    means = [
        avg(when(col(name).isNotNull(), finite_or_zero(col(name))))
        for name in _AVERAGED_COLUMNS
    ]
    recent_minutes = avg(
        when(col("round") > last_gameweek - RECENT_GAMEWEEKS, col("minutes"))
    )
    feature_aggs = [
        or_zero(mean).alias(name)
        for name, mean in zip(FEATURES, [*means, recent_minutes])
    ]
    return rows.groupBy("player_id").agg(count("*").alias("fixtures"), *feature_aggs)


def _build_labels(rows: DataFrame) -> DataFrame:
    return rows.groupBy("player_id").agg(avg("total_points").alias("label"))
