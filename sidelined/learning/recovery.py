"""Predict injury recovery time in days.

The prediction is the median duration for the injury kind, which minimises the mean absolute error. Rare
kinds are shrunk towards the global median, and unseen kinds fall back to it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
)

from sidelined.jobs.run import RunContext
from sidelined.learning.models import report_metrics
from sidelined.operators.joins import lookup_join
from sidelined.plans.episodes import (
    EPISODE_KEY,
    duration_days,
    build_episodes,
    injury_kind,
)
from sidelined.storage import materialize

MODEL = "model_recovery_days"
QUALITY = "quality_recovery_days"
PREDICTIONS = "recovery_predictions"

CUTOFF = date(2022, 1, 1)
# Weight of the global median in the shrinkage estimate, as a pseudo-count of episodes.
PRIOR_EPISODES = 0.5


def train(run: RunContext, cutoff: date = CUTOFF) -> None:
    """Publish the predicted ``days`` per ``injury_kind``. The row with a null kind holds the global median."""
    train_df = build_episodes(run.sources["raw_injuries"]).where(
        duration_days().isNotNull() & (col("date_until") < cutoff)
    )
    medians_df = materialize(
        train_df.select(
            injury_kind().alias("injury_kind"), duration_days().alias("days")
        )
        .rollup("injury_kind")
        .agg(
            count("*").alias("episodes"),
            percentile_approx("days", 0.5).cast("double").alias("days"),
        )
    )
    # Durations vary multiplicatively, so apply shrinkage to the ratio of the medians.
    shrinkage = PRIOR_EPISODES / (col("episodes") + PRIOR_EPISODES)
    smoothed_days = (col("days") + 1) * (
        (_get_baseline_days(medians_df) + 1) / (col("days") + 1)
    ) ** shrinkage - 1
    run.warehouse.publish(
        MODEL, medians_df.withColumn("days", greatest(smoothed_days, lit(0.0)))
    )


def score(run: RunContext, cutoff: date = CUTOFF) -> DataFrame:
    """Publish predictions for episodes starting on or after ``cutoff``, and report the model and baseline MAE."""
    holdout_df = build_episodes(run.sources["raw_injuries"]).where(
        col("date_from") >= cutoff
    )
    with run.warehouse.transaction() as transaction:
        model_df = transaction.read(MODEL)
        baseline_days = _get_baseline_days(model_df)
        scored_df = lookup_join(
            holdout_df.withColumn("injury_kind", injury_kind()),
            model_df,
            ["injury_kind"],
        ).select(
            *EPISODE_KEY,
            coalesce("days", lit(baseline_days)).alias("predicted_days"),
            duration_days().alias("actual_days"),
        )
        predictions_df = transaction.replace(PREDICTIONS, scored_df)
        metrics_df = predictions_df.agg(
            count("actual_days").alias("episodes"),
            avg(F.abs(col("actual_days") - col("predicted_days"))).alias("mae"),
            avg(F.abs(col("actual_days") - baseline_days)).alias("baseline_mae"),
        )
        report_metrics(transaction, QUALITY, metrics_df.first().asDict())
    return predictions_df.drop("actual_days")


def _get_baseline_days(model_df: DataFrame) -> float:
    row = model_df.where(col("injury_kind").isNull()).first()
    return row["days"] if row else 0.0
