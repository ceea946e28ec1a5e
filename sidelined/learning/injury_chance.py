"""Predict each player's probability of injury in a given year from their earlier injury episodes.

Each training example is a player on January 1 of an earlier year. The features are computed as of
that date, and the label is whether an episode started in the following twelve months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    make_date,
    when,
)

from sidelined.functions.dates import DAYS_PER_YEAR
from sidelined.jobs.run import RunContext
from sidelined.learning.models import LinearModel, fit_classifier, report_metrics
from sidelined.operators.ranking import with_percentile
from sidelined.plans.episodes import EPISODE_KEY, parse_observations

MODEL = "model_injury_chance"
QUALITY = "quality_injury_chance"
PREDICTIONS = "injury_chances"

YEAR = 2022
TRAINING_YEARS = 3
FEATURES = (
    "log_episodes",
    "log_last_year",
    "log_last_three_years",
    "log_years_known",
    "log_years_fit",
)


def train(
    run: RunContext, year: int = YEAR, training_years: int = TRAINING_YEARS
) -> None:
    """Train the model on labels from the ``training_years`` years before ``year`` and publish it.

    This caps the examples per player at ``training_years``. Features still cover all earlier episodes.
    """
    training_data = _build_history_features(
        run.sources["raw_injuries"], range(year - training_years, year)
    )
    model = fit_classifier(training_data, FEATURES)
    with run.warehouse.transaction() as transaction:
        model.store(transaction, MODEL)


def score(run: RunContext, year: int = YEAR) -> DataFrame:
    """Publish probabilities for players injured before ``year``, and ranking metrics against that year's injuries."""
    player_features = _build_history_features(run.sources["raw_injuries"], [year])
    with run.warehouse.transaction() as transaction:
        probability = (
            LinearModel.load(transaction, MODEL).probability().alias("probability")
        )
        scored = player_features.select(
            "site_id", "past_episodes", probability, col("label").alias("was_injured")
        )
        predictions = transaction.replace(PREDICTIONS, scored)
        report_metrics(transaction, QUALITY, _compute_ranking_metrics(predictions))
    return predictions.drop("was_injured")


def _build_history_features(raw_injuries: DataFrame, years: Sequence[int]) -> DataFrame:
    """Build injury history features and the ``label`` for each year and player with an earlier episode."""
    episode_starts = (
        parse_observations(raw_injuries)
        .select(*EPISODE_KEY)
        .distinct()
        .withColumn("year", explode(lit(list(years))))
    )
    days_ago = datediff(make_date("year", lit(1), lit(1)), "date_from")
    years_ago = when(days_ago > 0, days_ago / DAYS_PER_YEAR)
    episode_counts = (
        count(years_ago),
        count_if(years_ago <= 1),
        count_if(years_ago <= 3),
    )
    feature_aggs = *episode_counts, F.max(years_ago), F.min(years_ago)
    return (
        episode_starts.groupBy("site_id", "year")
        .agg(
            count(years_ago).alias("past_episodes"),
            *[
                log1p(feature).alias(name)
                for name, feature in zip(FEATURES, feature_aggs)
            ],
            bool_or(F.year("date_from") == col("year")).alias("label"),
        )
        .where(col("past_episodes") > 0)
    )


def _compute_ranking_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC: how often an injured player scores higher than an uninjured one, with ties counting half."""
    ranked = with_percentile(predictions, "probability", "percentile")
    player_count, injured_count, mean_percentile = ranked.agg(
        count("*"),
        count_if("was_injured"),
        avg(when(col("was_injured"), col("percentile"))),
    ).first()
    auc = (
        (mean_percentile * player_count - (injured_count + 1) / 2)
        / (player_count - injured_count)
        if 0 < injured_count < player_count
        else None
    )
    return {
        "players": player_count,
        "injured": injured_count,
        "auc": auc,
        "baseline_auc": 0.5,
    }
