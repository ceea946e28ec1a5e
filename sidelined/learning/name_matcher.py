"""Record linkage between site players and game players, trained on labelled pairs.

Features use every name and club listed for a player in either source. Names and clubs are compared
separately to avoid a Cartesian product of the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    count,
    greatest,
    length,
    levenshtein,
    lit,
    struct,
    try_divide,
)

from sidelined.functions.dates import utc_day
from sidelined.functions.numbers import or_zero
from sidelined.functions.text import normalize_letters
from sidelined.jobs.run import RunContext
from sidelined.learning.models import LinearModel, fit_classifier, report_metrics
from sidelined.operators.joins import semi_join, lookup_join
from sidelined.plans.cleaning import clean_injuries
from sidelined.storage import materialize

MODEL = "model_name_matcher"
QUALITY = "quality_name_matcher"
PREDICTIONS = "match_probabilities"

CUTOFF = date(2022, 12, 22)
MATCH_THRESHOLD = 0.5

_PAIR_KEY = ["site_id", "code"]
_CLUB_FEATURES = ["same_club", "other_club"]


def _name_similarity(name: Column, other: Column) -> Column:
    """Return the normalized Levenshtein similarity, from 0 (completely different) to 1 (identical)."""
    return 1 - try_divide(
        levenshtein(name, other), greatest(length(name), length(other))
    )


def _names_match(name: Column, legal_name: Column) -> Column:
    """Check whether a non-empty name is a substring of the legal name or within one edit of it."""
    return (name != "") & (
        legal_name.contains(name) | (levenshtein(name, legal_name) <= 1)
    )


def _name_features() -> dict[str, Column]:
    first_name = col("site.first_name")
    second_name = col("site.second_name")
    web_name = col("game.web_name")
    first_matches = _names_match(first_name, col("game.first_name"))
    second_matches = _names_match(second_name, col("game.second_name"))
    return {
        "full_name_likeness": _name_similarity(
            concat(first_name, second_name),
            concat("game.first_name", "game.second_name"),
        ),
        "display_name_likeness": greatest(
            _name_similarity(first_name, web_name),
            _name_similarity(second_name, web_name),
        ),
        "first_name_agrees": first_matches,
        "second_name_agrees": second_matches,
        "both_names_agree": first_matches & second_matches,
        "only_name_is_display_name": (second_name == "")
        & _names_match(first_name, web_name),
        "site_side_unknown": first_name.isNull(),
        "game_side_unknown": web_name.isNull(),
    }


def train(run: RunContext, cutoff: date = CUTOFF) -> None:
    """Train the model on labelled pairs queued before ``cutoff`` and publish it."""
    labelled_reviews = (
        run.sources["match_reviews"]
        .where(utc_day(col("queued_at")) < cutoff)
        .dropna(subset="same_player")
    )
    training_data = _add_match_features(run, labelled_reviews).withColumnRenamed(
        "same_player", "label"
    )
    model = fit_classifier(training_data, [*_name_features(), *_CLUB_FEATURES])
    with run.warehouse.transaction() as transaction:
        model.store(transaction, MODEL)


def score(run: RunContext, cutoff: date = CUTOFF) -> DataFrame:
    """Publish match probabilities for pairs queued on or after ``cutoff``, and the accuracy on labelled pairs."""
    review_features = _add_match_features(
        run, run.sources["match_reviews"].where(utc_day(col("queued_at")) >= cutoff)
    )
    with run.warehouse.transaction() as transaction:
        probability = (
            LinearModel.load(transaction, MODEL).probability().alias("probability")
        )
        predictions = review_features.select(
            "review_id", "site_id", "code", "same_player", probability
        )
        is_match = col("probability") >= MATCH_THRESHOLD
        predictions = transaction.replace(
            PREDICTIONS, predictions.withColumn("is_match", is_match)
        )
        metrics = predictions.agg(
            count("same_player").alias("verdicts"),
            avg((col("is_match") == col("same_player")).cast("int")).alias("agreement"),
        )
        report_metrics(transaction, QUALITY, metrics.first().asDict())
    return predictions.drop("same_player")


def _add_match_features(run: RunContext, reviews: DataFrame) -> DataFrame:
    """Add match features, taking each feature's maximum over the pair's site and game records."""
    raw_injuries = semi_join(run.sources["raw_injuries"], reviews, ["site_id"])
    cleaned = clean_injuries(
        raw_injuries, run.sources["club_aliases"], keep=["site_id"]
    )
    team = col("current_club").alias("team")
    site = materialize(
        cleaned.select("site_id", team, "first_name", "second_name").distinct()
    )
    game_players = (
        run.sources["gameweeks"]
        .select("code", "team", "first_name", "second_name", "web_name")
        .distinct()
    )
    game = materialize(semi_join(game_players, reviews, ["code"]))

    pairs = reviews.select(*_PAIR_KEY).distinct()
    name_pairs = lookup_join(
        lookup_join(pairs, _get_normalized_names(site, "site_id", "site"), ["site_id"]),
        _get_normalized_names(game, "code", "game"),
        ["code"],
    )
    feature_aggs = [
        or_zero(F.max(feature.cast("double"))).alias(name)
        for name, feature in _name_features().items()
    ]
    pair_features = (
        name_pairs.groupBy(*_PAIR_KEY)
        .agg(*feature_aggs)
        .join(_build_club_features(pairs, site, game), _PAIR_KEY, "left")
    )
    return lookup_join(reviews, pair_features.fillna(0.0, _CLUB_FEATURES), _PAIR_KEY)


def _get_normalized_names(players: DataFrame, key: str, struct_name: str) -> DataFrame:
    """Return the distinct normalized names for each key, in a struct column named ``struct_name``."""
    names = players.drop("team").distinct()
    normalized_cols = [
        normalize_letters(col(name)).alias(name) for name in names.drop(key).columns
    ]
    return names.select(key, struct(*normalized_cols).alias(struct_name)).distinct()


def _build_club_features(
    pairs: DataFrame, site: DataFrame, game: DataFrame
) -> DataFrame:
    """Flag whether any of a pair's site and game clubs match and whether any differ, without cross joining them."""

    def get_pair_clubs(players: DataFrame, key: str) -> DataFrame:
        player_clubs = players.select(key, "team").dropna().distinct()
        return lookup_join(pairs, player_clubs, [key], "inner").withColumn(
            "on_site", lit(players is site)
        )

    grouped_by_club = (
        get_pair_clubs(site, "site_id")
        .union(get_pair_clubs(game, "code"))
        .groupBy(*_PAIR_KEY, "team")
    )
    source_flags = grouped_by_club.agg(
        bool_or("on_site").alias("on_site"), bool_or(~col("on_site")).alias("in_game")
    )
    has_same_club = bool_or(col("on_site") & col("in_game"))
    has_other_club = bool_or("on_site") & bool_or("in_game") & (count("*") > 1)
    feature_aggs = [
        feature.cast("double").alias(name)
        for name, feature in zip(_CLUB_FEATURES, (has_same_club, has_other_club))
    ]
    return source_flags.groupBy(*_PAIR_KEY).agg(*feature_aggs)
