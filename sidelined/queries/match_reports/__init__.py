"""Dashboard reports on fantasy football players and clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidelined.plans import clubs, players, squad, star
from sidelined.queries.inputs import load_player_dimension
from sidelined.sources.catalog import Catalog


def points_by_injury_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare playing time and points across injury risk levels for each position."""
    sources = Catalog(spark, data_dir)
    # Same rows as the fact table, without the surrogate keys, which this report does not need.
    facts = star.validate_calendar_dates(
        sources["gameweeks"], sources["calendar_days"]
    ).accepted
    return star.summarize_points_by_risk(
        facts.withColumnRenamed("id", "player_id"), load_player_dimension(sources)
    )


def best_value_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten low-risk players per position by predicted points per unit price."""
    return star.select_best_value_picks(load_player_dimension(Catalog(spark, data_dir)))


def pick_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 15 low-risk players to maximize predicted points within the budget, position quotas and club limit."""
    sources = Catalog(spark, data_dir)
    return squad.pick_squad(load_player_dimension(sources), sources["gameweeks"])


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season totals and points percentile."""
    return players.compute_season_totals(_read_gameweeks(spark, data_dir))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling five-fixture form and cumulative points after every match."""
    return players.form(_read_gameweeks(spark, data_dir))


def player_club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's club history with validity intervals."""
    return players.build_club_history(_read_gameweeks(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price increase and decrease for each player."""
    return players.price_changes(_read_gameweeks(spark, data_dir))


def transfer_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most bought and ten most sold players per gameweek."""
    return players.rank_transfer_leaders(_read_gameweeks(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar replacements for each regular player."""
    return players.find_similar_players(_read_gameweeks(spark, data_dir))


def club_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league standings for all clubs."""
    return clubs.compute_standings(_read_gameweeks(spark, data_dir))


def club_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's strength rating, adjusted for opponent strength."""
    return clubs.compute_strength_ratings(_read_gameweeks(spark, data_dir))


def opponent_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points each club concedes to each position."""
    return clubs.compute_opponent_difficulty(_read_gameweeks(spark, data_dir))


def _read_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir)["gameweeks"]
