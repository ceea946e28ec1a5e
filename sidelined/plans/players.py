"""Player reports built from per-match gameweek data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from sidelined.functions.numbers import (
    finite_or_zero,
    from_tenths,
    nan_to_null,
    or_zero,
    per_match,
    total,
)
from sidelined.operators.neighbours import nearest_neighbours
from sidelined.operators.ranking import with_percentile
from sidelined.operators.rows import repartition_by_row_count, last_per_key, top_per_key
from sidelined.operators.timeline import Timeline, find_hot_keys
from sidelined.storage import materialize, row_count

FORM_FIXTURES = 5
# A regular player has at least five full matches' worth of minutes, enough for meaningful per-90 stats.
MIN_REGULAR_MINUTES = 450
PROFILE_FEATURES = ("influence", "creativity", "threat", "saves")


def get_latest_match_rows(gameweeks: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per player and fixture, with ``player_id``, ``fixture``, ``row_seq`` and ``columns``."""
    match_rows = gameweeks.dropna(subset="fixture").select(
        col("id").alias("player_id"), "fixture", "row_seq", *columns
    )
    return last_per_key(match_rows, ["player_id", "fixture"], ["row_seq"])


def compute_season_totals(gameweeks: DataFrame) -> DataFrame:
    """Compute each player's season totals and points percentile across all players."""
    sum_columns = (
        "minutes",
        "total_points",
        "goals_scored",
        "assists",
        "expected_goals",
    )
    totals = (
        get_latest_match_rows(gameweeks, *sum_columns)
        .withColumn("expected_goals", nan_to_null(col("expected_goals")))
        .groupBy("player_id")
        .agg(
            count("*").alias("fixtures"),
            count_if(col("minutes") > 0).alias("appearances"),
            *map(total, sum_columns),
        )
        .withColumn("points_per_90", per_match(col("total_points"), col("minutes")))
    )
    return with_percentile(materialize(totals), "total_points", "points_percentile")


def form(gameweeks: DataFrame, fixtures: int = FORM_FIXTURES) -> DataFrame:
    """Compute each player's rolling mean points and total minutes over ``fixtures`` matches, plus cumulative points."""
    matches = _build_kickoff_timeline(gameweeks, "total_points", "minutes")
    metrics = {
        "played": lit(1),
        "points": or_zero(col("total_points")),
        "time": or_zero(col("minutes")),
    }
    timeline = matches.running_totals(**metrics).lag(fixtures, earlier=struct(*metrics))
    rolling_sums = {name: col(name) - or_zero(col("earlier")[name]) for name in metrics}
    return timeline.select(
        "player_id",
        "fixture",
        "kickoff_time",
        (rolling_sums["points"] / rolling_sums["played"]).alias("form_points"),
        rolling_sums["time"].alias("form_minutes"),
        col("points").alias("running_points"),
    )


def price_changes(gameweeks: DataFrame) -> DataFrame:
    """Return the matches where a player's price changed since their previous match."""
    priced = _build_kickoff_timeline(gameweeks, "value").where(col("value").isNotNull())
    price_delta = col("value").cast("bigint") - col("previous")
    changes = priced.lag(1, previous=col("value")).where(price_delta != 0)
    return changes.running_totals(since_start=price_delta).select(
        "player_id",
        "fixture",
        "kickoff_time",
        from_tenths(col("previous")).alias("old_price"),
        from_tenths(col("value")).alias("new_price"),
        from_tenths(col("since_start")).alias("change_since_start"),
    )


def build_club_history(gameweeks: DataFrame) -> DataFrame:
    """Build each player's SCD Type 2 club history: one row per continuous spell, valid until the next starts."""
    team_changed = ~col("team").eqNullSafe(col("previous_team"))
    timeline = (
        _build_kickoff_timeline(gameweeks, "team")
        .where(col("team").isNotNull())
        .lag(1, previous_team=col("team"))
        .lag(-1, next_kickoff=col("kickoff_time"))
        .running_totals(spell_no=team_changed.cast("int"))
    )
    return timeline.rows.groupBy(
        "player_id", col("spell_no").cast("int").alias("spell_no"), "team"
    ).agg(
        F.min("kickoff_time").alias("valid_from"),
        when(count("next_kickoff") == count("*"), F.max("next_kickoff")).alias(
            "valid_to"
        ),
        count("*").alias("fixtures"),
    )


def rank_transfer_leaders(gameweeks: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each round's most bought (``in``) and most sold (``out``) players by net transfers."""
    net_transfers = col("net_transfers")
    transfer_totals = (
        get_latest_match_rows(gameweeks, "round", "transfers_in", "transfers_out")
        .dropna(subset="round")
        .groupBy("round", "player_id")
        .agg((total("transfers_in") - total("transfers_out")).alias("net_transfers"))
        .where(net_transfers != 0)
        .withColumn("direction", when(net_transfers > 0, "in").otherwise("out"))
    )
    leaders = top_per_key(
        transfer_totals,
        ["round", "direction"],
        [F.abs(net_transfers).desc(), "player_id"],
        top_n,
        "place",
    )
    return leaders.select("round", "direction", "place", "player_id", "net_transfers")


def playing_profiles(gameweeks: DataFrame) -> DataFrame:
    """Return each regular player's total ``minutes`` and profile features per 90 minutes."""
    aggregations = [
        total("minutes"),
        *[F.sum(finite_or_zero(col(name))).alias(name) for name in PROFILE_FEATURES],
    ]
    players = (
        get_latest_match_rows(gameweeks, "minutes", *PROFILE_FEATURES)
        .groupBy("player_id")
        .agg(*aggregations)
    )
    regulars = players.where(col("minutes") >= MIN_REGULAR_MINUTES)
    return regulars.withColumns(
        {name: per_match(col(name), col("minutes")) for name in PROFILE_FEATURES}
    )


def find_similar_players(gameweeks: DataFrame, k: int = 5) -> DataFrame:
    """Find each regular player's ``k`` nearest neighbours among regular players, by playing profile."""
    nearest = nearest_neighbours(
        materialize(playing_profiles(gameweeks)), "player_id", PROFILE_FEATURES, k
    )
    return nearest.withColumnRenamed("neighbour", "similar_id")


def _build_kickoff_timeline(gameweeks: DataFrame, *columns: str) -> Timeline:
    """Order each player's latest rows by kickoff time, so a postponed match counts when it was played."""
    hot_keys = find_hot_keys(
        gameweeks.select(col("id").alias("player_id")), ["player_id"]
    )
    if hot_keys is None:
        # No key is too skewed for one task, so deduplication and the window functions can share a shuffle.
        gameweeks = repartition_by_row_count(gameweeks, ["id"], row_count(gameweeks))
    match_rows = get_latest_match_rows(gameweeks, "kickoff_time", *columns).dropna(
        subset="kickoff_time"
    )
    return Timeline(match_rows, ["player_id"], ["kickoff_time", "row_seq"]).split(
        hot_keys
    )
