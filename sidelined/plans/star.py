"""Performance star schema: player, team and fixture dimensions and a match-level fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from sidelined.functions.numbers import (
    from_tenths,
    nan_to_null,
    or_zero,
    per_match,
    total,
)
from sidelined.functions.text import full_name, split_part
from sidelined.operators.constraints import conform_to_schema
from sidelined.operators.joins import lookup_join, build_unique_hash_key
from sidelined.operators.ordering import RANGE_COLUMN, RangePartitioning, with_row_id
from sidelined.operators.ranking import number_by_first_appearance
from sidelined.operators.rows import (
    ValidationResult,
    first_per_key,
    validate_rows,
    top_per_key,
)
from sidelined.sources.schemas import columns
from sidelined.storage import materialize
from sidelined.threads import side_by_side

DIM_PLAYERS_SCHEMA = columns(
    """player_id bigint, player_name string, age double, height double, nationality string, int_caps double,
    int_goals double, injury_risk double, player_position string, current_value double,
    predicted_points double"""
)
DIM_TEAMS_SCHEMA = columns("team_id bigint, team string")
DIM_FIXTURES_SCHEMA = columns(
    "fixture_id bigint, home_team string, away_team string, team_h_score int, team_a_score int, round int"
)
FCT_PERFORMANCE_SCHEMA = columns(
    """performance_id bigint, date_id date, player_id bigint, team_id bigint, fixture_id bigint,
    total_points int, minutes int, goals_scored int, assists int, clean_sheets int, goals_conceded int,
    own_goals int, penalties_saved int, penalties_missed int, yellow_cards int, red_cards int, saves int,
    bonus int, bps int, influence double, creativity double, threat double, ict_index double, starts int,
    expected_goals double, expected_assists double, expected_goal_involvements double,
    expected_goals_conceded double, value_at_time double, transfers_balance int, selected double,
    transfers_in int, transfers_out int"""
)

_BIOGRAPHY_ATTRIBUTES = [
    "age",
    "height",
    "nationality",
    "int_caps",
    "int_goals",
    "injury_risk",
]


def player_name() -> Column:
    return full_name(col("first_name"), col("second_name"))


def parse_fixture_teams() -> dict[str, Column]:
    """Parse the home and away teams from the ``fixture`` column, formatted as ``HOME-AWAY``."""
    return {
        "home_team": split_part(col("fixture"), "-", 0),
        "away_team": split_part(col("fixture"), "-", 1),
    }


def build_dim_teams(gameweeks: DataFrame) -> DataFrame:
    """Build the team dimension, including the null team, with IDs assigned in order of first appearance."""
    teams = number_by_first_appearance(
        gameweeks.select("team", "row_seq"), "team", "row_seq", "team_id"
    )
    return conform_to_schema(teams, DIM_TEAMS_SCHEMA)


def assign_fixture_ids(gameweeks: DataFrame) -> DataFrame:
    """Assign a ``fixture_id`` to each distinct ``fixture``, including null, keeping its first row's score and round."""
    fixture_rows = gameweeks.select(
        "fixture", "row_seq", "team_h_score", "team_a_score", "round"
    )
    return number_by_first_appearance(
        fixture_rows, "fixture", "row_seq", "fixture_id"
    ).drop("row_seq")


def build_dim_fixtures(fixtures: DataFrame) -> DataFrame:
    """Build the fixture dimension from fixtures with IDs, splitting ``fixture`` into home and away teams."""
    return conform_to_schema(
        fixtures.withColumns(parse_fixture_teams()), DIM_FIXTURES_SCHEMA
    )


def get_player_versions(gameweeks: DataFrame) -> DataFrame:
    """Return each distinct version of a player's attributes with its earliest ``row_seq``."""
    grouped = gameweeks.groupBy(
        col("id").alias("player_id"), "first_name", "second_name", "position", "code"
    )
    return grouped.agg(F.min("row_seq").alias("row_seq"))


def dim_players(
    gameweeks: DataFrame, bios: DataFrame, prices: DataFrame, predictions: DataFrame
) -> ValidationResult:
    """Enrich each player's first version with biography, price and predicted points. Reject later versions."""
    versions = materialize(get_player_versions(gameweeks))
    first_versions = first_per_key(versions, ["player_id"], ["row_seq"])
    max_predicted_points = F.max(nan_to_null(col("predicted_points"))).alias(
        "predicted_points"
    )
    player_predictions = predictions.groupBy("player_id").agg(max_predicted_points)
    players = lookup_join(
        lookup_join(first_versions, _join_bios_and_prices(bios, prices), ["code"]),
        player_predictions,
        ["player_id"],
    ).withColumns(
        {
            "player_name": player_name(),
            "player_position": col("position"),
            "current_value": from_tenths(col("now_cost")),
        }
    )
    conflicting_versions = versions.join(
        first_versions.select("row_seq"), "row_seq", "left_anti"
    )
    return ValidationResult(
        conform_to_schema(players, DIM_PLAYERS_SCHEMA),
        conflicting_versions.withColumn("reason", lit("conflicting_description")),
    )


def enrich_match_rows(
    gameweeks: DataFrame,
    teams: DataFrame,
    fixtures: DataFrame,
    bios: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Enrich each match row with surrogate keys and the player's name, biography and price.

    Lookups run once per distinct combination of player attributes. Match rows carry only a compact hash key
    through ID assignment and the fixture join; the attributes are joined back after the last shuffle.
    """
    player_attributes = materialize(
        gameweeks.select("id", "code", "first_name", "second_name", "team").distinct()
    )
    hash_key = build_unique_hash_key(player_attributes).alias("description")
    name_col = player_name().alias("player_name")
    players = player_attributes.select(
        hash_key, col("id").alias("player_id"), name_col, "team", "code"
    )
    players = lookup_join(
        lookup_join(players, teams, ["team"], null_safe=True),
        _join_bios_and_prices(bios, prices),
        ["code"],
    )
    match_rows = gameweeks.select(
        hash_key, "row_seq", "fixture", col("date").alias("date_id"), "total_points"
    )
    match_rows = with_row_id(match_rows, "performance_id", ["row_seq"])
    match_rows = lookup_join(
        match_rows,
        fixtures.select("fixture", "fixture_id"),
        ["fixture"],
        null_safe=True,
    )
    enriched = lookup_join(match_rows, players, ["description"])
    return enriched.withColumns(parse_fixture_teams()).select(
        *("performance_id", "date_id", "player_id", "player_name", "team", "team_id"),
        *(
            "fixture_id",
            "home_team",
            "away_team",
            "total_points",
            *_BIOGRAPHY_ATTRIBUTES,
            "now_cost",
        ),
    )


def validate_calendar_dates(
    match_rows: DataFrame, calendar: DataFrame
) -> ValidationResult:
    """Reject rows whose ``date`` is missing from the calendar. Null dates are accepted."""
    calendar_dates = calendar.select("date_actual", lit(True).alias("listed"))
    is_unknown_date = col("date").isNotNull() & col("listed").isNull()
    accepted, rejected = validate_rows(
        lookup_join(match_rows, calendar_dates, {"date": "date_actual"}),
        {"unknown_date": is_unknown_date},
    )
    return ValidationResult(accepted.drop("listed"), rejected.drop("listed"))


def build_fct_performance(
    gameweeks: DataFrame, teams: DataFrame, fixtures: DataFrame, calendar: DataFrame
) -> ValidationResult:
    """Build one fact per match row. Rows dated outside the calendar are rejected, leaving gaps in the IDs."""
    double_cols = [name for name, dtype in gameweeks.dtypes if dtype == "double"]
    facts = validate_calendar_dates(
        _with_surrogate_keys(gameweeks, teams, fixtures), calendar
    ).accepted.withColumns(
        {
            "value_at_time": from_tenths(col("value")),
            **{name: nan_to_null(col(name)) for name in double_cols},
        }
    )
    # Derive the few rejected rows from the source to skip ID assignment and its shuffle.
    return ValidationResult(
        conform_to_schema(facts, FCT_PERFORMANCE_SCHEMA),
        validate_calendar_dates(gameweeks, calendar).rejected,
    )


def summarize_teams(
    facts: DataFrame, players: DataFrame, teams: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Aggregate facts per team, joining all three dimensions to show that the foreign keys resolve.

    Only fixtures are joined at the fact grain; players and teams are joined after aggregation.
    """
    fixture_home_teams = lookup_join(
        fixtures, teams.withColumnRenamed("team_id", "host_id"), {"home_team": "team"}
    )
    player_totals = (
        lookup_join(
            facts,
            fixture_home_teams.select("fixture_id", "host_id"),
            ["fixture_id"],
            "inner",
        )
        .groupBy("team_id", "player_id")
        .agg(
            count("*").alias("fact_rows"),
            count_if(col("host_id") == col("team_id")).alias("home_rows"),
            total("total_points"),
        )
    )
    rated_row_count = when(col("injury_risk").isNotNull(), col("fact_rows")).otherwise(
        0
    )
    team_totals = (
        lookup_join(
            player_totals,
            players.select("player_id", "injury_risk"),
            ["player_id"],
            "inner",
        )
        .groupBy("team_id")
        .agg(
            total("fact_rows"),
            count("*").alias("players"),
            total("home_rows"),
            F.sum(rated_row_count).alias("rated_rows"),
            total("total_points"),
        )
    )
    return teams.join(team_totals, "team_id")


def summarize_points_by_risk(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate playing time and points by position and injury risk."""
    player_totals = facts.groupBy("player_id").agg(
        count("*").alias("fact_rows"),
        count_if(or_zero(col("minutes")) == 0).alias("unused"),
        total("minutes"),
        total("total_points"),
    )
    return (
        lookup_join(player_totals, players, ["player_id"], "inner")
        .groupBy("player_position", col("injury_risk").cast("int").alias("injury_risk"))
        .agg(
            count("*").alias("players"),
            total("fact_rows"),
            (F.sum("minutes") / F.sum("fact_rows")).alias("mean_minutes"),
            (F.sum("unused") / F.sum("fact_rows")).alias("unused_share"),
            per_match(F.sum("total_points"), F.sum("minutes")).alias("points_per_90"),
        )
    )


def select_best_value_picks(
    players: DataFrame, max_risk: int = 5, top_n: int = 10
) -> DataFrame:
    """Return the top low-risk players per position by predicted points per unit price, excluding unknown risk."""
    eligible = players.dropna(subset=["player_position", "predicted_points"]).where(
        (col("current_value") > 0) & (col("injury_risk") <= max_risk)
    )
    scored = eligible.withColumn(
        "points_per_value", try_divide("predicted_points", "current_value")
    )
    # Round so that equal ratios tie despite floating-point error.
    order_by = [F.round("points_per_value", 9).desc(), "player_id"]
    return top_per_key(scored, ["player_position"], order_by, top_n, "pick_no").select(
        *("player_position", "pick_no", "player_id", "player_name"),
        *("injury_risk", "current_value", "predicted_points", "points_per_value"),
    )


def _with_surrogate_keys(
    gameweeks: DataFrame, teams: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Add the fact table's keys to the match rows. Row IDs are assigned last so the table is written in order.

    Team and fixture IDs are looked up on distinct (team, fixture) pairs, so the wide rows are joined only
    once. Including the fixture in the join key also reduces skew when one team has a large share of the rows.
    """

    def build_partitioning_and_row_id() -> tuple[RangePartitioning, Column]:
        partitioning = RangePartitioning.of(gameweeks, ["row_seq"])
        return partitioning, partitioning.row_id()

    with side_by_side(gameweeks.sparkSession) as submit:
        partitioning_future = submit(build_partitioning_and_row_id)
        key_lookup = lookup_join(
            gameweeks.select("team", "fixture").distinct(),
            teams,
            ["team"],
            null_safe=True,
        )
        key_lookup = materialize(
            lookup_join(
                key_lookup,
                fixtures.select("fixture", "fixture_id"),
                ["fixture"],
                null_safe=True,
            )
        )
    partitioning, row_id = partitioning_future.result()
    match_rows = lookup_join(
        partitioning.rows, key_lookup, ["team", "fixture"], null_safe=True
    )
    key_cols = {
        "performance_id": row_id,
        "date_id": col("date"),
        "player_id": col("id"),
    }
    return (
        partitioning.one_per_task(match_rows).withColumns(key_cols).drop(RANGE_COLUMN)
    )


def _join_bios_and_prices(bios: DataFrame, prices: DataFrame) -> DataFrame:
    """Combine biographies and prices into one row per code so match rows need only one join."""
    price_per_code = prices.groupBy("code").agg(F.max("now_cost").alias("now_cost"))
    return bios.select("code", *_BIOGRAPHY_ATTRIBUTES).join(
        price_per_code, "code", "full"
    )
