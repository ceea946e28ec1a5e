"""Club reports derived from the results in player match rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    signum,
    split,
    stack,
    try_divide,
    when,
)

from sidelined.functions.numbers import total
from sidelined.functions.text import matches_fully
from sidelined.operators.equations import solve_on_graph
from sidelined.operators.joins import lookup_join
from sidelined.operators.ranking import with_rank
from sidelined.operators.rows import with_non_null_column
from sidelined.plans.players import get_latest_match_rows
from sidelined.storage import materialize

POINTS_PER_WIN = 3
# A haul is a match in which a player earns at least this many points.
HAUL_POINTS = 10
# Each club starts with a prior of two draws against an average club; a win is worth 400 rating points.
AVERAGE_RATING = 1000
PRIOR_DRAWS = 2
RATING_PER_WIN = 400


def get_match_results(gameweeks: DataFrame) -> DataFrame:
    """Return the latest reported score for each match between two distinct clubs, with one row per club."""
    scores = (
        gameweeks.dropna(subset=["team_h_score", "team_a_score"])
        .groupBy("fixture")
        .agg(
            max_by("team_h_score", "row_seq").alias("home"),
            max_by("team_a_score", "row_seq").alias("away"),
        )
    )
    clubs = when(matches_fully(col("fixture"), "[^-]+-[^-]+"), split("fixture", "-"))
    home_club = col("clubs")[0]
    away_club = col("clubs")[1]
    matches = with_non_null_column(scores, "clubs", clubs).where(home_club != away_club)
    stacked_results = stack(
        lit(2),
        home_club,
        away_club,
        "home",
        "away",
        away_club,
        home_club,
        "away",
        "home",
    )
    return matches.select(
        stacked_results.alias("club", "opponent", "goals_for", "goals_against")
    )


def compute_standings(gameweeks: DataFrame) -> DataFrame:
    """Compute the league table, ranked by points and then goal difference. Tied clubs share a rank."""
    goal_difference = col("goals_for").cast("bigint") - col("goals_against")
    club_totals = (
        get_match_results(gameweeks)
        .groupBy("club")
        .agg(
            count("*").alias("played"),
            count_if(goal_difference > 0).alias("won"),
            count_if(goal_difference == 0).alias("drawn"),
            count_if(goal_difference < 0).alias("lost"),
            total("goals_for"),
            total("goals_against"),
        )
        .withColumns(
            {
                "points": POINTS_PER_WIN * col("won") + col("drawn"),
                "margin": goal_difference,
            }
        )
    )
    return with_rank(materialize(club_totals), ["points", "margin"], "place").drop(
        "margin"
    )


def compute_strength_ratings(
    gameweeks: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute each club's rating as its opponents' mean rating, adjusted up for wins and down for losses."""
    outcome = signum(col("goals_for").cast("bigint") - col("goals_against"))
    edges = materialize(
        get_match_results(gameweeks)
        .groupBy(col("club").alias("src"), col("opponent").alias("dst"))
        .agg(count("*").alias("weight"), F.sum(RATING_PER_WIN * outcome).alias("push"))
    )
    nodes = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree"), total("push")
    )
    ratings = solve_on_graph(
        nodes,
        edges,
        anchor=AVERAGE_RATING,
        anchor_weight=PRIOR_DRAWS,
        relative_error=relative_error,
    )
    return nodes.drop("push").join(ratings, "node").toDF("club", "played", "rating")


def compute_opponent_difficulty(gameweeks: DataFrame) -> DataFrame:
    """Compute the mean points each club concedes per position, and the ratio to the average across clubs."""
    rows = get_latest_match_rows(
        gameweeks, "opponent_team", "position", "total_points", "minutes"
    )
    conceded = materialize(
        rows.where(col("minutes") > 0)
        .dropna(subset=["opponent_team", "position", "total_points"])
        .groupBy("opponent_team", "position")
        .agg(
            count("*").alias("appearances"),
            total("total_points"),
            count_if(col("total_points") >= HAUL_POINTS).alias("hauls"),
        )
    )
    baselines = conceded.groupBy("position").agg(
        (F.sum("total_points") / F.sum("appearances")).alias("usual_points")
    )
    mean_points = col("total_points") / col("appearances")
    return lookup_join(conceded, baselines, ["position"]).select(
        "opponent_team",
        "position",
        "appearances",
        mean_points.alias("mean_points"),
        (col("hauls") / col("appearances")).alias("haul_share"),
        try_divide(mean_points, "usual_points").alias("relative_points"),
    )
