"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidelined.jobs.run import RunContext, get_as_of_date
from sidelined.operators.rows import union_labelled
from sidelined.sinks.warehouse import Snapshot
from sidelined.streaming import gameweeks, injuries, pages


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract profile and injury rows from pages as they land."""
    return _run_stream_to_snapshot(spark, data_dir, pages.extract_pages).read(
        pages.EXTRACTED_ROWS
    )


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetches, failures and volume by page type in five-minute windows."""
    return _run_stream_to_snapshot(spark, data_dir, pages.track_progress).read(
        pages.CRAWL_PROGRESS
    )


def stream_clean_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned injury rows with a ``route`` column identifying their target table."""
    snapshot = _run_stream_to_snapshot(spark, data_dir, injuries.clean_and_route)
    routed = union_labelled(
        {route: snapshot.read(table) for route, table in injuries.ROUTE_TABLES.items()},
        "route",
    )
    return routed.select(
        *("injury_id", "route", "first_name", "second_name", "current_club", "age"),
        *(
            "season",
            "injury",
            "date_from",
            "date_until",
            "days_injured",
            "games_missed",
        ),
    )


def stream_assign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign player codes to injury rows, keeping unmatched rows with a null code."""
    snapshot = _run_stream_to_snapshot(spark, data_dir, injuries.assign_codes)
    injury_rows = snapshot.read(injuries.MATCHED).unionByName(
        snapshot.read(injuries.UNMATCHED)
    )
    return injury_rows.select(
        "injury_id",
        "first_name",
        "second_name",
        "team",
        "injury",
        "date_from",
        "code",
        "match_pass",
    )


def stream_open_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently injured players based on each player's latest scrape."""
    return injuries.get_current_injuries(
        _run_stream_to_snapshot(spark, data_dir, injuries.track_open_injuries),
        get_as_of_date(spark),
    )


def stream_gameweek_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate match rows, keeping one copy of each version."""
    versions = _run_stream_to_snapshot(
        spark, data_dir, gameweeks.drop_redeliveries
    ).read(gameweeks.VERSIONS)
    return versions.select(
        *("id", "fixture", "team", "kickoff_time", "round"),
        *("team_h_score", "team_a_score", "minutes", "bonus", "total_points"),
    )


def stream_club_weekly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points, goals and minutes per club and week, with corrections applied."""
    return _run_stream_to_snapshot(spark, data_dir, gameweeks.track_weekly_points).read(
        gameweeks.WEEKLY_POINTS
    )


def _run_stream_to_snapshot(
    spark: SparkSession, data_dir: str, start: Callable[[RunContext], StreamingQuery]
) -> Snapshot:
    ctx = RunContext.in_scratch(spark, data_dir)
    start(ctx).awaitTermination()
    return ctx.warehouse.snapshot()
