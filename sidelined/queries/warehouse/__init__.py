"""Queries that publish the injury tables, exports and star schema, running upstream jobs as needed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sidelined.jobs import exports, injuries, refresh
from sidelined.jobs import star as star_jobs
from sidelined.jobs.run import RunContext
from sidelined.operators.rows import repartition_small_scan
from sidelined.plans import cleaning, risk, star
from sidelined.storage import Location, materialize
from sidelined.threads import side_by_side


def clean_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish the raw injury rows, parsing names, dates, ages, clubs, seasons and counts."""
    return _run_jobs_and_read_table(spark, data_dir, refresh.CLEAN_DELIVERED)


def pages_to_clean_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned injury rows directly from landed pages."""
    return _run_jobs_and_read_table(
        spark, data_dir, *refresh.LAKE_JOBS, refresh.CLEAN_CRAWLED
    )


def assign_player_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned injury rows with their fantasy player codes."""
    return _run_jobs_and_read_table(
        spark, data_dir, refresh.CLEAN_DELIVERED, refresh.PLAYER_CODES
    )


def player_bios_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one biography per matched player, with an injury risk score from 0 to 10."""
    return _run_jobs_and_read_table(spark, data_dir, *refresh.BIO_JOBS)


def closed_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the closed injury history of matched players, with sequential IDs."""
    return _run_jobs_and_read_table(
        spark,
        data_dir,
        refresh.CLEAN_DELIVERED,
        refresh.PLAYER_CODES,
        refresh.CLOSED_INJURIES,
    )


def export_player_bios_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned, deduplicated biographies to CSV and read them back."""
    return _clean_and_export(spark, data_dir, exports.export_player_bios)


def export_current_injuries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export open injuries (no end date) to CSV and read them back."""
    return _clean_and_export(spark, data_dir, exports.export_current_injuries)


def export_historical_injuries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export closed injuries to CSV and read them back."""
    return _clean_and_export(spark, data_dir, exports.export_historical_injuries)


def enrich_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each match row with surrogate keys and the player's published biography and price."""
    ctx = RunContext.in_scratch(spark, data_dir)
    gameweeks = ctx.sources.discover("gameweeks")
    with side_by_side(spark) as submit:
        snapshot_future = submit(refresh.run_jobs, ctx, refresh.BIO_JOBS)
        teams = materialize(star.build_dim_teams(gameweeks))
        fixtures = materialize(star.assign_fixture_ids(gameweeks))
    bios = snapshot_future.result().read(injuries.PLAYER_BIOS)
    return star.enrich_match_rows(
        gameweeks, teams, fixtures, bios, ctx.sources["player_prices"]
    )


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the player dimension: biography, injury risk, position, price and predicted points."""
    return _run_jobs_and_read_table(
        spark, data_dir, *refresh.BIO_JOBS, refresh.DIM_PLAYERS
    )


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the team dimension."""
    return _run_jobs_and_read_table(spark, data_dir, refresh.DIM_TEAMS)


def dim_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fixture dimension."""
    return _run_jobs_and_read_table(spark, data_dir, refresh.DIM_FIXTURES)


def fct_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the performance fact table: one row per match row, with dimension keys and measures."""
    return _run_jobs_and_read_table(
        spark, data_dir, refresh.DIM_TEAMS, refresh.DIM_FIXTURES, refresh.FACTS
    )


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema in one commit, then aggregate facts per team, joining all three dimensions."""
    snapshot = refresh.run_jobs(
        RunContext.in_scratch(spark, data_dir), [*refresh.BIO_JOBS, *refresh.STAR_JOBS]
    )
    return star.summarize_teams(
        *map(snapshot.read, [star_jobs.FACTS, *star_jobs.DIMENSIONS])
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eleven jobs from landed pages to the star schema and return row and null counts per table."""
    return refresh.summarize_outputs(
        refresh.refresh(RunContext.in_scratch(spark, data_dir), refresh.NIGHTLY_JOBS),
        refresh.NIGHTLY_JOBS,
    )


def resume_injury_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial refresh of the injury tables, resume it, and summarize injuries per player."""
    ctx = RunContext.in_scratch(spark, data_dir)
    refresh.refresh(
        ctx, refresh.INJURY_WAREHOUSE_JOBS, stop_after=refresh.PLAYER_CODES.name
    )
    snapshot = refresh.refresh(ctx, refresh.INJURY_WAREHOUSE_JOBS, resume=True)
    return risk.summarize_player_injuries(
        snapshot.read(injuries.PLAYER_BIOS), snapshot.read(injuries.CLOSED)
    )


def _run_jobs_and_read_table(
    spark: SparkSession, data_dir: str, *jobs: refresh.Job
) -> DataFrame:
    """Run the jobs and read the last job's output table."""
    return refresh.run_jobs(RunContext.in_scratch(spark, data_dir), jobs).read(
        jobs[-1].table
    )


def _clean_and_export(
    spark: SparkSession,
    data_dir: str,
    export: Callable[[DataFrame, Location], DataFrame],
) -> DataFrame:
    """Clean the raw injury rows and export them in one pass."""
    ctx = RunContext.in_scratch(spark, data_dir)
    raw_injuries = repartition_small_scan(ctx.sources["raw_injuries"], "injury_id")
    return export(
        cleaning.clean_injuries(raw_injuries, ctx.sources["club_aliases"], ctx.as_of),
        ctx.warehouse.root,
    )
