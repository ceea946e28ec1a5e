"""Incremental table backfills: split a source into loads by arrival time and merge them in order."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sidelined.jobs import incremental
from sidelined.jobs.incremental import get_merge_action, split_into_loads
from sidelined.jobs.run import RunContext
from sidelined.plans import estimates
from sidelined.sinks.warehouse import Warehouse

PAGE_CUTOFFS = [datetime(2022, 12, 28, tzinfo=UTC)]
SCRAPE_CUTOFFS = [datetime(2022, 12, 20, tzinfo=UTC)]
CORRECTION_CUTOFFS = [datetime(2022, 11, 1, tzinfo=UTC)]
FIXTURE_CUTOFFS = [datetime(2022, 10, 1, tzinfo=UTC), datetime(2022, 12, 1, tzinfo=UTC)]


def upsert_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest successful fetch per URL and return it with the last load's merge action."""
    ctx = RunContext.in_scratch(spark, data_dir)
    loads = split_into_loads(ctx.sources["crawl_pages"], "fetched_at", PAGE_CUTOFFS)
    _backfill(ctx, incremental.merge_pages, loads)
    return ctx.warehouse.read(incremental.LATEST_PAGES).select(
        "url",
        "page_id",
        "fetched_at",
        length("html").alias("html_chars"),
        get_merge_action(max(loads)),
    )


def upsert_injury_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each injury and return it with the last load's merge action."""
    ctx = RunContext.in_scratch(spark, data_dir)
    loads = split_into_loads(ctx.sources["raw_injuries"], "upload_time", SCRAPE_CUTOFFS)
    _backfill(ctx, incremental.merge_episodes, loads)
    merged = ctx.warehouse.read(incremental.INJURY_EPISODES)
    return merged.select("*", get_merge_action(max(loads))).drop(
        "first_load", "last_load"
    )


def upsert_gameweek_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current row per player and fixture and return it with the last load's merge action."""
    ctx = RunContext.in_scratch(spark, data_dir)
    loads = split_into_loads(ctx.sources["gameweeks"], "loaded_at", CORRECTION_CUTOFFS)
    _backfill(ctx, incremental.merge_gameweeks, loads)
    return ctx.warehouse.read(incremental.CURRENT_GAMEWEEKS).select(
        *("id", "fixture", "row_seq", "team", "round", "team_h_score", "team_a_score"),
        *("minutes", "bonus", "total_points", get_merge_action(max(loads))),
    )


def incremental_fixture_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fixture surrogate keys incrementally, keeping existing keys stable across loads."""
    ctx = RunContext.in_scratch(spark, data_dir)
    loads = split_into_loads(ctx.sources["gameweeks"], "loaded_at", FIXTURE_CUTOFFS)
    _backfill(ctx, incremental.extend_fixture_keys, loads)
    return ctx.warehouse.read(incremental.FIXTURE_KEYS)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct injured players per season and nationality from stored sketches, with subtotals."""
    ctx = RunContext.in_scratch(spark, data_dir)
    incremental.extend_player_summaries(
        ctx.warehouse, ctx.sources["raw_injuries"], load=1
    )
    return estimates.estimate_distinct_players(
        ctx.warehouse.read(incremental.PLAYER_SUMMARIES)
    )


def _backfill(
    ctx: RunContext,
    merge_fn: Callable[[Warehouse, DataFrame, int], None],
    loads: Mapping[int, DataFrame],
) -> None:
    for load_id, batch in loads.items():
        merge_fn(ctx.warehouse, batch, load_id)
