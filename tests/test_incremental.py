"""Test that replayed and empty loads leave incremental tables unchanged."""

import pytest

from sidelined.jobs import incremental
from sidelined.jobs.run import quarantine_of
from sidelined.plans import estimates
from sidelined.sources.catalog import Catalog
from tests.support.tables import assert_rows_equal, parse_utc_timestamp, run_sql_spec


@pytest.mark.parametrize(
    ("merge", "source", "arrival", "cutoff"),
    [
        (incremental.merge_pages, "crawl_pages", "fetched_at", "2022-12-28"),
        (incremental.merge_episodes, "raw_injuries", "upload_time", "2022-12-20"),
        (incremental.merge_gameweeks, "gameweeks", "loaded_at", "2022-11-01"),
        (incremental.extend_fixture_keys, "gameweeks", "loaded_at", "2022-10-01"),
        (
            incremental.extend_player_summaries,
            "raw_injuries",
            "upload_time",
            "2022-12-20",
        ),
    ],
)
def test_replayed_and_empty_loads_leave_tables_unchanged(
    spark, awkward_dir, warehouse, merge, source, arrival, cutoff
):
    cutoffs = [parse_utc_timestamp(cutoff), parse_utc_timestamp("2030-01-01")]
    loads = incremental.split_into_loads(
        Catalog(spark, awkward_dir)[source], arrival, cutoffs
    )
    for load_id in (1, 2):
        merge(warehouse, loads[load_id], load_id)
    initial_snapshot = warehouse.snapshot()
    for load_id in (2, 1, 3):
        merge(warehouse, loads[load_id], load_id)
    for table in initial_snapshot.tables:
        assert_rows_equal(warehouse.read(table), initial_snapshot.read(table).toArrow())


def test_gameweek_rows_with_null_fixture_are_quarantined(spark, awkward_dir, warehouse):
    gameweeks_df = Catalog(spark, awkward_dir)["gameweeks"]
    incremental.merge_gameweeks(warehouse, gameweeks_df, 1)
    rejected_df = warehouse.read(quarantine_of(incremental.CURRENT_GAMEWEEKS))
    assert_rows_equal(
        rejected_df.drop("reason"), gameweeks_df.where("fixture IS NULL").toArrow()
    )


def test_summaries_count_distinct_players_across_out_of_order_loads(
    spark, awkward_dir, warehouse
):
    raw_df = Catalog(spark, awkward_dir)["raw_injuries"]
    loads = incremental.split_into_loads(
        raw_df, "upload_time", [parse_utc_timestamp("2022-12-20")]
    )
    for load_id, load_df in reversed(loads.items()):
        incremental.extend_player_summaries(warehouse, load_df, load_id)
    estimates_df = estimates.estimate_distinct_players(
        warehouse.read(incremental.PLAYER_SUMMARIES)
    )
    assert_rows_equal(estimates_df, run_sql_spec(awkward_dir, "exact_distinct_players"))
