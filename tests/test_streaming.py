"""Tests that streaming output is unaffected by micro-batch boundaries or by failures between and within batches."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from sidelined.jobs.run import RunContext
from sidelined.sinks.warehouse import Transaction, Warehouse
from sidelined.sources.catalog import Catalog
from sidelined.streaming import gameweeks, injuries, pages
from sidelined.streaming.publishing import TriggerConfig
from tests.support.tables import (
    assert_rows_equal,
    append_source_file,
    parse_utc_timestamp,
    read_source,
    collect_sorted_rows,
)


def run_with_commit_failure(monkeypatch, start_stream, run, *, committed: bool) -> None:
    """Run the stream and inject a failure at its next commit: just after it if `committed`, otherwise just before."""
    original_commit = Warehouse._commit

    def failing_commit(warehouse, transaction):
        if committed:
            original_commit(warehouse, transaction)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Warehouse, "_commit", failing_commit)
        start_stream(run).awaitTermination()


def make_run_with_source(
    spark, source_dir: Path, source: str, default_dir: str, warehouse: Warehouse
) -> RunContext:
    return RunContext(
        Catalog(spark, default_dir, {source: str(source_dir / f"{source}.parquet")}),
        warehouse,
    )


@pytest.mark.parametrize(
    ("start", "source"),
    [
        (pages.extract_pages, "crawl_pages"),
        (pages.track_progress, "crawl_pages"),
        (injuries.clean_and_route, "raw_injuries"),
        (injuries.assign_codes, "raw_injuries"),
        (injuries.track_open_injuries, "raw_injuries"),
        (gameweeks.drop_redeliveries, "gameweeks"),
        (gameweeks.track_weekly_points, "gameweeks"),
    ],
)
def test_output_is_independent_of_batching_and_restarts(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch, start, source
):
    single_batch_run = RunContext.in_scratch(spark, awkward_dir)
    start(single_batch_run).awaitTermination()

    rows = read_source(awkward_dir, source)
    random.Random(1).shuffle(rows)
    run = make_run_with_source(spark, tmp_path, source, awkward_dir, warehouse)
    append_source_file(tmp_path, source, rows[0::3])
    run_with_commit_failure(monkeypatch, start, run, committed=False)
    assert warehouse.snapshot().tables == {}
    run_with_commit_failure(monkeypatch, start, run, committed=True)
    append_source_file(tmp_path, source, rows[1::3])
    append_source_file(tmp_path, source, rows[2::3])
    start(run, TriggerConfig(files_per_batch=1)).awaitTermination()

    # Which duplicate is retained depends on arrival order, so ignore the ingestion columns.
    ignored_columns = (
        gameweeks.INGESTION_COLUMNS if start is gameweeks.drop_redeliveries else ()
    )
    for table in single_batch_run.warehouse.snapshot().tables:
        expected = (
            single_batch_run.warehouse.read(table).drop(*ignored_columns).toArrow()
        )
        assert expected.num_rows > 0
        assert_rows_equal(warehouse.read(table).drop(*ignored_columns), expected)


def test_newer_scrape_closes_injury_and_late_older_scrape_does_not_reopen_it(
    spark, empty_dir, warehouse, tmp_path
):
    run = make_run_with_source(spark, tmp_path, "raw_injuries", empty_dir, warehouse)

    def ingest_and_get_open_injuries(
        scraped_at: str, injury: str, date_until: str
    ) -> list[tuple]:
        row = {
            "injury_id": 1,
            "site_id": "7",
            "injury": injury,
            "date_from": "Dec 1, 2022",
            "date_until": date_until,
        }
        append_source_file(
            tmp_path,
            "raw_injuries",
            [row | {"upload_time": parse_utc_timestamp(scraped_at)}],
        )
        injuries.track_open_injuries(run).awaitTermination()
        return collect_sorted_rows(
            injuries.get_current_injuries(warehouse.snapshot(), run.as_of).select(
                "injury", "days_out"
            )
        )

    assert ingest_and_get_open_injuries("2022-12-05", "Knock", "-") == [("Knock", 31)]
    assert ingest_and_get_open_injuries("2022-12-20", "Knock", "Dec 9, 2022") == []
    assert ingest_and_get_open_injuries("2022-12-06", "Knock", "-") == []
    assert ingest_and_get_open_injuries("2022-12-20", "Flu", "-") == [("Flu", 31)]


def test_correction_reassigns_points_to_new_team(spark, empty_dir, warehouse, tmp_path):
    run = make_run_with_source(spark, tmp_path, "gameweeks", empty_dir, warehouse)

    def ingest_and_get_totals(row_seq: int, team: str, points: int) -> list[tuple]:
        row = {
            "row_seq": row_seq,
            "id": 1,
            "fixture": "Oak-Elm",
            "team": team,
            "total_points": points,
        }
        append_source_file(
            tmp_path,
            "gameweeks",
            [row | {"kickoff_time": parse_utc_timestamp("2022-08-21")}],
        )
        gameweeks.track_weekly_points(run).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(gameweeks.WEEKLY_POINTS).select(
                "team", "player_rows", "total_points"
            )
        )

    assert ingest_and_get_totals(1, "Oak", 5) == [("Oak", 1, 5)]
    assert ingest_and_get_totals(3, "Elm", 2) == [("Elm", 1, 2)]
    assert ingest_and_get_totals(2, "Oak", 9) == [("Elm", 1, 2)]


def test_stream_fails_when_checkpoint_is_lost(run):
    with run.warehouse.transaction() as transaction:
        transaction.marks["stream:crawl_progress"] = {"stream": None, "batch": 0}
    with pytest.raises(
        StreamingQueryException, match="checkpoint of stream crawl_progress"
    ):
        pages.track_progress(run).awaitTermination()


def test_stream_uses_rocksdb_state_store_in_unconfigured_session(spark, small_dir):
    new_session = spark.newSession()
    assert (
        new_session.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )
    query = pages.track_progress(RunContext.in_scratch(new_session, small_dir))
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_deduplication_does_not_shuffle_unique_rows(
    spark, as_if_large, warehouse, tmp_path, monkeypatch
):
    original_append = Transaction.append
    partition_ids = []

    def append_spy(transaction, table, df):
        partition_ids.extend(
            partition_id
            for player_id, partition_id in df.select(
                "id", spark_partition_id()
            ).collect()
            if player_id >= 100
        )
        return original_append(transaction, table, df)

    monkeypatch.setattr(Transaction, "append", append_spy)
    versions = [
        (player_id, "Oak-Elm" if player_id % 2 else None, 1) for player_id in range(300)
    ] + [(0, None, 2)]
    input_rows = [
        dict(zip(["id", "fixture", "bonus"], version))
        for version in versions + versions[:100]
    ]
    append_source_file(
        tmp_path,
        "gameweeks",
        [row | {"row_seq": row_seq} for row_seq, row in enumerate(input_rows)],
    )
    gameweeks.drop_redeliveries(
        RunContext(Catalog(spark, str(tmp_path)), warehouse)
    ).awaitTermination()
    assert_rows_equal(
        warehouse.read(gameweeks.VERSIONS).select("id", "fixture", "bonus"), versions
    )
    assert len(partition_ids) == 200 and len(set(partition_ids)) == 1
