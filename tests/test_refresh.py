"""Tests for batch job orchestration: dependency order, failures, resuming and quarantine tables."""

import logging
import threading
from dataclasses import replace
from datetime import date

import pytest

from sidelined.errors import (
    ConstraintError,
    EmptyExtractionError,
    EmptyInputError,
    SourceError,
)
from sidelined.jobs import injuries, lake, refresh, star
from sidelined.jobs.run import quarantine_of
from sidelined.sinks.warehouse import Warehouse
from sidelined.sources.catalog import Catalog
from tests.support.tables import (
    append_source_file,
    parse_utc_timestamp,
    read_source,
    collect_sorted_rows,
    write_sources,
)


class SimulatedFailure(Exception):
    pass


def fail_before_publish(job: refresh.Job) -> refresh.Job:
    """Return a copy of the job that fails after writing its files but before publishing them."""

    def build(run, transaction):
        job.build(run, transaction)
        raise SimulatedFailure

    return replace(job, build=build)


def get_table_parts(run) -> dict[str, dict]:
    return {
        table: entry["parts"]
        for table, entry in run.warehouse.snapshot().tables.items()
    }


def test_resume_skips_completed_jobs_and_failed_job_is_not_published(run, caplog):
    jobs = [*refresh.INJURY_WAREHOUSE_JOBS, refresh.DIM_PLAYERS]
    with pytest.raises(SimulatedFailure):
        refresh.refresh(
            run,
            [
                fail_before_publish(job) if job is refresh.PLAYER_BIOS else job
                for job in jobs
            ],
        )
    completed_parts = get_table_parts(run)
    assert set(completed_parts) == {injuries.CLEANED, injuries.MATCHED, injuries.CLOSED}

    with caplog.at_level(logging.INFO, "sidelined"):
        bios_df = refresh.refresh(run, jobs, resume=True).read(injuries.PLAYER_BIOS)
    assert completed_parts.items() <= get_table_parts(
        run
    ).items() and star.PLAYERS in get_table_parts(run)
    assert "assign_player_codes: already finished" in caplog.messages
    assert "player_bios_risk: started" in caplog.messages
    assert f"player_bios_risk: wrote {bios_df.count()} rows" in caplog.text


def test_resume_reruns_all_jobs_when_input_or_run_date_changes(spark, run, tmp_path):
    executed_jobs = []

    def make_job(name, *sources):
        def build(_, transaction):
            executed_jobs.append(name)
            transaction.replace(name, spark.range(1))

        return refresh.Job(name, build, name, sources)

    def resume_jobs(run):
        executed_jobs.clear()
        refresh.refresh(
            run, [make_job("first"), make_job("second", "player_prices")], resume=True
        )
        # The jobs are independent and run concurrently, so their order is not deterministic.
        return sorted(executed_jobs)

    run = replace(run, sources=Catalog(spark, write_sources(tmp_path / "in", {})))
    assert resume_jobs(run) == ["first", "second"]
    assert resume_jobs(run) == []
    append_source_file(tmp_path / "in", "player_prices", [{"code": 1}])
    assert resume_jobs(run) == ["first", "second"]
    assert resume_jobs(replace(run, as_of=date(2024, 1, 1))) == ["first", "second"]


def test_job_resumed_alone_reruns_when_upstream_table_is_rebuilt(spark, run):
    def make_numbers_job(num_rows: int) -> refresh.Job:
        return refresh.Job(
            "numbers",
            lambda _, txn: txn.replace("numbers", spark.range(num_rows)),
            "numbers",
        )

    def build_copy(_, transaction):
        transaction.replace("copy", transaction.read("numbers"))

    for num_rows in (1, 2):
        refresh.refresh(run, [make_numbers_job(num_rows)])
        snapshot = refresh.refresh(
            run,
            [refresh.Job("copy", build_copy, "copy", needs=["numbers"])],
            resume=True,
        )
        assert snapshot.read("copy").count() == num_rows


def test_files_arriving_during_refresh_are_deferred_to_next_refresh(
    spark, run, tmp_path
):
    def build(run, transaction):
        append_source_file(tmp_path / "in", "player_prices", [{"code": 2}])
        transaction.replace("prices", run.sources["player_prices"].select("code"))

    run = replace(
        run,
        sources=Catalog(
            spark, write_sources(tmp_path / "in", {"player_prices": [{"code": 1}]})
        ),
    )
    jobs = [refresh.Job("prices", build, "prices", ["player_prices"])]
    assert collect_sorted_rows(refresh.refresh(run, jobs).read("prices")) == [(1,)]
    assert collect_sorted_rows(
        refresh.refresh(run, jobs, resume=True).read("prices")
    ) == [(1,), (2,)]


def test_job_waits_only_for_its_dependencies(spark, run):
    independent_job_started = threading.Event()

    def build_slow(_, transaction):
        assert independent_job_started.wait(timeout=60)
        transaction.replace("slow", spark.range(3))

    def build_dependent(_, transaction):
        transaction.replace("dependant", transaction.read("slow"))

    def build_independent(_, transaction):
        independent_job_started.set()
        transaction.replace("other", spark.range(1))

    jobs = [
        refresh.Job("slow", build_slow, "slow"),
        refresh.Job("dependant", build_dependent, "dependant", needs=["slow"]),
        refresh.Job("other", build_independent, "other"),
    ]
    marks = refresh.run_jobs(run, jobs).marks
    assert {name: mark["rows"] for name, mark in marks.items()} == {
        "slow": 3,
        "dependant": 3,
        "other": 1,
    }


def test_star_schema_is_published_atomically(spark, run, awkward_dir):
    def collect_star_tables():
        return [
            collect_sorted_rows(run.warehouse.read(table))
            for table in star.PRIMARY_KEYS
        ]

    refresh.run_jobs(run, [*refresh.BIO_JOBS, *refresh.STAR_JOBS])
    initial_parts = get_table_parts(run)
    initial_rows = collect_star_tables()

    no_calendar_run = replace(
        run,
        sources=Catalog(spark, awkward_dir, {"calendar_days": f"{awkward_dir}/absent"}),
    )
    with pytest.raises(SourceError):
        refresh.run_jobs(no_calendar_run, refresh.STAR_JOBS)
    with pytest.raises(ConstraintError):
        refresh.run_jobs(
            replace(run, sources=Catalog(spark, awkward_dir)), [refresh.FACTS]
        )
    assert get_table_parts(run) == initial_parts

    refresh.run_jobs(run, refresh.STAR_JOBS)
    assert (
        get_table_parts(run) != initial_parts and collect_star_tables() == initial_rows
    )


def test_fact_load_fails_when_team_is_missing_from_dimension(spark, run, awkward_dir):
    refresh.run_jobs(run, [refresh.DIM_TEAMS, refresh.DIM_FIXTURES])
    with pytest.raises(ConstraintError):
        refresh.run_jobs(
            replace(run, sources=Catalog(spark, awkward_dir)), [refresh.FACTS]
        )


def test_empty_crawl_does_not_overwrite_team_urls(spark, run, empty_dir):
    teams = collect_sorted_rows(
        refresh.run_jobs(run, [refresh.TEAM_URLS]).read(lake.TEAM_URLS)
    )
    assert len({upload_time for *_, upload_time in teams}) == 1
    with pytest.raises(EmptyInputError):
        refresh.run_jobs(
            replace(run, sources=Catalog(spark, empty_dir)), refresh.LAKE_JOBS
        )
    assert collect_sorted_rows(run.warehouse.read(lake.TEAM_URLS)) == teams


def test_empty_extraction_does_not_overwrite_lake_tables(
    spark, run, small_dir, tmp_path
):
    refresh.run_jobs(run, refresh.LAKE_JOBS)
    initial_parts = get_table_parts(run)
    # The block page is synthetic test data.
    blocked_pages = [
        page | {"html": "<p>Please enable scripts</p>"}
        for page in read_source(small_dir, "crawl_pages")
    ]
    blocked_run = replace(
        run,
        sources=Catalog(
            spark, write_sources(tmp_path / "in", {"crawl_pages": blocked_pages})
        ),
    )
    for job in refresh.LAKE_JOBS:
        with pytest.raises(EmptyExtractionError, match=job.table):
            refresh.run_jobs(blocked_run, [job])
    assert (
        get_table_parts(run) == initial_parts and run.warehouse.unused_folders() == []
    )

    first_run = replace(blocked_run, warehouse=Warehouse(spark, str(tmp_path / "new")))
    assert (
        refresh.run_jobs(first_run, [refresh.TEAM_URLS]).read(lake.TEAM_URLS).isEmpty()
    )


def test_rejected_rows_are_quarantined_with_reason(spark, run, awkward_dir):
    run = replace(run, sources=Catalog(spark, awkward_dir))
    snapshot = refresh.run_jobs(
        run, [*refresh.LAKE_JOBS, *refresh.BIO_JOBS, *refresh.STAR_JOBS]
    )
    expected_reasons = {
        lake.TEAM_URLS: ["too_long"],
        lake.PLAYER_URLS: ["short_href", "too_long"],
        lake.HISTORICAL_INJURIES: ["too_long", "wrong_cell_count"],
        injuries.PLAYER_BIOS: ["repeated_code"],
        star.PLAYERS: ["conflicting_description"],
        star.FACTS: ["unknown_date"],
    }
    for table, reasons in expected_reasons.items():
        assert collect_sorted_rows(
            snapshot.read(quarantine_of(table)).select("reason").distinct()
        ) == list(zip(reasons))
    assert {"page_id", "url"} <= set(
        snapshot.read(quarantine_of(lake.HISTORICAL_INJURIES)).columns
    )


def test_strict_cleaning_fails_on_unparseable_cells_and_computes_age_as_of_run_date(
    spark, run, tmp_path
):
    row = {
        "injury_id": 1,
        "player": "Alba Roe",
        "dob": "Jan1,1990",
        "upload_time": parse_utc_timestamp("2022-12-04"),
    }
    sources = Catalog(spark, write_sources(tmp_path / "in", {"raw_injuries": [row]}))
    run = replace(run, sources=sources, strict=True, as_of=date(2030, 1, 1))
    refresh.run_jobs(run, [refresh.CLEAN_DELIVERED])

    append_source_file(
        tmp_path / "in", "raw_injuries", [row | {"injury_id": 2, "days": "3 weeks"}]
    )
    with pytest.raises(ConstraintError, match="3 weeks"):
        refresh.run_jobs(run, [refresh.CLEAN_DELIVERED])
    assert collect_sorted_rows(
        run.warehouse.read(injuries.CLEANED).select("injury_id", "age")
    ) == [(1, 40)]
    assert collect_sorted_rows(run.warehouse.read(injuries.UNREADABLE_CELLS)) == [
        (2, "days", "3 weeks", "bad_number")
    ]
