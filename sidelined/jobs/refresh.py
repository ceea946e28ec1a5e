"""Job definitions, dependencies and orchestration for a resumable warehouse refresh."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from sidelined.jobs import injuries, lake, star
from sidelined.jobs.run import RunContext
from sidelined.operators.constraints import require_primary_key
from sidelined.operators.rows import union_labelled
from sidelined.session import limit_page_batch_size
from sidelined.sinks.warehouse import Snapshot, Transaction
from sidelined.sources.base import FrozenSource
from sidelined.sources.catalog import Catalog
from sidelined.storage import scratch_scope
from sidelined.threads import side_by_side

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A pipeline step that writes ``table`` from ``sources`` and the outputs of the upstream jobs in ``needs``.

    If ``primary_key`` is set, the table is published only if that column is non-null and unique.
    """

    name: str
    build: Callable[[RunContext, Transaction], None]
    table: str
    sources: Sequence[str] = ()
    needs: Sequence[str] = ()
    primary_key: str | None = None


TEAM_URLS = Job(
    "load_team_urls", lake.load_team_urls, lake.TEAM_URLS, sources=["crawl_pages"]
)
PLAYER_URLS = Job(
    "load_player_urls",
    lake.load_player_urls,
    lake.PLAYER_URLS,
    sources=["crawl_pages"],
    needs=[TEAM_URLS.name],
)
RAW_INJURIES = Job(
    "load_raw_injuries",
    lake.load_raw_injuries,
    lake.HISTORICAL_INJURIES,
    sources=["crawl_pages"],
    needs=[PLAYER_URLS.name],
)
CLEAN_CRAWLED = Job(
    "clean_injuries",
    injuries.clean_crawled_injuries,
    injuries.CLEANED,
    sources=["club_aliases"],
    needs=[RAW_INJURIES.name],
)
CLEAN_DELIVERED = Job(
    CLEAN_CRAWLED.name,
    injuries.clean_delivered_injuries,
    injuries.CLEANED,
    sources=["raw_injuries", "club_aliases"],
)
PLAYER_CODES = Job(
    "assign_player_codes",
    injuries.assign_player_codes,
    injuries.MATCHED,
    sources=["gameweeks", "code_overrides"],
    needs=[CLEAN_CRAWLED.name],
)
PLAYER_BIOS = Job(
    "player_bios_risk",
    injuries.player_bios_risk,
    injuries.PLAYER_BIOS,
    sources=["risk_overrides"],
    needs=[PLAYER_CODES.name],
    primary_key="code",
)
CLOSED_INJURIES = Job(
    "closed_injuries",
    injuries.closed_injuries,
    injuries.CLOSED,
    needs=[PLAYER_CODES.name],
    primary_key="injury_id",
)
DIM_PLAYERS = Job(
    "dim_players",
    star.dim_players,
    star.PLAYERS,
    sources=["gameweeks", "player_prices", "point_predictions"],
    needs=[PLAYER_BIOS.name],
    primary_key=star.PRIMARY_KEYS[star.PLAYERS],
)
DIM_TEAMS = Job(
    "dim_teams",
    star.dim_teams,
    star.TEAMS,
    sources=["gameweeks"],
    primary_key=star.PRIMARY_KEYS[star.TEAMS],
)
DIM_FIXTURES = Job(
    "dim_fixtures",
    star.dim_fixtures,
    star.FIXTURES,
    sources=["gameweeks"],
    primary_key=star.PRIMARY_KEYS[star.FIXTURES],
)
FACTS = Job(
    "fct_performance",
    star.fct_performance,
    star.FACTS,
    sources=["gameweeks", "calendar_days"],
    needs=[DIM_TEAMS.name, DIM_FIXTURES.name],
    primary_key=star.PRIMARY_KEYS[star.FACTS],
)

LAKE_JOBS = (TEAM_URLS, PLAYER_URLS, RAW_INJURIES)
STAR_JOBS = (DIM_PLAYERS, DIM_TEAMS, DIM_FIXTURES, FACTS)
BIO_JOBS = (CLEAN_DELIVERED, PLAYER_CODES, PLAYER_BIOS)
INJURY_WAREHOUSE_JOBS = (*BIO_JOBS, CLOSED_INJURIES)
NIGHTLY_JOBS = (
    *LAKE_JOBS,
    CLEAN_CRAWLED,
    PLAYER_CODES,
    PLAYER_BIOS,
    CLOSED_INJURIES,
    *STAR_JOBS,
)


def run_jobs(
    run: RunContext, jobs: Sequence[Job], input_version: str | None = None
) -> Snapshot:
    """Run each job once the dependencies listed before it have finished, and return the resulting snapshot.

    Each job commits its tables when it finishes, except for the star schema jobs, which commit together
    at the end, and only if the fact table's foreign keys are valid. A failure stops downstream jobs and
    leaves their tables and the star schema unchanged.
    """

    def run_after_upstream(job: Job, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        with (
            nullcontext(star_transaction)
            if job in STAR_JOBS
            else run.warehouse.transaction()
        ) as transaction:
            _run_job(run, job, transaction, input_version)

    with limit_page_batch_size(
        run.spark
    ), run.warehouse.transaction() as star_transaction:
        with side_by_side(run.spark) as submit:
            futures = {}
            for job in jobs:
                futures[job.name] = submit(
                    run_after_upstream,
                    job,
                    [futures[name] for name in job.needs if name in futures],
                )
        if star_transaction.written and star_transaction.has(star.FACTS):
            star.check_foreign_keys(run, star_transaction)
    return run.warehouse.snapshot()


def refresh(
    run: RunContext,
    jobs: Sequence[Job],
    *,
    resume: bool = False,
    stop_after: str | None = None,
) -> Snapshot:
    """Validate and freeze the sources, then run the jobs, up to and including ``stop_after`` if given.

    With ``resume``, a job is skipped if it has already completed with the same input and parameters,
    unless an upstream job has run since or is about to rerun.
    """
    frozen_sources = run.sources.freeze(get_required_sources(jobs))
    run = replace(run, sources=Catalog(run.spark, locations=frozen_sources))
    input_version = _compute_input_version(run, frozen_sources)

    checkpoints = run.warehouse.snapshot().marks
    pending = {}
    for job in jobs:
        if (
            resume
            and _is_up_to_date(job, checkpoints, input_version)
            and pending.keys().isdisjoint(job.needs)
        ):
            log.info("%s: already finished", job.name)
        else:
            pending[job.name] = job
        if job.name == stop_after:
            break
    return run_jobs(run, list(pending.values()), input_version)


def get_required_sources(jobs: Sequence[Job]) -> list[str]:
    return sorted({name for job in jobs for name in job.sources})


def summarize_outputs(snapshot: Snapshot, jobs: Sequence[Job]) -> DataFrame:
    """Return the row count and null cell count of each job's published table."""

    def count_rows_and_nulls(df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
        return df.selectExpr(
            "count(*) AS row_count",
            f"coalesce(sum({null_count_expr}), 0) AS null_cells",
        )

    return union_labelled(
        {job.name: count_rows_and_nulls(snapshot.read(job.table)) for job in jobs},
        "job",
    )


def _run_job(
    run: RunContext, job: Job, transaction: Transaction, input_version: str | None
) -> None:
    """Write and validate the job's tables, then record its completion and input version in the transaction."""
    log.info("%s: started", job.name)
    start_time = time.monotonic()
    with scratch_scope():
        job.build(run, transaction)
    if job.primary_key:
        require_primary_key(transaction.read(job.table), job.primary_key, job.table)
    row_count = transaction.stored_rows(job.table)
    finished_at = datetime.now(UTC).isoformat(timespec="microseconds")
    transaction.marks[job.name] = {
        "input": input_version,
        "rows": row_count,
        "finished": finished_at,
    }
    log.info(
        "%s: wrote %d rows to %s in %.1f s",
        job.name,
        row_count,
        job.table,
        time.monotonic() - start_time,
    )


def _is_up_to_date(
    job: Job, checkpoints: Mapping[str, dict], input_version: str
) -> bool:
    if job.name not in checkpoints or checkpoints[job.name]["input"] != input_version:
        return False
    return all(
        checkpoints[name]["finished"] < checkpoints[job.name]["finished"]
        for name in job.needs
        if name in checkpoints
    )


def _compute_input_version(run: RunContext, sources: Mapping[str, FrozenSource]) -> str:
    """Return a fingerprint that changes when the run's parameters or any of the sources change."""
    version = f"as_of={run.as_of} site={run.site} strict={run.strict}"
    if not sources:
        return version
    hashes = {
        name: source.version.selectExpr("xxhash64(*) AS hash")
        for name, source in sources.items()
    }
    checksum = F.sum(xxhash64("source", "hash").cast("decimal(38, 0)"))
    return (
        f"{version} sources={union_labelled(hashes, 'source').agg(checksum).first()[0]}"
    )
