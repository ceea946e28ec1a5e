"""Build and maintain the football injury and performance warehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from sidelined.config import Config
from sidelined.errors import SidelinedError
from sidelined.jobs import (
    database_sync,
    exports,
    fetching,
    incremental,
    injuries,
    intake,
    refresh,
    star,
    upkeep,
)
from sidelined.jobs.run import AS_OF_SETTING, RunContext
from sidelined.learning import injury_chance, name_matcher, points, recovery, styles
from sidelined.plans.crawl import SITE
from sidelined.plans.squad import SquadRules, pick_squad
from sidelined.queries.index import discover_queries
from sidelined.session import build_session, settings
from sidelined.sinks.database import TableLoad, load_tables
from sidelined.sinks.warehouse import Warehouse
from sidelined.sources.catalog import Catalog
from sidelined.sources.web import ThrottlePolicy, fetch_pages
from sidelined.storage import Location, get_scratch_dir
from sidelined.streaming import gameweeks as gameweek_streams
from sidelined.streaming import injuries as injury_streams
from sidelined.streaming import pages as page_streams
from sidelined.streaming.publishing import TriggerConfig

log = logging.getLogger("sidelined")

# Maps each incremental table to its merge job and source name.
MERGES = {
    incremental.LATEST_PAGES: (incremental.merge_pages, "crawl_pages"),
    incremental.INJURY_EPISODES: (incremental.merge_episodes, "raw_injuries"),
    incremental.PLAYER_SUMMARIES: (incremental.extend_player_summaries, "raw_injuries"),
    incremental.CURRENT_GAMEWEEKS: (incremental.merge_gameweeks, "gameweeks"),
    incremental.FIXTURE_KEYS: (incremental.extend_fixture_keys, "gameweeks"),
}
STREAMS = {
    "page_extraction": page_streams.extract_pages,
    "crawl_progress": page_streams.track_progress,
    "clean_injuries": injury_streams.clean_and_route,
    "assign_codes": injury_streams.assign_codes,
    "open_injuries": injury_streams.track_open_injuries,
    "gameweek_versions": gameweek_streams.drop_redeliveries,
    "club_weekly_points": gameweek_streams.track_weekly_points,
}
# Maps each model name to its module and the parser for its training/prediction cutoff.
MODELS = {
    "points": (points, int),
    "recovery": (recovery, date.fromisoformat),
    "injury_chance": (injury_chance, int),
    "name_matcher": (name_matcher, date.fromisoformat),
    "styles": (styles, None),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if it raises a ``SidelinedError``."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(options.master)
    scratch_dir = get_scratch_dir(spark)
    try:
        warehouse = Warehouse(
            spark,
            options.output or scratch_dir.new_child().path,
            options.allow_new_schemas,
        )
        sources = Catalog(spark, options.input, options.config.locations(warehouse))
        options.command(
            RunContext(sources, warehouse, options.as_of, options.site, options.strict),
            options,
        )
    except SidelinedError as error:
        log.error("%s", error)
        return 1
    finally:
        scratch_dir.remove()
    return 0


def _refresh(run: RunContext, options: Namespace) -> None:
    """Rebuild the tables, from crawled pages through to the star schema."""
    jobs = (
        (*refresh.INJURY_WAREHOUSE_JOBS, *refresh.STAR_JOBS)
        if options.from_rows
        else refresh.NIGHTLY_JOBS
    )
    selected_jobs = [
        job for job in jobs if not options.only or job.name in options.only
    ]
    refresh.refresh(
        run, selected_jobs, resume=options.resume, stop_after=options.stop_after
    )


def _crawl(run: RunContext, options: Namespace) -> None:
    """Crawl from the league URLs, or fetch only missing pages, and append the results to crawl_pages."""
    fetch = partial(
        fetch_pages, manners=ThrottlePolicy(options.connections, options.pause)
    )
    if options.missing:
        fetching.fetch_missing(run, fetch)
    else:
        fetching.crawl_site(
            run, run.spark.read.text(options.leagues).where("value != ''"), fetch
        )


def _ingest(run: RunContext, options: Namespace) -> None:
    """Ingest headerless injury CSV files and publish them as the raw_injuries table."""
    intake.load_injury_drops(
        run, options.folder, line_breaks=not options.one_line_records
    )


def _export(run: RunContext, options: Namespace) -> None:
    """Export player bios, current injuries and historical injuries from the cleaned table to CSV."""
    cleaned = run.warehouse.read(injuries.CLEANED)
    export_dir = Location(run.spark, options.folder)
    exports.export_player_bios(cleaned, export_dir)
    exports.export_current_injuries(cleaned, export_dir)
    exports.export_historical_injuries(cleaned, export_dir)


def _merge(run: RunContext, options: Namespace) -> None:
    """Merge the input into an incremental table as a single load."""
    merge, source = MERGES[options.table]
    merge(run.warehouse, run.sources[source], options.load)


def _stream(run: RunContext, options: Namespace) -> None:
    """Run a streaming query that updates tables as new files arrive."""
    STREAMS[options.name](
        run, TriggerConfig(options.interval, options.files_per_batch)
    ).awaitTermination()


def _model(run: RunContext, options: Namespace) -> None:
    """Train and save a model, or score with the saved model."""
    model, parse_cutoff = MODELS[options.name]
    cutoff_args = (
        [parse_cutoff(options.cutoff)] if options.cutoff and parse_cutoff else []
    )
    (model.train if options.step == "train" else model.score)(run, *cutoff_args)


def _squad(run: RunContext, options: Namespace) -> None:
    """Select the best squad from the player dimension and publish it as the squad table."""
    quotas = dict(zip(SquadRules().quotas, options.quotas))
    rules = SquadRules(options.budget, quotas, options.club_limit, options.max_risk)
    run.warehouse.publish(
        "squad",
        pick_squad(run.warehouse.read(star.PLAYERS), run.sources["gameweeks"], rules),
    )


def _sync(run: RunContext, options: Namespace) -> None:
    """Rebuild the injury tables and the star schema, and load them into two configured databases."""
    database_sync.sync(
        run,
        *map(options.config.database, (options.injury_database, options.star_database)),
    )


def _push(run: RunContext, options: Namespace) -> None:
    """Load one published table, such as a lake table, into a configured database."""
    load = TableLoad(options.table, run.warehouse.read(options.table), options.key)
    load_tables(run.spark, options.config.database(options.database), [load])


def _status(run: RunContext, options: Namespace) -> None:
    """Show row counts for every table and quarantine, and list unreferenced directories."""
    for table, outcome, row_count in sorted(
        upkeep.status(run.warehouse.snapshot()).collect()
    ):
        print(f"{table:<36}{outcome:<26}{row_count:>16,}")
    for folder in run.warehouse.unused_folders():
        print(f"unused: {folder}")


def _compact(run: RunContext, options: Namespace) -> None:
    """Compact the small files left in a table by streaming or incremental loads."""
    upkeep.compact(run.warehouse, options.table, options.file_bytes)


def _query(run: RunContext, options: Namespace) -> None:
    """Run a query on the input directory and show the first rows, or publish the full result to --output."""
    with settings(run.spark, {AS_OF_SETTING: run.as_of.isoformat()}):
        result = discover_queries()[options.name](run.spark, options.input)
    if options.output:
        run.warehouse.publish(options.name, result)
    else:
        result.show()


def _parser() -> ArgumentParser:
    parser = ArgumentParser("sidelined", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[RunContext, Namespace], None]
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(
            command=command,
            config=Config(),
            as_of=date.today(),
            site=SITE,
            strict=False,
        )
        sub.add_argument(
            "--input",
            required=command is _query,
            help="folder with the sources as NAME.parquet",
        )
        sub.add_argument(
            "--output", required=command is not _query, help="folder of the warehouse"
        )
        sub.add_argument("--master", help="Spark master, unless spark-submit names one")
        sub.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="day to measure ages to; today if unset",
        )
        sub.add_argument(
            "--allow-new-schemas",
            action="store_true",
            help="let replaced tables change their columns",
        )
        if command is not _query:
            sub.add_argument(
                "--config",
                type=Config.load,
                help="TOML file of databases and source locations",
            )
            sub.add_argument(
                "--site", help="address that the site's relative links start from"
            )
        return sub

    job_names = [job.name for job in refresh.NIGHTLY_JOBS]
    sub = add_command("refresh", _refresh)
    sub.add_argument(
        "--from-rows",
        action="store_true",
        help="start from raw_injuries instead of pages",
    )
    sub.add_argument(
        "--only",
        action="append",
        choices=job_names,
        help="run this job from the stored tables",
    )
    sub.add_argument("--stop-after", choices=job_names, help="end after this job")
    sub.add_argument(
        "--resume",
        action="store_true",
        help="skip the jobs that finished on the same input",
    )
    sub.add_argument(
        "--strict",
        action="store_true",
        help="refuse to clean while any cell is unreadable",
    )

    sub = add_command("crawl", _crawl)
    mode_group = sub.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--leagues", help="text file with one league address per line"
    )
    mode_group.add_argument(
        "--missing",
        action="store_true",
        help="fetch only what earlier crawls did not land",
    )
    sub.add_argument(
        "--connections",
        type=int,
        default=ThrottlePolicy().connections,
        help="requests at a time",
    )
    sub.add_argument(
        "--pause",
        type=float,
        default=ThrottlePolicy().pause_seconds,
        help="seconds before a request",
    )

    sub = add_command("take-in", _ingest)
    sub.add_argument("folder")
    sub.add_argument(
        "--one-line-records",
        action="store_true",
        help="no field holds a line break: read in splits",
    )

    add_command("export", _export).add_argument("folder")

    sub = add_command("merge", _merge)
    sub.add_argument("table", choices=MERGES)
    sub.add_argument(
        "--load",
        type=int,
        required=True,
        help="number of this load, above all earlier ones",
    )

    sub = add_command("stream", _stream)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--interval",
        help="keep running at this pace, such as '1 minute'; else catch up and end",
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = add_command("model", _model)
    sub.add_argument("step", choices=["train", "score"])
    sub.add_argument("name", choices=MODELS)
    sub.add_argument(
        "--cutoff", help="last known gameweek, year to predict, or first day to predict"
    )

    sub, defaults = add_command("squad", _squad), SquadRules()
    sub.add_argument("--budget", type=float, default=defaults.budget)
    sub.add_argument(
        "--quotas",
        type=int,
        nargs=4,
        default=list(defaults.quotas.values()),
        metavar=tuple(defaults.quotas),
    )
    sub.add_argument("--club-limit", type=int, default=defaults.club_limit)
    sub.add_argument("--max-risk", type=int, default=defaults.max_risk)

    sub = add_command("sync", _sync)
    sub.add_argument("injury_database")
    sub.add_argument("star_database")

    sub = add_command("push", _push)
    sub.add_argument("table")
    sub.add_argument("database")
    sub.add_argument(
        "--key", required=True, help="column to declare as the primary key"
    )

    add_command("status", _status)

    sub = add_command("compact", _compact)
    sub.add_argument("table")
    sub.add_argument(
        "--file-bytes",
        type=int,
        default=upkeep.TARGET_FILE_BYTES,
        help="size to aim for",
    )

    add_command("query", _query).add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser
