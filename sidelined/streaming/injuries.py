"""Streaming jobs for raw injury rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from sidelined.functions.text import is_present
from sidelined.jobs.run import RunContext
from sidelined.plans import cleaning, episodes, identity
from sidelined.sinks.merge import MergeRule
from sidelined.sinks.warehouse import Snapshot, Transaction
from sidelined.storage import materialize
from sidelined.streaming.publishing import AVAILABLE_NOW, TriggerConfig, publish_batches
from sidelined.threads import side_by_side

ROUTE_TABLES = {
    "closed": "live_closed_injuries",
    "open": "live_open_injuries",
    "no_history": "live_no_history",
}
MATCHED = "live_matched_injuries"
UNMATCHED = "live_unmatched_injuries"
LATEST_SCRAPES = "live_latest_scrapes"


def clean_and_route(
    run: RunContext, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Clean incoming rows and route each to the closed, open or no-history table."""
    routes = {
        "closed": cleaning.is_closed(),
        "open": cleaning.is_open(),
        "no_history": ~cleaning.has_history(),
    }

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        cleaned_df = _clean_batch(run, batch_df)
        with side_by_side(run.spark) as submit:
            for route, condition in routes.items():
                submit(
                    transaction.append, ROUTE_TABLES[route], cleaned_df.where(condition)
                )

    return publish_batches(
        run, "clean_injuries", pace.read(run, "raw_injuries"), write_batch, pace
    )


def assign_codes(
    run: RunContext, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Match incoming rows to a roster snapshot taken at startup, writing unmatched rows to a separate table."""
    roster_index = materialize(
        identity.build_roster_index(identity.build_roster(run.sources["gameweeks"]))
    )

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        coded_df = identity.assign_codes_to_batch(
            _clean_batch(run, batch_df), roster_index, run.sources["code_overrides"]
        )
        with side_by_side(run.spark) as submit:
            submit(transaction.append, MATCHED, coded_df.where(col("code").isNotNull()))
            submit(transaction.append, UNMATCHED, coded_df.where(col("code").isNull()))

    return publish_batches(
        run, "assign_codes", pace.read(run, "raw_injuries"), write_batch, pace
    )


def track_open_injuries(
    run: RunContext, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each player's open injuries as of their latest scrape; see ``get_current_injuries``.

    Each scrape writes a marker row with a null injury alongside its open injuries. The marker records
    the scrape time even when the player is fit, so a late-arriving older scrape cannot reopen an injury.
    """
    latest_scrape_rule = MergeRule(
        ["site_id"], newest_by=["upload_time"], keep_ties=True
    )

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        open_injuries_df = (
            episodes.parse_observations(batch_df)
            .where("is_open")
            .select(*episodes.EPISODE_KEY, "upload_time")
        )
        updates_df = open_injuries_df.unionByName(
            batch_df.select("site_id", "upload_time"), allowMissingColumns=True
        )
        transaction.merge(LATEST_SCRAPES, updates_df, latest_scrape_rule)

    raw_df = pace.read(run, "raw_injuries").where(is_present(col("site_id")))
    injuries_df = raw_df.select(
        "injury_id", "site_id", "injury", "date_from", "date_until", "upload_time"
    )
    return publish_batches(run, "open_injuries", injuries_df, write_batch, pace)


def get_current_injuries(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return the open injuries maintained by ``track_open_injuries``, with the days out up to ``as_of``."""
    open_injuries_df = snapshot.read(LATEST_SCRAPES).dropna(subset="injury")
    days_out = datediff(lit(as_of), "date_from").alias("days_out")
    return open_injuries_df.select(
        *episodes.EPISODE_KEY, col("upload_time").alias("scraped_at"), days_out
    )


def _clean_batch(run: RunContext, batch_df: DataFrame) -> DataFrame:
    """Clean the batch and materialize it so that downstream steps do not recompute it."""
    return materialize(
        cleaning.clean_injuries(batch_df, run.sources["club_aliases"], run.as_of)
    )
