"""Jobs that extract the three lake tables from crawled pages, keeping the site's raw text.

A site that blocks the crawler or has been redesigned still responds, but its pages yield no data. Each
job therefore validates its output and fails if it would leave no usable rows in a table that had some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr

from sidelined.errors import EmptyExtractionError, EmptyInputError
from sidelined.functions.text import MISSING
from sidelined.jobs.run import RunContext, replace_with_quarantine
from sidelined.operators.constraints import require_non_empty
from sidelined.operators.rows import ValidationResult
from sidelined.plans import crawl
from sidelined.sinks.warehouse import Snapshot, Transaction
from sidelined.sources.schemas import INJURY_CELLS, PROFILE_FIELDS

TEAM_URLS = "team_urls"
PLAYER_URLS = "player_urls"
HISTORICAL_INJURIES = "historical_injuries"


def load_team_urls(run: RunContext, transaction: Transaction) -> None:
    """Extract team URLs from every crawled league page."""
    fetches = require_non_empty(run.sources["crawl_pages"], "crawl_pages")
    _replace_table(transaction, TEAM_URLS, crawl.team_urls(fetches, run.site))


def load_player_urls(run: RunContext, transaction: Transaction) -> None:
    """Extract player URLs from the squad pages of the stored teams."""
    teams = _read_required_table(transaction, TEAM_URLS)
    fetches = require_non_empty(run.sources["crawl_pages"], "crawl_pages")
    _replace_table(
        transaction, PLAYER_URLS, crawl.player_urls(teams, fetches, run.site)
    )


def load_raw_injuries(run: RunContext, transaction: Transaction) -> None:
    """Extract raw injury rows from the injury pages of the stored players."""
    players = _read_required_table(transaction, PLAYER_URLS)
    fetches = require_non_empty(run.sources["crawl_pages"], "crawl_pages")
    _replace_table(
        transaction, HISTORICAL_INJURIES, crawl.extract_injury_rows(players, fetches)
    )


def read_usable_rows(snapshot: Snapshot, table: str) -> DataFrame:
    """Read a lake table, excluding injury rows with every field missing, which empty pages produce."""
    return (
        snapshot.read(table).where(_has_any_value())
        if table == HISTORICAL_INJURIES
        else snapshot.read(table)
    )


def _has_any_value() -> Column:
    return expr(
        " OR ".join(
            f"{name} <> '{MISSING}'" for name in (*PROFILE_FIELDS, *INJURY_CELLS)
        )
    )


def _has_usable_rows(snapshot: Snapshot, table: str) -> bool:
    if not snapshot.has(table) or not snapshot.stored_rows(table):
        return False
    return (
        table != HISTORICAL_INJURIES or not read_usable_rows(snapshot, table).isEmpty()
    )


def _read_required_table(snapshot: Snapshot, table: str) -> DataFrame:
    if not snapshot.stored_rows(table):
        raise EmptyInputError(f"no rows in {table}; nothing is published")
    return snapshot.read(table)


def _replace_table(
    transaction: Transaction, table: str, result: ValidationResult
) -> None:
    timestamped = result.accepted.withColumn("upload_time", current_timestamp())
    replace_with_quarantine(
        transaction, table, ValidationResult(timestamped, result.rejected)
    )
    if _has_usable_rows(transaction.base, table) and not _has_usable_rows(
        transaction, table
    ):
        raise EmptyExtractionError(table, transaction.stored_rows(table))
