"""Jobs that clean raw injury rows, match them to players, rate injury risk and store closed injuries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sidelined.jobs.lake import HISTORICAL_INJURIES
from sidelined.jobs.run import RunContext, replace_with_quarantine
from sidelined.operators.constraints import require_no_violations
from sidelined.operators.rows import repartition_small_scan
from sidelined.plans import cleaning, identity, risk
from sidelined.sinks.warehouse import Transaction

UNREADABLE_CELLS = "unreadable_injury_cells"
CLEANED = "store_clean_historical_injuries"
MATCHED = "stage_clean_historical_injuries"
PLAYER_BIOS = "store_player_bios"
CLOSED = "store_historical_injuries"


def clean_delivered_injuries(run: RunContext, transaction: Transaction) -> None:
    """Clean the rows of the ``raw_injuries`` source."""
    _write_cleaned_injuries(run, transaction, run.sources["raw_injuries"])


def clean_crawled_injuries(run: RunContext, transaction: Transaction) -> None:
    """Clean the injury rows extracted from crawled pages into this warehouse."""
    _write_cleaned_injuries(run, transaction, transaction.read(HISTORICAL_INJURIES))


def store_unreadable_cells(run: RunContext, raw_injuries: DataFrame) -> DataFrame:
    """Publish unparseable cells in a separate commit, so that they persist even if the job fails."""
    return run.warehouse.publish(
        UNREADABLE_CELLS, cleaning.find_unparseable_cells(raw_injuries)
    )


def assign_player_codes(run: RunContext, transaction: Transaction) -> None:
    """Add the game's player code to the stored cleaned rows, dropping unmatched rows."""
    roster = identity.build_roster(run.sources["gameweeks"])
    overrides = run.sources["code_overrides"]
    transaction.replace(
        MATCHED, identity.assign_codes(transaction.read(CLEANED), roster, overrides)
    )


def player_bios_risk(run: RunContext, transaction: Transaction) -> None:
    """Rate the injury risk of matched players and quarantine additional biographies with the same code."""
    bios = risk.player_bios(transaction.read(MATCHED), run.sources["risk_overrides"])
    replace_with_quarantine(transaction, PLAYER_BIOS, bios)


def closed_injuries(run: RunContext, transaction: Transaction) -> None:
    """Assign IDs to the matched injuries that have ended and write them."""
    transaction.replace(CLOSED, risk.closed_injuries(transaction.read(MATCHED)))


def _write_cleaned_injuries(
    run: RunContext, transaction: Transaction, raw_injuries: DataFrame
) -> None:
    if run.strict:
        require_no_violations(
            store_unreadable_cells(run, raw_injuries),
            f"every cell must be readable (see {UNREADABLE_CELLS})",
        )
    cleaned = cleaning.clean_injuries(
        repartition_small_scan(raw_injuries, "injury_id"),
        run.sources["club_aliases"],
        run.as_of,
    )
    transaction.replace(CLEANED, cleaned)
