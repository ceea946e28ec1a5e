"""CSV exports of the cleaned injury records, for consumers who do not use the warehouse.

Records are not matched to the game data, so the exports include players that matching would drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sidelined.plans.cleaning import is_closed, is_open
from sidelined.plans.risk import (
    BIOGRAPHY_COLUMNS,
    INJURY_IMPACT_COLUMNS,
    INJURY_END_COLUMNS,
    INJURY_START_COLUMNS,
    NAME_AND_CLUB,
)
from sidelined.sinks.csv_export import export_csv
from sidelined.storage import Location


def export_player_bios(cleaned: DataFrame, exports: Location) -> DataFrame:
    """Export distinct player bios. A player whose caps changed between scrapes has one row per version."""
    return export_csv(
        cleaned.select(*BIOGRAPHY_COLUMNS).distinct(), exports, "player_bios"
    )


def export_current_injuries(cleaned: DataFrame, exports: Location) -> DataFrame:
    """Export open injuries with each player's name and club."""
    open_injuries = cleaned.where(is_open()).select(
        *NAME_AND_CLUB, *INJURY_START_COLUMNS, *INJURY_IMPACT_COLUMNS
    )
    return export_csv(open_injuries, exports, "current_injuries")


def export_historical_injuries(cleaned: DataFrame, exports: Location) -> DataFrame:
    """Export closed injuries with each player's name and club."""
    closed_injuries = cleaned.where(is_closed()).select(
        *NAME_AND_CLUB,
        *INJURY_START_COLUMNS,
        *INJURY_END_COLUMNS,
        *INJURY_IMPACT_COLUMNS,
    )
    return export_csv(closed_injuries, exports, "historical_injuries")
