"""Warehouse tables derived directly from the sources, for queries that need them but publish nothing.

Because the tables are not published, column pruning limits computation to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sidelined.jobs.run import get_as_of_date
from sidelined.plans import availability, cleaning, identity, risk, star
from sidelined.sources.catalog import Catalog
from sidelined.storage import materialize


def load_cleaned_injuries(sources: Catalog) -> DataFrame:
    return cleaning.clean_injuries(
        sources["raw_injuries"], sources["club_aliases"], get_as_of_date(sources.spark)
    )


def load_matched_absences(sources: Catalog) -> DataFrame:
    """Load matched injury rows, limited to closed injuries around the period covered by the match data."""
    closed_injuries = availability.filter_closed_in_match_period(
        load_cleaned_injuries(sources), sources["gameweeks"]
    )
    return _with_codes(sources, materialize(closed_injuries))


def load_matched_onsets(sources: Catalog) -> DataFrame:
    """Load matched injury rows, reduced to each player's distinct injury start dates."""
    onsets = (
        load_cleaned_injuries(sources)
        .select("first_name", "second_name", "current_club", "date_from")
        .distinct()
    )
    return _with_codes(sources, materialize(onsets))


def load_matched_profiles(sources: Catalog) -> DataFrame:
    """Load career-level injury totals with player codes, aggregating before name matching."""
    return _with_codes(
        sources,
        materialize(risk.aggregate_by_biography(load_cleaned_injuries(sources))),
    )


def load_player_dimension(sources: Catalog) -> DataFrame:
    bios = risk.player_bios(
        load_matched_profiles(sources), sources["risk_overrides"]
    ).accepted
    return star.dim_players(
        sources["gameweeks"],
        bios,
        sources["player_prices"],
        sources["point_predictions"],
    ).accepted


def _with_codes(sources: Catalog, cleaned_injuries: DataFrame) -> DataFrame:
    return identity.assign_codes(
        cleaned_injuries,
        identity.build_roster(sources["gameweeks"]),
        sources["code_overrides"],
    )
