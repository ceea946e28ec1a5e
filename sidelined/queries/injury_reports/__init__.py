"""Dashboard reports on injuries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidelined.jobs.run import get_as_of_date
from sidelined.plans import availability, episodes, estimates, identity, risk, scrapes
from sidelined.queries.inputs import (
    load_matched_absences,
    load_matched_onsets,
    load_matched_profiles,
)
from sidelined.sources.catalog import Catalog


def injury_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each player's injury history between their two latest scrapes."""
    return scrapes.diff_latest_scrapes(Catalog(spark, data_dir)["raw_injuries"])


def injury_burden_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate injuries, injured players and days lost by club and year, with subtotals."""
    sources = Catalog(spark, data_dir)
    return episodes.compute_burden_rollup(
        sources["raw_injuries"], sources["club_aliases"]
    )


def recovery_time_by_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recovery time by injury type."""
    return episodes.summarize_recovery_times(Catalog(spark, data_dir)["raw_injuries"])


def approx_recovery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of recovery days, per season and overall."""
    return estimates.estimate_recovery_quantiles(
        Catalog(spark, data_dir)["raw_injuries"]
    )


def injury_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's recurring injuries and flag early relapses."""
    return episodes.find_recurrences(Catalog(spark, data_dir)["raw_injuries"])


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each player's injury intervals into continuous, non-overlapping absence spells."""
    return episodes.build_absence_spells(
        Catalog(spark, data_dir)["raw_injuries"], get_as_of_date(spark)
    )


def monthly_injured_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report injured players, days lost and the daily peak per club and month."""
    sources = Catalog(spark, data_dir)
    raw_injuries = sources["raw_injuries"]
    club_aliases = sources["club_aliases"]
    return episodes.count_monthly_injured(
        raw_injuries, club_aliases, sources["calendar_days"], get_as_of_date(spark)
    )


def injuries_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize injury frequency and duration by player age."""
    return episodes.summarize_by_age(Catalog(spark, data_dir)["raw_injuries"])


def injured_player_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently injured players with their player code and a return date estimated from the injury type."""
    sources = Catalog(spark, data_dir)
    raw_injuries = sources["raw_injuries"]
    club_aliases = sources["club_aliases"]
    roster = identity.build_roster(sources["gameweeks"])
    return availability.estimate_return_dates(
        raw_injuries,
        club_aliases,
        roster,
        sources["code_overrides"],
        get_as_of_date(spark),
    )


def fixtures_missed_injured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixtures actually missed during each closed injury."""
    sources = Catalog(spark, data_dir)
    return availability.count_fixtures_missed(
        load_matched_absences(sources), sources["gameweeks"]
    )


def form_after_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a player's points just before each injury and just after returning."""
    sources = Catalog(spark, data_dir)
    return availability.compute_form_after_return(
        load_matched_absences(sources), sources["gameweeks"]
    )


def injury_rate_by_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute injuries per 1,000 hours played, by position and minutes played in the previous two weeks."""
    sources = Catalog(spark, data_dir)
    return availability.compute_rate_by_workload(
        load_matched_onsets(sources), sources["gameweeks"]
    )


def risk_within_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's injury risk relative to their club and to all players."""
    sources = Catalog(spark, data_dir)
    return risk.compute_risk_within_club(
        load_matched_profiles(sources), sources["risk_overrides"]
    )


def approx_injury_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fine-grained injury risk percentile for each adult player, accurate to within one percent."""
    return risk.approx_risk_percentiles(load_matched_profiles(Catalog(spark, data_dir)))
