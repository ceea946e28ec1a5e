"""Data quality checks for the sources and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidelined.jobs import injuries
from sidelined.jobs.run import RunContext, get_as_of_date
from sidelined.plans import identity, quality
from sidelined.queries.inputs import load_cleaned_injuries, load_matched_profiles
from sidelined.sources.catalog import Catalog
from sidelined.storage import materialize


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's size and freshness. A missing source or column raises an error naming it."""
    sources = Catalog(spark, data_dir)
    return quality.summarize_sources(
        {name: sources.discover(name) for name in quality.INVENTORY_COLUMNS}
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of missing value per string column of the raw injury data."""
    return quality.count_missing_values(Catalog(spark, data_dir)["raw_injuries"])


def strict_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unparseable date and numeric values, which become null during cleaning and fail a strict run."""
    ctx = RunContext.in_scratch(spark, data_dir)
    return injuries.store_unreadable_cells(ctx, ctx.sources["raw_injuries"])


def implausible_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find injury rows whose fields parse successfully but are inconsistent with each other."""
    return quality.find_implausible_injuries(
        load_cleaned_injuries(Catalog(spark, data_dir)), get_as_of_date(spark)
    )


def unmapped_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find club and season values missing from the reference mappings."""
    sources = Catalog(spark, data_dir)
    return quality.find_unmapped_values(
        sources["raw_injuries"], sources["club_aliases"]
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys with multiple versions in prices, predictions, players and biographies."""
    sources = Catalog(spark, data_dir)
    return quality.find_key_violations(
        load_matched_profiles(sources),
        sources["gameweeks"],
        sources["player_prices"],
        sources["point_predictions"],
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates, codes, teams and player IDs with no matching row in the referenced table."""
    sources = Catalog(spark, data_dir)
    return quality.find_foreign_key_violations(
        gameweeks=sources["gameweeks"],
        calendar=sources["calendar_days"],
        prices=sources["player_prices"],
        predictions=sources["point_predictions"],
        club_aliases=sources["club_aliases"],
        code_overrides=sources["code_overrides"],
    )


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string values longer than 255 characters."""
    sources = Catalog(spark, data_dir)
    return quality.find_overlong_values(sources["raw_injuries"], sources["gameweeks"])


def fixture_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures whose rows conflict on the score or on when the match was played."""
    return quality.find_score_conflicts(Catalog(spark, data_dir)["gameweeks"])


def unmatched_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scraped players that remain unmatched after all name matching passes."""
    sources = Catalog(spark, data_dir)
    return identity.unmatched_players(
        load_cleaned_injuries(sources), identity.build_roster(sources["gameweeks"])
    )


def ambiguous_roster_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous roster names that would fan out injury rows when used as join keys."""
    return identity.find_ambiguous_keys(
        identity.build_roster(Catalog(spark, data_dir)["gameweeks"])
    )


def match_rate_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players resolved by each name matching pass, per club."""
    sources = Catalog(spark, data_dir)
    return identity.compute_match_rates(
        load_cleaned_injuries(sources), identity.build_roster(sources["gameweeks"])
    )


def override_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current effect of each manual code override to identify obsolete or overly broad rules."""
    sources = Catalog(spark, data_dir)
    roster = identity.build_roster(sources["gameweeks"])
    return identity.audit_overrides(
        load_cleaned_injuries(sources), roster, sources["code_overrides"]
    )


def fuzzy_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest codes for unmatched players by fuzzy matching their names against their team's roster."""
    sources = Catalog(spark, data_dir)
    return identity.suggest_fuzzy_matches(
        load_cleaned_injuries(sources),
        materialize(identity.build_roster(sources["gameweeks"])),
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player codes linked by shared names and IDs to show where overrides are needed."""
    sources = Catalog(spark, data_dir)
    return identity.build_identity_clusters(
        sources["raw_injuries"], sources["club_aliases"], sources["gameweeks"]
    )
