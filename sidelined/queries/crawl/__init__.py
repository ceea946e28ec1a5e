"""Queries for extracting data from landed pages, building lake tables and monitoring crawl health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidelined.jobs import lake, refresh
from sidelined.jobs.run import RunContext
from sidelined.plans import crawl, crawl_health, pages
from sidelined.sources.catalog import Catalog

PAGE_SELECTORS = ("h1", "div.ad", "nav a", "html[lang=en] title")


def load_team_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the team names and URLs found on league pages, with sequential IDs."""
    snapshot = refresh.run_jobs(
        RunContext.in_scratch(spark, data_dir), [refresh.TEAM_URLS]
    )
    return snapshot.read(lake.TEAM_URLS).drop("upload_time")


def load_player_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the injury page URL for every player in the listed teams."""
    snapshot = refresh.run_jobs(
        RunContext.in_scratch(spark, data_dir), [refresh.TEAM_URLS, refresh.PLAYER_URLS]
    )
    return snapshot.read(lake.PLAYER_URLS).drop("upload_time")


def load_raw_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listed players' profile and injury rows as raw strings."""
    snapshot = refresh.run_jobs(
        RunContext.in_scratch(spark, data_dir), refresh.LAKE_JOBS
    )
    return snapshot.read(lake.HISTORICAL_INJURIES).drop("upload_time")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the raw web pages."""
    return pages.parse_links(Catalog(spark, data_dir)["pages"])


def select_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract headings, ads, navigation links and English titles from the raw web pages."""
    return pages.parse_elements(Catalog(spark, data_dir)["pages"], PAGE_SELECTORS)


def extract_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine profile fields from each fetched page."""
    return pages.parse_player_profiles(_load_fetches(spark, data_dir))


def extract_injury_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the injury table rows from each fetched page, or a placeholder row if there are none."""
    return pages.parse_injury_tables(_load_fetches(spark, data_dir))


def expand_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each paginated page into one URL per page number."""
    return crawl.expand_page_urls(_load_fetches(spark, data_dir))


def table_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize injury table header layouts. A new layout indicates schema drift on the site."""
    return crawl_health.summarize_header_layouts(_load_fetches(spark, data_dir))


def aligned_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's correct name and URL, flagging mismatched pairs in the team list."""
    return crawl_health.check_team_link_alignment(_load_fetches(spark, data_dir))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that appear in the URL lists but never landed."""
    return crawl_health.build_frontier(_load_fetches(spark, data_dir))


def profile_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each profile field defaulted to ``NA`` per day."""
    return crawl_health.compute_field_coverage(_load_fetches(spark, data_dir))


def crawl_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landed page's link depth from a league page."""
    return crawl_health.compute_link_depth(_load_fetches(spark, data_dir))


def _load_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir)["crawl_pages"]
