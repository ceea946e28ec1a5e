"""Crawl the site breadth-first: leagues, teams, player injury pages, then their pagination links.

Every fetch attempt, including failures, is appended to ``crawl_pages``. Each crawl level is committed
before the next starts, so an interrupted crawl keeps its completed levels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sidelined.jobs.run import RunContext
from sidelined.operators.ordering import with_row_id
from sidelined.plans import crawl, crawl_health
from sidelined.session import limit_page_batch_size
from sidelined.sources.web import fetch_pages
from sidelined.storage import materialize, scratch_scope

CRAWL_PAGES = "crawl_pages"

# Takes a DataFrame with a ``url`` column and returns one row per fetch attempt.
Fetch = Callable[[DataFrame], DataFrame]


def crawl_site(
    run: RunContext, league_urls: DataFrame, fetch: Fetch = fetch_pages
) -> DataFrame:
    """Crawl from ``league_urls``, a single-column DataFrame of seed URLs, and return the ``crawl_pages`` table."""
    with scratch_scope(), limit_page_batch_size(run.spark):
        league_pages = _fetch_and_append(run, league_urls, fetch)
        team_urls = (
            crawl.extract_teams(league_pages, run.site)
            .accepted.select("team_url")
            .distinct()
        )
        team_pages = _fetch_and_append(run, team_urls, fetch)
        player_urls = crawl.extract_players(
            team_urls, team_pages, run.site
        ).accepted.select("player_url")
        injury_pages = _fetch_and_append(run, player_urls, fetch)
        _fetch_and_append(
            run, crawl.expand_page_urls(injury_pages).select("page_url"), fetch
        )
    return run.warehouse.read(CRAWL_PAGES)


def fetch_missing(run: RunContext, fetch: Fetch = fetch_pages) -> DataFrame:
    """Resume an interrupted or partially failed crawl by fetching only the URLs still in the crawl frontier."""
    for kind in crawl_health.FRONTIER_KINDS:
        with scratch_scope(), limit_page_batch_size(run.spark):
            frontier = crawl_health.build_frontier(
                run.warehouse.read(CRAWL_PAGES), run.site
            )
            _fetch_and_append(
                run, frontier.where(col("kind") == kind).select("url"), fetch
            )
    return run.warehouse.read(CRAWL_PAGES)


def _fetch_and_append(run: RunContext, urls: DataFrame, fetch: Fetch) -> DataFrame:
    """Fetch each distinct URL, append the attempts to ``crawl_pages`` and return the appended rows."""
    fetched_pages = materialize(fetch(urls.toDF("url").distinct()))
    with run.warehouse.transaction() as transaction:
        max_page_id = 0
        if transaction.has(CRAWL_PAGES):
            max_page_id = (
                transaction.read(CRAWL_PAGES).agg(F.max("page_id")).first()[0] or 0
            )
        return transaction.append(
            CRAWL_PAGES,
            with_row_id(
                fetched_pages, "page_id", ["fetched_at", "url"], max_page_id + 1
            ),
        )
