"""Data quality reports on crawl completeness and site layout drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    explode,
    size,
    struct,
    transform,
)

from sidelined.functions.dates import utc_day
from sidelined.functions.markup import SelectorSpec, pick
from sidelined.functions.numbers import or_zero
from sidelined.functions.text import MISSING, trim_white_space
from sidelined.functions.urls import resolve
from sidelined.operators.graph import shortest_path_lengths
from sidelined.operators.joins import semi_join, lookup_join
from sidelined.operators.rows import repartition_small_scan, union_labelled
from sidelined.plans import crawl, pages
from sidelined.sources.schemas import PROFILE_FIELDS
from sidelined.storage import materialize

# Page types in the crawl frontier; each is discovered from pages of the preceding type.
FRONTIER_KINDS = ("team", "player", "numbered")


def summarize_header_layouts(fetches: DataFrame) -> DataFrame:
    """Return the fetch count and first/last seen times per injury table layout, ignoring the first header."""
    injury_pages = repartition_small_scan(
        fetches.where(crawl.is_successful_fetch() & crawl.is_injury_page()), "page_id"
    )
    tables = injury_pages.select(
        "fetched_at", pick(col("html"), pages.TABLE_HEADERS_PICK).alias("cells")
    )
    headers = transform(F.slice("cells", 2, size("cells")), trim_white_space)
    return (
        tables.where(col("cells").isNotNull())
        .select(
            "fetched_at",
            array_join(headers, "|").alias("layout"),
            size(headers).alias("header_count"),
        )
        .groupBy(
            "layout",
            "header_count",
            (col("header_count") + 1 >= pages.MIN_HEADER_CELLS).alias("accepted"),
        )
        .agg(
            count("*").alias("fetches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def check_team_link_alignment(fetches: DataFrame, site: str = crawl.SITE) -> DataFrame:
    """Return named team links, flagging those whose positional name is missing or differs from the link text."""
    named_links = crawl.extract_team_links(fetches, site).dropna(subset="team_name")
    return named_links.withColumn(
        "misaligned", ~col("team_name").eqNullSafe(col("positional_name"))
    )


def compute_field_coverage(fetches: DataFrame) -> DataFrame:
    """Compute the count and share of fetched injury pages missing each profile field, per UTC day."""
    profiles = pages.parse_player_profiles(
        fetches.where(crawl.is_successful_fetch() & crawl.is_injury_page()),
        ["fetched_at"],
    )
    daily_counts = profiles.groupBy(utc_day(col("fetched_at")).alias("fetch_day")).agg(
        count("*").alias("fetches"),
        *[count_if(col(field) == MISSING).alias(field) for field in PROFILE_FIELDS],
    )
    return daily_counts.unpivot(
        ["fetch_day", "fetches"], list(PROFILE_FIELDS), "field", "missing"
    ).select(
        "fetch_day",
        "field",
        "fetches",
        "missing",
        (col("missing") / col("fetches")).alias("missing_share"),
    )


def build_frontier(fetches: DataFrame, site: str = crawl.SITE) -> DataFrame:
    """Return discovered team, player and numbered page URLs with no successful fetch, and their attempt counts."""
    teams = crawl.extract_teams(fetches, site).accepted
    players = crawl.extract_players(
        teams.select("team_url").distinct(), fetches, site
    ).accepted
    numbered_pages = crawl.expand_page_urls(
        semi_join(fetches, players, {"url": "player_url"})
    )
    url_dfs = (
        teams.select("team_url"),
        players.select("player_url"),
        numbered_pages.select("page_url"),
    )
    urls_by_kind = {kind: df.toDF("url") for kind, df in zip(FRONTIER_KINDS, url_dfs)}
    fetch_stats = fetches.groupBy("url").agg(
        count_if(crawl.is_successful_fetch()).alias("successes"),
        count("*").alias("attempts"),
        F.max(struct("fetched_at", "page_id", "http_status")).alias("last"),
    )
    discovered_urls = lookup_join(
        union_labelled(urls_by_kind, "kind").distinct(), fetch_stats, ["url"]
    )
    return discovered_urls.where(or_zero(col("successes")) == 0).select(
        "kind",
        "url",
        or_zero(col("attempts")).alias("attempts"),
        col("last.http_status").alias("last_status"),
        col("last.fetched_at").alias("last_fetched_at"),
    )


def extract_link_targets(fetches: DataFrame, site: str = crawl.SITE) -> DataFrame:
    """Extract the distinct outgoing link URLs from each successfully fetched page."""
    targets = array_distinct(transform("found", lambda href: resolve(href, site)))
    return crawl.latest_pages(fetches, SelectorSpec("a", "href")).select(
        "page_id", "url", targets.alias("targets")
    )


def compute_link_depth(fetches: DataFrame, site: str = crawl.SITE) -> DataFrame:
    """Compute each fetched page's in-degree and shortest link distance from a league page (null if unreachable)."""
    page_links = materialize(extract_link_targets(fetches, site))

    outgoing_links = page_links.select(
        col("page_id").alias("src"), explode("targets").alias("url")
    )
    resolved = lookup_join(
        outgoing_links,
        page_links.select("url", col("page_id").alias("dst")),
        ["url"],
        "inner",
    )
    edges = materialize(resolved.where(col("src") != col("dst")).select("src", "dst"))

    depths = shortest_path_lengths(
        page_links.where(crawl.is_league_page()).select(col("page_id").alias("node")),
        edges,
    )
    in_degrees = edges.groupBy("dst").agg(count("*").alias("linked_from"))
    return lookup_join(
        lookup_join(page_links, depths, {"page_id": "node"}),
        in_degrees,
        {"page_id": "dst"},
    ).select(
        "url",
        col("hops").cast("int").alias("depth"),
        or_zero(col("linked_from")).alias("linked_from"),
    )
