"""Extract teams, players and injury history rows from crawled pages, starting at the league pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from sidelined.functions.markup import (
    INNER_HTML,
    TEXT,
    SelectorSpec,
    prefilter_by_class,
    pick,
)
from sidelined.functions.urls import (
    drop_segments,
    is_numbered_page,
    numbered_page,
    with_section,
)
from sidelined.operators.constraints import any_exceeds_length
from sidelined.operators.joins import lookup_join
from sidelined.operators.ordering import with_row_id
from sidelined.operators.rows import (
    ValidationResult,
    last_per_key,
    validate_rows,
    repartition_small_scan,
)
from sidelined.plans import pages
from sidelined.sources.schemas import INJURY_CELLS, PROFILE_FIELDS
from sidelined.storage import materialize

SITE = "https://squads.example"
HTTP_OK = 200

# URL path segments for the site's sections, and CSS selectors for its team and player links.
LEAGUE_PATH = "/startseite/wettbewerb/"
INJURY_SECTION = "verletzungen"
TEAM_LINKS = SelectorSpec(
    'td[class="hauptlink no-border-links"] a[href]',
    {"href": "href", "text": TEXT, "markup": INNER_HTML},
)
PLAYER_CLASS = "show-for-small"
PLAYER_LINKS = SelectorSpec(
    f"span.{PLAYER_CLASS} a[href]", {"href": "href", "player_name": TEXT}
)


def is_successful_fetch() -> Column:
    return col("http_status") == HTTP_OK


def is_league_page() -> Column:
    return col("url").contains(LEAGUE_PATH)


def is_injury_page() -> Column:
    return col("url").contains(f"/{INJURY_SECTION}/")


def latest_pages(
    fetches: DataFrame, selectors: SelectorSpec | Mapping, css_class: str | None = None
) -> DataFrame:
    """Return the ``page_id`` and extracted values (``found``) of the latest successful fetch per ``url``.

    Pages are parsed in the scan stage, so only extracted values are shuffled, never the HTML. If ``css_class``
    is set, pages without that class are treated as empty but can still supersede an older fetch.
    """
    html = prefilter_by_class(col("html"), css_class) if css_class else col("html")
    parsed = fetches.where(is_successful_fetch()).select(
        "url", "fetched_at", "page_id", pick(html, selectors).alias("found")
    )
    return last_per_key(parsed, ["url"], ["fetched_at", "page_id"]).drop("fetched_at")


def extract_league_lists(fetches: DataFrame, site: str = SITE) -> DataFrame:
    """Extract arrays of team ``names`` and non-placeholder ``links`` for each ``league_url``.

    Crest links have a URL but no name, and footnotes have a name but no URL, so the arrays may not align.
    """

    def parse_team_link(link: Column) -> Column:
        path = drop_segments(link["href"], 2)
        return struct(
            when(~link["markup"].contains(".png"), link["text"]).alias("team_name"),
            when(path != "#", concat(lit(site), path)).alias("team_url"),
        )

    team_links = transform("found", parse_team_link)
    return latest_pages(fetches.where(is_league_page()), TEAM_LINKS).select(
        col("url").alias("league_url"),
        array_compact(team_links["team_name"]).alias("names"),
        F.filter(team_links, lambda link: link["team_url"].isNotNull()).alias("links"),
    )


def extract_team_links(fetches: DataFrame, site: str = SITE) -> DataFrame:
    """Return each team URL with its ``pos``, link text (``team_name``) and index-matched ``positional_name``."""
    exploded = extract_league_lists(fetches, site).select(
        "league_url", "names", posexplode("links").alias("index", "link")
    )
    return exploded.select(
        "league_url",
        (col("index") + 1).alias("pos"),
        "link.*",
        get("names", "index").alias("positional_name"),
    )


def extract_teams(fetches: DataFrame, site: str = SITE) -> ValidationResult:
    """Zip each league page's team names and URLs, truncating to the shorter list, and validate the pairs."""
    zipped = extract_team_links(fetches, site).select(
        "league_url", "pos", col("positional_name").alias("team_name"), "team_url"
    )
    teams = materialize(zipped.dropna(subset="team_name"))
    return validate_rows(
        teams, {"too_long": any_exceeds_length(["team_name", "team_url"])}
    )


def team_urls(fetches: DataFrame, site: str = SITE) -> ValidationResult:
    """Build the team list, assigning IDs in order of league URL and position on the page."""
    accepted, rejected = extract_teams(fetches, site)
    with_ids = with_row_id(accepted, "team_id", ["league_url", "pos"])
    return ValidationResult(
        with_ids.select("team_id", "team_name", "team_url"), rejected
    )


def extract_players(
    teams: DataFrame, fetches: DataFrame, site: str = SITE
) -> ValidationResult:
    """Expand each row of ``teams`` to one row per player on its squad page, with the player's injury page URL."""
    squads = latest_pages(fetches, PLAYER_LINKS, PLAYER_CLASS).select(
        "url", col("found").alias("links")
    )
    exploded = lookup_join(teams, squads, {"team_url": "url"}, "inner").select(
        *teams.columns, posexplode("links").alias("index", "link")
    )
    player_url = concat(
        lit(site), with_section(col("link.href"), INJURY_SECTION)
    ).alias("player_url")
    players = materialize(
        exploded.select(
            *teams.columns, (col("index") + 1).alias("pos"), "link.*", player_url
        )
    )
    is_too_long = any_exceeds_length(["player_name", "player_url"])
    return validate_rows(
        players, {"short_href": col("player_url").isNull(), "too_long": is_too_long}
    )


def player_urls(
    teams: DataFrame, fetches: DataFrame, site: str = SITE
) -> ValidationResult:
    """Build the player list, assigning IDs in order of team and position on the page."""
    accepted, rejected = extract_players(
        teams.select("team_id", "team_url"), fetches, site
    )
    with_ids = with_row_id(accepted, "player_url_id", ["team_id", "pos"])
    return ValidationResult(
        with_ids.select("player_url_id", "player_name", "player_url"), rejected
    )


def expand_page_urls(fetches: DataFrame) -> DataFrame:
    """Expand each paginated page into all of its numbered page URLs, whether or not they were fetched."""
    first_pages = latest_pages(
        fetches.where(~is_numbered_page(col("url"))),
        pages.PAGINATION_PICK,
        pages.PAGINATION_CLASS,
    )
    page_numbers = pages.page_numbers(col("url"), col("found"))
    exploded = first_pages.select(
        "url",
        explode(page_numbers).alias("page_no"),
        size(page_numbers).alias("page_count"),
    )
    return exploded.withColumn("page_url", numbered_page(col("url"), col("page_no")))


def extract_injury_rows(players: DataFrame, fetches: DataFrame) -> ValidationResult:
    """Extract raw string injury rows for ``players``, each with an ID and its page's profile fields.

    Paginated histories are read from their numbered pages, oldest first. Each page is parsed once,
    even if several players reference it.
    """
    parsed = materialize(get_latest_injury_pages(fetches))
    first_pages = lookup_join(
        players, parsed.select("url", "pagination"), {"player_url": "url"}, "inner"
    )
    is_paginated = col("pagination").isNotNull()
    player_url = col("player_url")
    page_numbers = when(
        is_paginated, pages.page_numbers(player_url, col("pagination"))
    ).otherwise(array(lit(1)))
    page_urls = first_pages.withColumn("page_no", explode(page_numbers)).select(
        is_paginated.alias("paginated"),
        "player_url_id",
        "page_no",
        when(is_paginated, numbered_page(player_url, col("page_no")))
        .otherwise(player_url)
        .alias("url"),
    )
    rows = pages.explode_table_rows(
        lookup_join(page_urls, parsed, ["url"], "inner"),
        [*page_urls.columns, "page_id", *PROFILE_FIELDS],
    )

    value_cols = [*PROFILE_FIELDS, *INJURY_CELLS]
    rejection_rules = {
        "wrong_cell_count": pages.has_wrong_cell_count(),
        "too_long": any_exceeds_length(value_cols),
    }
    accepted, rejected = validate_rows(materialize(rows), rejection_rules)
    with_ids = with_row_id(
        accepted, "injury_id", ["paginated", "player_url_id", -col("page_no"), "row_no"]
    )
    return ValidationResult(
        with_ids.select("injury_id", *value_cols), rejected.drop("paginated", "page_no")
    )


def get_latest_injury_pages(fetches: DataFrame) -> DataFrame:
    """Parse all fields from the latest page for each URL in the injury section, which covers all player URLs."""
    injury_fetches = repartition_small_scan(
        fetches.where(is_successful_fetch() & is_injury_page()), "page_id"
    )
    return pages.flatten_injury_page_fields(
        latest_pages(injury_fetches, pages.INJURY_PAGE_PICKS)
    )
