"""Parse links, selected elements, player profiles and injury tables from individual HTML pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    translate,
    try_element_at,
    when,
)

from sidelined.functions.markup import CHILD_TEXTS, TEXT, SelectorSpec, pick
from sidelined.functions.text import MISSING, drop_last, full_name, or_missing, squeeze
from sidelined.functions.urls import is_numbered_page, last_segment
from sidelined.operators.rows import repartition_small_scan
from sidelined.sources.schemas import INJURY_CELLS, PROFILE_FIELDS

# CSS selectors for each field on the site's injury pages.
PROFILE_PICKS = {
    "badge_links": SelectorSpec(
        "div.data-header__badge-container", SelectorSpec("a", "href", first=True)
    ),
    "headlines": SelectorSpec("h1.data-header__headline-wrapper", CHILD_TEXTS),
    "birth_dates": SelectorSpec("span[itemprop=birthDate]"),
    "heights": SelectorSpec("span[itemprop=height]"),
    "flags": SelectorSpec("span.data-header__content img", "title"),
    "highlights": SelectorSpec(
        "a.data-header__content.data-header__content--highlight"
    ),
    "clubs": SelectorSpec("span.data-header__club a", "title"),
}
TABLE_HEADERS_PICK = SelectorSpec("table", SelectorSpec("th"), first=True)
TABLE_PICK = SelectorSpec(
    "table",
    {"headers": SelectorSpec("th"), "rows": SelectorSpec("tr", SelectorSpec("td"))},
    first=True,
)
PAGINATION_CLASS = "tm-pagination"
PAGINATION_PICK = SelectorSpec(f"ul.{PAGINATION_CLASS}", SelectorSpec("a"), first=True)
INJURY_PAGE_PICKS = {
    "profile": PROFILE_PICKS,
    "table": TABLE_PICK,
    "pagination": PAGINATION_PICK,
}

# A table with fewer header cells is not an injury table.
MIN_HEADER_CELLS = len(INJURY_CELLS)
# A pagination list ends with links to the next and the last page.
_PAGINATION_ARROWS = 2


def parse_links(pages: DataFrame) -> DataFrame:
    """Return one row per link on each page, with its position, href, text and last path segment."""
    links = pick(
        col("html"), SelectorSpec("a[href]", {"href": "href", "link_text": TEXT})
    )
    parsed = repartition_small_scan(pages, "page_id").select(
        "page_id", links.alias("links")
    )
    return parsed.select("page_id", posexplode("links").alias("index", "link")).select(
        "page_id",
        (col("index") + 1).alias("pos"),
        "link.*",
        last_segment(col("link.href")).alias("last_segment"),
    )


def parse_elements(pages: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Extract the text of every element matching ``selectors``, numbered per page and selector."""
    specs = {
        f"matches_{index}": SelectorSpec(selector)
        for index, selector in enumerate(dict.fromkeys(selectors))
    }
    parsed = repartition_small_scan(pages, "page_id").select(
        "page_id", pick(col("html"), specs).alias("found")
    )
    texts_by_selector = map_from_arrays(
        lit([spec.selector for spec in specs.values()]), array("found.*")
    )
    return (
        parsed.select("page_id", explode(texts_by_selector).alias("selector", "texts"))
        .select(
            "page_id", "selector", posexplode("texts").alias("index", "element_text")
        )
        .select("page_id", "selector", (col("index") + 1).alias("pos"), "element_text")
    )


def parse_player_profiles(
    pages: DataFrame, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract the nine profile fields from each page, using ``NA`` for missing fields."""
    parsed = repartition_small_scan(pages, "page_id").select(
        *keep, pick(col("html"), PROFILE_PICKS).alias("profile")
    )
    return parsed.select(*keep, *_profile_fields(col("profile")))


def parse_injury_tables(pages: DataFrame) -> DataFrame:
    """Extract each page's injury table rows, or one ``NA`` placeholder row if it has no injury table."""
    parsed = repartition_small_scan(pages, "page_id").select(
        "page_id", pick(col("html"), TABLE_PICK).alias("table")
    )
    return explode_table_rows(parsed, ["page_id"])


def parse_injury_pages(pages: DataFrame) -> DataFrame:
    """Extract the profile fields, ``table`` and ``pagination`` from each injury page in a single parse."""
    return flatten_injury_page_fields(
        pages.withColumn("found", pick(col("html"), INJURY_PAGE_PICKS))
    )


def flatten_injury_page_fields(parsed_pages: DataFrame) -> DataFrame:
    """Flatten the ``found`` struct extracted with ``INJURY_PAGE_PICKS`` into top-level columns."""
    profile_columns = _profile_fields(col("found.profile"))
    return parsed_pages.select(
        "page_id", "url", *profile_columns, "found.table", "found.pagination"
    )


def explode_table_rows(parsed_pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each page's ``table`` into rows with ``row_no``, ``cell_count`` and the six cell columns.

    A page without an injury table yields one placeholder row with ``row_no`` 0, so its player is not dropped.
    """
    is_injury_table = coalesce(size("table.headers") >= MIN_HEADER_CELLS, lit(False))
    data_rows = F.slice("table.rows", 2, size("table.rows"))
    placeholder = array(array_repeat(lit(MISSING), len(INJURY_CELLS)))
    rows = posexplode(when(is_injury_table, data_rows).otherwise(placeholder)).alias(
        "index", "cells"
    )
    return parsed_pages.select(
        *keep, is_injury_table.cast("int").alias("first_row_no"), rows
    ).select(
        *keep,
        (col("first_row_no") + col("index")).alias("row_no"),
        size("cells").alias("cell_count"),
        *[get("cells", index).alias(name) for index, name in enumerate(INJURY_CELLS)],
    )


def has_wrong_cell_count() -> Column:
    return col("cell_count") != len(INJURY_CELLS)


def page_numbers(url: Column, pagination: Column) -> Column:
    """Return the page numbers a pagination list covers; null if there are none or ``url`` is already numbered."""
    page_count = size(pagination) - _PAGINATION_ARROWS
    return when(
        ~is_numbered_page(url) & (page_count >= 1), sequence(lit(1), page_count)
    )


def _profile_fields(profile: Column) -> list[Column]:
    def get_last(name: str) -> Column:
        return try_element_at(profile[name], lit(-1))

    # The headline's child nodes are: whitespace, shirt number, first name, second name in bold.
    first_name = squeeze(get(get_last("headlines"), 2))
    second_name = get(get_last("headlines"), 3)
    fields = {
        "site_id": last_segment(get_last("badge_links")),
        "player": full_name(
            when(first_name == "", " ").otherwise(first_name), second_name
        ),
        "dob": drop_last(squeeze(get_last("birth_dates")), len("(30)")),
        "height": translate(drop_last(get_last("heights"), len(" m")), ",", ""),
        "nationality": get_last("flags"),
        "int_caps": squeeze(get(profile["highlights"], 0)),
        "int_goals": when(
            size(profile["highlights"]) > 1, squeeze(get_last("highlights"))
        ),
        "current_club": get_last("clubs"),
        # This column exists in the data lake, but no load has ever populated it.
        "shirt_number": lit(MISSING),
    }
    return [or_missing(fields[name]).alias(name) for name in PROFILE_FIELDS]
