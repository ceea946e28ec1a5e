"""URL parsing and rewriting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, substring_index, when

from sidelined.functions.text import split_part

_PAGE_INFIX = "/page/"
_PAGE_SUFFIX = _PAGE_INFIX + r"[0-9]+\z"


def last_segment(href: Column) -> Column:
    """Return the last path segment, which may be empty, or null if there is no slash."""
    return when(href.contains("/"), substring_index(href, "/", -1))


def drop_segments(href: Column, count: int) -> Column:
    """Remove up to ``count`` trailing path segments, including their slashes."""
    return regexp_replace(href, rf"(?:/[^/]*+){{1,{count}}}\z", "")


def with_section(href: Column, section: str) -> Column:
    """Replace the section in ``/name/section/kind/id``; return null if there are fewer than three slashes."""
    return concat(
        drop_segments(href, 3), lit(f"/{section}/"), split_part(href, "/", 3, limit=4)
    )


def resolve(href: Column, base_url: str) -> Column:
    """Strip the URL fragment and prefix root-relative paths with ``base_url``."""
    target = substring_index(href, "#", 1)
    return when(target.startswith("/"), concat(lit(base_url), target)).otherwise(target)


def numbered_page(url: Column, page_number: Column) -> Column:
    return concat(url, lit(_PAGE_INFIX), page_number.cast("string"))


def is_numbered_page(url: Column) -> Column:
    return url.rlike(_PAGE_SUFFIX)


def without_page_number(url: Column) -> Column:
    return regexp_replace(url, _PAGE_SUFFIX, "")
