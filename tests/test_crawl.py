"""Test the crawl queries against a brute-force reference implementation run on the same pages."""

from collections import defaultdict
from functools import cache

import pytest

from sidelined.queries import crawl, live, warehouse
from sidelined.sources.schemas import PROFILE_FIELDS, SOURCE_COLUMNS
from tests.support import plain_crawl as plain
from tests.support.tables import (
    make_arrow_table,
    assert_rows_equal,
    read_source,
    run_sql_spec,
)


@cache
def _load_reference_crawl(data_dir: str) -> plain.ReferenceCrawl:
    return plain.ReferenceCrawl(read_source(data_dir, "crawl_pages"))


@pytest.fixture
def site(data_dir) -> plain.ReferenceCrawl:
    return _load_reference_crawl(data_dir)


@pytest.fixture
def crawled_rows(site):
    column_types = SOURCE_COLUMNS["raw_injuries"]
    return make_arrow_table(
        column_types, (dict(zip(column_types, row)) for row in site.injuries())
    )


def test_extract_links(spark, data_dir):
    expected = [
        (
            row["page_id"],
            pos,
            href,
            link.text,
            href.rpartition("/")[2] if "/" in href else None,
        )
        for row in read_source(data_dir, "pages")
        for pos, (href, link) in enumerate(
            plain.extract_links(plain.parse(row["html"])), start=1
        )
    ]
    assert_rows_equal(crawl.extract_links(spark, data_dir), expected)


def test_select_elements(spark, data_dir):
    selectors = {
        "h1": lambda page: page.find("h1"),
        "div.ad": lambda page: page.find("div", "ad"),
        "nav a": lambda page: page.find(
            "a", inside=lambda ancestor: ancestor.fits("nav")
        ),
        "html[lang=en] title": lambda page: page.find(
            "title", inside=lambda ancestor: ancestor.fits("html", lang="en")
        ),
    }
    expected = [
        (row["page_id"], selector, pos, element.text)
        for row in read_source(data_dir, "pages")
        for selector, find_elements in selectors.items()
        for pos, element in enumerate(find_elements(plain.parse(row["html"])), start=1)
    ]
    assert_rows_equal(crawl.select_elements(spark, data_dir), expected)


def test_extract_player_profiles(spark, data_dir, site):
    expected = [
        (fetch["page_id"], *plain.extract_profile(fetch["page"]))
        for fetch in site.fetches
    ]
    assert_rows_equal(crawl.extract_player_profiles(spark, data_dir), expected)


def test_extract_injury_tables(spark, data_dir, site):
    expected = [
        (fetch["page_id"], *row)
        for fetch in site.fetches
        for row in plain.extract_table_rows(fetch["page"])
    ]
    assert_rows_equal(crawl.extract_injury_tables(spark, data_dir), expected)


def test_expand_pagination(spark, data_dir, site):
    expected = [
        (url, page_no, len(site.numbered_urls(url)), page_url)
        for url in site.pages
        for page_no, page_url in enumerate(site.numbered_urls(url), start=1)
    ]
    assert_rows_equal(crawl.expand_pagination(spark, data_dir), expected)


def test_load_team_urls(spark, data_dir, site):
    assert_rows_equal(crawl.load_team_urls(spark, data_dir), site.teams())


def test_load_player_urls(spark, data_dir, site):
    assert_rows_equal(crawl.load_player_urls(spark, data_dir), site.players())


def test_load_raw_injuries(spark, data_dir, site):
    assert len(site.injuries()) > 50
    assert_rows_equal(crawl.load_raw_injuries(spark, data_dir), site.injuries())


def test_aligned_team_links(spark, data_dir, site):
    expected = []
    for league_url in site.leagues:
        cells = site.team_cells(league_url)
        names_by_pos = dict(
            enumerate((name for name, _ in cells if name is not None), start=1)
        )
        for pos, (name, url) in enumerate([cell for cell in cells if cell[1]], start=1):
            if name is not None:
                expected.append(
                    (
                        league_url,
                        pos,
                        name,
                        url,
                        names_by_pos.get(pos),
                        names_by_pos.get(pos) != name,
                    )
                )
    assert_rows_equal(crawl.aligned_team_links(spark, data_dir), expected)


def test_crawl_frontier(spark, data_dir, site):
    player_urls = {url for _, _, url in site.players()}
    crawl_targets = {("team", url) for _, _, url in site.teams()} | {
        ("player", url) for url in player_urls
    }
    crawl_targets |= {
        ("numbered", page_url)
        for url in player_urls
        for page_url in site.numbered_urls(url)
    }
    expected = []
    for page_type, url in crawl_targets:
        attempts = [
            (fetch["http_status"], fetch["fetched_at"])
            for fetch in site.fetches
            if fetch["url"] == url
        ]
        if url not in site.pages:
            expected.append(
                (
                    page_type,
                    url,
                    len(attempts),
                    *(attempts[-1] if attempts else (None, None)),
                )
            )
    assert_rows_equal(crawl.crawl_frontier(spark, data_dir), expected)


def test_table_header_layouts(spark, data_dir, site):
    fetch_times_by_layout = defaultdict(list)
    for fetch in site.injury_fetches:
        for table in fetch["page"].find("table")[:1]:
            headers = [cell.text.strip() for cell in table.find("th")][1:]
            fetch_times_by_layout[
                "|".join(headers), len(headers), len(headers) > 4
            ].append(fetch["fetched_at"])
    expected = [
        (*layout, len(times), min(times), max(times))
        for layout, times in fetch_times_by_layout.items()
    ]
    assert_rows_equal(crawl.table_header_layouts(spark, data_dir), expected)


def test_profile_field_coverage(spark, data_dir, site):
    missing_flags = defaultdict(list)
    for fetch in site.injury_fetches:
        for name, value in zip(PROFILE_FIELDS, plain.extract_profile(fetch["page"])):
            missing_flags[fetch["fetched_at"].date(), name].append(value == "NA")
    expected = [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in missing_flags.items()
    ]
    assert_rows_equal(crawl.profile_field_coverage(spark, data_dir), expected)


def test_crawl_link_depth(spark, data_dir, site):
    assert_rows_equal(crawl.crawl_link_depth(spark, data_dir), site.link_depths())


def test_stream_page_extraction(spark, data_dir, site):
    expected = [
        (fetch["page_id"], row_no, *plain.extract_profile(fetch["page"]), *cells)
        for fetch in site.injury_fetches
        if plain.is_paginated_url(fetch["url"])
        or not fetch["page"].find("ul", "tm-pagination")
        for row_no, cell_count, *cells in plain.extract_table_rows(fetch["page"])
        if cell_count == 6
    ]
    assert_rows_equal(live.stream_page_extraction(spark, data_dir), expected)


def test_pages_to_clean_injuries(spark, data_dir, crawled_rows):
    expected = run_sql_spec(data_dir, "clean_injuries", raw_injuries=crawled_rows)
    assert_rows_equal(warehouse.pages_to_clean_injuries(spark, data_dir), expected)
