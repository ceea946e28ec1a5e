"""Tests for fetching and crawling, using a mocked network and synthetic pages."""

import io
import urllib.error
import urllib.request
import urllib.response
from email import message_from_string
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from sidelined.jobs.fetching import crawl_site, fetch_missing
from sidelined.jobs.run import RunContext
from sidelined.plans.crawl import SITE
from sidelined.sources.web import ThrottlePolicy, fetch_pages, http_get
from tests.support.tables import make_df, collect_sorted_rows

NO_DELAY_POLICY = ThrottlePolicy(connections=2, pause_seconds=0)
LEAGUE = f"{SITE}/l/startseite/wettbewerb/1"
HISTORY = f"{SITE}/p/verletzungen/spieler/7"
PAGES = {
    LEAGUE: '<td class="hauptlink no-border-links">'
    + '<a href="/t/startseite/verein/9/saison_id/2022">T</a>' * 2,
    f"{SITE}/t/startseite/verein/9": '<span class="show-for-small"><a href="/p/profil/spieler/7">P</a>',
    HISTORY: '<ul class="tm-pagination">' + "<a></a>" * 4,
    f"{HISTORY}/page/1": "rows",
}


def test_http_get_decodes_body_using_response_charset(monkeypatch):
    headers = message_from_string("Content-Type: text/html; charset=latin-1")
    mock_urlopen = Mock(
        return_value=urllib.response.addinfourl(
            io.BytesIO(b"caf\xe9"), headers, "", 200
        )
    )
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert http_get({"url": f"{SITE}/é x%20y?a=b"}, 0) == (200, "café")
    assert mock_urlopen.call_args.args[0].full_url == f"{SITE}/%C3%A9%20x%20y?a=b"


@pytest.mark.parametrize(
    ("url", "failure", "status"),
    [
        (SITE, urllib.error.HTTPError(SITE, 429, "", None, None), 429),
        (SITE, TimeoutError(), None),
        ("file:///etc/hostname", AssertionError("must not be opened"), None),
    ],
)
def test_http_get_returns_failures_instead_of_raising(
    monkeypatch, url, failure, status
):
    monkeypatch.setattr(urllib.request, "urlopen", Mock(side_effect=failure))
    assert http_get({"url": url}, 0) == (status, None)


def test_only_transient_failures_are_retried(spark):
    statuses_by_url = {
        "fine": [200],
        "gone": [404],
        "busy": [429, None, 200],
        "down": [503, 503, 503],
    }
    requests_df = make_df(spark, "url string", zip(statuses_by_url))
    fetched_df = fetch_pages(
        requests_df,
        lambda request, attempt: (statuses_by_url[request["url"]][attempt], ""),
        NO_DELAY_POLICY,
    )
    expected = [
        (url, status) for url in statuses_by_url for status in statuses_by_url[url]
    ]
    assert collect_sorted_rows(
        fetched_df.select("url", "http_status")
    ) == collect_sorted_rows(expected)


def make_stub_fetcher(pages: dict[str, str]):
    def transport(request, _):
        return (200, pages[request["url"]]) if request["url"] in pages else (404, None)

    return partial(fetch_pages, transport=transport, manners=NO_DELAY_POLICY)


def test_crawl_follows_links_and_recrawl_appends_to_table(spark, run):
    run_crawl = partial(
        crawl_site,
        run,
        make_df(spark, "url string", [(LEAGUE,)]),
        make_stub_fetcher(PAGES),
    )
    assert dict(run_crawl().select("url", "html").collect()) == PAGES | {
        f"{HISTORY}/page/2": None
    }
    assert collect_sorted_rows(run_crawl().select("page_id")) == list(zip(range(1, 11)))


def test_fetch_missing_follows_links_transitively(spark, run):
    crawl_site(
        run,
        make_df(spark, "url string", [(LEAGUE,)]),
        make_stub_fetcher({LEAGUE: PAGES[LEAGUE]}),
    )
    fetched_df = fetch_missing(run, make_stub_fetcher(PAGES)).where("http_status = 200")
    assert collect_sorted_rows(fetched_df.select("url", "html")) == collect_sorted_rows(
        PAGES.items()
    )


def test_crawl_limits_arrow_batch_size_in_unconfigured_session(spark, empty_dir):
    @arrow_udf("string")
    def get_batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([str(pages.nbytes)] * len(pages))

    def fetch(urls_df):
        fetched_df = fetch_pages(
            urls_df, lambda request, attempt: (200, "x" * 100_000), NO_DELAY_POLICY
        )
        return fetched_df.withColumn("html", get_batch_bytes("html"))

    new_session = spark.newSession()
    leagues_df = make_df(
        new_session, "url string", [(f"{LEAGUE}{i}",) for i in range(200)]
    )
    batch_sizes = [
        int(page.html)
        for page in crawl_site(
            RunContext.in_scratch(new_session, empty_dir), leagues_df, fetch
        ).collect()
    ]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 2**22
