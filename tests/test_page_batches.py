"""Test that Python UDFs receive pages in small Arrow batches, even without the recommended session settings."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from sidelined.functions.markup import pick
from sidelined.jobs import refresh
from sidelined.jobs.run import RunContext
from sidelined.llm.corpus import materialize_step
from sidelined.plans import crawl
from sidelined.sinks.warehouse import Warehouse
from sidelined.sources.catalog import Catalog
from tests.support.tables import append_source_file, parse_utc_timestamp, read_source

BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def watched_run(spark, small_dir, tmp_path, monkeypatch) -> RunContext:
    """Return a run context with the sample data plus 20 MB of pages; any page batch over 4 MB fails the run."""

    @arrow_udf("string")
    def check_batch_size(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 2**22:
            raise MemoryError(f"a batch of {pages.nbytes} bytes")
        return pages

    monkeypatch.setattr(
        crawl, "pick", lambda html, spec: pick(check_batch_size(html), spec)
    )
    # Synthetic league pages with no teams.
    page_template = {
        "fetched_at": parse_utc_timestamp("2022-12-01"),
        "http_status": 200,
        "html": "x" * 100_000,
    }
    synthetic_pages = [
        page_template
        | {"page_id": -n, "url": f"{crawl.SITE}/blank{crawl.LEAGUE_PATH}{n}"}
        for n in range(1, 201)
    ]
    append_source_file(
        tmp_path, "crawl_pages", read_source(small_dir, "crawl_pages") + synthetic_pages
    )
    unconfigured_spark = spark.newSession()
    catalog = Catalog(
        unconfigured_spark,
        small_dir,
        {"crawl_pages": str(tmp_path / "crawl_pages.parquet")},
    )
    return RunContext(
        catalog, Warehouse(unconfigured_spark, str(tmp_path / "warehouse"))
    )


def test_job_limits_page_batch_size_and_restores_session_config(watched_run):
    assert (
        refresh.run_jobs(watched_run, [refresh.TEAM_URLS]).stored_rows(
            refresh.TEAM_URLS.table
        )
        > 0
    )
    assert watched_run.spark.conf.get(BATCH_LIMIT_SETTING, None) is None


def test_nightly_refresh_limits_batch_size_for_page_snapshot(watched_run):
    published = refresh.refresh(
        watched_run, refresh.NIGHTLY_JOBS, stop_after=refresh.PLAYER_URLS.name
    )
    assert published.stored_rows(refresh.PLAYER_URLS.table) > 0


def test_materialized_corpus_step_limits_text_batch_size(spark):
    @arrow_udf("bigint")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    unconfigured_spark = spark.newSession()
    texts_df = unconfigured_spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_sizes = [
        row[0]
        for row in materialize_step(
            texts_df.select(get_batch_bytes("text").alias("size"))
        ).collect()
    ]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 2**22
    assert unconfigured_spark.conf.get(BATCH_LIMIT_SETTING, None) is None
