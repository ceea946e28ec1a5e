"""Streaming jobs for crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from sidelined.functions.numbers import or_zero
from sidelined.functions.urls import is_numbered_page
from sidelined.jobs.run import RunContext, quarantine_of
from sidelined.operators.rows import validate_rows, repartition_small_scan
from sidelined.plans import crawl, pages
from sidelined.sinks.merge import MergeRule
from sidelined.sinks.warehouse import Transaction
from sidelined.sources.schemas import INJURY_CELLS, PROFILE_FIELDS
from sidelined.storage import materialize
from sidelined.streaming.publishing import AVAILABLE_NOW, TriggerConfig, publish_batches

EXTRACTED_ROWS = "live_injury_rows"
CRAWL_PROGRESS = "live_crawl_progress"

PROGRESS_WINDOW = "5 minutes"
# Pages are classified by URL substring; the first match takes precedence.
PAGE_KINDS = {
    "league": "/wettbewerb/",
    "team": "/verein/",
    "injuries": "/verletzungen/",
}


def extract_pages(
    run: RunContext, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Parse incoming injury pages and append their profile and injury rows, quarantining malformed rows."""

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        parsed_df = pages.parse_injury_pages(
            repartition_small_scan(batch_df, "page_id")
        )
        # Skip the base URL of a paginated page: its numbered pages are also ingested and duplicate its content.
        has_unique_content = col("pagination").isNull() | is_numbered_page(col("url"))
        extracted_df = materialize(
            pages.explode_table_rows(
                parsed_df.where(has_unique_content), ["page_id", "url", *PROFILE_FIELDS]
            )
        )
        valid_df, rejected_df = validate_rows(
            extracted_df, {"wrong_cell_count": pages.has_wrong_cell_count()}
        )
        transaction.append(
            EXTRACTED_ROWS,
            valid_df.select("page_id", "row_no", *PROFILE_FIELDS, *INJURY_CELLS),
        )
        transaction.append(quarantine_of(EXTRACTED_ROWS), rejected_df)

    injury_pages_df = pace.read(run, "crawl_pages").where(
        crawl.is_successful_fetch() & crawl.is_injury_page()
    )
    return publish_batches(
        run,
        "page_extraction",
        injury_pages_df.select("page_id", "url", "html"),
        write_batch,
        pace,
    )


def track_progress(
    run: RunContext, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain fetch, failure and HTML character counts per page kind and five-minute window."""
    max_fetches_rule = MergeRule(["window_start", "kind"], newest_by=["fetches"])

    def write_batch(updated_windows_df: DataFrame, transaction: Transaction) -> None:
        transaction.merge(CRAWL_PROGRESS, updated_windows_df, max_fetches_rule)

    kind_exprs = [
        when(col("url").contains(substring), kind)
        for kind, substring in PAGE_KINDS.items()
    ]
    is_success = crawl.is_successful_fetch() & col("html").isNotNull()
    counts_df = (
        pace.read(run, "crawl_pages")
        .groupBy(
            coalesce(*kind_exprs, lit("other")).alias("kind"),
            window("fetched_at", PROGRESS_WINDOW),
        )
        .agg(
            count("*").alias("fetches"),
            (count("*") - count_if(is_success)).alias("failures"),
            or_zero(F.sum(length("html"))).alias("html_chars"),
        )
        .select(
            "kind",
            col("window.start").alias("window_start"),
            "fetches",
            "failures",
            "html_chars",
        )
    )
    return publish_batches(
        run, "crawl_progress", counts_df, write_batch, pace, output_mode="update"
    )
