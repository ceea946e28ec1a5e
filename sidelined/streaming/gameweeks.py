"""Streaming jobs for gameweek match rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from sidelined.functions.dates import utc_day, week_start
from sidelined.jobs.run import RunContext
from sidelined.operators.joins import anti_join
from sidelined.sinks.merge import MergeRule, combine_duplicates_only
from sidelined.sinks.warehouse import Transaction
from sidelined.storage import materialize
from sidelined.streaming.publishing import AVAILABLE_NOW, TriggerConfig, publish_batches

VERSIONS = "live_gameweek_versions"
SEEN_VERSIONS = "live_seen_gameweek_versions"
COUNTED_ROWS = "live_counted_gameweeks"
WEEKLY_POINTS = "live_club_weekly_points"

# Ingestion metadata, which is not part of a row's content.
INGESTION_COLUMNS = ("row_seq", "loaded_at")
_DIGEST_COLUMNS = ("digest_0", "digest_1")
_METRIC_COLUMNS = ("total_points", "goals_scored", "minutes")
_TOTAL_COLUMNS = ("player_rows", *_METRIC_COLUMNS)

# The fixture is the leading key: a batch touches few fixtures, so most stored files can be skipped.
_DISTINCT_VERSIONS_RULE = MergeRule(["fixture", "id", *_DIGEST_COLUMNS])
_LATEST_ROW_RULE = MergeRule(["fixture", "id"], newest_by=["row_seq"])
# Drop all-zero totals: in a batch they mean no change, and in the table that no source rows remain.
_WEEKLY_TOTALS_RULE = MergeRule(
    ["week_start", "team"],
    totals={name: f"coalesce(sum({name}), 0)" for name in _TOTAL_COLUMNS},
    keep_if=" OR ".join(f"{name} <> 0" for name in _TOTAL_COLUMNS),
)


def drop_redeliveries(
    run: RunContext, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each distinct version of a match row once, keeping corrections and dropping duplicates.

    Seen versions never expire, so their 128-bit digests are stored in a table instead of executor state.
    Each batch is deduplicated with an aggregate, which reduces heavily duplicated rows map-side.
    Rows whose player and fixture are unique within the batch skip that shuffle.
    """

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        digests = _compute_digests(batch_df.drop(*INGESTION_COLUMNS).columns)

        def deduplicate(df: DataFrame) -> DataFrame:
            return (
                df.withColumns(digests)
                .dropDuplicates(_DISTINCT_VERSIONS_RULE.keys)
                .drop(*_DIGEST_COLUMNS)
            )

        versions_df = combine_duplicates_only(deduplicate, _LATEST_ROW_RULE.keys)(
            batch_df
        ).withColumns(digests)
        if transaction.has(SEEN_VERSIONS):
            versions_df = materialize(versions_df)
            seen_df = transaction.look_up(SEEN_VERSIONS, versions_df)
            versions_df = anti_join(
                versions_df, seen_df, _DISTINCT_VERSIONS_RULE.keys, null_safe=True
            )
        new_df = transaction.append(VERSIONS, versions_df.drop(*_DIGEST_COLUMNS))
        transaction.merge(
            SEEN_VERSIONS,
            new_df.withColumns(digests).select(*_DISTINCT_VERSIONS_RULE.keys),
            _DISTINCT_VERSIONS_RULE,
        )

    return publish_batches(
        run, "gameweek_versions", pace.read(run, "gameweeks"), write_batch, pace
    )


def track_weekly_points(
    run: RunContext, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update each club's weekly totals, retracting a row's old values when it is corrected.

    Streaming aggregations do not support retractions, so the latest version of each row is stored in
    a table. Each batch upserts into that table and applies the delta to the totals in the same commit.
    """

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        incoming_df = transaction.merge(COUNTED_ROWS, batch_df, _LATEST_ROW_RULE)
        deltas_df = _compute_weekly_deltas(incoming_df, 1)
        if transaction.base.has(COUNTED_ROWS):
            previous_df = materialize(
                transaction.base.look_up(COUNTED_ROWS, incoming_df)
            )
            deltas_df = _compute_weekly_deltas(
                _LATEST_ROW_RULE.combine(previous_df.union(incoming_df)), 1
            ).union(_compute_weekly_deltas(previous_df, -1))
        transaction.merge(WEEKLY_POINTS, deltas_df, _WEEKLY_TOTALS_RULE)

    gameweeks_df = pace.read(run, "gameweeks").select(
        "id", "fixture", "row_seq", "team", "kickoff_time", *_METRIC_COLUMNS
    )
    return publish_batches(
        run,
        "club_weekly_points",
        gameweeks_df.dropna(subset="fixture"),
        write_batch,
        pace,
    )


def _compute_digests(columns: Sequence[str]) -> dict[str, Column]:
    """Return two independent 64-bit hashes of the columns. Null flags are included because xxhash64 skips nulls."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return {
        name: expr(f"xxhash64({seed}, {hash_args})")
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }


def _compute_weekly_deltas(df: DataFrame, sign: int) -> DataFrame:
    weight = lit(sign).cast("bigint")
    return df.dropna(subset=["team", "kickoff_time"]).select(
        "team",
        week_start(utc_day(col("kickoff_time"))).alias("week_start"),
        weight.alias("player_rows"),
        *[(weight * col(name)).alias(name) for name in _METRIC_COLUMNS],
    )
