"""Tables that are updated incrementally with each load instead of being rebuilt.

Load numbers are increasing. Each stored row records the ``first_load`` that inserted its key and the
``last_load`` that updated it. Merging a load is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sidelined.jobs.run import quarantine_of
from sidelined.operators.joins import anti_join
from sidelined.operators.ranking import number_by_first_appearance
from sidelined.operators.rows import validate_rows
from sidelined.plans import crawl, episodes, estimates
from sidelined.sinks.merge import MergeRule
from sidelined.sinks.warehouse import Warehouse
from sidelined.storage import scratch_scope

LATEST_PAGES = "latest_pages"
INJURY_EPISODES = "injury_episodes"
CURRENT_GAMEWEEKS = "current_gameweeks"
FIXTURE_KEYS = "fixture_keys"
PLAYER_SUMMARIES = "injured_player_summaries"

_FIRST_LOAD_AGG = {"first_load": "min(first_load)"}
_LOAD_RANGE_AGGS = _FIRST_LOAD_AGG | {"last_load": "max(last_load)"}
_PAGE_MERGE_RULE = MergeRule(
    ["url"], ["fetched_at", "page_id"], _LOAD_RANGE_AGGS, wide=True
)
_EPISODE_MERGE_RULE = MergeRule(
    episodes.EPISODE_KEY,
    ["last_seen", "injury_id"],
    _LOAD_RANGE_AGGS | {"first_seen": "min(first_seen)"},
)
# Here ``last_load`` is the earliest load that contained the current version of the row.
_GAMEWEEK_MERGE_RULE = MergeRule(
    ["id", "fixture"], ["row_seq", "-last_load"], _FIRST_LOAD_AGG, wide=True
)
_SUMMARY_MERGE_RULE = MergeRule(
    estimates.SUMMARY_KEY, totals=estimates.SUMMARY_AGGREGATES
)


def split_into_loads(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> dict[int, DataFrame]:
    """Split a DataFrame by arrival time into loads numbered from 1; each cutoff starts a new load."""
    loads = {}
    for load_number, (start, end) in enumerate(
        pairwise([None, *cutoffs, None]), start=1
    ):
        load_df = df.where(col(arrival_col) >= start) if start else df
        loads[load_number] = load_df.where(col(arrival_col) < end) if end else load_df
    return loads


def get_merge_action(load: int) -> Column:
    """Return the latest load's merge action for each stored row: ``inserted``, ``updated`` or ``kept``."""
    action = when(col("first_load") == load, "inserted").when(
        col("last_load") == load, "updated"
    )
    return action.otherwise("kept").alias("action")


def merge_pages(warehouse: Warehouse, fetches: DataFrame, load: int) -> None:
    """Upsert the latest successful fetch for each URL; a failed fetch never overwrites a page."""
    pages = _add_load_columns(
        fetches.where(crawl.is_successful_fetch()).select(
            "url", "page_id", "fetched_at", "html"
        ),
        load,
    )
    with scratch_scope(), warehouse.transaction() as transaction:
        transaction.merge(LATEST_PAGES, pages, _PAGE_MERGE_RULE)


def merge_episodes(warehouse: Warehouse, raw: DataFrame, load: int) -> None:
    """Upsert the latest observation of each injury, so that a new scrape closes an open injury in place."""
    timestamp_cols = [
        col("upload_time").alias(name) for name in ("first_seen", "last_seen")
    ]
    observations = episodes.parse_observations(raw).select(
        *episodes.EPISODE_KEY, "date_until", "is_open", "injury_id", *timestamp_cols
    )
    with warehouse.transaction() as transaction:
        transaction.merge(
            INJURY_EPISODES, _add_load_columns(observations, load), _EPISODE_MERGE_RULE
        )


def merge_gameweeks(warehouse: Warehouse, gameweeks: DataFrame, load: int) -> None:
    """Upsert by player and fixture, keeping the highest ``row_seq`` so a late row never overwrites its correction."""
    accepted, rejected = validate_rows(
        gameweeks, {"no_fixture": col("fixture").isNull()}
    )
    with scratch_scope(), warehouse.transaction() as transaction:
        transaction.merge(
            CURRENT_GAMEWEEKS, _add_load_columns(accepted, load), _GAMEWEEK_MERGE_RULE
        )
        quarantine_table = quarantine_of(CURRENT_GAMEWEEKS)
        if transaction.has(quarantine_table):
            rejected = anti_join(
                rejected, transaction.read(quarantine_table), ["row_seq"]
            )
        transaction.append(quarantine_table, rejected)


def extend_fixture_keys(warehouse: Warehouse, gameweeks: DataFrame, load: int) -> None:
    """Assign the next surrogate keys to this load's new fixtures. Existing keys never change."""
    new_fixtures = (
        gameweeks.dropna(subset="fixture")
        .groupBy("fixture")
        .agg(F.min("row_seq").alias("row_seq"))
    )
    with scratch_scope(), warehouse.transaction() as transaction:
        max_id = 0
        if transaction.has(FIXTURE_KEYS):
            existing_keys = transaction.read(FIXTURE_KEYS)
            max_id = existing_keys.agg(F.max("fixture_id")).first()[0] or 0
            new_fixtures = anti_join(new_fixtures, existing_keys, ["fixture"])
        new_keys = number_by_first_appearance(
            new_fixtures, "fixture", "row_seq", "fixture_id", start=max_id + 1
        )
        transaction.append(
            FIXTURE_KEYS,
            new_keys.select("fixture", "fixture_id", lit(load).alias("first_batch")),
        )


def extend_player_summaries(warehouse: Warehouse, raw: DataFrame, load: int) -> None:
    """Merge a load into the stored sketches of injured players without rereading earlier loads."""
    with warehouse.transaction() as transaction:
        # Skip loads already merged: sketches ignore duplicates, but the row counts would be inflated.
        if load not in (merged_loads := transaction.marks.get(PLAYER_SUMMARIES, [])):
            transaction.merge(
                PLAYER_SUMMARIES,
                estimates.build_player_summaries(raw),
                _SUMMARY_MERGE_RULE,
            )
            transaction.marks[PLAYER_SUMMARIES] = [*merged_loads, load]


def _add_load_columns(df: DataFrame, load: int) -> DataFrame:
    return df.withColumns(dict.fromkeys(["first_load", "last_load"], lit(load)))
