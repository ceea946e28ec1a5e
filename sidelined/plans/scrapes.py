"""Compare scrapes. A scrape is a full snapshot of a player's history, keyed by ``site_id`` and ``upload_time``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, struct, when

from sidelined.functions.text import is_present
from sidelined.operators.joins import semi_join, lookup_join
from sidelined.operators.rows import top_per_key

_TRACKED_COLUMNS = ("date_until", "days", "games_missed")


def get_latest_scrapes(df: DataFrame) -> DataFrame:
    """Return the rows of each player's latest scrape, which supersedes earlier ones. ``df`` is scanned twice."""
    latest = (
        df.where(is_present(col("site_id")))
        .groupBy("site_id")
        .agg(F.max("upload_time").alias("upload_time"))
    )
    return semi_join(df, latest, ["site_id", "upload_time"])


def diff_latest_scrapes(raw: DataFrame) -> DataFrame:
    """Return the injuries added, removed or changed between each player's last two scrapes, as raw strings."""
    scrapes = (
        raw.where(is_present(col("site_id")))
        .select("site_id", "upload_time")
        .distinct()
    )
    scrape_pairs = (
        top_per_key(scrapes, ["site_id"], [desc("upload_time")], 2, "age")
        .groupBy("site_id")
        .agg(
            F.min("upload_time").alias("old_time"),
            F.max("upload_time").alias("new_time"),
        )
        .where(col("old_time") < col("new_time"))
    )
    injuries = raw.where(is_present(col("injury")) & is_present(col("date_from")))
    rows_to_compare = lookup_join(injuries, scrape_pairs, ["site_id"], "inner").where(
        col("upload_time") >= col("old_time")
    )
    old, new = col("old"), col("new")
    return (
        rows_to_compare.groupBy("site_id", "injury", "date_from")
        .agg(_tracked_values_in_scrape("old"), _tracked_values_in_scrape("new"))
        .where(~old.eqNullSafe(new))
        .select(
            "site_id",
            "injury",
            "date_from",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            *[
                col(side)[name].alias(f"{side}_{name}")
                for name in _TRACKED_COLUMNS
                for side in ("old", "new")
            ],
        )
    )


def _tracked_values_in_scrape(side: str) -> Column:
    """Aggregate to the tracked values of an injury's last row in the ``old`` or ``new`` scrape; null if absent."""
    in_scrape = col("upload_time") == col(f"{side}_time")
    return max_by(struct(*_TRACKED_COLUMNS), when(in_scrape, col("injury_id"))).alias(
        side
    )
