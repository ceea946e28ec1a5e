"""Reports on injury episodes: injuries deduplicated across scrapes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    grouping,
    lag,
    lit,
    row_number,
    trim,
    when,
    year,
)

from sidelined.functions.dates import completed_years, parse_compact_date, parse_date
from sidelined.functions.numbers import total
from sidelined.functions.text import ascii_lower, is_present
from sidelined.operators.intervals import merge_spans, monthly_coverage
from sidelined.operators.rows import last_per_key, with_non_null_column
from sidelined.plans.cleaning import DEFAULT_AS_OF, OPEN_INJURY_MARKER, with_club_alias

EPISODE_KEY = ["site_id", "injury", "date_from"]
# An injury that recurs within this many days of the previous episode's end is a relapse.
RELAPSE_DAYS = 60


def parse_observations(raw: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Parse injury dates, keeping rows that have a player ID, an injury and a valid start date."""
    injury_rows = raw.where(is_present(col("site_id")) & is_present(col("injury")))
    return with_non_null_column(
        injury_rows, "date_from", parse_date(col("date_from"))
    ).select(
        *EPISODE_KEY,
        parse_date(col("date_until")).alias("date_until"),
        col("date_until").eqNullSafe(OPEN_INJURY_MARKER).alias("is_open"),
        "injury_id",
        "upload_time",
        *extra_cols,
    )


def build_episodes(raw: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest observation of each injury, passing through ``extra_cols``."""
    latest = last_per_key(
        parse_observations(raw, extra_cols), EPISODE_KEY, ["upload_time", "injury_id"]
    )
    return latest.drop("upload_time", "injury_id")


def duration_days() -> Column:
    """Return an episode's duration in days, or null if its end date is unknown or precedes its start date."""
    days = datediff("date_until", "date_from")
    return when(days >= 0, days)


def compute_burden_rollup(raw: DataFrame, club_aliases: DataFrame) -> DataFrame:
    """Roll up episodes, injured players and days lost by club and year, with club subtotals and a grand total."""
    level = when(grouping("club") == 1, "total").when(
        grouping("start_year") == 1, "club"
    )
    return (
        with_club_alias(build_episodes(raw, ["current_club"]), club_aliases, "club")
        .withColumns({"start_year": year("date_from"), "days_out": duration_days()})
        .rollup("club", "start_year")
        .agg(
            level.otherwise("club_year").alias("level"),
            count("*").alias("episodes"),
            count_distinct("site_id").alias("players"),
            total("days_out"),
        )
        .select("level", "club", "start_year", "episodes", "players", "days_out")
    )


def summarize_by_age(raw: DataFrame) -> DataFrame:
    """Aggregate episode count, injured players and mean duration by age at onset, in completed years."""
    with_dob = with_non_null_column(
        build_episodes(raw, ["dob"]), "dob", parse_compact_date(col("dob"))
    )
    with_age = with_dob.withColumn(
        "age", completed_years(col("dob"), col("date_from"))
    ).where(col("age") >= 0)
    return with_age.groupBy("age").agg(
        count("*").alias("episodes"),
        count_distinct("site_id").alias("players"),
        avg(duration_days()).alias("mean_days"),
    )


def summarize_recovery_times(raw: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum duration per injury kind."""
    durations = (
        build_episodes(raw)
        .select("injury", duration_days().alias("days"))
        .dropna(subset="days")
    )
    # Pre-aggregate to one row per kind and duration so common injuries do not skew the window partitions.
    histogram = durations.groupBy(injury_kind().alias("injury_kind"), "days").agg(
        count("*").alias("episodes")
    )
    kind_window = Window.partitionBy("injury_kind")
    histogram = histogram.withColumns(
        {
            "so_far": F.sum("episodes").over(kind_window.orderBy("days")),
            "all": F.sum("episodes").over(kind_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("all"), col("days")))

    return histogram.groupBy("injury_kind").agg(
        total("episodes"),
        (F.sum(col("days") * col("episodes")) / F.sum("episodes")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def injury_kind() -> Column:
    """Normalize the injury description by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(trim("injury"))


def find_recurrences(raw: DataFrame, relapse_days: int = RELAPSE_DAYS) -> DataFrame:
    """Return each repeat episode of a player's injury, with the gap since the previous one and a relapse flag."""
    # A player has at most one episode of an injury per day, which bounds the window partition size.
    history_window = Window.partitionBy("site_id", "injury").orderBy("date_from")
    occurrences = build_episodes(raw).select(
        *EPISODE_KEY,
        row_number().over(history_window).alias("occurrence"),
        lag("date_until").over(history_window).alias("previous_until"),
    )
    gap_days = datediff("date_from", "previous_until")
    is_relapse = coalesce(gap_days.between(0, relapse_days), lit(False))
    return occurrences.where(col("occurrence") > 1).withColumns(
        {"gap_days": gap_days, "relapse": is_relapse}
    )


def build_absence_spells(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Merge each player's overlapping or adjacent injury intervals into continuous absence spells."""
    spells = merge_spans(
        _get_episode_spans(build_episodes(raw), as_of),
        ["site_id"],
        "date_from",
        "date_until",
    )
    return spells.select(
        "site_id",
        col("date_from").alias("spell_from"),
        col("date_until").alias("spell_until"),
        (duration_days() + 1).alias("days_out"),
        col("spans").alias("episodes"),
    )


def count_monthly_injured(
    raw: DataFrame,
    club_aliases: DataFrame,
    calendar: DataFrame,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count injured players, player-days lost and peak concurrent absences per month for each club with an alias."""
    spans = with_club_alias(
        _get_episode_spans(build_episodes(raw, ["current_club"]), as_of),
        club_aliases,
        "club",
    )
    monthly_counts = monthly_coverage(
        spans.dropna(subset="club"),
        "club",
        "site_id",
        ("date_from", "date_until"),
        calendar,
        "date_actual",
    )
    return monthly_counts.withColumnsRenamed(
        {"members": "players", "member_days": "player_days", "peak": "peak_players"}
    )


def _get_episode_spans(episodes: DataFrame, as_of: date) -> DataFrame:
    """Return episodes that cover at least one day, using ``as_of`` as the end date of open episodes."""
    end_date = when(col("is_open"), as_of).otherwise(col("date_until"))
    return episodes.withColumn("date_until", end_date).where(
        duration_days().isNotNull()
    )
