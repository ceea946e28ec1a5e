"""Player availability reports that join the site's injury absences to the game's match rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from sidelined.functions.numbers import or_zero, total
from sidelined.operators.intervals import with_span_totals
from sidelined.operators.joins import semi_join, lookup_join
from sidelined.operators.rows import top_per_key
from sidelined.plans import episodes, identity, scrapes
from sidelined.plans.cleaning import (
    DEFAULT_AS_OF,
    OPEN_INJURY_MARKER,
    clean_injuries,
    is_closed,
)
from sidelined.plans.players import get_latest_match_rows
from sidelined.storage import materialize

_SPAN_COLUMNS = ("date_from", "date_until")
ABSENCE_KEY = ["code", *_SPAN_COLUMNS]
FORM_WINDOW_APPEARANCES = 3
WORKLOAD_DAYS = 14
WORKLOAD_BUCKET_MINUTES = 90
# An injury is attributed to an appearance at most this many days before its onset.
ONSET_LOOKBACK_DAYS = 7


def estimate_return_dates(
    raw: DataFrame,
    club_aliases: DataFrame,
    game_roster: DataFrame,
    code_overrides: DataFrame,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate return dates for open injuries in each player's latest scrape, using the median duration per kind.

    ``code`` is the lowest matched player code, or null. ``expected_return`` is null for kinds with no closed episodes.
    """
    open_rows = scrapes.get_latest_scrapes(raw).where(
        col("date_until") == OPEN_INJURY_MARKER
    )
    cleaned = clean_injuries(open_rows, club_aliases, as_of, keep=["site_id"]).dropna(
        subset=episodes.EPISODE_KEY
    )
    matched = identity.assign_codes(
        materialize(cleaned), game_roster, code_overrides, keep_unmatched=True
    )
    open_episodes = matched.groupBy(*episodes.EPISODE_KEY).agg(
        F.min("code").alias("code")
    )

    medians = episodes.summarize_recovery_times(raw).select(
        "injury_kind", "median_days"
    )
    expected_return = date_add("date_from", "median_days")
    return lookup_join(
        open_episodes.withColumn("injury_kind", episodes.injury_kind()),
        medians,
        ["injury_kind"],
    ).select(
        *open_episodes.columns,
        datediff(lit(as_of), "date_from").alias("days_out"),
        expected_return.alias("expected_return"),
        (expected_return < as_of).alias("overdue"),
    )


def filter_closed_in_match_period(
    cleaned: DataFrame, gameweeks: DataFrame
) -> DataFrame:
    """Return closed injuries that overlap the match date range, with the columns needed for player matching.

    Injury histories span decades and match data does not, so this drops most rows without changing
    the results of the reports below.
    """
    min_date = gameweeks.agg(F.min("date")).scalar()
    max_date = gameweeks.agg(F.max("date")).scalar()
    is_closed_in_period = (
        (col("date_until") >= min_date) & (col("date_from") <= max_date) & is_closed()
    )
    # Keep the predicate as one short-circuiting expression. Split up, each condition would parse its date twice.
    filtered = cleaned.where(coalesce(is_closed_in_period, lit(False)))
    return filtered.select(
        "first_name",
        "second_name",
        "current_club",
        "season",
        *_SPAN_COLUMNS,
        "games_missed",
    )


def get_distinct_absences(matched: DataFrame) -> DataFrame:
    """Deduplicate closed absences per player code, keeping the maximum reported number of missed games."""
    closed_injuries = matched.where(
        is_closed() & (col("date_from") <= col("date_until"))
    )
    return materialize(
        closed_injuries.groupBy(*ABSENCE_KEY).agg(
            F.max("games_missed").alias("reported_missed")
        )
    )


def count_fixtures_missed(matched: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Count the fixtures missed and played during each absence, alongside the site's reported count."""
    minutes = col("minutes")
    count_exprs = {
        "fixtures": lit(1),
        "missed": (minutes == 0).cast("int"),
        "played": (minutes > 0).cast("int"),
    }
    rows = get_latest_match_rows(gameweeks, "code", "date", "minutes").dropna(
        subset="code"
    )
    totals = with_span_totals(
        get_distinct_absences(matched),
        rows,
        ["code"],
        _SPAN_COLUMNS,
        "date",
        count_exprs,
    )
    return totals.where(col("fixtures") > 0).select(
        *ABSENCE_KEY, *count_exprs, "reported_missed"
    )


def compute_form_after_return(
    matched: DataFrame, gameweeks: DataFrame, window_size: int = FORM_WINDOW_APPEARANCES
) -> DataFrame:
    """Compute mean points over the ``window_size`` appearances immediately before and after each absence."""
    rows = get_latest_match_rows(
        gameweeks, "code", "date", "minutes", "total_points"
    ).dropna(subset=["code", "date"])
    points = or_zero(col("total_points")).alias("points")
    absences = get_distinct_absences(matched)
    played_rows = semi_join(rows.where(col("minutes") > 0), absences, ["code"])
    appearances = materialize(played_rows.select("code", "date", "row_seq", points))

    before = _nearest_form(
        appearances, absences, "date_from", window_size, later=False
    ).drop("nearest_date")
    after = _nearest_form(appearances, absences, "date_until", window_size, later=True)
    joined = lookup_join(
        absences,
        before.withColumnRenamed("form", "points_before"),
        ["code", "date_from"],
        "inner",
    )
    return lookup_join(joined, after, ["code", "date_until"], "inner").select(
        *ABSENCE_KEY,
        col("nearest_date").alias("return_date"),
        datediff("nearest_date", "date_until").alias("days_to_return"),
        "points_before",
        col("form").alias("points_after"),
    )


def compute_rate_by_workload(matched: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Compute injuries per 1,000 hours played, by position and minutes played in the previous two weeks.

    Each onset is attributed to the player's last appearance in the week up to it. Appearances are pre-aggregated
    by day, so each player's window partition is bounded by the number of dates, then unioned with the onsets.
    """
    onsets = materialize(
        matched.select("code", col("date_from").alias("date")).distinct()
    )
    rows = get_latest_match_rows(
        gameweeks, "code", "date", "position", "minutes"
    ).where("minutes > 0 AND date IS NOT NULL")
    position_totals = rows.groupBy("code", "date", "position").agg(
        count("*").alias("appearances"),
        total("minutes"),
        F.max("row_seq").alias("row_seq"),
    )
    appearances = materialize(semi_join(position_totals, onsets, ["code"]))

    daily_totals = appearances.groupBy("code", "date").agg(
        total("minutes"), F.max("row_seq").alias("row_seq")
    )
    player_window = Window.partitionBy("code").orderBy(unix_date("date"))
    rolling_minutes = or_zero(
        F.sum("minutes").over(player_window.rangeBetween(-WORKLOAD_DAYS, -1))
    )
    appearance_key = when(col("row_seq").isNotNull(), struct("date", "row_seq"))
    timeline = daily_totals.unionByName(
        onsets.dropna(), allowMissingColumns=True
    ).select(
        "code",
        when(appearance_key.isNotNull(), rolling_minutes).alias("workload"),
        F.max(appearance_key)
        .over(player_window.rangeBetween(-ONSET_LOOKBACK_DAYS, 0))
        .alias("last"),
    )
    workloads = timeline.groupBy(
        "code", "last.date", col("last.row_seq").alias("last_seq")
    ).agg(
        (F.max("workload") - F.max("workload") % WORKLOAD_BUCKET_MINUTES).alias(
            "workload_from"
        ),
        count_if(col("workload").isNull()).alias("onsets"),
    )
    injury_count = when(col("row_seq") == col("last_seq"), col("onsets"))
    return (
        lookup_join(appearances, workloads, ["code", "date"])
        .withColumn("injuries", injury_count)
        .groupBy("position", "workload_from")
        .agg(
            total("appearances"),
            count_distinct("code").alias("players"),
            total("minutes"),
            total("injuries"),
        )
        .withColumn("per_1000_hours", 60_000 * col("injuries") / col("minutes"))
    )


def _nearest_form(
    appearances: DataFrame,
    absences: DataFrame,
    date_col: str,
    window_size: int,
    later: bool,
) -> DataFrame:
    """Compute ``form`` (mean points) over the nearest appearances before ``date_col``, or after it if ``later``.

    This is an as-of lookup per player code: boundary dates are unioned with the appearances and forward-filled,
    avoiding a range join. At most ``window_size`` appearances per date can affect the result, so the number of
    dates bounds the size of each window partition.
    """
    farthest_first, nearest_first = (desc, asc) if later else (asc, desc)
    candidates = top_per_key(
        appearances, ["code", "date"], [nearest_first("row_seq")], window_size, "place"
    )
    boundary_dates = absences.select("code", col(date_col).alias("date")).distinct()
    is_appearance = col("row_seq").isNotNull()
    timeline = candidates.unionByName(
        boundary_dates, allowMissingColumns=True
    ).repartition("code")

    form_window = Window.partitionBy("code", is_appearance).orderBy(
        farthest_first("date"), farthest_first("row_seq")
    )
    form = avg("points").over(
        form_window.rowsBetween(1 - window_size, Window.currentRow)
    )
    form_struct = when(
        is_appearance, struct(form.alias("form"), col("date").alias("nearest_date"))
    )
    fill_window = Window.partitionBy("code").orderBy(
        farthest_first("date"), is_appearance, farthest_first("row_seq")
    )
    filled = timeline.withColumn("own", form_struct).withColumn(
        "carried", last("own", ignorenulls=True).over(fill_window)
    )
    boundary_form = filled.where(~is_appearance & col("carried").isNotNull())
    return boundary_form.select("code", col("date").alias(date_col), "carried.*")
