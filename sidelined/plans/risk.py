"""Player biographies with injury risk scores, and the history of closed injuries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from sidelined.functions.numbers import rate, round_half_even, total
from sidelined.operators.joins import lookup_join
from sidelined.operators.ordering import with_row_id
from sidelined.operators.ranking import with_approx_percentile, with_percentile
from sidelined.operators.rows import ValidationResult, first_per_key
from sidelined.plans.cleaning import is_closed
from sidelined.storage import materialize, filter_with_row_bound

# Games missed are averaged over the years since this age.
CAREER_START_AGE = 18
MAX_RISK = 10

NAME_AND_CLUB = ["first_name", "second_name", "current_club"]
BIOGRAPHY_COLUMNS = [
    *NAME_AND_CLUB,
    *(
        "dob_day",
        "dob_mon",
        "dob_year",
        "dob",
        "age",
        "height",
        "nationality",
        "int_caps",
        "int_goals",
    ),
]
INJURY_START_COLUMNS = [
    "season",
    "injury",
    "date_from_day",
    "date_from_mon",
    "date_from_year",
    "date_from",
]
INJURY_END_COLUMNS = [
    "date_until_day",
    "date_until_mon",
    "date_until_year",
    "date_until",
]
INJURY_IMPACT_COLUMNS = ["days_injured", "games_missed"]


def aggregate_by_biography(injuries: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the total ``games_missed`` and minimum ``injury_id`` for each biography with a non-null age."""
    grouped = injuries.dropna(subset="age").groupBy(*extra_keys, *BIOGRAPHY_COLUMNS)
    return grouped.agg(total("games_missed"), F.min("injury_id").alias("injury_id"))


def build_careers(matched: DataFrame) -> DataFrame:
    """Compute games missed per adult year for each code and biography with a non-null age.

    ``exact_rate`` holds the unrounded value and ``rate`` the rounded one. A code has multiple career rows
    if the player's profile changed between scrapes, or if two players were matched to it.
    """
    totals = aggregate_by_biography(
        matched.withColumnRenamed("team", "current_club"), "code"
    )
    exact_rate = rate(col("games_missed"), col("age") - CAREER_START_AGE)
    careers = totals.withColumns(
        {"exact_rate": exact_rate, "rate": round_half_even(exact_rate)}
    )
    return careers.withColumnRenamed("injury_id", "first_injury_id")


def score_careers(matched: DataFrame, risk_overrides: DataFrame) -> ValidationResult:
    """Add ``injury_risk`` to the first career row per code. Duplicates count towards percentiles but are rejected."""
    careers = materialize(build_careers(matched))
    ranked = first_per_key(
        with_percentile(careers, "rate", "percentile"), ["code"], ["first_injury_id"]
    )
    with_overrides = lookup_join(
        ranked, risk_overrides.select("code", "injury_risk"), ["code"]
    )
    scored = with_overrides.withColumn(
        "injury_risk", coalesce("injury_risk", _percentile_to_risk(col("percentile")))
    )

    first_injury_ids = careers.groupBy("code").agg(
        F.min("first_injury_id").alias("kept_injury_id")
    )
    duplicates = lookup_join(careers, first_injury_ids, ["code"]).where(
        col("first_injury_id") > col("kept_injury_id")
    )
    return ValidationResult(
        scored, duplicates.withColumn("reason", lit("repeated_code"))
    )


def player_bios(matched: DataFrame, risk_overrides: DataFrame) -> ValidationResult:
    """Build one biography per code, with a risk score: its rate's overall percentile scaled to 0-10."""
    scored, rejected = score_careers(matched, risk_overrides)
    return ValidationResult(
        scored.select("code", *BIOGRAPHY_COLUMNS, "injury_risk"), rejected
    )


def compute_risk_within_club(
    matched: DataFrame, risk_overrides: DataFrame
) -> DataFrame:
    """Return each player's overall risk score, plus their percentile and risk score within their club."""
    scored = score_careers(matched, risk_overrides).accepted
    players = materialize(scored.select("code", "current_club", "injury_risk", "rate"))
    ranked = with_percentile(
        players, "rate", "club_percentile", within=["current_club"]
    )
    return ranked.withColumn(
        "club_risk", _percentile_to_risk(col("club_percentile"))
    ).drop("rate")


def approx_risk_percentiles(matched: DataFrame, max_error: float = 0.01) -> DataFrame:
    """Approximate the percentile of each adult's unrounded rate among all adults, to within ``max_error``."""
    rates = build_careers(matched).select(
        "code", "first_injury_id", "age", "exact_rate"
    )
    adults = first_per_key(rates, ["code"], ["first_injury_id"]).where(
        col("age") > CAREER_START_AGE
    )
    adults = materialize(adults.select("code", col("exact_rate").alias("rate")))
    return with_approx_percentile(adults, "rate", "percentile", max_error)


def closed_injuries(matched: DataFrame) -> DataFrame:
    """Return the closed injuries of matched players, renumbering ``injury_id`` in the original order."""
    numbered = with_row_id(
        filter_with_row_bound(matched, is_closed()), "number", ["injury_id", "code"]
    )
    return numbered.select(
        "code",
        *INJURY_START_COLUMNS,
        *INJURY_END_COLUMNS,
        *INJURY_IMPACT_COLUMNS,
        col("number").alias("injury_id"),
    )


def summarize_player_injuries(bios: DataFrame, closed_injuries: DataFrame) -> DataFrame:
    """Return each player's risk score with the count, total days and latest end date of their closed injuries."""
    injury_stats = closed_injuries.groupBy("code").agg(
        count("*").alias("closed_rows"),
        total("days_injured"),
        F.max("date_until").alias("last_until"),
    )
    return (
        bios.select("code", "injury_risk")
        .join(injury_stats, "code", "left")
        .fillna(0, ["closed_rows", "days_injured"])
    )


def _percentile_to_risk(percentile: Column) -> Column:
    return round_half_even(MAX_RISK * percentile).cast("int")
