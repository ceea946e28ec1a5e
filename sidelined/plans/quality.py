"""Data quality checks for source issues that loading and cleaning would mask, drop or fail on."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    min_by,
    struct,
    substring,
    when,
    year,
)

from sidelined.functions.text import MISSING, is_present, null_if_in
from sidelined.operators.constraints import (
    find_orphan_keys,
    find_overlong_cells,
    find_duplicate_keys,
    get_string_columns,
)
from sidelined.operators.joins import lookup_join, anti_join
from sidelined.operators.rows import union_labelled
from sidelined.plans import risk, star
from sidelined.plans.cleaning import DEFAULT_AS_OF, SEASONS
from sidelined.storage import materialize

# Source name -> (entity key column, ingestion timestamp column).
INVENTORY_COLUMNS = {
    "crawl_pages": ("url", "fetched_at"),
    "raw_injuries": ("site_id", "upload_time"),
    "gameweeks": ("id", "loaded_at"),
    "player_prices": ("code", None),
    "point_predictions": ("player_id", None),
    "calendar_days": ("date_actual", None),
}

# Mutually exclusive SQL predicates, one for each kind of missing string value.
_MISSING_VALUE_PREDICATES = {
    "null_count": "{text} IS NULL",
    "na_count": f"{{text}} = '{MISSING}'",
    "dash_count": "{text} = '-'",
    "question_count": "{text} = '?'",
    # Blank strings sort before '!', so the comparison short-circuits the regex for nearly all values.
    "blank_count": r"{text} < '!' AND {text} RLIKE r'\A[ \t\r\n]*\z'",
}


def summarize_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct entity count and latest ingestion time for each source."""

    def summarize(
        source: DataFrame, entity_column: str, timestamp_column: str | None
    ) -> DataFrame:
        return source.agg(
            count("*").alias("row_count"),
            count_distinct(entity_column).alias("entities"),
            (F.max(timestamp_column) if timestamp_column else lit(None))
            .cast("timestamp")
            .alias("newest"),
            (count("*") == 0).alias("is_empty"),
        )

    return union_labelled(
        {
            name: summarize(source, *INVENTORY_COLUMNS[name])
            for name, source in sources.items()
        },
        "source",
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count each kind of missing value per string column, in a single pass without shuffling input rows."""

    def build_counts_expr(column: str) -> str:
        quoted_column = f"`{column}`"
        counts_sql = ", ".join(
            f"count_if({predicate.format(text=quoted_column)}) AS {kind}"
            for kind, predicate in _MISSING_VALUE_PREDICATES.items()
        )
        return f"struct(count(*) AS row_count, {counts_sql}) AS {quoted_column}"

    profile = df.selectExpr(*map(build_counts_expr, get_string_columns(df))).unpivot(
        [], None, "column_name", "counts"
    )
    other_count = col("row_count") - sum(map(col, _MISSING_VALUE_PREDICATES))
    return profile.select("column_name", "counts.*").withColumn(
        "other_count", other_count
    )


def find_unmapped_values(raw: DataFrame, club_aliases: DataFrame) -> DataFrame:
    """Return the clubs and seasons that cleaning would set to null, with their row and player counts."""
    unmapped_rows = {
        "current_club": anti_join(raw, club_aliases, {"current_club": "site_name"}),
        "season": raw.where(~col("season").isin(*SEASONS)),
    }
    values_by_column = {
        name: df.selectExpr(f"{name} AS raw_value", "site_id", "injury_id")
        for name, df in unmapped_rows.items()
    }
    return (
        union_labelled(values_by_column, "column_name")
        .where(is_present(col("raw_value")))
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct(null_if_in(col("site_id"), MISSING)).alias("players"),
            F.min("injury_id").alias("first_injury_id"),
        )
    )


def find_implausible_injuries(
    cleaned: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per cleaned injury and failed consistency check, with the check name in ``problem``."""
    start = col("date_from")
    end = col("date_until")
    years_into_season = year(start) - substring("season", 1, 4).cast("int")
    checks = {
        "ends_before_start": end < start,
        "starts_in_future": start > as_of,
        "starts_before_birth": start < col("dob"),
        "starts_outside_season": ~years_into_season.between(0, 1),
        # The site may or may not count the last day.
        "days_disagree_with_dates": (start <= end)
        & ~(col("days_injured") - datediff(end, start)).between(0, 1),
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    context_columns = ["dob", "season", "date_from", "date_until", "days_injured"]
    return cleaned.select(
        "injury_id", explode(failed_checks).alias("problem"), *context_columns
    )


def find_key_violations(
    matched: DataFrame, gameweeks: DataFrame, prices: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return duplicate keys that would violate a primary key or cause join fan-out."""
    keys_by_table = {
        "player_prices": prices.select("code"),
        "point_predictions": predictions.select("player_id"),
        "dim_players": star.get_player_versions(gameweeks).select("player_id"),
        "player_bios": risk.build_careers(matched).select("code"),
    }
    all_keys = union_labelled(
        {name: df.toDF("key_value") for name, df in keys_by_table.items()}, "check_name"
    )
    return find_duplicate_keys(all_keys, ["check_name", "key_value"])


def find_foreign_key_violations(
    gameweeks: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    predictions: DataFrame,
    club_aliases: DataFrame,
    code_overrides: DataFrame,
) -> DataFrame:
    """Return foreign key values with no matching row in the referenced table."""
    references = {
        "gameweeks.date": (gameweeks.select("date"), calendar.select("date_actual")),
        "gameweeks.code": (gameweeks.select("code"), prices.select("code")),
        "gameweeks.team": (gameweeks.select("team"), club_aliases.select("short_name")),
        "point_predictions.player_id": (
            predictions.select("player_id"),
            gameweeks.select("id"),
        ),
        "code_overrides.code": (
            code_overrides.select("code"),
            gameweeks.select("code"),
        ),
    }
    return find_orphan_keys(references)


def find_overlong_values(raw: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Return string values, including concatenated player names, that exceed the warehouse column length."""
    overlong_by_table = {
        "raw_injuries": find_overlong_cells(raw, "injury_id"),
        "gameweeks": find_overlong_cells(
            gameweeks.withColumn("player_name", star.player_name()), "row_seq"
        ),
    }
    return union_labelled(overlong_by_table, "table_name")


def find_score_conflicts(gameweeks: DataFrame) -> DataFrame:
    """Return conflicting versions of each fixture, flagging the one the dimension keeps and the most common one."""
    versions = materialize(
        gameweeks.dropna(subset="fixture")
        .groupBy("fixture", "team_h_score", "team_a_score", "round")
        .agg(count("*").alias("row_count"), F.min("row_seq").alias("first_row_seq"))
    )
    conflicts = (
        versions.groupBy("fixture")
        .agg(
            count("*").alias("versions"),
            F.min("first_row_seq").alias("first"),
            min_by("first_row_seq", struct(-col("row_count"), "first_row_seq")).alias(
                "commonest"
            ),
        )
        .where(col("versions") > 1)
    )
    return lookup_join(versions, conflicts, ["fixture"], "inner").select(
        *versions.columns,
        (col("first_row_seq") == col("first")).alias("kept"),
        (col("first_row_seq") == col("commonest")).alias("most_common"),
    )
