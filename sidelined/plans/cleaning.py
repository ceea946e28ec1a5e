"""Parse the data lake's raw string injury rows into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from sidelined.functions.dates import (
    age_in_years,
    date_parts,
    parse_compact_date,
    parse_date,
)
from sidelined.functions.numbers import parse_count, parse_days
from sidelined.functions.text import (
    MISSING,
    is_present,
    map_values,
    split_part,
    trim_white_space,
)
from sidelined.operators.joins import lookup_join

# Default reference date for calculating ages and the duration of open injuries.
DEFAULT_AS_OF = date(2023, 1, 1)
# The site's placeholders for an ongoing injury's end date and for an unknown number of games.
OPEN_INJURY_MARKER = "-"
UNKNOWN_GAMES_MARKERS = ("?", "-")
# Seasons covered by the warehouse: '02/03' maps to '2002/03', and so on through '22/23'.
SEASONS = {
    f"{year % 100:02}/{(year + 1) % 100:02}": f"{year}/{(year + 1) % 100:02}"
    for year in range(2002, 2023)
}


def _parse_games(text: Column) -> Column:
    return when(text.isin(*UNKNOWN_GAMES_MARKERS), 0).otherwise(parse_count(text))


def _parse_internationals(text: Column) -> Column:
    return when(text.isNull(), 0).otherwise(parse_count(text))


DATE_PARSERS = {
    "dob": parse_compact_date,
    "date_from": parse_date,
    "date_until": parse_date,
}
COLUMN_PARSERS: dict[str, Callable[[Column], Column]] = {
    **DATE_PARSERS,
    "height": parse_count,
    "int_caps": _parse_internationals,
    "int_goals": _parse_internationals,
    "days": parse_days,
    "games_missed": _parse_games,
}


def with_club_alias(
    df: DataFrame, club_aliases: DataFrame, output_col: str
) -> DataFrame:
    """Map the site's ``current_club`` to the game's club name in ``output_col``; null if there is no alias."""
    joined = lookup_join(
        df,
        club_aliases.select("site_name", "short_name"),
        {"current_club": "site_name"},
    )
    return joined.withColumn(output_col, col("short_name")).drop("short_name")


def clean_injuries(
    raw: DataFrame,
    club_aliases: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    keep: Sequence[str] = ("injury_id",),
) -> DataFrame:
    """Return one typed row for each raw row with a player name. Unparseable values become null.

    Columns in ``keep`` are passed through as the first output columns. ``raw`` may be a streaming DataFrame.
    """
    player_rows = raw.where(is_present(col("player"))).replace(MISSING, None)
    player_name = trim_white_space(col("player"))
    parsed = with_club_alias(player_rows, club_aliases, "current_club").withColumns(
        {
            **{
                col_name: parser(col(col_name))
                for col_name, parser in COLUMN_PARSERS.items()
            },
            "season": map_values(col("season"), SEASONS),
            "first_name": split_part(player_name, " ", 0, limit=2),
            "second_name": split_part(player_name, " ", 1, limit=2),
        }
    )
    derived_cols = {
        **date_parts("dob"),
        "age": age_in_years(col("dob"), as_of),
        **date_parts("date_from"),
        **date_parts("date_until"),
    }
    return parsed.select(
        *keep,
        *("dob", "height", "nationality", "int_caps", "int_goals", "current_club"),
        *(
            "season",
            "injury",
            "date_from",
            "date_until",
            col("days").alias("days_injured"),
            "games_missed",
        ),
        *("first_name", "second_name"),
    ).withColumns(derived_cols)


def find_unparseable_cells(raw: DataFrame) -> DataFrame:
    """Return each populated date or numeric cell that fails to parse, with the ``reason``."""

    def value_if_unparseable(col_name: str) -> Column:
        text = col(col_name)
        has_value = (
            is_present(text) & (text != OPEN_INJURY_MARKER)
            if col_name == "date_until"
            else is_present(text)
        )
        return when(has_value & COLUMN_PARSERS[col_name](text).isNull(), text).alias(
            col_name
        )

    cells = raw.select("injury_id", *map(value_if_unparseable, COLUMN_PARSERS))
    reason = when(col("column_name").isin(*DATE_PARSERS), "bad_date").otherwise(
        "bad_number"
    )
    failures = cells.unpivot(
        "injury_id", list(COLUMN_PARSERS), "column_name", "raw_value"
    ).dropna(subset="raw_value")
    return failures.withColumn("reason", reason)


def has_history() -> Column:
    """Check that a cleaned row has a season. Rows without one are placeholders or outside the covered seasons."""
    return col("season").isNotNull()


def is_open() -> Column:
    """Check whether an injury is open, meaning its end date is missing or unparseable."""
    return has_history() & col("date_until").isNull()


def is_closed() -> Column:
    return has_history() & col("date_until").isNotNull()
