"""Parsers for the site's date formats, and date arithmetic independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    find_in_set,
    floor,
    lit,
    rint,
    substring,
    substring_index,
    unix_seconds,
    weekday,
    when,
    year,
)

from sidelined.functions.text import matches_fully

# Month abbreviations used by the site.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# The mean length of a Gregorian year.
DAYS_PER_YEAR = 365.2425
SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``Jan 5, 2022`` or ``Jan 05, 2022``; return null if invalid."""
    return _parse_date(text, gap=" ")


def parse_compact_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``Jan5,1990`` (the birth date format); return null if invalid."""
    return _parse_date(text, gap="")


def _parse_date(text: Column, gap: str) -> Column:
    # Spark's date patterns are case-insensitive and depend on the parser policy, so validate the
    # format with a regex and let the ISO cast reject nonexistent dates.
    is_valid_format = matches_fully(
        text, f"(?:{'|'.join(MONTHS)}){gap}[0-9]{{1,2}},{gap}(?!0000)[0-9]{{4}}"
    )
    month = find_in_set(substring(text, 1, 3), lit(",".join(MONTHS)))
    day = substring_index(substring(text, 4 + len(gap), 2), ",", 1)
    iso_date = concat_ws("-", substring(text, -4, 4), month.cast("string"), day)
    return when(is_valid_format, iso_date.try_cast("date"))


def date_parts(name: str) -> dict[str, Column]:
    """Split a date column into ``<name>_day``, ``<name>_mon`` and ``<name>_year`` columns."""
    return {
        f"{name}_day": dayofmonth(name),
        f"{name}_mon": F.month(name),
        f"{name}_year": year(name),
    }


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age rounded to the nearest year, so 32 years and 7 months becomes 33."""
    return rint(datediff(lit(as_of), birth_date) / DAYS_PER_YEAR).cast("int")


def completed_years(birth_date: Column, day: Column) -> Column:
    """Return the age in completed years on ``day``; negative if ``day`` precedes the birth date."""
    before_birthday = 100 * F.month(day) + dayofmonth(day) < 100 * F.month(
        birth_date
    ) + dayofmonth(birth_date)
    return year(day) - year(birth_date) - before_birthday.cast("int")


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))
