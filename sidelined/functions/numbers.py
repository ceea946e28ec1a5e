"""Numeric parsing and arithmetic. These expressions never raise, regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    rint,
    rtrim,
    signum,
    try_divide,
    when,
)

from sidelined.functions.text import matches_fully

MINUTES_PER_MATCH = 90


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int; return null for any other input."""
    return when(matches_fully(text, "[0-9]{1,9}"), text.try_cast("int"))


def parse_days(text: Column) -> Column:
    """Parse the day count from ``10 days`` or ``1 day``; return null for other units and ``? days``."""
    return parse_count(rtrim(text, lit(" days")))


def or_zero(number: Column) -> Column:
    return coalesce(number, lit(0))


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with zero."""
    return when(F.abs(number) < math.inf, number).otherwise(0)


def from_tenths(number: Column) -> Column:
    """Convert a game price from tenths, so 55 becomes 5.5."""
    return number / 10


def total(name: str) -> Column:
    """Sum a column, treating null as 0, and alias the result to the same name."""
    return or_zero(F.sum(name)).alias(name)


def per_match(amount: Column, minutes: Column) -> Column:
    """Return the amount per 90 minutes played, or null if ``minutes`` is zero or null."""
    return try_divide(MINUTES_PER_MATCH * amount, minutes)


def round_half_even(number: Column) -> Column:
    """Round to a whole number as a double, with ties to even. Infinities are preserved; -0 becomes 0."""
    return rint(number) + 0.0


def rate(amount: Column, exposure: Column) -> Column:
    """Divide amount by exposure. Zero exposure returns signed infinity, or null if the amount is also zero."""
    zero_exposure_rate = when(amount != 0, signum(amount) * math.inf)
    return when(exposure == 0, zero_exposure_rate).otherwise(
        try_divide(amount, exposure)
    )
