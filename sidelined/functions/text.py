"""String cleaning, splitting and concatenation."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    split,
    translate,
    try_element_at,
    when,
)

from sidelined.functions.arrays import constant_array

# Sentinel stored in the data lake for values missing from a page.
MISSING = "NA"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_in(text: Column, *sentinels: str) -> Column:
    """Replace values that exactly match a sentinel with null."""
    return when(~text.isin(*sentinels), text)


def is_present(text: Column) -> Column:
    """Check that the value is neither null nor the ``MISSING`` sentinel."""
    return text.isNotNull() & (text != MISSING)


def or_missing(text: Column) -> Column:
    return coalesce(text, lit(MISSING))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check that the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column) -> Column:
    """Remove all ASCII whitespace, including within the string."""
    return regexp_replace(text, r"\s+", "")


def drop_last(text: Column, num_chars: int) -> Column:
    return left(text, length(text) - num_chars)


def split_part(text: Column, separator: str, index: int, limit: int = -1) -> Column:
    """Split into at most ``limit`` parts and return the one at zero-based ``index``, or null if out of range."""
    return get(split(text, re.escape(separator), limit), index)


def full_name(first_name: Column, second_name: Column) -> Column:
    """Concatenate the two names with a space; return null if either is null."""
    return concat(first_name, lit(" "), second_name)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up each value in ``mapping``; unmapped values become null."""
    lookup = map_from_arrays(
        constant_array(mapping, "string"), constant_array(mapping.values(), "string")
    )
    return try_element_at(lookup, text)


def normalize_letters(text: Column) -> Column:
    """Lowercase the text and strip accents and non-letters. Null is treated as an empty string.

    Spark SQL has no Unicode normalization, so NFD decomposition runs in a vectorized Arrow UDF.
    """

    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return regexp_replace(
        lower(normalize_nfd.asNondeterministic()(coalesce(text, lit("")))),
        r"\P{L}+",
        "",
    )
