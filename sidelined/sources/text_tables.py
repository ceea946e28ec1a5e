"""Type casting for tables delivered with every value serialized as a string."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    substring_index,
    when,
)

from sidelined.functions.text import matches_fully, null_if_in

# String representations of missing values in pandas and Python.
NULL_TOKENS = ("nan", "NaN", "NaT", "None")

# Spark's casts are lenient and also accept 'yes', '2022' and '1d'. Values that don't match these patterns are invalid.
_INTEGER_PATTERN = r"[+-]?[0-9]+(?:\.0*)?"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|inf|Infinity)",
    "boolean": "True|False|true|false",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types, converting ``NULL_TOKENS`` to null in every column.

    Any other value that is invalid for its type fails the job with an error naming the column and value.
    """
    return df.select(
        *[_cast_or_fail(name, dtype).alias(name) for name, dtype in schema.items()]
    )


def _cast_or_fail(name: str, dtype: str) -> Column:
    text = null_if_in(col(name), *NULL_TOKENS)
    if dtype == "string":
        return text
    # Integers that were stored as floats end in '.0'. Strip the suffix instead of casting via
    # double, which would lose precision on large IDs.
    value = (
        substring_index(name, ".", 1) if dtype in ("int", "bigint") else col(name)
    ).try_cast(dtype)
    if dtype in _TYPE_PATTERNS:
        value = when(matches_fully(col(name), _TYPE_PATTERNS[dtype]), value)
    cast_error = raise_error(
        concat(lit(f"column {name} holds text that is no {dtype}: "), name)
    )
    return when(text.isNotNull(), coalesce(value, cast_error))
