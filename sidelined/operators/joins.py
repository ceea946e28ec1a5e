"""Joins between large, possibly skewed DataFrames and lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, xxhash64

JoinKeys = Sequence[str] | Mapping[str, str]

# Even with a billion distinct rows, only about 1 seed in 37 produces a hash collision.
_MAX_HASH_SEEDS = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``.

    ``on`` lists shared column names, or maps columns of ``df`` to columns of ``lookup_df``. With
    ``null_safe``, null keys match each other.

    There is no broadcast hint, because lookup tables grow with the data: Spark broadcasts ``lookup_df``
    only if it is below the session's threshold, and otherwise splits the skewed partitions of ``df``.
    Skew join optimization requires both sides to come directly from a shuffle, which is not true of
    an aggregate on the join key. Comparing with ``<=>`` forces a separate shuffle for such a table.
    Spark detects skew by compressed partition size, so key-only rows should be aggregated to counts first.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if not null_safe:
        lookup_df = lookup_df.dropna(subset=list(join_keys.values()))
        if how in ("inner", "left_semi"):
            for name in join_keys:
                df = df.where(col(name).isNotNull())
    key_aliases = {name: f"_lookup_{name}" for name in join_keys.values()}
    condition = [
        col(left).eqNullSafe(col(key_aliases[right]))
        for left, right in join_keys.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in ``lookup_df``."""
    return lookup_join(df, _distinct_keys(lookup_df, on), on, "left_semi", null_safe)


def anti_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in ``lookup_df``."""
    return lookup_join(df, _distinct_keys(lookup_df, on), on, "left_anti", null_safe)


def build_unique_hash_key(df: DataFrame) -> Column:
    """Build a hash of all columns that is unique per row of ``df``, which must be distinct and materialized.

    The hash can replace those columns in a shuffle. Seeds are tried until there are no collisions.
    """
    # Spark skips nulls when hashing, so include a null indicator for each column.
    hash_inputs = [expr for name in df.columns for expr in (isnull(name), col(name))]
    for seed in range(_MAX_HASH_SEEDS):
        key = xxhash64(lit(seed), *hash_inputs)
        if df.groupBy(key).count().where("count > 1").isEmpty():
            return key
    raise ValueError("rows that are to be told apart by a short key must be distinct")


def _distinct_keys(lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    # Spark cannot split skewed partitions on the right side of a semi or anti join, so deduplicate first.
    return lookup_df.select(
        *(on.values() if isinstance(on, Mapping) else on)
    ).distinct()
