"""Multi-pass record matching between two tables that have no common key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    element_at,
    exists,
    isnull,
    posexplode,
    struct,
    when,
)

from sidelined.operators.constraints import find_duplicate_keys, require_no_violations
from sidelined.operators.joins import semi_join, lookup_join
from sidelined.storage import materialize

# The join keys of one pass: maps each left column to the right column it must equal as a string.
MatchPass = Mapping[str, str]

_PASS_KEY = ["match_pass", "_key"]


def cascade_match(
    left: DataFrame,
    right: DataFrame,
    passes: Sequence[MatchPass],
    payload_cols: Sequence[str],
    *,
    null_safe: bool = True,
    keep_unmatched: bool = False,
    require_unique: bool = False,
    amend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each left row to the ``payload_cols`` of the right rows from its first matching pass.

    A left row appears once per match in that pass, with the pass number in ``match_pass``;
    ``require_unique`` raises on multiple matches. Unmatched rows are dropped, or kept with nulls if
    ``keep_unmatched`` is set. ``amend`` can correct the matched keys' payload before the final join.

    Passes are resolved on the distinct keys only, so the left rows are joined once regardless of the
    number of passes, and a less selective later pass never fans out for a key that already matched.
    """
    index = build_match_index(right, passes, payload_cols, null_safe)
    return match_indexed(
        left,
        index,
        passes,
        keep_unmatched=keep_unmatched,
        require_unique=require_unique,
        amend=amend,
    )


def build_match_index(
    right: DataFrame,
    passes: Sequence[MatchPass],
    payload_cols: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Index ``payload_cols`` by each pass's key. Once materialized, the index can be reused across left batches."""
    return _explode_pass_keys(
        right, [match_pass.values() for match_pass in passes], payload_cols, null_safe
    )


def prune_index(
    left: DataFrame, index: DataFrame, passes: Sequence[MatchPass]
) -> DataFrame:
    """Filter the index to entries ``left`` could match, without shuffling it if ``left`` is small and materialized."""
    return semi_join(
        index, _explode_pass_keys(left, passes, [], null_safe=True), _PASS_KEY
    )


def match_indexed(
    left: DataFrame,
    index: DataFrame,
    passes: Sequence[MatchPass],
    *,
    keep_unmatched: bool = False,
    require_unique: bool = False,
    amend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run ``cascade_match`` against an index from ``build_match_index``."""
    key_cols = _left_columns(passes)
    payload_cols = index.drop(*_PASS_KEY).columns
    resolved_keys = _with_first_pass(left.select(*key_cols).distinct(), index, passes)
    resolved_keys = resolved_keys.withColumn(
        "_key", element_at(_build_pass_keys(passes), col("match_pass"))
    )
    matches = lookup_join(resolved_keys, index, _PASS_KEY, "inner").select(
        *key_cols, *payload_cols, "match_pass"
    )
    if require_unique:
        require_no_violations(
            find_duplicate_keys(matches, key_cols), "each row must match at most once"
        )
    # Materializing gives Spark the size of the matches, so it shuffles the left side only if necessary.
    matches = materialize(amend(matches) if amend else matches)
    return lookup_join(
        left, matches, key_cols, "left" if keep_unmatched else "inner", null_safe=True
    )


def with_first_pass(
    distinct_left: DataFrame,
    right: DataFrame,
    passes: Sequence[MatchPass],
    null_safe: bool = True,
) -> DataFrame:
    """Add ``match_pass`` to distinct left rows: the first pass that matches any right row, or null."""
    return _with_first_pass(
        distinct_left, build_match_index(right, passes, [], null_safe), passes
    )


def _with_first_pass(
    distinct_left: DataFrame, index: DataFrame, passes: Sequence[MatchPass]
) -> DataFrame:
    index = index.select(*_PASS_KEY).distinct()
    candidates = _explode_pass_keys(
        distinct_left, passes, distinct_left.columns, null_safe=True
    )
    pass_results = lookup_join(
        candidates, index.withColumn("_hit", col("match_pass")), _PASS_KEY
    )
    return pass_results.groupBy(*distinct_left.columns).agg(
        F.min("_hit").alias("match_pass")
    )


def apply_overrides(
    df: DataFrame, rules: DataFrame, target: str, fields: Sequence[str]
) -> DataFrame:
    """Override non-null ``target`` values using the highest-priority matching rule. No rows are added or removed."""
    corrected = when(col(target).isNotNull(), coalesce(col("rule")[target], target))
    return (
        with_winning_rule(df, rules, target, fields)
        .withColumn(target, corrected)
        .drop("rule")
    )


def with_winning_rule(
    df: DataFrame, rules: DataFrame, target: str, fields: Sequence[str]
) -> DataFrame:
    """Add a ``rule`` struct with the ``rule_id`` and ``target`` of the matching rule with the highest ID, or null.

    A manual rule matches rows where the column named by its ``name_field``, one of ``fields``, equals
    its ``name_value``.
    """
    rule_cols = [f"_rule_{field}" for field in fields]
    for field, rule_col in zip(fields, rule_cols):
        by_value = rules.where(col("name_field") == field).groupBy("name_value")
        df = lookup_join(
            df,
            by_value.agg(F.max(struct("rule_id", target)).alias(rule_col)),
            {field: "name_value"},
        )
    return df.withColumn("rule", array_max(array(*rule_cols))).drop(*rule_cols)


def _left_columns(passes: Sequence[MatchPass]) -> list[str]:
    return list(dict.fromkeys(name for match_pass in passes for name in match_pass))


def _build_pass_keys(column_sets: Iterable[Iterable[str]]) -> Column:
    """Build one join key per pass. Keys are arrays, so passes with different column counts share one join."""
    return array(
        *[array(*[col(name).cast("string") for name in names]) for names in column_sets]
    )


def _explode_pass_keys(
    df: DataFrame,
    column_sets: Iterable[Iterable[str]],
    keep_cols: Sequence[str],
    null_safe: bool,
) -> DataFrame:
    exploded = df.select(
        *keep_cols, posexplode(_build_pass_keys(column_sets)).alias("_index", "_key")
    )
    if not null_safe:
        exploded = exploded.where(~exists("_key", isnull))
    return exploded.select(*keep_cols, (col("_index") + 1).alias("match_pass"), "_key")
