"""Operators on date spans with inclusive bounds.

Each operator aggregates a key's rows to one per day or month before sorting, so the rows a task
processes per key are bounded by the date range, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from sidelined.functions.numbers import or_zero
from sidelined.operators.joins import lookup_join
from sidelined.storage import materialize

_MAX_DAYS_IN_MONTH = 31


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge overlapping or adjacent spans per key, with the number merged in the ``spans`` column."""
    by_start = spans.groupBy(*keys, start_col).agg(
        F.max(end_col).alias(end_col), count("*").alias("spans")
    )
    window = Window.partitionBy(*keys).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = coalesce(datediff(start_col, previous_max_end) > 1, lit(True))
    islands = by_start.withColumn("_opened", when(is_island_start, col(start_col)))
    islands = islands.withColumn(start_col, F.max("_opened").over(window))
    return islands.groupBy(*keys, start_col).agg(
        F.max(end_col).alias(end_col), F.sum("spans").alias("spans")
    )


def with_span_totals(
    spans: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    date_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each integer amount over the events that share a span's key and fall within it.

    To avoid a range join, each sum is the key's running total at the span's end minus the running
    total just before its start. A span that ends before it starts gets zero. ``spans`` should be
    materialized.
    """
    start_col, end_col = bounds
    key_bounds = spans.groupBy(*keys).agg(
        F.min(start_col).alias("_earliest"), F.max(end_col).alias("_latest")
    )
    in_range = lookup_join(events, key_bounds, keys, "inner").where(
        col(date_col).between(col("_earliest"), col("_latest"))
    )
    event_amounts = in_range.select(
        *keys, date_col, *[value.alias(name) for name, value in amounts.items()]
    )
    endpoints = spans.select(
        *keys,
        explode(array(start_col, end_col)).alias(date_col),
        lit(True).alias("_edge"),
    )
    daily = (
        event_amounts.unionByName(endpoints, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(
            F.max("_edge").alias("_edge"),
            *[or_zero(F.sum(name)).alias(name) for name in amounts],
        )
    )
    running_totals = {
        name: F.sum(name).over(Window.partitionBy(*keys).orderBy(date_col))
        for name in amounts
    }
    endpoint_totals = daily.select(
        *keys,
        date_col,
        "_edge",
        struct(*[total.alias(name) for name, total in running_totals.items()]).alias(
            "_through"
        ),
        struct(
            *[(total - col(name)).alias(name) for name, total in running_totals.items()]
        ).alias("_before"),
    )
    endpoint_totals = materialize(endpoint_totals.where("_edge"))
    join_keys = {key: key for key in keys}
    spans = lookup_join(
        spans,
        endpoint_totals.select(*keys, date_col, "_before"),
        {**join_keys, start_col: date_col},
    )
    spans = lookup_join(
        spans,
        endpoint_totals.select(*keys, date_col, "_through"),
        {**join_keys, end_col: date_col},
    )
    is_valid_span = col(start_col) <= col(end_col)
    sums = {
        name: or_zero(when(is_valid_span, col("_through")[name] - col("_before")[name]))
        for name in amounts
    }
    return spans.withColumns(sums).drop("_before", "_through")


def monthly_coverage(
    spans: DataFrame,
    group_col: str,
    member_col: str,
    bounds: tuple[str, str],
    calendar: DataFrame,
    date_col: str,
) -> DataFrame:
    """Return the covered ``members``, ``member_days`` and daily ``peak`` per group and ``month_start``.

    Only dates in ``calendar`` count, and a member's overlapping spans count once. Each month's days
    are encoded as a bitmask, so a span explodes to one row per month rather than one per day.
    """
    min_date = calendar.agg(F.min(date_col)).scalar()
    max_date = calendar.agg(F.max(date_col)).scalar()
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), dayofmonth(date_col) - 1
    )
    calendar_masks = calendar.groupBy(
        trunc(date_col, "month").alias("month_start")
    ).agg(bit_or(day_bit).alias("_listed"))

    clipped = spans.dropna(subset=list(bounds)).select(
        group_col,
        member_col,
        greatest(bounds[0], min_date).alias("_from"),
        least(bounds[1], max_date).alias("_until"),
    )
    month_starts = sequence(
        trunc("_from", "month"), col("_until"), expr("INTERVAL 1 MONTH")
    )
    per_month = clipped.where(col("_from") <= col("_until")).withColumn(
        "month_start", explode(month_starts)
    )
    span_mask = _first_days_mask(
        datediff("_until", "month_start") + 1
    ) - _first_days_mask(datediff("_from", "month_start"))
    per_member = (
        lookup_join(per_month, calendar_masks, ["month_start"], "inner")
        .groupBy(group_col, member_col, "month_start")
        .agg(bit_or(span_mask.bitwiseAND(col("_listed"))).alias("_days"))
        .where(col("_days") != 0)
    )
    daily_counts = [
        expr(f"sum(bit_get(_days, {bit}))") for bit in range(_MAX_DAYS_IN_MONTH)
    ]
    return per_member.groupBy(group_col, "month_start").agg(
        count("*").alias("members"),
        F.sum(bit_count("_days")).alias("member_days"),
        greatest(*daily_counts).alias("peak"),
    )


def _first_days_mask(num_days: Column) -> Column:
    """Return a bitmask of the first ``num_days`` days of a month."""
    clamped = least(greatest(num_days, lit(0)), lit(_MAX_DAYS_IN_MONTH))
    return call_function("shiftleft", lit(1).cast("bigint"), clamped) - 1
