"""Approximate injury statistics computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from sidelined.functions.numbers import parse_days, total
from sidelined.functions.text import is_present
from sidelined.operators.rows import with_non_null_column

# Label for rolled-up dimensions in subtotal rows.
ROLLUP_LABEL = "all"
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# A theta sketch retains 2**14 hashes: it is exact up to that many players, with a 0.8% standard error beyond.
SKETCH_BITS = 14
SUMMARY_KEY = ["season", "nationality"]
# Aggregate expressions for merging summaries from multiple loads.
SUMMARY_AGGREGATES = {
    "row_count": "sum(row_count)",
    "sketch": f"theta_union_agg(sketch, {SKETCH_BITS})",
}


def estimate_recovery_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of reported days out, per raw season and overall, in a single pass."""
    durations = with_non_null_column(
        raw.where(is_present(col("season"))), "days", parse_days(col("days"))
    )
    quantiles = durations.rollup("season").agg(
        count("*").alias("row_count"),
        percentile_approx(
            "days", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return quantiles.select(
        when(col("season").isNull(), "total").otherwise("season").alias("level"),
        coalesce("season", lit(ROLLUP_LABEL)).alias("season"),
        "row_count",
        explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
            "percent", "days_out"
        ),
    ).select("level", "season", "percent", "row_count", "days_out")


def build_player_summaries(raw: DataFrame) -> DataFrame:
    """Compute the row count and a theta ``sketch`` of distinct players per season and nationality."""
    valid_rows = raw.where(
        is_present(col("site_id"))
        & is_present(col("season"))
        & is_present(col("nationality"))
    )
    return valid_rows.groupBy(*SUMMARY_KEY).agg(
        count("*").alias("row_count"),
        theta_sketch_agg("site_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_players(summaries: DataFrame) -> DataFrame:
    """Estimate distinct players per season and nationality, with all subtotals, by merging summary sketches."""
    by_season = col("season").isNotNull()
    by_nationality = col("nationality").isNotNull()
    level = (
        when(by_season & by_nationality, "both")
        .when(by_season, "season")
        .when(by_nationality, "nationality")
    )
    player_count = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
        "players"
    )
    totals = summaries.cube(*SUMMARY_KEY).agg(total("row_count"), player_count)
    return totals.select(level.otherwise("total").alias("level"), "*").fillna(
        ROLLUP_LABEL, SUMMARY_KEY
    )
