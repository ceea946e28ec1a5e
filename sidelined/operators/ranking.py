"""Ranks, percentiles and dictionary encoding.

Ranking never sorts the input rows. It computes cumulative counts per distinct value and joins them
back, so even a value shared by a third of the rows is reduced to a single row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from sidelined.functions.arrays import constant_array
from sidelined.operators.joins import lookup_join
from sidelined.operators.ordering import with_bucket, with_row_id, with_running_totals
from sidelined.operators.rows import first_per_key
from sidelined.operators.timeline import Timeline
from sidelined.storage import materialize


def with_percentile(
    df: DataFrame, value_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the ascending rank divided by the number of ranked rows, globally or ``within`` groups.

    Ranks start at 1 and ties get their average rank, unlike ``percent_rank`` and ``cume_dist``.
    Null and NaN values are not ranked and get null. ``df`` is read twice.
    """
    counts = _cumulative_counts(df.dropna(subset=value_col), [value_col], within)
    mean_rank = col("_up_to") - (col("_tied") - 1) / 2
    percentiles = counts.select(
        *within, value_col, (mean_rank / col("_ranked")).alias(output_col)
    )
    return lookup_join(df, percentiles, [*within, value_col], null_safe=True)


def with_rank(df: DataFrame, rank_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add the descending rank by ``rank_cols``, starting at 1 with gaps after ties. ``df`` is read twice."""
    counts = _cumulative_counts(df, rank_cols, within=())
    ranks = counts.select(
        *rank_cols, (col("_ranked") - col("_up_to") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, rank_cols, null_safe=True)


def _cumulative_counts(
    df: DataFrame, value_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Return each distinct value's count (``_tied``), cumulative count (``_up_to``) and group total (``_ranked``)."""
    counts = materialize(
        df.groupBy(*within, *value_cols).agg(count("*").alias("_tied"))
    )
    group_sizes = counts.groupBy(*within).agg(F.sum("_tied").alias("_ranked"))
    if within:
        cumulative = (
            Timeline.of(counts, within, value_cols)
            .running_totals(_up_to=col("_tied"))
            .rows
        )
        return lookup_join(cumulative, group_sizes, within, null_safe=True)
    cumulative = with_running_totals(counts, value_cols, {"_up_to": col("_tied")})
    return cumulative.withColumn("_ranked", group_sizes.scalar())


def with_approx_percentile(
    df: DataFrame, value_col: str, output_col: str, max_error: float
) -> DataFrame:
    """Add the fraction of rows at or below each value, accurate to within ``max_error``.

    Uses a single mergeable quantile sketch instead of ranking, so no rows are shuffled. The estimate
    is a non-decreasing function of the value alone. ``df`` is read twice.
    """
    # Quantile spacing and sketch error each use a quarter of the error budget.
    num_quantiles = math.ceil(4 / max_error)
    probabilities = constant_array(
        ((i + 0.5) / num_quantiles for i in range(num_quantiles)), "double"
    )
    value = col(value_col).cast("double")
    quantiles = df.agg(percentile_approx(value, probabilities, num_quantiles)).first()[
        0
    ]
    bucketed = with_bucket(df, output_col, value, quantiles or [])
    return bucketed.withColumn(
        output_col, when(value.isNotNull(), col(output_col) / num_quantiles)
    )


def number_by_first_appearance(
    df: DataFrame, value_col: str, order_by: str, output_col: str, start: int = 1
) -> DataFrame:
    """Return the first row per distinct value, including null, numbered in order of first appearance."""
    return with_row_id(
        materialize(first_per_key(df, [value_col], [order_by])),
        output_col,
        [order_by],
        start,
    )
