"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned on the sort key into ranges of roughly equal size, one per task. A window
is evaluated within each range and then offset by the total of the preceding ranges. Range bounds and
offsets are embedded in the plan as literals, so task retries are deterministic.

Rows are shuffled once, but their key columns are scanned twice beforehand. Pass a materialized
DataFrame, which also avoids a count.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from sidelined.functions.arrays import constant_array
from sidelined.storage import get_row_bound

# Smaller ranges are not worth the task and file overhead, so a small table gets few ranges, or only one.
MIN_RANGE_ROWS_CONF = "spark.sidelined.minRangeRows"
DEFAULT_MIN_RANGE_ROWS = 25_000
# Larger ranges are split even if that exceeds the session's shuffle partition count.
MAX_RANGE_ROWS = 5_000_000
MAX_RANGES = 2**16
SAMPLES_PER_RANGE = 32

RANGE_COLUMN = "_range"
OrderBy = Sequence[Column | str]


@dataclass(frozen=True)
class RangePartitioning:
    """``rows`` with a range ID in ``RANGE_COLUMN`` that is non-decreasing in the sort key."""

    rows: DataFrame
    order_by: OrderBy
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: OrderBy,
        balance_df: DataFrame | None = None,
        ranges_per_task: int = 1,
        weight: int = 1,
    ) -> RangePartitioning:
        """Assign ranges that evenly divide ``df``, or its subset ``balance_df`` if given.

        ``weight`` is the cost of a row relative to a typical one. Range sizes shrink by that factor.
        """
        sort_cols = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        key_fields = [
            column.alias(f"part_{index}") for index, column in enumerate(sort_cols)
        ]
        sort_key = sort_cols[0] if len(sort_cols) == 1 else struct(*key_fields)
        bounds = _sample_range_bounds(
            df if balance_df is None else balance_df, sort_key, ranges_per_task, weight
        )
        if not bounds:
            # A literal would be optimised away, and Spark would warn about an unpartitioned window.
            return cls(
                df.withColumn(RANGE_COLUMN, pmod(F.hash(sort_key), lit(1))), order_by, 1
            )
        return cls(
            with_bucket(df, RANGE_COLUMN, sort_key, bounds), order_by, len(bounds) + 1
        )

    def one_per_task(self, df: DataFrame) -> DataFrame:
        """Repartition to one range per partition. Hash partitioning would distribute the ranges unevenly."""
        return df.repartitionById(self.count, RANGE_COLUMN)

    def row_id(self, start: int = 1) -> Column:
        """Return the global row number. Columns may be added before applying it, but no rows added or removed."""
        offset = self._totals_before({"rows": lit(1)})["rows"]
        return offset + row_number().over(self._window()) + (start - 1)

    def running_totals(self, amounts: Mapping[str, Column]) -> dict[str, Column]:
        """Return the global running total of each non-null integer amount, including the current row."""
        offsets = self._totals_before(amounts)
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: offsets[name] + F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }

    def _window(self) -> WindowSpec:
        return Window.partitionBy(RANGE_COLUMN).orderBy(*self.order_by)

    def _totals_before(self, amounts: Mapping[str, Column]) -> dict[str, Column]:
        """Return each amount's sum over all ranges preceding the current row's range."""
        per_range = self.rows.groupBy(RANGE_COLUMN).agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()]
        )
        sums = (
            {row[RANGE_COLUMN]: row for row in per_range.collect()}
            if self.count > 1
            else {}
        )

        def build_offset(name: str) -> Column:
            range_totals = (
                sums[range_id][name] if range_id in sums else 0
                for range_id in range(self.count - 1)
            )
            return get(
                constant_array(accumulate(range_totals, initial=0), "bigint"),
                RANGE_COLUMN,
            )

        return {name: build_offset(name) for name in amounts}


def with_row_id(
    df: DataFrame, output_col: str, order_by: OrderBy, start: int = 1
) -> DataFrame:
    """Prepend a bigint ``output_col`` of consecutive row numbers, ascending from ``start``."""
    ranges = RangePartitioning.of(df, order_by)
    return (
        ranges.one_per_task(ranges.rows)
        .select(ranges.row_id(start).alias(output_col), "*")
        .drop(RANGE_COLUMN)
    )


def with_running_totals(
    df: DataFrame, order_by: OrderBy, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total column for each named non-null integer amount, including the current row."""
    ranges = RangePartitioning.of(df, order_by)
    return (
        ranges.one_per_task(ranges.rows)
        .withColumns(ranges.running_totals(amounts))
        .drop(RANGE_COLUMN)
    )


def with_bucket(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence
) -> DataFrame:
    """Add a bucket index: the number of ascending ``bounds`` at or below ``value``, or 0 for null.

    Uses a binary search with one projection per step, because Spark generates code for projections
    but would interpret a loop over an array.
    """
    dtype = df.select(value).dtypes[0][1]
    df = df.withColumn(output_col, lit(0))
    bucket = col(output_col)
    for power in reversed(range(len(bounds).bit_length())):
        midpoints = constant_array(bounds[2**power - 1 :: 2 ** (power + 1)], dtype)
        df = df.withColumn(
            output_col,
            2 * bucket + when(get(midpoints, bucket) <= value, 1).otherwise(0),
        )
    return df


def _sample_range_bounds(
    df: DataFrame, sort_key: Column, ranges_per_task: int, weight: int
) -> list:
    """Sample ascending bounds for evenly sized ranges. A poor sample affects balance but not correctness."""
    conf = df.sparkSession.conf
    row_bound = get_row_bound(df)
    num_rows = df.count() if row_bound is None else row_bound
    max_useful_ranges = (
        weight
        * num_rows
        // int(conf.get(MIN_RANGE_ROWS_CONF, str(DEFAULT_MIN_RANGE_ROWS)))
    )
    target_ranges = max(
        ranges_per_task * int(conf.get("spark.sql.shuffle.partitions")),
        weight * num_rows // MAX_RANGE_ROWS,
    )
    if max_useful_ranges < 2:
        return []
    num_ranges = max(2, min(max_useful_ranges, target_ranges, MAX_RANGES))
    sampled_keys = df.select(sort_key.alias("key")).sample(
        min(1.0, num_ranges * SAMPLES_PER_RANGE / num_rows), seed=0
    )
    sorted_keys = sampled_keys.agg(sort_array(collect_list("key")).alias("keys"))
    bounds_sql = f"transform(sequence(1L, {num_ranges - 1}), cut -> get(keys, int(cut * size(keys) div {num_ranges})))"
    return json.loads(
        sorted_keys.selectExpr(f"to_json(array_compact({bounds_sql}))").first()[0]
    )
