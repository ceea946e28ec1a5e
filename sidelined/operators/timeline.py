"""Skew-tolerant running totals and lag/lead within each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lead, lit, struct

from sidelined.functions.numbers import or_zero
from sidelined.operators.joins import lookup_join
from sidelined.operators.ordering import MAX_RANGES, RANGE_COLUMN, RangePartitioning
from sidelined.storage import materialize

HOT_KEY_ROWS_CONF = "spark.sidelined.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
# Windows use hash partitioning, so several ranges per task are needed to balance the load.
_RANGES_PER_TASK = 4
_IS_HOT = "_is_hot"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more than ``spark.sidelined.hotKeyRows`` rows, or None if there are none."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_keys = df.groupBy(*keys).count().where(col("count") > threshold)
    if hot_keys.isEmpty():
        return None
    # Keys beyond the limit are smaller than a range could be, and an unsplit window is still correct for them.
    return materialize(hot_keys.orderBy(desc("count")).limit(MAX_RANGES).select(*keys))


@dataclass(frozen=True)
class Timeline:
    """``rows`` partitioned by ``keys`` and ordered by ``order_by``, which must be unique within each key.

    A plain window processes each key in one task. That is the cheapest plan, and is used as is when
    no key is hot. Hot keys are split into ranges that are windowed separately, and the state needed
    across ranges is joined in from a small table.
    """

    rows: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]
    is_split: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        return cls(df, keys, order_by).split(find_hot_keys(df, keys))

    def split(self, hot_keys: DataFrame | None) -> Timeline:
        """Split the keys returned by ``find_hot_keys`` (at most ``MAX_RANGES`` keys) into ranges."""
        if hot_keys is None:
            return self
        hot_key_flags = broadcast(hot_keys.withColumn(_IS_HOT, lit(True)))
        df = materialize(
            lookup_join(self.rows, hot_key_flags, self.keys, null_safe=True)
        )
        ranges = RangePartitioning.of(
            df, [*self.keys, *self.order_by], df.where(_IS_HOT), _RANGES_PER_TASK
        )
        return replace(self, rows=ranges.rows, is_split=True)

    def where(self, condition: Column) -> Timeline:
        return replace(self, rows=self.rows.where(condition))

    def running_totals(self, **amounts: Column) -> Timeline:
        """Add per-key running totals of non-null integer amounts, including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        if not self.is_split:
            return replace(self, rows=self.rows.withColumns(totals))

        preceding_ranges = (
            Window.partitionBy(*self.keys)
            .orderBy(RANGE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = struct(
            *[F.sum(name).over(preceding_ranges).alias(name) for name in amounts]
        )
        per_range = self.rows.where(_IS_HOT).groupBy(*self._piece)
        range_totals = per_range.agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()]
        )
        df = self._with_facts(
            range_totals.select(*self._piece, offsets.alias("_before")), on=self._piece
        )
        adjusted_totals = {
            name: or_zero(col("_before")[name]) + total
            for name, total in totals.items()
        }
        return replace(self, rows=df.withColumns(adjusted_totals).drop("_before"))

    def lag(self, offset: int, **values: Column) -> Timeline:
        """Add values from ``offset`` rows earlier in the key (later if negative), or null if there is no such row."""
        if not self.is_split:
            lagged = {
                name: F.lag(value, offset).over(self._window())
                for name, value in values.items()
            }
            return replace(self, rows=self.rows.withColumns(lagged))

        # Only rows near a range boundary need values from another range, and those also come from boundary rows.
        row_key = [*self.keys, *self.order_by]
        values_struct = struct(*[value.alias(name) for name, value in values.items()])
        boundary_rows = self._range_ends(
            self.rows.where(_IS_HOT).withColumn("_values", values_struct), abs(offset)
        )
        cross_range_lag = F.lag("_values", offset).over(
            Window.partitionBy(*self.keys).orderBy(*self.order_by)
        )
        df = self._with_facts(
            boundary_rows.select(*row_key, cross_range_lag.alias("_lagged")), on=row_key
        )
        df = df.withColumn(
            "_lagged",
            coalesce(F.lag(values_struct, offset).over(self._window()), "_lagged"),
        )
        return replace(self, rows=df.select("*", "_lagged.*").drop("_lagged"))

    def select(self, *columns: Column | str) -> DataFrame:
        return self.rows.select(*columns).drop(_IS_HOT, RANGE_COLUMN)

    @property
    def _piece(self) -> list[str]:
        """The window's partition columns. Filters on them are pushed down below the window."""
        return [*self.keys, _IS_HOT, RANGE_COLUMN] if self.is_split else [*self.keys]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._piece).orderBy(*self.order_by)

    def _range_ends(self, df: DataFrame, num_rows: int) -> DataFrame:
        preceding = F.lag(RANGE_COLUMN, num_rows).over(self._window())
        following = lead(RANGE_COLUMN, num_rows).over(self._window())
        return df.withColumn(
            "_near_an_end", preceding.isNull() | following.isNull()
        ).where("_near_an_end")

    def _with_facts(self, range_state: DataFrame, on: Sequence[str]) -> DataFrame:
        """Broadcast join ``range_state``. It has a few rows per range and hot key, both capped by ``MAX_RANGES``."""
        return lookup_join(
            self.rows, broadcast(materialize(range_state)), on, null_safe=True
        )
