"""Merge-on-read rules that resolve a table's batches into its current rows.

A merge never rewrites the stored table: it appends the combined batch as a new part. The rule is stored
with the table and applied when parts are read or compacted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    conv,
    getbit,
    lit,
    pmod,
    substring,
    xxhash64,
)

from sidelined.operators.constraints import find_duplicate_keys
from sidelined.operators.joins import semi_join, lookup_join, anti_join
from sidelined.storage import materialize

# Deduplicates or aggregates rows by key, preserving the table's schema.
CombineFn = Callable[[DataFrame], DataFrame]

# 8 MB. With five million duplicate keys, the false positive rate is about 1 in 14.
_FILTER_BITS = 2**26


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same ``keys`` are merged. Expressions are SQL strings so a commit can store them.

    The columns in ``totals`` are aggregates, which must be associative and commutative. All other columns
    come from the row with the greatest ``newest_by``; with ``keep_ties``, all distinct tied rows are
    retained. A key is dropped unless its merged row satisfies ``keep_if``.
    If ``wide`` is set, a batch is checked for duplicate keys first so that only those rows are shuffled.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    totals: Mapping[str, str] = field(default_factory=dict)
    keep_ties: bool = False
    keep_if: str = "true"
    wide: bool = False

    def combine(self, df: DataFrame) -> DataFrame:
        order_expr = f"({', '.join(self.newest_by)})"
        if self.keep_ties:
            distinct_df = df.distinct().withColumn("_order", F.expr(order_expr))
            max_order_df = distinct_df.groupBy(*self.keys).agg(
                F.max("_order").alias("_order")
            )
            return lookup_join(
                distinct_df,
                max_order_df,
                max_order_df.columns,
                "left_semi",
                null_safe=True,
            ).drop("_order")
        agg_exprs = {
            name: f"max_by(`{name}`, {order_expr})"
            for name in df.drop(*self.keys).columns
        } | dict(self.totals)
        if not agg_exprs:
            return df.distinct()
        combined_df = df.groupBy(*self.keys).agg(
            *[F.expr(f"{expr} AS `{name}`") for name, expr in agg_exprs.items()]
        )
        return combined_df.where(self.keep_if).select(*df.columns)

    def combine_batch(self, batch_df: DataFrame) -> DataFrame:
        return (
            combine_duplicates_only(self.combine, self.keys)(batch_df)
            if self.wide
            else self.combine(batch_df)
        )

    def update(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert a small set of changes into already merged rows. Unaffected keys bypass the aggregation."""
        matched_df = semi_join(base_df, changes_df, self.keys, null_safe=True)
        return anti_join(base_df, changes_df, self.keys, null_safe=True).union(
            self.combine(matched_df.union(changes_df))
        )


def combine_duplicates_only(combine_fn: CombineFn, keys: Sequence[str]) -> CombineFn:
    """Wrap ``combine_fn`` to make it cheaper for wide rows. It must leave rows with a unique key unchanged.

    Candidate duplicates are detected from key hashes alone. Each sets a bit in a fixed-size broadcast
    bitmap filter, so all other rows bypass the shuffle and aggregation regardless of how many keys are
    duplicated. False positives are combined unnecessarily, which does not change the result.
    """

    def combine_duplicates(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", xxhash64(*keys))
        filter_index = pmod("_hash", lit(_FILTER_BITS)) + 1
        bucket = bitmap_bucket_number(filter_index).alias("_bucket")
        bit = bitmap_bit_position(filter_index)
        # Repartition first so each bucket's bitmap is built once rather than once per task.
        duplicate_hashes_df = (
            find_duplicate_keys(hashed_df, ["_hash"])
            .select("_hash", bucket)
            .repartition("_bucket")
        )
        bitmaps_df = materialize(
            duplicate_hashes_df.groupBy("_bucket").agg(
                bitmap_construct_agg(bit).alias("_bits")
            )
        )
        joined_df = hashed_df.select("*", bucket).join(
            broadcast(bitmaps_df), "_bucket", "left"
        )
        byte = conv(
            F.hex(substring("_bits", (bit / 8).cast("int") + 1, 1)), 16, 10
        ).cast("int")
        is_candidate = coalesce(getbit(byte, (bit % 8).cast("int")), lit(0)) == 1
        unique_df, candidates_df = (
            joined_df.where(cond).select(*df.columns)
            for cond in (~is_candidate, is_candidate)
        )
        return unique_df.unionByName(combine_fn(candidates_df))

    return combine_duplicates
