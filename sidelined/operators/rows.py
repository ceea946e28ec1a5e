"""Row validation, deduplication, union and repartitioning helpers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from sidelined.storage import filter_with_row_bound

TASK_ROWS_CONF = "spark.sidelined.taskRows"
DEFAULT_TASK_ROWS = 250_000
_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}
_MAX_NARROW_COLUMNS = 8


class ValidationResult(NamedTuple):
    """Accepted rows that can be published, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    df: DataFrame, rejection_rules: Mapping[str, Column]
) -> ValidationResult:
    """Split rows into accepted and rejected, using the first matching rule's name as the ``reason``."""
    reason = coalesce(
        *[when(condition, name) for name, condition in rejection_rules.items()]
    )
    return ValidationResult(
        filter_with_row_bound(df, reason.isNull()),
        df.withColumn("reason", reason).dropna(subset="reason"),
    )


def with_non_null_column(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Set a column to an expensive expression and drop the rows where it is null.

    With a plain projection, Spark would inline the expression into the filter, evaluating it twice,
    and push that filter below any aggregate, evaluating it for every input row.
    """
    return df.withColumn(output_col, explode(array(value))).where(
        col(output_col).isNotNull()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with all columns. ``order_by`` must be unique within each key."""
    return _one_per_key(df, keys, order_by, "min")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, with all columns. ``order_by`` must be unique within each key."""
    return _one_per_key(df, keys, order_by, "max")


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_name: str
) -> DataFrame:
    """Deduplicate by key. Partial aggregation shuffles one row per key and task, regardless of skew."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    dtypes = {dtype for name, dtype in df.dtypes if name not in keys}
    if (
        len(order_by) == 1
        and len(value_cols) <= _MAX_NARROW_COLUMNS
        and dtypes <= _FIXED_WIDTH_TYPES
    ):
        # Fixed-width columns allow hash aggregation, whereas a struct forces sort-based aggregation.
        value_aggs = [
            expr(f"{agg_name}_by(`{name}`, `{order_by[0]}`) AS `{name}`")
            for name in value_cols
        ]
        order_agg = expr(f"{agg_name}(`{order_by[0]}`) AS `{order_by[0]}`")
        return df.groupBy(*keys).agg(order_agg, *value_aggs).select(*df.columns)
    row_agg = call_function(agg_name, struct(*order_by, *value_cols))
    return (
        df.groupBy(*keys)
        .agg(row_agg.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies a small limit within each task before the shuffle, so the window receives
    at most ``limit`` rows per key and task rather than the entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label_col`` with each one's key in ``dfs``."""
    labelled = [
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    A large table already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Shuffle so many ``rows`` by the keys, to tasks of about ``spark.sidelined.taskRows`` at most.

    Spark sizes tasks by compressed bytes and never makes more than the session's shuffle partitions,
    so what a task holds to aggregate and sort its rows would grow with the table.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        num_rows / int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
