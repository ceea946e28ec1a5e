"""Shared helpers for corpus operators: reading documents, splitting text and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from sidelined.session import settings, limit_page_batch_size
from sidelined.storage import materialize

# Word delimiters: space, and the ASCII range from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def documents(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``doc_id``, with its ``text`` and the given ``columns``. Other columns are dropped.

    Null text becomes an empty string. Rows with a null id are dropped because results cannot reference them.
    Rows that share an id are deduplicated by keeping the greatest text, with ties broken by the greatest
    values of ``columns``. Text is only shuffled if there are duplicate ids.
    """
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    valid_df = docs_df.select(col("doc_id").cast("bigint"), text, *columns).where(
        col("doc_id").isNotNull()
    )
    if valid_df.groupBy("doc_id").count().where("count > 1").count() == 0:
        return valid_df
    return (
        valid_df.groupBy("doc_id")
        .agg(F.max(struct("text", *columns)).alias("row"))
        .select("doc_id", "row.*")
    )


def words(text: Column) -> Column:
    """Split ``text`` on whitespace. A literal replace and split is three times as fast as a regex."""
    for character in WHITE_SPACE[1:]:
        text = replace(text, lit(character), lit(" "))
    return array_remove(split(text, " "), "")


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the zero-based ``line_indices`` from ``text``. A null array leaves it unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark might otherwise recompute it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which actions delete shuffle files on completion instead of waiting for GC."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files, limiting an operator's disk usage to that of its largest step.

    Batches sent to Python are limited to a few megabytes because the executor and its worker each hold one off-heap.
    """
    with shuffle_cleanup(df.sparkSession), limit_page_batch_size(df.sparkSession):
        return materialize(df)
