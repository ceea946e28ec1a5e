"""Database-style load constraints on types, keys and string lengths."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    every,
    expr,
    inline,
    length,
    lit,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from sidelined.errors import ConstraintError, EmptyInputError, SchemaChangeError
from sidelined.functions.numbers import or_zero, total
from sidelined.operators.rows import union_labelled

# Maximum length of a warehouse string column, in code points.
MAX_TEXT_LENGTH = 255
_MAX_ERROR_EXAMPLES = 5


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in column_types.items()
        ]
    )


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``versions``."""
    return (
        df.groupBy(*keys).agg(count("*").alias("versions")).where(col("versions") > 1)
    )


def find_orphan_keys(
    references: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Find child values missing from the parent, for each named (child, parent) pair of single-column DataFrames.

    The result has ``check_name``, ``missing_value`` as a string, and ``row_count``. Null keys are ignored.
    Both sides are unioned and aggregated by value, which avoids a join and hot-key skew.
    """

    def find_orphans(child: DataFrame, parent: DataFrame) -> DataFrame:
        unioned = (
            child.select("*", lit(True))
            .union(parent.select("*", lit(False)))
            .toDF("value", "is_child")
        )
        counts = (
            unioned.dropna()
            .groupBy("value")
            .agg(count("*").alias("row_count"), every("is_child").alias("lost"))
        )
        return counts.where("lost").select(
            col("value").cast("string").alias("missing_value"), "row_count"
        )

    return union_labelled(
        {name: find_orphans(*pair) for name, pair in references.items()}, "check_name"
    )


def any_exceeds_length(
    columns: Sequence[str], max_length: int = MAX_TEXT_LENGTH
) -> Column:
    """Return whether any of the string columns exceeds ``max_length``. Nulls never exceed it."""
    # Check byte length first: it is free to compute and is an upper bound on the character count.
    conditions = [
        f"(octet_length(`{name}`) > {max_length} AND length(`{name}`) > {max_length})"
        for name in columns
    ]
    return expr(f"({' OR '.join(conditions)}) IS TRUE")


def find_overlong_cells(
    df: DataFrame, id_column: str, max_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Return ``row_id``, ``column_name`` and ``char_count`` for each string value longer than ``max_length``."""
    columns = get_string_columns(df)
    lengths = df.where(any_exceeds_length(columns, max_length)).select(
        col(id_column).alias("row_id"), *[length(name).alias(name) for name in columns]
    )
    return lengths.unpivot("row_id", columns, "column_name", "char_count").where(
        col("char_count") > max_length
    )


def require_non_empty(df: DataFrame, dataset_name: str) -> DataFrame:
    """Return ``df``, or raise if it is empty so that a broken feed cannot wipe a published table."""
    if df.isEmpty():
        raise EmptyInputError(f"no rows in {dataset_name}; nothing is published")
    return df


def require_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Return ``df`` in the column order of ``schema``, or raise if its column names or types differ."""
    expected = {field.name: field.dataType.simpleString() for field in schema}
    actual = dict(df.dtypes)
    mismatches = {
        name: (
            "missing"
            if name not in actual
            else "extra" if name not in expected else "type"
        )
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    }
    if mismatches:
        raise SchemaChangeError(table, mismatches)
    return df if df.columns == list(expected) else df.select(*expected)


def require_foreign_keys(
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    table: str,
    optional: Collection[str] = (),
) -> None:
    """Raise if a foreign key is missing from its single-column parent. Only ``optional`` keys may be null.

    All keys are checked in one scan and one aggregation, which avoids joins and hot-key skew.
    """
    key_types = {name: dtype for name, dtype in df.dtypes if name in parents}

    def build_key_exprs(key: str) -> list[str]:
        values = [
            f"`{name}`" if name == key else f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in key_types.items()
        ]
        return [f"'{key}' AS key", f"`{key}` IS NULL AS is_null", *values]

    key_structs = array(
        *[struct(*map(expr, build_key_exprs(key))) for key in key_types]
    )
    key_rows = df.select(inline(key_structs), lit(True).alias("lost"))
    for key, parent in parents.items():
        key_rows = key_rows.union(
            parent.toDF(key).dropna().selectExpr(*build_key_exprs(key), "false")
        )
    rows_to_check = key_rows.where(~(col("is_null") & col("key").isin(*optional)))
    orphans = (
        rows_to_check.groupBy("key", *key_types)
        .agg(every("lost").alias("lost"))
        .where("lost")
    )
    missing_value = coalesce(*[col(name).cast("string") for name in key_types]).alias(
        "missing_value"
    )
    require_no_violations(
        orphans.select("key", missing_value),
        f"every key of {table} must be in its dimension",
    )


def require_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise a ``ConstraintError`` with a few example rows if ``violations`` is not empty."""
    if examples := violations.take(_MAX_ERROR_EXAMPLES):
        raise ConstraintError(f"{rule}, but found {[row.asDict() for row in examples]}")


def require_primary_key(df: DataFrame, key: str, table: str) -> int:
    """Return the row count, or raise if the integer key has null or duplicate values.

    Each block of 64 consecutive keys is aggregated into one bitmask, which keeps the shuffle small for dense ids.
    """
    bitmasks = df.groupBy(shiftright(key, 6)).agg(
        count("*").alias("rows"),
        expr(f"bit_or(shiftleft(1L, int(`{key}` & 63)))").alias("seen"),
    )
    n_rows, n_distinct_keys = bitmasks.agg(
        total("rows"), or_zero(F.sum(bit_count("seen")))
    ).first()
    if n_rows != n_distinct_keys:
        violations = (
            find_duplicate_keys(df, [key])
            .select(key)
            .union(df.select(key).where(col(key).isNull()))
        )
        require_no_violations(violations, f"{table}.{key} must be filled and unique")
    return n_rows
