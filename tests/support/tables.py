"""Test helpers for writing small source tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sidelined.queries import specs
from sidelined.sources.schemas import SOURCE_COLUMNS, columns

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[Mapping]
) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    column_types = columns(schema_ddl)
    return spark.createDataFrame(
        make_arrow_table(column_types, (dict(zip(column_types, row)) for row in rows))
    )


def make_source_df(spark, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named source's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(make_arrow_table(SOURCE_COLUMNS[name], rows))


def append_source_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append the rows to a source table as a new Parquet part file."""
    source_dir = data_dir / f"{name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    part_file = source_dir / f"part-{len(list(source_dir.iterdir())):03}.parquet"
    pq.write_table(make_arrow_table(SOURCE_COLUMNS[name], rows), part_file)


def write_sources(
    data_dir: Path, tables: Mapping[str, list[Mapping]], files: int = 1
) -> str:
    """Write every source table, leaving it empty unless ``tables`` has rows for it."""
    for name in SOURCE_COLUMNS:
        for file_index in range(files):
            append_source_file(data_dir, name, tables.get(name, [])[file_index::files])
    return str(data_dir)


def read_source(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str, **overrides: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_COLUMNS:
            table = (
                overrides[name]
                if name in overrides
                else pq.read_table(f"{data_dir}/{name}.parquet")
            )
            connection.register("incoming", table)
            connection.execute(f"CREATE TABLE {name} AS FROM incoming")
        return pa.table(connection.sql(statement))


def run_sql_spec(data_dir: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL spec in DuckDB against the sources in ``data_dir``."""
    return run_sql(data_dir, specs.build_sql_statement(name), **overrides)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(result, key=lambda row: [_sort_key(value) for value in row])


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert rows match in any order, doubles to nine digits. Also compare schemas if ``expected`` is a table."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual_table) == _get_column_types(expected)
    actual_rows = collect_sorted_rows(actual_table)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2, 0.0) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0, 0) if value is None else (1, value)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
