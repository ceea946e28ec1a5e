"""Ingestion of files delivered by other teams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sidelined.jobs.run import RunContext, replace_with_quarantine
from sidelined.sources.csv_files import read_positional_csv
from sidelined.sources.evolving import read_layouts
from sidelined.sources.schemas import SOURCE_COLUMNS
from sidelined.sources.text_tables import cast_to_schema

RAW_INJURIES = "raw_injuries"
GAMEWEEKS = "gameweeks"

# Columns of gameweek files that were renamed during the season.
LEGACY_COLUMN_NAMES = {"club": "team"}


def load_injury_drops(
    run: RunContext, input_dir: str, line_breaks: bool = True
) -> DataFrame:
    """Publish raw injury rows from headerless CSV files. Older files lack the last field, ``upload_time``."""
    schema = SOURCE_COLUMNS[RAW_INJURIES]
    records = read_positional_csv(
        run.spark, input_dir, schema, (len(schema) - 1, len(schema)), line_breaks
    )
    with run.warehouse.transaction() as transaction:
        return replace_with_quarantine(transaction, RAW_INJURIES, records)


def load_text_gameweeks(run: RunContext, raw_gameweeks: DataFrame) -> DataFrame:
    """Cast the string columns of match rows to their declared types and publish the result."""
    schema = {name: SOURCE_COLUMNS[GAMEWEEKS][name] for name in raw_gameweeks.columns}
    return run.warehouse.publish(GAMEWEEKS, cast_to_schema(raw_gameweeks, schema))


def read_gameweek_files(spark: SparkSession, layouts: Mapping[str, str]) -> DataFrame:
    """Read gameweek files in all of the season's layouts into one DataFrame with the current column names."""
    return read_layouts(spark, layouts, LEGACY_COLUMN_NAMES)
