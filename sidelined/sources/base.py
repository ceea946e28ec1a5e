"""The common interface for all data sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Source(Protocol):
    """A readable table, independent of its storage backend."""

    def read(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        """Read the table with the declared schema."""

    def discover(self, spark: SparkSession) -> DataFrame:
        """Read the table with the schema inferred from the source."""

    def freeze(self, spark: SparkSession, schema: Mapping[str, str]) -> FrozenSource:
        """Return a point-in-time snapshot of the table, unaffected by later changes."""


@dataclass(frozen=True)
class FrozenSource:
    """A source snapshot. ``rows`` is identical on every read; ``version`` changes whenever the source data does."""

    rows: DataFrame
    version: DataFrame

    def read(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        return self.rows

    def discover(self, spark: SparkSession) -> DataFrame:
        return self.rows

    def freeze(self, spark: SparkSession, schema: Mapping[str, str]) -> FrozenSource:
        return self
