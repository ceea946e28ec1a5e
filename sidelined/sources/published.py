"""Sources backed by published warehouse tables, such as crawled pages or model forecasts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sidelined.operators.constraints import conform_to_schema
from sidelined.sinks.warehouse import Snapshot
from sidelined.sources.base import FrozenSource


@dataclass(frozen=True)
class PublishedSource:
    """A warehouse table pinned to a snapshot, so that it cannot change during a run."""

    snapshot: Snapshot
    table: str

    def read(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        return conform_to_schema(self.discover(spark), schema)

    def discover(self, spark: SparkSession) -> DataFrame:
        return self.snapshot.read(self.table)

    def freeze(self, spark: SparkSession, schema: Mapping[str, str]) -> FrozenSource:
        parts = pa.table({"part": list(self.snapshot.parts(self.table))})
        return FrozenSource(
            self.read(spark, schema), version=spark.createDataFrame(parts)
        )
