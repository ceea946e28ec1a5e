"""A catalog that resolves source names to their locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from sidelined.errors import SourceError
from sidelined.sources.base import FrozenSource, Source
from sidelined.sources.schemas import SOURCE_COLUMNS, to_ddl
from sidelined.threads import side_by_side

# Maps each declared type to the types that upcast to it losslessly. Timestamps without a time zone are read as UTC.
_ALLOWED_UPCASTS = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp": ("timestamp_ntz",),
}


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or a directory of Parquet files."""

    path: str

    def read(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        return spark.read.schema(to_ddl(schema)).parquet(self.path)

    def discover(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def freeze(self, spark: SparkSession, schema: Mapping[str, str]) -> FrozenSource:
        # A DataFrame lists its files once, so it does not see files that arrive later.
        files_df = (
            spark.read.format("binaryFile")
            .load(self.path)
            .select("path", "length", "modificationTime")
        )
        return FrozenSource(self.read(spark, schema), version=files_df)

    def stream(
        self, spark: SparkSession, schema: Mapping[str, str], options: Mapping[str, str]
    ) -> DataFrame:
        # A file stream requires a directory or a glob. Using a glob lets the path be a single file too.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return (
            spark.readStream.schema(to_ddl(schema))
            .options(**options)
            .parquet(f"{parent}{slash}{{{name}}}")
        )


class Catalog:
    """Resolves sources to ``<folder>/<name>.parquet`` unless ``locations`` gives another path or ``Source``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        locations: Mapping[str, str | Source] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})

    def locate(self, name: str) -> Source:
        if name not in self._locations and self._folder is None:
            raise SourceError(f"source {name} has no location")
        location = (
            self._locations.get(name)
            or f"{str(self._folder).rstrip('/')}/{name}.parquet"
        )
        return ParquetSource(location) if isinstance(location, str) else location

    def __getitem__(self, name: str) -> DataFrame:
        """Read the source with its declared schema, avoiding the cost of schema inference."""
        try:
            return self.locate(name).read(self.spark, SOURCE_COLUMNS[name])
        except (PySparkException, Py4JJavaError) as error:
            raise SourceError(f"source {name} cannot be read: {error}") from error

    def discover(self, name: str) -> DataFrame:
        """Read the source with its inferred schema and validate that against the declared columns."""
        try:
            df = self.locate(name).discover(self.spark)
        except (PySparkException, Py4JJavaError) as error:
            raise SourceError(f"source {name} cannot be read: {error}") from error
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
            for column, dtype in SOURCE_COLUMNS[name].items()
            if actual_types.get(column) not in (dtype, *_ALLOWED_UPCASTS.get(dtype, ()))
        ]
        if mismatches:
            raise SourceError(
                f"source {name} does not fit its schema: {'; '.join(mismatches)}"
            )
        return df

    def freeze(self, names: Sequence[str]) -> dict[str, FrozenSource]:
        """Validate and snapshot the sources so that every read by every job in a run sees the same data."""

        def validate_and_freeze(name: str) -> FrozenSource:
            self.discover(name)
            return self.locate(name).freeze(self.spark, SOURCE_COLUMNS[name])

        with side_by_side(self.spark) as submit:
            futures = {name: submit(validate_and_freeze, name) for name in names}
        return {name: future.result() for name, future in futures.items()}

    def stream(self, name: str, **options: str) -> DataFrame:
        """Stream the source's files as they arrive, using its declared schema."""
        source = self.locate(name)
        if not isinstance(source, ParquetSource):
            raise SourceError(
                f"source {name} is not made of files and cannot be streamed"
            )
        return source.stream(self.spark, SOURCE_COLUMNS[name], options)
