"""Shared storage paths and materialized intermediate tables that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import cache
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from sidelined.errors import SidelinedError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory on any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which tasks can resolve without the session's default file system."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file in this directory."""
        entries = self._files.listStatus(self._hadoop_path)
        return [
            entry.getLen()
            for entry in entries
            if not entry.getPath().getName().startswith(("_", "."))
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> bool:
        """Rename this path to ``target`` unless the target exists. Return whether the rename succeeded."""
        self._files.mkdirs(target._hadoop_path.getParent())
        return not target.exists() and self._files.rename(
            self._hadoop_path, target._hadoop_path
        )

    def new_child(self) -> OwnedLocation:
        """Return a child location with a unique name that sorts by creation time."""
        return OwnedLocation(self, _unique_name())


class OwnedLocation(Location):
    """A location created by this run. A run may delete only locations that it owns."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, f"{parent.path.rstrip('/')}/{name}")
        self.name = name

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)


def _unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


class _MaterializedTable(NamedTuple):
    folder: OwnedLocation
    rows: int


_SCRATCH_NAME = f"sidelined-{_unique_name()}"
_materialized_tables: WeakKeyDictionary[DataFrame, _MaterializedTable] = (
    WeakKeyDictionary()
)
_row_bounds: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_tables_in_scope: ContextVar[list[OwnedLocation] | None] = ContextVar(
    "tables_in_scope", default=None
)


@cache
def _get_local_checkpoint_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="sidelined-", ignore_cleanup_errors=True)


def get_scratch_dir(spark: SparkSession) -> OwnedLocation:
    """Return this process's scratch directory under the shared ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise SidelinedError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _get_local_checkpoint_dir().name
    return OwnedLocation(Location(spark, checkpoint_dir), _SCRATCH_NAME)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. Unlike a checkpoint, it
    supports column pruning, and Spark plans downstream joins from its actual size, not an estimate.
    """
    table_dir = get_scratch_dir(df.sparkSession).new_child()
    if (scope := _tables_in_scope.get()) is not None:
        scope.append(table_dir)
    n_rows = write_parquet(df, table_dir)
    result = df.sparkSession.read.schema(df.schema).parquet(table_dir.path)
    _materialized_tables[result] = _MaterializedTable(table_dir, n_rows)
    return result


def row_count(df: DataFrame) -> int:
    """Return the row count. Results of ``materialize`` reuse the count from the write and trigger no job."""
    return _materialized_tables[df].rows if df in _materialized_tables else df.count()


def with_row_bound(df: DataFrame, max_rows: int) -> DataFrame:
    """Record ``max_rows`` as an upper bound on the row count and return ``df`` unchanged."""
    _row_bounds[df] = max_rows
    return df


def get_row_bound(df: DataFrame) -> int | None:
    """Return an upper bound on the row count without triggering a job, or None if it is unknown."""
    return (
        _materialized_tables[df].rows
        if df in _materialized_tables
        else _row_bounds.get(df)
    )


def filter_with_row_bound(df: DataFrame, condition: Column) -> DataFrame:
    """Filter ``df`` by ``condition``, propagating any known row count bound to the result."""
    max_rows = get_row_bound(df)
    return (
        df.where(condition)
        if max_rows is None
        else with_row_bound(df.where(condition), max_rows)
    )


def release(*tables: DataFrame) -> None:
    """Delete the files behind results of ``materialize``. They must not be read afterwards."""
    for table in tables:
        _materialized_tables.pop(table).folder.remove()


class IterationCheckpoints:
    """Checkpoints for an iterative algorithm in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._latest: list[DataFrame] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous iteration's table."""
        table = materialize(df)
        release(*self._latest)
        self._latest = [table]
        return table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete, on exit, the tables that the current thread materialized inside the block.

    Jobs and micro-batches run in this scope so that long-running streams do not fill the scratch directory.
    """
    table_dirs = []
    token = _tables_in_scope.set(table_dirs)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for table_dir in table_dirs:
            table_dir.remove()


def write_parquet(df: DataFrame, output_dir: OwnedLocation) -> int:
    """Write ``df`` to a new directory as Parquet and return the number of rows written.

    No ``_SUCCESS`` marker is needed because readers only get the path after the write completes.
    """
    observation = Observation()
    writer = df.observe(observation, count(lit(1)).alias("rows")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        output_dir.path
    )
    return observation.get["rows"]
