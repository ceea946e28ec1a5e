"""Parquet tables with atomic commits.

Overwriting a directory deletes the old rows before the new ones exist, so Spark always writes to a new
directory, ``<root>/<table>/<part>``. A small numbered commit file in ``<root>/_commits`` lists the
current parts. Renaming that file into place publishes any number of tables atomically.

Publishing deletes no files, since a reader may still be using them; ``unused_folders`` lists what a
retention policy may remove.
"""

from __future__ import annotations

import json
import threading
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sidelined.errors import CommitError, SourceError
from sidelined.operators.constraints import require_schema
from sidelined.operators.joins import semi_join
from sidelined.sinks.merge import MergeRule
from sidelined.storage import Location, OwnedLocation, with_row_bound, write_parquet

# When a table has more small parts than this, the smallest are compacted.
MAX_SMALL_PARTS = 12
SMALL_PART_ROWS = 50_000_000
# Maximum number of key values a lookup pushes down to the scan for data skipping.
_MAX_PUSHED_VALUES = 500
_COMMIT_LOCK = threading.Lock()


class Snapshot:
    """The tables as of one commit, plus the ``marks`` that jobs use to checkpoint their progress.

    Each table entry holds its ``schema``, its ``parts`` with their row counts, an optional merge
    ``rule``, and a ``revision`` that changes when the data does, but not on compaction.
    """

    def __init__(self, root: Location, number: int, tables: dict, marks: dict):
        self.root = root
        self.number = number
        self.tables = tables
        self.marks = marks

    def has(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> dict[str, int]:
        if not self.has(table):
            raise SourceError(
                f"table {table} has not been published in {self.root.path}"
            )
        return self.tables[table]["parts"]

    def stored_rows(self, table: str) -> int:
        """Return the physical row count without running a Spark job. For a merged table, this is an upper bound."""
        return sum(self.parts(table).values())

    def read(self, table: str) -> DataFrame:
        return with_row_bound(
            self._combined(table, self.parts(table)), self.stored_rows(table)
        )

    def look_up(self, table: str, wanted: DataFrame) -> DataFrame:
        """Return the rows of a merged table whose keys are in ``wanted``, skipping files by the first key column."""
        rule = self._rule(table)
        df = self._scan(table, self.parts(table))
        first_key = col(rule.keys[0])
        key_values = [
            row[0]
            for row in wanted.select(first_key)
            .dropna()
            .distinct()
            .take(_MAX_PUSHED_VALUES + 1)
        ]
        if len(key_values) <= _MAX_PUSHED_VALUES:
            df = df.where(first_key.isin(key_values) | first_key.isNull())
        return rule.combine(semi_join(df, wanted, rule.keys, null_safe=True))

    def _rule(self, table: str) -> MergeRule | None:
        return MergeRule(**rule) if (rule := self.tables[table]["rule"]) else None

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def _scan(self, table: str, parts: Collection[str]) -> DataFrame:
        table_path = (self.root / table).path
        return self.root.spark.read.schema(self._schema(table)).parquet(
            *[f"{table_path}/{part}" for part in parts]
        )

    def _combined(self, table: str, parts: Mapping[str, int]) -> DataFrame:
        rule = self._rule(table)
        largest_part = max(parts, key=parts.get)
        if rule is None or len(parts) == 1:
            return self._scan(table, parts)
        if parts[largest_part] >= 0.9 * sum(parts.values()):
            return rule.update(
                self._scan(table, [largest_part]),
                self._scan(table, parts.keys() - {largest_part}),
            )
        return rule.combine(self._scan(table, parts))


class Transaction(Snapshot):
    """A snapshot plus pending writes, which are invisible to other readers until committed.

    Writes to an existing table must match its column names and types exactly; column order is ignored.
    """

    def __init__(self, base: Snapshot, allow_new_schemas: bool):
        super().__init__(base.root, base.number, dict(base.tables), dict(base.marks))
        self.base = base
        self.written: list[OwnedLocation] = []
        self._allow_new_schemas = allow_new_schemas

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        output_df = df if self._allow_new_schemas else self._fitted(table, df)
        self._describe(table, output_df, self._write(table, output_df))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the appended rows."""
        return self._extend(table, self._fitted(table, df))

    def merge(self, table: str, batch_df: DataFrame, rule: MergeRule) -> DataFrame:
        """Upsert ``batch_df`` without reading the target table, and return the combined batch as written.

        If the rule is order-independent and idempotent, like min and max, batches can arrive late or be replayed.
        """
        combined_df = self._fitted(table, rule.combine_batch(batch_df))
        return self._extend(table, combined_df.sortWithinPartitions(*rule.keys), rule)

    def fold(
        self, table: str, parts: Collection[str], files: int | None = None
    ) -> None:
        """Compact ``parts`` into one without changing the table's data. ``files`` sets the output file count.

        Rows that need no merging are not shuffled: each task copies its share of the old files into a new one.
        """
        selected_parts = {part: self.parts(table)[part] for part in parts}
        df = self._combined(table, selected_parts)
        rule = self._rule(table)
        if not files:
            df = df.hint("rebalance")
        elif rule is None and df.rdd.getNumPartitions() >= files:
            df = df.coalesce(files)
        else:
            df = df.repartition(files)
        compacted = self._write(
            table, df.sortWithinPartitions(*rule.keys) if rule else df
        )
        self.tables[table] = self.tables[table] | {
            "parts": _exclude_parts(self.parts(table), selected_parts) | compacted
        }

    def _fitted(self, table: str, df: DataFrame) -> DataFrame:
        return require_schema(df, self._schema(table), table) if self.has(table) else df

    def _extend(
        self, table: str, df: DataFrame, rule: MergeRule | None = None
    ) -> DataFrame:
        existing_parts = self.parts(table) if self.has(table) else {}
        new_parts = self._write(table, df)
        if existing_parts and not any(new_parts.values()):
            OwnedLocation(self.root / table, *new_parts).remove()
            return self._scan(table, existing_parts).limit(0)
        self._describe(table, df, existing_parts | new_parts, rule)
        if parts_to_compact := select_parts_to_compact(self.parts(table)):
            self.fold(table, parts_to_compact)
        return self._scan(table, new_parts)

    def _describe(
        self,
        table: str,
        df: DataFrame,
        parts: dict[str, int],
        rule: MergeRule | None = None,
    ) -> None:
        metadata = {"schema": df.schema.jsonValue(), "rule": rule and asdict(rule)}
        self.tables[table] = metadata | {
            "parts": parts,
            "revision": next(reversed(parts)),
        }

    def _write(self, table: str, df: DataFrame) -> dict[str, int]:
        part_dir = (self.root / table).new_child()
        self.written.append(part_dir)
        return {part_dir.name: write_parquet(df, part_dir)}


class Warehouse:
    """The tables under one root directory. An overwrite may change a schema only with ``allow_new_schemas``.

    Concurrent writes from multiple processes are safe only if a rename fails when the target exists, as on HDFS.
    """

    def __init__(self, spark: SparkSession, root: str, allow_new_schemas: bool = False):
        self.root = Location(spark, root)
        self._allow_new_schemas = allow_new_schemas
        self._own_parts: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Tables read from the same snapshot are mutually consistent."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._commit_file(n).exists()
        )
        manifest = (
            json.loads(self._commit_file(number).read_text())
            if number
            else {"tables": {}, "marks": {}}
        )
        return Snapshot(self.root, number, **manifest)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically. If the block raises, roll back by deleting the written files."""
        transaction = Transaction(self.snapshot(), self._allow_new_schemas)
        try:
            yield transaction
        except BaseException:
            for part_dir in transaction.written:
                part_dir.remove()
            raise
        with _COMMIT_LOCK:
            self._commit(transaction)
            self._own_parts.update(part_dir.name for part_dir in transaction.written)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in its own transaction and return the stored rows."""
        with self.transaction() as transaction:
            return transaction.replace(table, df)

    def unused_folders(self) -> list[str]:
        """List directories of published tables not referenced by the latest commit, including uncommitted writes."""
        latest = self.snapshot()
        return [
            f"{(self.root / table).path}/{name}"
            for table in latest.tables
            for name in (self.root / table).names()
            if name not in latest.parts(table)
        ]

    def remove_superseded(self, table: str) -> None:
        """Delete the table's superseded parts, but only those written and committed by this instance."""
        table_dir = self.root / table
        owned_parts = self._own_parts.intersection(table_dir.names())
        for name in owned_parts - self.snapshot().parts(table).keys():
            OwnedLocation(table_dir, name).remove()
            self._own_parts.remove(name)

    def _commit(self, transaction: Transaction) -> None:
        latest = self.snapshot()
        manifest = {
            "tables": _rebase_entries(
                transaction.base.tables,
                transaction.tables,
                latest.tables,
                _reconcile_compaction,
            ),
            "marks": _rebase_entries(
                transaction.base.marks, transaction.marks, latest.marks
            ),
        }
        if manifest == {"tables": latest.tables, "marks": latest.marks}:
            return
        staging_file = (self.root / "_commits").new_child()
        staging_file.create_text(json.dumps(manifest))
        if not staging_file.move_to(self._commit_file(latest.number + 1)):
            staging_file.remove()
            raise CommitError(
                f"another process committed to {self.root.path} at the same time"
            )

    def _commit_file(self, number: int) -> Location:
        return self.root / f"_commits/{number:012d}.json"


def select_parts_to_compact(parts: Mapping[str, int]) -> list[str]:
    """If there are too many small parts, select the smallest, stopping before one over twice the running total.

    Each compaction grows a row's part by at least half, so a row is rewritten only O(log n) times.
    """
    small_parts = sorted(
        (part for part in parts if parts[part] < SMALL_PART_ROWS), key=parts.get
    )
    if len(small_parts) <= MAX_SMALL_PARTS:
        return []
    count = 2
    while count < len(small_parts) and parts[small_parts[count]] <= 2 * sum(
        map(parts.get, small_parts[:count])
    ):
        count += 1
    return small_parts[:count]


def _exclude_parts(
    parts: Mapping[str, int], excluded: Collection[str]
) -> dict[str, int]:
    return {
        part: row_count for part, row_count in parts.items() if part not in excluded
    }


def _rebase_entries(
    base: dict, own: dict, latest: dict, reconcile: Callable | None = None
) -> dict:
    """Rebase the changes in ``own`` onto ``latest``, raising on conflicts that ``reconcile`` cannot resolve."""
    changes = {name: entry for name, entry in own.items() if entry != base.get(name)}
    for name, entry in changes.items():
        if latest.get(name) != base.get(name):
            changes[name] = (
                reconcile(base[name], entry, latest[name])
                if reconcile and name in base
                else None
            )
    if conflicts := [name for name, entry in changes.items() if entry is None]:
        raise CommitError(f"another run changed {', '.join(conflicts)} meanwhile")
    return latest | changes


def _reconcile_compaction(base: dict, own: dict, other: dict) -> dict | None:
    """Merge two concurrent table changes if one only compacted parts the other left untouched; else return None."""
    compaction, write = (
        (own, other) if own["revision"] == base["revision"] else (other, own)
    )
    replaced_parts = _exclude_parts(base["parts"], compaction["parts"])
    if compaction["revision"] != base["revision"] or _exclude_parts(
        replaced_parts, write["parts"]
    ):
        return None
    return write | {
        "parts": _exclude_parts(write["parts"], replaced_parts)
        | _exclude_parts(compaction["parts"], base["parts"])
    }
