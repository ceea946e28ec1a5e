"""Warehouse maintenance: published and quarantined row counts, and small file compaction."""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from sidelined.errors import SourceError
from sidelined.jobs.run import quarantine_of
from sidelined.operators.rows import union_labelled
from sidelined.sinks.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int


def status(snapshot: Snapshot) -> DataFrame:
    """Return the ``row_count`` per ``table`` and ``outcome`` (``published`` or a quarantine reason)."""
    if not snapshot.tables:
        raise SourceError(f"nothing has been published in {snapshot.root.path}")

    def count_by_outcome(table: str) -> DataFrame:
        counts = snapshot.read(table).agg(
            lit("published").alias("outcome"), count("*").alias("row_count")
        )
        if snapshot.has(quarantine_of(table)):
            counts = counts.union(
                snapshot.read(quarantine_of(table)).groupBy("reason").count()
            )
        return counts

    quarantine_tables = set(map(quarantine_of, snapshot.tables))
    return union_labelled(
        {
            table: count_by_outcome(table)
            for table in snapshot.tables
            if table not in quarantine_tables
        },
        "table",
    )


def compact(
    warehouse: Warehouse, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a table's small files into files of about ``target_bytes``. Loads may run concurrently.

    Superseded files that this run wrote are removed; older ones are left to the retention policy.
    """
    with warehouse.transaction() as transaction:
        result = compact_small_files(transaction, table, target_bytes)
    warehouse.remove_superseded(table)
    return result


def compact_small_files(
    transaction: Transaction, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite parts that fit in one file or have a small average file size, if that reduces the file count."""
    sizes_before = _get_file_sizes(transaction, table)
    small_parts = [
        part
        for part, sizes in sizes_before.items()
        if sum(sizes) <= target_bytes * max(1, len(sizes) / 2)
    ]
    sizes = [size for part in small_parts for size in sizes_before[part]]
    target_file_count = max(1, math.ceil(sum(sizes) / target_bytes))
    if target_file_count < len(sizes) or (
        len(sizes) > 1 and sum(sorted(sizes)[:2]) <= target_bytes
    ):
        transaction.fold(table, small_parts, min(target_file_count, len(sizes) - 1))
    result = CompactionResult(
        *[
            sum(map(len, sizes_by_part.values()))
            for sizes_by_part in (sizes_before, _get_file_sizes(transaction, table))
        ]
    )
    log.info("%s: compacted from %d files to %d", table, *result)
    return result


def _get_file_sizes(snapshot: Snapshot, table: str) -> dict[str, list[int]]:
    return {
        part: (snapshot.root / table / part).file_sizes()
        for part in snapshot.parts(table)
    }
