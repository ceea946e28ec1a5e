"""CSV exports for spreadsheets and dashboard tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sidelined.errors import CommitError
from sidelined.sources.csv_files import CSV_DIALECT, read_csv
from sidelined.storage import Location


def export_csv(df: DataFrame, export_root: Location, name: str) -> DataFrame:
    """Overwrite ``export_root/name`` with CSV files that have a header, and return the exported rows.

    Each task writes its own file to a staging directory, which is swapped in once complete. The previous
    export is backed up under ``export_root/_earlier/name`` and restored if the swap fails.
    """
    target_dir = export_root / name
    staging_dir = (export_root / "_drafts").new_child()
    backup_dir = (export_root / "_earlier" / name).new_child()
    try:
        df.write.options(**CSV_DIALECT).csv(staging_dir.path, header=True)
        if target_dir.exists():
            target_dir.move_to(backup_dir)
        if not staging_dir.move_to(target_dir):
            raise CommitError(f"could not replace {target_dir.path}")
    except BaseException:
        if backup_dir.exists():
            backup_dir.move_to(target_dir)
        staging_dir.remove()
        raise
    return read_csv(export_root.spark, target_dir.path, df.schema)
