"""Schema evolution: read files with different schema versions as one table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sidelined.errors import SourceError
from sidelined.operators.rows import union_labelled

# The types in each set can be widened losslessly to a common type in that set.
_COMPATIBLE_TYPES = (
    {"tinyint", "smallint", "int", "bigint"},
    {"tinyint", "smallint", "int", "double"},
    {"tinyint", "smallint", "float", "double"},
)


def read_layouts(
    spark: SparkSession, layout_paths: Mapping[str, str], renames: Mapping[str, str]
) -> DataFrame:
    """Union Parquet directories by column name, recording each row's layout name in the ``layout`` column.

    Each directory's schema is inferred separately. ``renames`` maps old column names to current ones, and
    missing columns are filled with null. Incompatible column types raise an error, whereas a plain union
    would silently cast one side.
    """
    layout_dfs = {
        layout: spark.read.parquet(path, mergeSchema=True).withColumnsRenamed(
            dict(renames)
        )
        for layout, path in layout_paths.items()
    }
    column_types = defaultdict(dict)
    for layout, df in layout_dfs.items():
        for column, dtype in df.dtypes:
            column_types[column][layout] = dtype
    for column, types_by_layout in column_types.items():
        dtypes = set(types_by_layout.values())
        if len(dtypes) > 1 and not any(
            dtypes <= type_group for type_group in _COMPATIBLE_TYPES
        ):
            raise SourceError(
                f"column {column} has incompatible types: {types_by_layout}"
            )
    return union_labelled(layout_dfs, "layout")
