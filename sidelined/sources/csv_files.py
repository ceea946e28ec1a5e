"""CSV readers for the library's own exports and for headerless file drops with positional fields."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from sidelined.errors import SourceError
from sidelined.functions.text import matches_fully
from sidelined.operators.rows import ValidationResult, validate_rows
from sidelined.sources.schemas import to_ddl
from sidelined.storage import materialize

# RFC 4180, so any text round-trips. Nulls and empty strings are both written as an empty field.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'
_MAX_REPORTED_FILES = 5


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header. Fields may contain line breaks, so each file is read by a single task."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, header=True, multiLine=True
    )


def read_positional_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    widths: Collection[int],
    multiline: bool = True,
) -> ValidationResult:
    """Read headerless LF- or CRLF-terminated records by position. Trailing columns missing from older layouts are null.

    A record is rejected, with its ``raw_record`` and ``source_file``, if its field count is not in
    ``widths``, it has an unclosed quote, or a field cannot be cast to its type.

    With ``multiline``, fields may contain line breaks and each file is read by a single task. An unclosed quote would
    then consume the following records, so it raises an error naming the file. Otherwise files are read in splits.
    """
    # Spark captures a record's raw text only if its field count differs from the schema, hence the spare column, and
    # checks this only when all columns are read. Materializing first makes the result independent of column pruning.
    fields = [*schema, "spare"]
    string_schema = to_ddl(dict.fromkeys([*fields, "raw_record"], "string"))
    reader = spark.read.options(**CSV_DIALECT)
    df = reader.csv(
        path, string_schema, multiLine=multiline, columnNameOfCorruptRecord="raw_record"
    )
    raw = coalesce("raw_record", to_csv(struct(*fields), CSV_DIALECT))
    metadata_cols = {
        "raw_record": regexp_replace(raw, r"\r?\n?\z", ""),
        "width": length(regexp_replace(raw, r'"[^"]*+"|[^,"]++|"', "")) + 1,
        "source_file": col("_metadata.file_path"),
    }
    df = materialize(df.withColumns(metadata_cols)).where(col("raw_record") != "")

    raw, field_count = col("raw_record"), col("width")
    has_unclosed_quote = raw.contains('"') & ~matches_fully(
        raw, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )
    if multiline:
        malformed_files_df = (
            df.where(raw.contains("\n") & has_unclosed_quote)
            .select("source_file")
            .distinct()
        )
        if files := [row[0] for row in malformed_files_df.take(_MAX_REPORTED_FILES)]:
            raise SourceError(
                f"a quote is left open and hides the records after it in {', '.join(files)}"
            )

    def strip_trailing_cr(name: str, position: int) -> Column:
        should_strip = (field_count == position) & ~raw.endswith('\r"')
        return when(
            should_strip, nullif(regexp_replace(name, r"\r\z", ""), lit(""))
        ).otherwise(col(name))

    last_fields = {
        name: position
        for position, name in enumerate(schema, start=1)
        if position in widths
    }
    df = df.withColumns(
        {
            name: strip_trailing_cr(name, position)
            for name, position in last_fields.items()
        }
    )
    typed_cols = {
        name: col(name).try_cast(dtype)
        for name, dtype in schema.items()
        if dtype != "string"
    }
    reject_rules = {
        "open_quote": has_unclosed_quote,
        "wrong_field_count": ~field_count.isin(*widths),
    }
    reject_rules |= {
        f"bad_{name}": col(name).isNotNull() & value.isNull()
        for name, value in typed_cols.items()
    }
    valid_df, rejected_df = validate_rows(df, reject_rules)
    quarantined_df = rejected_df.select("raw_record", "source_file", "reason")
    return ValidationResult(
        valid_df.withColumns(typed_cols).select(*schema), quarantined_df
    )
