"""Exceptions that abort a job."""


class SidelinedError(Exception):
    """Base class for the library's exceptions."""


class SourceError(SidelinedError):
    """A source or stored table is missing or does not match its schema."""


class EmptyInputError(SidelinedError):
    """A job would have overwritten a table from an empty input."""


class EmptyExtractionError(EmptyInputError):
    """Page extraction produced no valid rows out of ``extracted_rows``, but the existing table is not empty."""

    def __init__(self, table: str, extracted_rows: int):
        super().__init__(
            f"none of the {extracted_rows} rows extracted for {table} is usable; the stored table stays"
        )
        self.extracted_rows = extracted_rows


class ConstraintError(SidelinedError):
    """Rows violate a key or another table constraint."""


class SchemaChangeError(ConstraintError):
    """Rows do not match the table schema. ``faults`` maps mismatched columns to ``missing``, ``extra`` or ``type``."""

    def __init__(self, table: str, mismatches: dict[str, str]):
        details = ", ".join(
            f"{column} ({reason})" for column, reason in mismatches.items()
        )
        super().__init__(
            f"rows for {table} must have its columns and types, but differ in {details}"
        )
        self.faults = mismatches


class CommitError(SidelinedError):
    """Written files could not be committed; the existing tables are unchanged."""
