"""Data sources: Parquet tables, databases, file drops and the web."""
