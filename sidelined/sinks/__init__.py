"""Data sinks: warehouse tables, CSV directories and relational databases."""
