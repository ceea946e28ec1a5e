"""Entry points for all jobs and reports: each ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` contains the sources as ``<name>.parquet``. Queries that publish tables write to a new
warehouse in the scratch directory and read their result back from it. To publish to a persistent
location, use ``sidelined.jobs`` or the CLI. Ages and open injury durations are computed as of the date
in the session config ``spark.sidelined.asOf``.

The ``.sql`` files alongside the queries define the expected results in plain SQL; see ``specs``.
"""
