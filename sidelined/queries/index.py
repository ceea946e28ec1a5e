"""Query discovery by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sidelined.queries import (
    crawl,
    incremental,
    injury_reports,
    live,
    match_reports,
    models,
    quality,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (
            crawl,
            warehouse,
            quality,
            incremental,
            injury_reports,
            match_reports,
            live,
            models,
        )
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }
