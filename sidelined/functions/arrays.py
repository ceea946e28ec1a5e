"""Array literal helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passing all values to Spark in one call; ``lit`` makes one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
