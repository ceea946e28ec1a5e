"""Load the reference ``.sql`` files stored alongside the queries.

Each file defines a query's expected result, or a shared step, in simple DuckDB SQL over views named
after the sources. They are deliberately unoptimized: tests use them to verify the Spark results. A file
can declare dependencies on other files in its first line, e.g. ``-- uses: clean_injuries, roster``.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def names() -> set[str]:
    return set(_load_sql_files())


def build_sql_statement(name: str) -> str:
    """Build a single SQL statement for the named file, including its transitive dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        header = re.match(r"-- uses: (.*)", _load_sql_files()[current])
        dependencies[current] = header[1].split(", ") if header else []
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
