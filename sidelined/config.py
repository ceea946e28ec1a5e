"""Optional TOML configuration for database connections and source locations.

    [databases.game]
    url = "jdbc:postgresql://db.example/game"
    properties = { user = "etl", password = "$GAME_PASSWORD" }

    [sources]
    player_prices = "hdfs:///feeds/prices"
    gameweeks = { database = "game", table = "gameweeks", split_by = "row_seq" }
    point_predictions = { published = "stage_predictions" }

Connection properties can reference environment variables to keep secrets out of the file.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from sidelined.errors import SourceError
from sidelined.sinks.warehouse import Warehouse
from sidelined.sources.base import Source
from sidelined.sources.database import Database, DatabaseSource
from sidelined.sources.published import PublishedSource


@dataclass(frozen=True)
class Config:
    """The ``databases`` and ``sources`` config sections. Sources default to the input directory."""

    databases: Mapping[str, Mapping] = field(default_factory=dict)
    sources: Mapping[str, str | Mapping] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Config:
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def database(self, name: str) -> Database:
        if name not in self.databases:
            raise SourceError(f"database {name} is not in the configuration")
        entry = self.databases[name]
        properties = {
            key: os.path.expandvars(value)
            for key, value in entry.get("properties", {}).items()
        }
        return Database(**{**entry, "properties": properties})

    def locations(self, warehouse: Warehouse) -> dict[str, str | Source]:
        def resolve_source(entry: str | Mapping) -> str | Source:
            if isinstance(entry, str):
                return entry
            if "published" in entry:
                return PublishedSource(warehouse.snapshot(), entry["published"])
            return DatabaseSource(
                self.database(entry["database"]), entry["table"], entry.get("split_by")
            )

        return {name: resolve_source(entry) for name, entry in self.sources.items()}
