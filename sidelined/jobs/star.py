"""Jobs that publish the performance star schema. Keys are validated on the written files before commit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sidelined.jobs.injuries import PLAYER_BIOS
from sidelined.jobs.run import RunContext, replace_with_quarantine
from sidelined.operators.constraints import require_foreign_keys, require_non_empty
from sidelined.plans import star
from sidelined.sinks.warehouse import Snapshot, Transaction

PLAYERS = "dim_players"
TEAMS = "dim_teams"
FIXTURES = "dim_fixtures"
FACTS = "fct_performance"
# The dimension holds a fixture's two teams; this table keeps the natural key used to join match rows.
FIXTURE_KEYS = "stage_fixture_keys"

PRIMARY_KEYS = {
    PLAYERS: "player_id",
    TEAMS: "team_id",
    FIXTURES: "fixture_id",
    FACTS: "performance_id",
}
DIMENSIONS = (PLAYERS, TEAMS, FIXTURES)


def dim_players(run: RunContext, transaction: Transaction) -> None:
    """Write one dimension row per player using the published biographies, and quarantine conflicting rows."""
    prices = run.sources["player_prices"]
    predictions = run.sources["point_predictions"]
    # Read from the warehouse: the star schema transaction began before this run's biographies were published.
    players = star.dim_players(
        _read_gameweeks(run), run.warehouse.read(PLAYER_BIOS), prices, predictions
    )
    replace_with_quarantine(transaction, PLAYERS, players)


def dim_teams(run: RunContext, transaction: Transaction) -> None:
    """Write the team dimension, assigning a surrogate key to each team in the match rows."""
    transaction.replace(TEAMS, star.build_dim_teams(_read_gameweeks(run)))


def dim_fixtures(run: RunContext, transaction: Transaction) -> None:
    """Write the fixture dimension, assigning a surrogate key to each fixture in the match rows."""
    fixture_keys = transaction.replace(
        FIXTURE_KEYS, star.assign_fixture_ids(_read_gameweeks(run))
    )
    transaction.replace(FIXTURES, star.build_dim_fixtures(fixture_keys))


def fct_performance(run: RunContext, transaction: Transaction) -> None:
    """Write the fact table with keys from the stored dimensions, and quarantine rows dated outside the calendar."""
    teams = transaction.read(TEAMS)
    fixture_keys = transaction.read(FIXTURE_KEYS)
    facts = star.build_fct_performance(
        _read_gameweeks(run), teams, fixture_keys, run.sources["calendar_days"]
    )
    replace_with_quarantine(transaction, FACTS, facts)


def check_foreign_keys(run: RunContext, snapshot: Snapshot) -> None:
    """Raise if a fact's foreign key is not in the calendar or a stored dimension. Only ``date_id`` is nullable."""
    dimensions = {
        PRIMARY_KEYS[name]: snapshot.read(name)
        for name in DIMENSIONS
        if snapshot.has(name)
    }
    parent_tables = {
        key: dimension.select(key) for key, dimension in dimensions.items()
    }
    parent_tables["date_id"] = run.sources["calendar_days"]
    require_foreign_keys(
        snapshot.read(FACTS), parent_tables, FACTS, optional=["date_id"]
    )


def _read_gameweeks(run: RunContext) -> DataFrame:
    return require_non_empty(run.sources["gameweeks"], "gameweeks")
