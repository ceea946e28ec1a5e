"""Tests for the command-line interface and configuration file."""

import pytest
from pyspark.sql.functions import col

from sidelined.cli import main
from sidelined.config import Config
from sidelined.jobs import incremental, injuries, star
from sidelined.jobs.run import quarantine_of
from sidelined.learning import points
from sidelined.streaming import pages
from tests.support.tables import assert_rows_equal, make_df, run_sql_spec


@pytest.fixture
def command(spark, small_dir, warehouse):
    def run_cli(*args) -> int:
        return main(
            [*map(str, args), "--input", small_dir, "--output", warehouse.root.path]
        )

    return run_cli


def test_model_predictions_can_populate_player_dimension(
    command, small_dir, warehouse, tmp_path
):
    assert (
        command(
            "refresh",
            "--from-rows",
            "--as-of",
            "2023-01-01",
            "--stop-after",
            "player_bios_risk",
        )
        == 0
    )
    assert_rows_equal(
        warehouse.read(injuries.PLAYER_BIOS),
        run_sql_spec(small_dir, "player_bios_risk"),
    )
    assert not warehouse.snapshot().has(injuries.CLOSED)

    for step in ("train", "score"):
        assert command("model", step, "points", "--cutoff", 18) == 0
    (tmp_path / "sources.toml").write_text(
        '[sources]\npoint_predictions = { published = "stage_predictions" }'
    )
    assert (
        command(
            "refresh", "--only", "dim_players", "--config", tmp_path / "sources.toml"
        )
        == 0
    )
    player_predictions_df = (
        warehouse.read(star.PLAYERS).select("player_id", "predicted_points").dropna()
    )
    assert_rows_equal(
        player_predictions_df, warehouse.read(points.PREDICTIONS).toArrow()
    )

    assert command("export", tmp_path / "csv") == 0
    exported_tables = {part.parent.name for part in tmp_path.glob("csv/*/*.csv")}
    assert exported_tables == {"player_bios", "current_injuries", "historical_injuries"}


@pytest.mark.parametrize(
    ("words", "table"),
    [
        (["merge", "latest_pages", "--load", 1], incremental.LATEST_PAGES),
        (["stream", "crawl_progress"], pages.CRAWL_PROGRESS),
        (["query", "club_standings"], "club_standings"),
    ],
)
def test_command_publishes_output_table(command, warehouse, words, table):
    assert command(*words) == 0
    assert not warehouse.read(table).isEmpty()


def test_query_uses_as_of_date(command, small_dir, warehouse):
    assert command("query", "stream_open_injuries", "--as-of", "2023-01-11") == 0
    ten_days_earlier_df = warehouse.read("stream_open_injuries").withColumn(
        "days_out", col("days_out") - 10
    )
    assert_rows_equal(
        ten_days_earlier_df, run_sql_spec(small_dir, "stream_open_injuries")
    )


def test_status_lists_tables_quarantine_counts_and_unused_data_after_compaction(
    spark, command, warehouse, capsys
):
    assert command("status") == 1
    with warehouse.transaction() as transaction:
        for _ in range(3):
            transaction.append("numbers", spark.range(400))
        transaction.append(
            quarantine_of("numbers"),
            make_df(spark, "reason string", [("odd",), ("odd",), ("late",)]),
        )
    assert command("compact", "numbers") == command("status") == 0
    assert len(warehouse.read("numbers").inputFiles()) == 1
    output_lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert output_lines[:3] == [
        ["numbers", "late", "1"],
        ["numbers", "odd", "2"],
        ["numbers", "published", "1,200"],
    ]
    assert [line[0] for line in output_lines[3:]] == ["unused:"] * 3


def test_missing_upstream_table_logs_error_and_exits_nonzero(command, caplog):
    assert command("refresh", "--only", "closed_injuries") == 1
    assert f"{injuries.MATCHED} has not been published" in caplog.text


def test_secrets_are_read_from_environment_and_hidden_from_repr(monkeypatch, warehouse):
    # The password and JDBC URL are dummy test values.
    monkeypatch.setenv("GAME_PASSWORD", "not-a-real-password")
    config = Config(
        databases={
            "game": {
                "url": "jdbc:postgresql://db.example/game",
                "properties": {"password": "$GAME_PASSWORD"},
            }
        },
        sources={
            "gameweeks": {"database": "game", "table": "rows", "split_by": "row_seq"}
        },
    )
    source = config.locations(warehouse)["gameweeks"]
    assert source.database.properties == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(source)
