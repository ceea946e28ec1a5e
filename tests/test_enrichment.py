"""Test that match rows are shuffled with a compact hash key instead of player attributes. All names are fictional."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from sidelined.operators import joins
from sidelined.plans import star
from sidelined.storage import materialize
from tests.support.measures import get_plan_shuffles
from tests.support.tables import assert_rows_equal, make_df, make_source_df


def test_match_rows_are_shuffled_without_names_codes_or_teams(spark, as_if_large):
    players = [
        ("Ada", "Roe", "Oak", 7),
        ("Ada", None, "Roe", 7),
        ("Ada", "Roe", None, 7),
        ("Ada", "Roe", "Oak", None),
    ]
    column_names = ["row_seq", "id", "first_name", "second_name", "team", "code"]
    rows = [
        dict(zip(column_names, (row_seq, 1, *player)))
        for row_seq, player in enumerate(players)
    ]
    gameweeks_df = materialize(make_source_df(spark, "gameweeks", rows))
    bios_schema = "code bigint, age int, height int, nationality string, int_caps int, int_goals int, injury_risk int"
    bios_df = make_df(spark, bios_schema, [(7, 30)])
    prices_df = make_df(spark, "code bigint, now_cost int", [(7, 55)])
    teams_df = materialize(star.build_dim_teams(gameweeks_df))
    fixtures_df = materialize(star.assign_fixture_ids(gameweeks_df))
    enriched_df = star.enrich_match_rows(
        gameweeks_df, teams_df, fixtures_df, bios_df, prices_df
    )
    shuffled_columns = {
        name
        for _, columns in get_plan_shuffles(enriched_df)
        if "total_points" in columns
        for name in columns
    }
    assert shuffled_columns and shuffled_columns.isdisjoint(
        {"first_name", "second_name", "player_name", "team", "code"}
    )
    assert_rows_equal(
        enriched_df.select(
            "performance_id", "player_name", "team", "team_id", "age", "now_cost"
        ),
        [
            (1, "Ada Roe", "Oak", 1, 30, 55),
            (2, None, "Roe", 2, 30, 55),
            (3, "Ada Roe", None, 3, 30, 55),
            (4, "Ada Roe", "Oak", 1, None, None),
        ],
    )


def test_unique_hash_key_retries_on_collision_and_rejects_duplicate_rows(
    spark, monkeypatch
):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda seed, *columns: when(seed == 0, 0).otherwise(xxhash64(seed, *columns)),
    )
    df = make_df(
        spark, "one string, other string", [("a", None), (None, "a"), (None, None)]
    )
    assert df.select(joins.build_unique_hash_key(df)).distinct().count() == 3
    with pytest.raises(ValueError, match="distinct"):
        joins.build_unique_hash_key(df.union(df))
