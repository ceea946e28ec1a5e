"""Tests for squad selection, verified against a brute-force search."""

import math
import random
from collections import Counter
from itertools import chain, combinations, product

import pytest

from sidelined.plans.squad import SquadRules, pick_squad
from sidelined.queries import match_reports
from tests.support.tables import make_df, collect_sorted_rows

PLAYER_SCHEMA = "player_id bigint, player_position string, team string, current_value double, predicted_points double"


def is_valid_squad(squad, rules: SquadRules) -> bool:
    _, positions, teams, prices, _ = zip(*squad)
    is_within_budget = sum(round(10 * price) for price in prices) <= rules.tenths
    return (
        is_within_budget
        and Counter(positions) == rules.quotas
        and max(Counter(teams).values()) <= rules.club_limit
    )


def collect_squad_members(squad_df) -> list[tuple]:
    return collect_sorted_rows(
        squad_df.select(
            "player_id", "player_position", "team", "current_value", "predicted_points"
        )
    )


@pytest.mark.parametrize(("clubs", "budget"), [(9, 1.5), (2, 2.0), (1, 9.0), (9, 0.3)])
def test_selected_squad_matches_brute_force_optimum(spark, clubs, budget):
    rng = random.Random(clubs)
    rules = SquadRules(budget, {"GK": 1, "FWD": 3}, club_limit=2)
    players = []
    for player_id in range(50):
        club = rng.choice([0, rng.randrange(clubs)])
        price_tenths = rng.randint(1, 6)
        points = price_tenths + rng.randint(-8, 2) + 5.0 * (club == 0)
        players.append(
            (
                player_id,
                rng.choice(["GK", "FWD"]),
                f"club {club}",
                price_tenths / 10,
                points,
            )
        )
    players_df = make_df(
        spark,
        PLAYER_SCHEMA,
        [
            *players,
            (50, "GK", "club 1", 0.1, math.inf),
            (51, "GK", "club 1", 0.1, math.nan),
        ],
    )
    dim_players_df = players_df.drop("team").selectExpr(
        "*", "'Al Roe' AS player_name", "5D AS injury_risk"
    )
    selected_squad = collect_squad_members(
        pick_squad(
            dim_players_df,
            players_df.selectExpr("player_id AS id", "team", "1 AS row_seq"),
            rules,
        )
    )

    position_combos = [
        combinations([row for row in players if row[1] == position], quota)
        for position, quota in rules.quotas.items()
    ]
    squads = (list(chain(*selection)) for selection in product(*position_combos))
    max_points = max(
        (
            sum(row[4] for row in squad)
            for squad in squads
            if is_valid_squad(squad, rules)
        ),
        default=None,
    )
    assert (
        sum(row[4] for row in selected_squad) if selected_squad else None
    ) == max_points
    assert not selected_squad or is_valid_squad(selected_squad, rules)


def test_sample_data_produces_full_low_risk_squad(spark, medium_dir):
    squad_df = match_reports.pick_squad(spark, medium_dir)
    assert (
        is_valid_squad(collect_squad_members(squad_df), SquadRules())
        and squad_df.where("injury_risk <= 5").count() == 15
    )
    goalkeepers = collect_sorted_rows(
        squad_df.where("player_position = 'GK'").select("pick_no", "predicted_points")
    )
    assert [pick_no for pick_no, _ in goalkeepers] == [1, 2] and goalkeepers[0][
        1
    ] >= goalkeepers[1][1]
