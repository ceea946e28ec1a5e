"""Select an optimal squad subject to a budget, position quotas and a per-club limit.

Spark reduces the players to a shortlist that is guaranteed to contain an optimal squad. Its size is bounded by
the rules alone: a few players per position and price. Dynamic programming then finds the exact solution.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, row_number

from sidelined.operators.joins import lookup_join
from sidelined.operators.rows import top_per_key
from sidelined.storage import materialize


@dataclass(frozen=True)
class SquadRules:
    """Squad constraints: budget, position quotas, maximum players per club and maximum injury risk."""

    budget: float = 100.0
    quotas: Mapping[str, int] = field(
        default_factory=lambda: {"GK": 2, "DEF": 5, "MID": 5, "FWD": 3}
    )
    club_limit: int = 3
    max_risk: int = 5

    @property
    def tenths(self) -> int:
        return math.floor(round(10 * self.budget, 6))

    @property
    def full_clubs(self) -> int:
        """Maximum number of clubs that can be at their limit while one squad slot is still open."""
        return (sum(self.quotas.values()) - 1) // self.club_limit


class _Candidate(NamedTuple):
    """A player as a knapsack item. ``uses`` is the weight vector: one-hot position, then price in tenths."""

    player_id: int
    points: float
    uses: tuple[int, ...]


def pick_squad(
    players: DataFrame, gameweeks: DataFrame, rules: SquadRules = SquadRules()
) -> DataFrame:
    """Return a squad that maximizes predicted points, ranked within each position; empty if infeasible."""
    shortlist = materialize(
        _shortlist_candidates(_get_eligible_players(players, gameweeks, rules), rules)
    )
    clubs = _prune_dominated_by_club(shortlist, rules)
    selected_ids = _solve_knapsack(
        clubs, (*rules.quotas.values(), rules.tenths), rules.club_limit
    )
    pick_no = row_number().over(
        Window.partitionBy("player_position").orderBy(*_order_by_points_desc())
    )
    return shortlist.where(col("player_id").isin(selected_ids)).select(
        "player_position",
        pick_no.alias("pick_no"),
        *(
            "player_id",
            "player_name",
            "team",
            "injury_risk",
            "current_value",
            "predicted_points",
        ),
    )


def _order_by_points_desc() -> list:
    return [desc("predicted_points"), "player_id"]


def _get_eligible_players(
    players: DataFrame, gameweeks: DataFrame, rules: SquadRules
) -> DataFrame:
    grouped_by_player = gameweeks.dropna(subset="team").groupBy(
        col("id").alias("player_id")
    )
    priced = players.withColumn(
        "tenths", F.round(10 * col("current_value")).cast("bigint")
    )
    eligible = priced.where(
        col("player_position").isin(*rules.quotas)
        & (F.abs("predicted_points") < math.inf)
        & col("tenths").between(1, rules.tenths)
        & (col("injury_risk") <= rules.max_risk)
    )
    return lookup_join(
        eligible,
        grouped_by_player.agg(max_by("team", "row_seq").alias("team")),
        ["player_id"],
        "inner",
    )


def _shortlist_candidates(candidates: DataFrame, rules: SquadRules) -> DataFrame:
    """Keep enough top players per position and price that any dropped player has a feasible replacement."""
    group_keys = ["player_position", "tenths"]
    top_per_club = top_per_key(
        candidates,
        [*group_keys, "team"],
        _order_by_points_desc(),
        rules.club_limit,
        "in_club",
    )
    top_n = max(rules.quotas.values()) + rules.full_clubs * rules.club_limit
    return top_per_key(
        top_per_club, group_keys, _order_by_points_desc(), top_n, "at_price"
    ).drop("in_club", "at_price")


def _prune_dominated_by_club(
    shortlist: DataFrame, rules: SquadRules
) -> list[list[_Candidate]]:
    """Group candidates by club, dropping those dominated on points and price in enough clubs to guarantee a swap."""
    ranked = shortlist.sort(desc("predicted_points"), "tenths", "player_id")
    candidates_by_club = defaultdict(list)
    min_prices_by_position = defaultdict(dict)
    for player in ranked.select(
        "player_id", "predicted_points", "player_position", "team", "tenths"
    ).collect():
        min_price_by_club, quota = (
            min_prices_by_position[player.player_position],
            rules.quotas[player.player_position],
        )
        if (
            sum(price <= player.tenths for price in min_price_by_club.values())
            < quota + rules.full_clubs
        ):
            position_one_hot = [
                int(position == player.player_position) for position in rules.quotas
            ]
            candidates_by_club[player.team].append(
                _Candidate(
                    player.player_id,
                    player.predicted_points,
                    (*position_one_hot, player.tenths),
                )
            )
            min_price_by_club[player.team] = min(
                player.tenths, min_price_by_club.get(player.team, math.inf)
            )
    return list(candidates_by_club.values())


def _solve_knapsack(
    clubs: Sequence[Sequence[_Candidate]], capacities: Sequence[int], club_limit: int
) -> list[int]:
    """Find the optimal player ids by divide and conquer. ``capacities`` is the exact quotas, then the maximum cost."""
    if not clubs or not any(capacities[:-1]):
        return []
    if len(clubs) == 1:
        if sum(capacities[:-1]) > min(club_limit, len(clubs[0])):
            return []
        if len(clubs[0]) == 1:
            return [
                candidate.player_id
                for candidate in clubs[0]
                if np.less_equal(candidate.uses, capacities).all()
            ]
        clubs = [[candidate] for candidate in clubs[0]]
    left = clubs[: len(clubs) // 2]
    right = clubs[len(clubs) // 2 :]
    totals = _build_max_points_table(left, capacities, club_limit) + np.flip(
        _build_max_points_table(right, capacities, club_limit)
    )
    if totals.max() == -math.inf:
        return []
    left_capacities = np.unravel_index(totals.argmax(), totals.shape)
    return _solve_knapsack(left, left_capacities, club_limit) + _solve_knapsack(
        right, np.subtract(capacities, left_capacities), club_limit
    )


def _build_max_points_table(
    clubs: Sequence[Sequence[_Candidate]], capacities: Sequence[int], club_limit: int
) -> np.ndarray:
    """Build the DP table of maximum points for every combination of position counts and budget up to ``capacities``."""
    max_points = np.full(np.add(capacities, 1), -math.inf)
    max_points[(0,) * (len(capacities) - 1)] = 0.0
    for club in clubs:
        # Layer n holds the maximum points using at most n players from this club.
        layers = [
            max_points,
            *[max_points.copy() for _ in range(min(club_limit, len(club)))],
        ]
        for candidate in club:
            src_slices = tuple(
                slice(None, -weight or None) for weight in candidate.uses
            )
            dst_slices = tuple(slice(weight, None) for weight in candidate.uses)
            for prev_layer, layer in reversed(list(zip(layers, layers[1:]))):
                np.maximum(
                    layer[dst_slices],
                    prev_layer[src_slices] + candidate.points,
                    out=layer[dst_slices],
                )
        max_points = layers[-1]
    return max_points
