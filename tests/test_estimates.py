"""Test queries that have no exact SQL spec against error bounds or a brute-force reference implementation."""

import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, substring

from sidelined.plans import estimates
from sidelined.queries import incremental, injury_reports, match_reports, quality
from tests.support.measures import edit_distance
from tests.support.tables import assert_rows_equal, run_sql_spec, collect_sorted_rows


def test_risk_percentiles_are_within_one_percent(spark, data_dir):
    estimated = collect_sorted_rows(injury_reports.approx_injury_risk(spark, data_dir))
    exact = collect_sorted_rows(run_sql_spec(data_dir, "exact_risk_shares"))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact] != []
    for (*_, percentile), (*_, lower_bound, upper_bound) in zip(estimated, exact):
        assert max(lower_bound - 0.01, 0) <= percentile <= min(upper_bound + 0.01, 1)
    rate_percentiles = sorted({row[1:] for row in estimated})
    assert len(dict(rate_percentiles)) == len(
        rate_percentiles
    ) and rate_percentiles == sorted(rate_percentiles, key=lambda pair: pair[1])


def test_recovery_quantiles_are_within_one_percent(spark, data_dir):
    durations = {
        (level, season): days
        for level, season, days in collect_sorted_rows(
            run_sql_spec(data_dir, "reported_durations")
        )
    }
    estimated = collect_sorted_rows(
        injury_reports.approx_recovery_quantiles(spark, data_dir)
    )
    expected_keys = [
        (*group, percent) for group in durations for percent in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in estimated] == expected_keys
    for level, season, percent, row_count, days_out in estimated:
        days = np.array(durations[level, season])
        assert row_count == len(days) and days_out in days
        assert (
            100 * (days < days_out).mean() <= percent + 1
            and 100 * (days <= days_out).mean() >= percent - 1
        )


def test_distinct_player_count_is_exact_at_low_cardinality(spark, data_dir):
    assert_rows_equal(
        incremental.approx_distinct_players(spark, data_dir),
        run_sql_spec(data_dir, "exact_distinct_players"),
    )


def test_high_cardinality_player_count_is_within_five_percent_and_ignores_duplicates(
    spark,
):
    def estimate_player_count(df) -> int:
        return (
            estimates.estimate_distinct_players(estimates.build_player_summaries(df))
            .where("level = 'total'")
            .first()["players"]
        )

    ids_df = spark.range(200_000).select(col("id").cast("string").alias("site_id"))
    players_df = ids_df.withColumns(
        {"season": lit("22/23"), "nationality": substring("site_id", 1, 1)}
    )
    assert estimate_player_count(players_df) == pytest.approx(200_000, rel=0.05)
    assert estimate_player_count(
        players_df.union(players_df.sample(0.5, seed=1)).repartition(3)
    ) == estimate_player_count(players_df)


def test_club_ratings_match_linear_system_solution(spark, data_dir):
    results = collect_sorted_rows(run_sql_spec(data_dir, "match_results"))
    match_counts = Counter(club for club, *_ in results)
    club_index = {club: index for index, club in enumerate(match_counts)}
    matrix = np.diag([count + 2.0 for count in match_counts.values()])
    targets = np.full(len(match_counts), 2000.0)
    for club, opponent, scored, conceded in results:
        matrix[club_index[club], club_index[opponent]] -= 1
        targets[club_index[club]] += 400 * np.sign(scored - conceded)

    ratings = collect_sorted_rows(match_reports.club_strength_ratings(spark, data_dir))
    assert [row[:2] for row in ratings] == list(match_counts.items())
    assert [row[2] for row in ratings] == pytest.approx(
        np.linalg.solve(matrix, targets), rel=0.001
    )


def test_fuzzy_suggestions_match_brute_force_teammate_comparison(spark, data_dir):
    def normalize_name(*names: str | None) -> str:
        decomposed = unicodedata.normalize(
            "NFD", "".join(name or "" for name in names)
        ).lower()
        return "".join(
            char for char in decomposed if unicodedata.category(char).startswith("L")
        )

    roster_rows = collect_sorted_rows(run_sql_spec(data_dir, "roster"))
    roster = [
        (normalize_name(first_name, second_name), team, code)
        for first_name, second_name, _, team, code in roster_rows
    ]
    expected = []
    for first_name, second_name, team, *_ in collect_sorted_rows(
        run_sql_spec(data_dir, "unmatched_players")
    ):
        name = normalize_name(first_name, second_name)
        candidates = {
            (edit_distance(name, roster_name), code)
            for roster_name, club, code in roster
            if roster_name and club == team
        }
        if name and team is not None and candidates and min(candidates)[0] <= 2:
            distance, code = min(candidates)
            expected.append(
                (
                    first_name,
                    second_name,
                    team,
                    code,
                    distance,
                    sum(candidate[0] == distance for candidate in candidates),
                )
            )
    assert expected
    assert_rows_equal(quality.fuzzy_match_suggestions(spark, data_dir), expected)
