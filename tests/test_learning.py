"""Test model quality on holdout data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from sidelined.errors import SidelinedError, SourceError
from sidelined.jobs.run import RunContext
from sidelined.learning import injury_chance, name_matcher, points, recovery, styles
from sidelined.learning.models import LinearModel, fit_classifier, fit_regression
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    parse_utc_timestamp,
    read_source,
    run_sql_spec,
    collect_sorted_rows,
    write_sources,
)

NEW_YEAR = date(2022, 1, 1)


def train_and_score(spark, data_dir, model):
    run = RunContext.in_scratch(spark, data_dir)
    model.train(run)
    return model.score(run), run.warehouse


def test_point_forecasts_beat_mean_baseline(spark, medium_dir):
    def get_latest_valid_rows(pdf):
        return (
            pdf.sort_values("row_seq")
            .groupby(["id", "fixture"])
            .tail(1)
            .dropna(subset=["fixture", "total_points"])
        )

    forecasts_df, warehouse = train_and_score(spark, medium_dir, points)
    gameweeks_pdf = pd.read_parquet(f"{medium_dir}/gameweeks.parquet")
    train_pdf = get_latest_valid_rows(gameweeks_pdf[gameweeks_pdf["round"] <= 14])
    holdout_pdf = get_latest_valid_rows(gameweeks_pdf[gameweeks_pdf["round"] > 14])
    predicted = forecasts_df.toPandas().set_index("player_id").predicted_points
    assert (
        sorted(predicted.index) == sorted(set(train_pdf.id))
        and np.isfinite(predicted).all()
    )

    actual = holdout_pdf.groupby("id").total_points.mean().reindex(predicted.index)
    rmse, baseline_rmse = (
        ((actual - prediction) ** 2).mean() ** 0.5
        for prediction in (predicted, train_pdf.total_points.mean())
    )
    assert rmse <= 0.95 * baseline_rmse
    expected_metrics = [
        ("players", actual.count()),
        ("rmse", rmse),
        ("baseline_rmse", baseline_rmse),
    ]
    assert_rows_equal(warehouse.read(points.QUALITY), expected_metrics)


def test_recovery_estimates_beat_median_baseline(spark, medium_dir):
    estimates_df, warehouse = train_and_score(spark, medium_dir, recovery)
    end_dates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(run_sql_spec(medium_dir, "injury_episodes"))
    }
    durations = {
        key: (end - key[2]).days
        for key, end in end_dates.items()
        if end and end >= key[2]
    }
    predicted_by_episode = {
        row[:3]: row[3] for row in collect_sorted_rows(estimates_df)
    }
    assert (
        list(predicted_by_episode) == [key for key in end_dates if key[2] >= NEW_YEAR]
        and min(predicted_by_episode.values()) >= 0
    )

    median = np.median(
        [days for key, days in durations.items() if end_dates[key] < NEW_YEAR]
    )
    actual, predicted = np.array(
        [
            (durations[key], days)
            for key, days in predicted_by_episode.items()
            if key in durations
        ]
    ).T
    mae = abs(actual - predicted).mean()
    assert mae <= 0.8 * abs(actual - median).mean()
    assert dict(warehouse.read(recovery.QUALITY).collect())["mae"] == pytest.approx(mae)


def test_injury_probabilities_meet_auc_threshold(spark, medium_dir):
    scored_df, warehouse = train_and_score(spark, medium_dir, injury_chance)
    episodes_pdf = run_sql_spec(medium_dir, "injury_episodes").to_pandas()
    scored_pdf = scored_df.toPandas().set_index("site_id")
    assert (
        scored_pdf.past_episodes.to_dict()
        == episodes_pdf[episodes_pdf.date_from < NEW_YEAR]
        .site_id.value_counts()
        .to_dict()
    )

    is_injured = scored_pdf.index.isin(
        episodes_pdf[[start.year == 2022 for start in episodes_pdf.date_from]].site_id
    )
    pairwise_diffs = np.subtract.outer(
        scored_pdf.probability[is_injured].to_numpy(),
        scored_pdf.probability[~is_injured].to_numpy(),
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.6 and scored_pdf.probability.between(0, 1).all()
    assert dict(warehouse.read(injury_chance.QUALITY).collect())[
        "auc"
    ] == pytest.approx(auc)


def test_name_matcher_agrees_with_holdout_labels(spark, medium_dir):
    scored_df, warehouse = train_and_score(spark, medium_dir, name_matcher)
    holdout_reviews = [
        row
        for row in read_source(medium_dir, "match_reviews")
        if row["queued_at"] >= parse_utc_timestamp("2022-12-22")
    ]
    is_match = {row[0]: row[-1] for row in collect_sorted_rows(scored_df)}
    assert sorted(is_match) == sorted(row["review_id"] for row in holdout_reviews)

    labelled_reviews = [
        row for row in holdout_reviews if row["same_player"] is not None
    ]
    agreement = np.mean(
        [is_match[row["review_id"]] == row["same_player"] for row in labelled_reviews]
    )
    assert agreement >= 0.9
    assert dict(warehouse.read(name_matcher.QUALITY).collect())[
        "agreement"
    ] == pytest.approx(agreement)


def test_styles_form_six_compact_clusters(spark, medium_dir):
    assignments = collect_sorted_rows(train_and_score(spark, medium_dir, styles)[0])
    profiles = collect_sorted_rows(run_sql_spec(medium_dir, "playing_profiles"))
    assert [row[:2] for row in assignments] == [row[:2] for row in profiles]

    features, cluster_ids = np.array([row[2] for row in profiles]), np.array(
        [row[2] - 1 for row in assignments]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == set(range(6))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.95
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.4 * (features**2).sum()


def starts_in_2022(row) -> bool:
    return (row["date_from"] or "").endswith("2022")


@pytest.mark.parametrize(
    ("model", "source", "is_held_out", "change"),
    [
        (
            points,
            "gameweeks",
            lambda row: (row["round"] or 0) > 14,
            {"total_points": 99, "fixture": "Elm-Oak"},
        ),
        (
            recovery,
            "raw_injuries",
            starts_in_2022,
            {"date_until": "Jan 1, 2020", "days": "1 day", "games_missed": "9"},
        ),
        (injury_chance, "raw_injuries", starts_in_2022, {"site_id": "3"}),
        (
            name_matcher,
            "match_reviews",
            lambda row: row["queued_at"] >= parse_utc_timestamp("2022-12-22"),
            {"same_player": True},
        ),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, source, is_held_out, change
):
    source_names = ("gameweeks", "raw_injuries", "match_reviews", "club_aliases")
    tables = {name: read_source(awkward_dir, name) for name in source_names}
    tables[source] = [
        row | change if is_held_out(row) else row for row in tables[source]
    ]
    original_predictions = train_and_score(spark, awkward_dir, model)[0].toArrow()
    assert original_predictions.num_rows > 10 and not any(
        column.null_count for column in original_predictions.columns
    )
    assert_rows_equal(
        train_and_score(spark, write_sources(tmp_path, tables), model)[0],
        original_predictions,
    )


def test_identical_players_form_one_cluster(spark, tmp_path):
    rows = [
        {"row_seq": n, "id": n, "fixture": "Oak-Elm", "minutes": 450, "threat": 0.7}
        for n in range(3)
    ]
    assignments_df, warehouse = train_and_score(
        spark, write_sources(tmp_path, {"gameweeks": rows}), styles
    )
    assert collect_sorted_rows(assignments_df) == [(n, 450, 1) for n in range(3)]
    assert dict(warehouse.read(styles.QUALITY).collect()) == {
        "styles": 1,
        "iterations": 0,
        "fitted": 0,
    }


def test_style_training_raises_if_not_converged(run):
    with pytest.raises(SidelinedError, match="converge"):
        styles.train(run, max_iterations=1)
    assert run.warehouse.snapshot().tables == {}


def test_name_matcher_matches_intermediate_name_and_club_in_player_history(
    spark, tmp_path
):
    def generate_name(seed):
        return "".join(np.random.default_rng(seed).choice(list("abcdefghijklmnop"), 8))

    def make_player_row(seed, club):
        return {
            "first_name": generate_name(seed),
            "second_name": generate_name(seed + 500),
            "web_name": generate_name(seed),
            "team": club,
        }

    site_rows = [
        {
            "site_id": str(n),
            "player": f"{generate_name(n)} {generate_name(n + 500)}",
            "current_club": "Oak",
        }
        for n in range(31)
    ]
    game_rows = [make_player_row(n, "Oak") | {"code": n} for n in range(30)]
    game_rows += [
        make_player_row(*player_args) | {"code": 30}
        for player_args in [(90, "Elm"), (30, "Oak"), (91, "Ash")]
    ]
    reviews = [
        (n, (n + offset) % 30, "2022-12-10", offset == 0)
        for n in range(30)
        for offset in (0, 1)
    ]
    reviews += [(30, 30, "2022-12-25", None), (0, 30, "2022-12-25", None)]
    tables = {
        "raw_injuries": [row | {"injury_id": n} for n, row in enumerate(site_rows)],
        "gameweeks": [row | {"row_seq": n} for n, row in enumerate(game_rows)],
        "club_aliases": [{"site_name": "Oak", "short_name": "Oak"}],
        "match_reviews": [
            {
                "review_id": n,
                "site_id": str(site_id),
                "code": code,
                "queued_at": parse_utc_timestamp(day),
                "same_player": label,
            }
            for n, (site_id, code, day, label) in enumerate(reviews)
        ],
    }
    scored_df, _ = train_and_score(spark, write_sources(tmp_path, tables), name_matcher)
    assert collect_sorted_rows(scored_df.select("site_id", "is_match")) == [
        ("0", False),
        ("30", True),
    ]


@pytest.mark.parametrize("gameweeks", [1, 2])
def test_points_model_fits_short_history_or_reports_unfitted(
    spark, tmp_path, gameweeks
):
    rows = [
        {
            "row_seq": 100 * week + n,
            "id": n,
            "fixture": f"week {week}",
            "round": week,
            "total_points": week * n,
        }
        for week in range(1, gameweeks + 1)
        for n in range(20)
    ]
    run = RunContext.in_scratch(spark, write_sources(tmp_path, {"gameweeks": rows}))
    points.train(run)
    model = LinearModel.load(run.warehouse.snapshot(), points.MODEL)
    assert (model.fitted, model.weights["total_points"]) == (
        gameweeks > 1,
        pytest.approx(gameweeks, abs=0.01),
    )


def test_scoring_requires_saved_model(run):
    with pytest.raises(SourceError, match=recovery.MODEL):
        recovery.score(run)


def test_fitting_handles_constant_features_and_labels(spark):
    assert (
        fit_regression(
            make_df(spark, "x double, label double", [(1.0, 2.0), (1.0, 4.0)]), ["x"]
        ).intercept
        == 3
    )
    assert (
        fit_regression(
            make_df(spark, "x double, label double", [(1.0, 2.0), (5.0, 2.0)]), ["x"]
        ).intercept
        == 2
    )
    assert (
        fit_classifier(
            make_df(spark, "x double, label boolean", [(1.0, False)] * 3), ["x"]
        ).intercept
        < 0
    )
