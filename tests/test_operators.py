"""Test generic operators against brute-force implementations on data with hot keys, ties and nulls."""

import itertools
import math
import random
from collections import deque
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, spark_partition_id, when

from sidelined.errors import ConstraintError, EmptyInputError
from sidelined.operators import constraints
from sidelined.operators.equations import solve_on_graph
from sidelined.operators.fuzzy import match_within_two_edits
from sidelined.operators.graph import connected_components, shortest_path_lengths
from sidelined.operators.intervals import merge_spans, with_span_totals
from sidelined.operators.joins import semi_join, lookup_join, anti_join
from sidelined.operators.matching import apply_overrides, cascade_match
from sidelined.operators.neighbours import nearest_neighbours, find_neighbour_candidates
from sidelined.operators.ordering import (
    MIN_RANGE_ROWS_CONF,
    with_bucket,
    with_row_id,
    with_running_totals,
)
from sidelined.operators.ranking import (
    number_by_first_appearance,
    with_approx_percentile,
    with_percentile,
    with_rank,
)
from sidelined.operators.rows import first_per_key, last_per_key, validate_rows
from sidelined.operators.timeline import HOT_KEY_ROWS_CONF, Timeline
from sidelined.plans.identity import MATCH_PASSES
from sidelined.session import settings
from sidelined.storage import get_scratch_dir
from tests.support.measures import edit_distance, jobs_run
from tests.support.tables import assert_rows_equal, make_df, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(autouse=True)
def small_ranges(spark):
    """Lower the minimum range size so small test tables are range-partitioned like large ones."""
    with settings(spark, {MIN_RANGE_ROWS_CONF: "2"}):
        yield


def test_row_ids_follow_composite_sort_key_with_nulls_and_unicode(spark, rng):
    words = [None, "", "a", "B", "é", "ａ", "😀", '"\\', *["hot"] * 4]
    rows = [(rng.choice(words), n) for n in rng.sample(range(-2000, 2000), 3000)]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", -row[1])
    )
    numbered_df = with_row_id(
        make_df(spark, "word string, n int", rows), "id", ["word", -col("n")], start=5
    )
    assert_rows_equal(
        numbered_df, [(row_id, *row) for row_id, row in enumerate(sorted_rows, start=5)]
    )


def test_row_id_assignment_spreads_skewed_keys_across_partitions(spark, as_if_large):
    keys_df = spark.range(20_000).select(
        when(col("id") == 0, 2**62).otherwise(col("id")).alias("key")
    )
    partition_counts_df = (
        with_row_id(keys_df, "id", ["key"])
        .groupBy(spark_partition_id())
        .agg(F.count("id"))
    )
    assert max(count for _, count in partition_counts_df.collect()) < 10_000


@pytest.mark.parametrize(
    "cuts", [[], [2], [1, 1, 3], [0, 1, 2, 3], [0, 0, 1, 2, 2, 2, 4]]
)
def test_bucket_binary_search_matches_linear_scan(spark, cuts):
    buckets_df = with_bucket(spark.range(-1, 6), "bucket", col("id"), cuts)
    assert_rows_equal(
        buckets_df, [(n, sum(boundary <= n for boundary in cuts)) for n in range(-1, 6)]
    )


def test_running_totals(spark, rng):
    amounts = [rng.randint(-5, 9) for _ in range(500)]
    totals_df = with_running_totals(
        make_df(spark, "n int, amount int", enumerate(amounts)),
        ["n"],
        {"sum": col("amount")},
    )
    assert [row[-1] for row in collect_sorted_rows(totals_df)] == list(
        itertools.accumulate(amounts)
    )


@pytest.mark.parametrize(
    ("hot_key_rows", "ranges"), [("1", "4"), ("1", "200"), ("60", "4"), ("1000", "4")]
)
def test_timeline_results_are_independent_of_hot_key_splitting(
    spark, rng, hot_key_rows, ranges
):
    rows = [
        (rng.choice([None, None, 1, 1, 1, 2, 3, 4, 5]), n, rng.randint(-3, 9))
        for n in range(400)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key and row[2] != 0]
        values = dict(enumerate(row[2] for row in key_rows))
        totals = list(itertools.accumulate(values.values()))
        expected += [
            (*row, totals[i], values.get(i - 3), values.get(i + 1))
            for i, row in enumerate(key_rows)
        ]

    value = col("value")
    with settings(
        spark, {HOT_KEY_ROWS_CONF: hot_key_rows, "spark.sql.shuffle.partitions": ranges}
    ):
        timeline = Timeline.of(
            make_df(spark, "key int, n int, value int", rows), ["key"], ["n"]
        )
    assert timeline.is_split == (hot_key_rows != "1000")
    timeline = (
        timeline.where(value != 0)
        .running_totals(sum=value)
        .lag(3, back=value)
        .lag(-1, on=value)
    )
    assert_rows_equal(timeline.select("*"), expected)


@pytest.mark.parametrize("within", [(), ("club",)])
def test_percentiles_use_average_rank_for_ties(spark, rng, within):
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        0.0,
        0.0,
        *map(float, range(8)),
    ]
    pdf = pd.DataFrame(
        [(n, rng.choice("ab"), rng.choice(values)) for n in range(200)], dtype=object
    )
    rates = pdf[2].astype(float)
    expected = (rates.groupby(pdf[1]) if within else rates).rank(pct=True)
    ranked_df = with_percentile(
        make_df(spark, "n int, club string, rate double", pdf.values),
        "rate",
        "share",
        within,
    )
    expected_rows = [
        (n, None if math.isnan(percentile) else percentile)
        for n, percentile in expected.items()
    ]
    assert_rows_equal(ranked_df.select("n", "share"), expected_rows)


def test_tied_rows_get_same_rank(spark):
    df = make_df(
        spark, "points int, margin int", [(9, 1), (9, 2), (3, 5), (9, 1), (0, 0)]
    )
    expected = [(9, 2, 1), (9, 1, 2), (9, 1, 2), (3, 5, 4), (0, 0, 5)]
    assert_rows_equal(with_rank(df, ["points", "margin"], "place"), expected)


def test_approximate_percentiles_are_within_error_bound(spark):
    values_df = spark.range(0, 30_000, numPartitions=7).select(
        greatest(col("id") - 10_000, lit(0)).alias("value")
    )
    estimates_df = with_approx_percentile(values_df, "value", "share", max_error=0.01)
    assert (
        estimates_df.agg(
            F.max(F.abs(col("share") - (col("value") + 10_001) / 30_000))
        ).first()[0]
        <= 0.01
    )


def test_values_are_numbered_by_first_appearance(spark):
    df = make_df(
        spark,
        "team string, seq int",
        [("b", 5), (None, 4), ("a", 9), ("b", 1), (None, 7)],
    )
    assert_rows_equal(
        number_by_first_appearance(df, "team", "seq", "id"),
        [(1, "b", 1), (2, None, 4), (3, "a", 9)],
    )


def test_deduplication_keeps_entire_row_per_key(spark):
    df = make_df(
        spark,
        "key int, seq int, value string",
        [(1, 1, None), (1, 2, "x"), (None, 3, "y"), (None, 4, None)],
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["seq"]), [(1, 1, None), (None, 3, "y")]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["seq"]), [(1, 2, "x"), (None, 4, None)]
    )


def test_validation_accepts_or_rejects_every_row(spark):
    n = col("n")
    valid_df, rejected_df = validate_rows(
        make_df(spark, "n int", [(1,), (5,), (9,), (None,)]),
        {"huge": n > 8, "big": n > 4},
    )
    assert_rows_equal(valid_df, [(1,), (None,)])
    assert_rows_equal(rejected_df, [(5, "big"), (9, "huge")])


@pytest.mark.parametrize("null_safe", [False, True])
def test_null_join_keys_match_only_when_null_safe(spark, null_safe):
    df = make_df(spark, "key int", [(0,), (1,), (None,)])
    lookup_df = make_df(spark, "id int, label string", [(1, "one"), (None, "none")])
    join_keys = {"key": "id"}
    expected = [(0, None), (1, "one"), (None, "none" if null_safe else None)]
    assert_rows_equal(
        lookup_join(df, lookup_df, join_keys, null_safe=null_safe), expected
    )
    assert_rows_equal(
        semi_join(df, lookup_df.union(lookup_df), join_keys, null_safe),
        [(1,), (None,)] if null_safe else [(1,)],
    )
    assert_rows_equal(
        anti_join(df, lookup_df, join_keys, null_safe),
        [(0,)] if null_safe else [(0,), (None,)],
    )


class TestCascade:
    SITE = [
        ("Alba", "Roe", "A"),
        ("Bea", "Cruz", "W"),
        ("Dina", "Moss", "L"),
        ("Solo", None, "A"),
        ("No", "One", "L"),
    ]
    GAME = [
        ("Alba", "Roe", "Roe", "A", 1),
        ("Beatriz", "Cruz Lima", "Cruz", "W", 2),
        ("Dina Maria", "Moss Paz", "Dina", "L", 3),
        ("Solo", None, "Solo", "A", 4),
        ("Other", "Roe", "Roe", "A", 5),
    ]
    NAMESAKE = ("Alba", "Roe", "A.Roe", "A", 9)

    def matched(self, spark, *extra_players, **options):
        site_df = make_df(
            spark, "first_name string, second_name string, team string", self.SITE
        )
        schema = "first_name string, second_name string, web_name string, team string, code bigint"
        return cascade_match(
            site_df,
            make_df(spark, schema, [*self.GAME, *extra_players]),
            MATCH_PASSES,
            ["code"],
            **options,
        )

    def outcomes(self, spark, *extra_players, **options):
        return collect_sorted_rows(
            self.matched(spark, *extra_players, **options).select(
                "first_name", "code", "match_pass"
            )
        )

    def test_uses_first_matching_pass(self, spark):
        assert self.outcomes(spark) == [
            ("Alba", 1, 1),
            ("Bea", 2, 2),
            ("Dina", 3, 3),
            ("Solo", 4, 1),
        ]

    def test_null_second_name_matches_in_later_pass_when_not_null_safe(self, spark):
        assert ("Solo", 4, 3) in self.outcomes(spark, null_safe=False)

    def test_unmatched_rows_can_be_kept(self, spark):
        assert ("No", None, None) in self.outcomes(spark, keep_unmatched=True)

    def test_multiple_matches_duplicate_row_or_raise_when_uniqueness_required(
        self, spark
    ):
        assert self.outcomes(spark, self.NAMESAKE)[:2] == [
            ("Alba", 1, 1),
            ("Alba", 9, 1),
        ]
        with pytest.raises(ConstraintError, match="Alba"):
            self.matched(spark, self.NAMESAKE, require_unique=True)

    def test_overrides_use_highest_rule_id_and_skip_unmatched_rows(self, spark):
        rules = [
            (1, "first_name", "Dina", 30),
            (2, "second_name", "Moss", 20),
            (3, "first_name", "No", 40),
        ]
        rules = make_df(
            spark,
            "rule_id int, name_field string, name_value string, code bigint",
            rules,
        )
        matched_df = self.matched(spark, keep_unmatched=True)
        corrected_df = apply_overrides(
            matched_df, rules, "code", ["first_name", "second_name"]
        ).select("first_name", "code")
        assert dict(corrected_df.collect()) == {
            "Alba": 1,
            "Bea": 2,
            "Dina": 20,
            "Solo": 4,
            "No": None,
        }


def test_fuzzy_join_finds_all_pairs_within_two_edits(spark, rng):
    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", "a", "𝒜"])
                + word[position + rng.randrange(2) :]
            )
        return word

    short_words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("ab", repeat=length)
    ]
    long_words = [
        "".join(rng.choices("abcdé𝒜", k=length)) for length in [*range(3, 20), 31, 60]
    ]
    candidates = {*short_words, *long_words}
    probes = {*short_words, *(apply_random_edits(word) for word in long_words * 40)}
    distances = {
        (probe, word): edit_distance(probe, word)
        for probe in probes
        for word in candidates
    }

    left_df = make_df(spark, "team int, probe string", [(1, word) for word in probes])
    right_df = make_df(
        spark,
        "team int, candidate string",
        [(team, word) for word in candidates for team in (1, 2)],
    )
    expected = [
        (1, *pair, distance) for pair, distance in distances.items() if distance <= 2
    ]
    assert_rows_equal(
        match_within_two_edits(left_df, right_df, "probe", "candidate", ["team"]),
        expected,
    )


def test_merges_overlapping_and_adjacent_spans(spark):
    def make_dates(*days):
        return [date(2022, 1, day) for day in days]

    spans = [
        (1, *make_dates(*pair)) for pair in [(1, 9), (2, 3), (2, 4), (10, 10), (12, 13)]
    ] + [(2, *make_dates(11, 11))]
    merged_df = merge_spans(
        make_df(spark, "key int, start date, end date", spans), ["key"], "start", "end"
    )
    assert_rows_equal(
        merged_df,
        [
            (1, *make_dates(1, 10), 4),
            (1, *make_dates(12, 13), 1),
            (2, *make_dates(11, 11), 1),
        ],
    )


def test_span_totals_sum_events_within_each_span(spark, rng):
    def random_date():
        return date(2022, 1, 1) + timedelta(rng.randrange(20))

    spans = [(rng.randrange(4), random_date(), random_date()) for _ in range(60)]
    events = [
        (rng.randrange(3), random_date(), rng.choice([None, 1, 5])) for _ in range(80)
    ]
    expected = [
        (
            key,
            start,
            end,
            sum(
                amount or 0
                for event_key, event_date, amount in events
                if event_key == key and start <= event_date <= end
            ),
        )
        for key, start, end in spans
    ]
    spans = make_df(spark, "key int, start date, end date", spans)
    events = make_df(spark, "key int, day date, n int", events)
    assert_rows_equal(
        with_span_totals(
            spans, events, ["key"], ("start", "end"), "day", {"sum": col("n")}
        ),
        expected,
    )


def bfs_distances(roots, edges):
    distances = dict.fromkeys(roots, 0)
    queue = deque(roots)
    while queue:
        node = queue.popleft()
        for neighbour in {dst for src, dst in edges if src == node} - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_on_chain_star_and_random_graph(spark, rng):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    with jobs_run(spark) as jobs:
        components_pdf = connected_components(
            make_df(spark, "src bigint, dst bigint", edges)
        ).toPandas()
    assert len(jobs) < 200
    assert set(components_pdf.node) == {node for edge in edges for node in edge} - {
        5000
    }
    for component, members in components_pdf.groupby("component").node:
        assert sorted(members) == sorted(bfs_distances([component], undirected_edges))


@pytest.mark.parametrize("extra_edges", [0, 15, 400])
def test_shortest_paths_match_bfs_with_bounded_job_count(spark, rng, extra_edges):
    edges = [(n, n + 1) for n in range(300)] + [
        (400, 401),
        (401, 402),
        (402, 400),
        (402, 290),
        (7, 7),
    ]
    edges += [(rng.randrange(350), rng.randrange(350)) for _ in range(extra_edges)]
    with jobs_run(spark) as jobs:
        roots_df = make_df(spark, "node bigint", [(0,), (999,)])
        distances_df = shortest_path_lengths(
            roots_df, make_df(spark, "src bigint, dst bigint", edges)
        )
    assert len(jobs) < 200
    assert_rows_equal(distances_df, bfs_distances([0, 999], edges).items())


def test_graph_solution_is_within_relative_error(spark, rng):
    num_nodes = 60
    weights = np.zeros((num_nodes, num_nodes))
    for node in range(2, num_nodes):
        for neighbour in (1, rng.randrange(1, node)):
            weights[node, neighbour] = weights[neighbour, node] = rng.choice([1, 2])
    degrees = weights.sum(axis=1)
    source_terms = np.array([rng.randint(-3, 3) * 400.0 for _ in range(num_nodes)])
    exact_solution = np.linalg.solve(
        np.diag(degrees + 2) - weights, 2000 + source_terms
    )

    nodes_df = make_df(
        spark,
        "node int, degree double, push double",
        zip(range(num_nodes), degrees, source_terms),
    )
    edges_df = make_df(
        spark,
        "src int, dst int, weight double",
        [(*edge, weights[edge]) for edge in zip(*weights.nonzero())],
    )
    solution_df = solve_on_graph(
        nodes_df, edges_df, anchor=1000, anchor_weight=2, relative_error=1e-4
    )
    assert [value for _, value in collect_sorted_rows(solution_df)] == pytest.approx(
        exact_solution, rel=1e-4
    )


@pytest.mark.parametrize("size", [1, 4, 30, 1500])
def test_nearest_neighbours_are_exact(spark, rng, size):
    def random_point():
        grid_point = tuple(float(rng.randrange(6)) for _ in range(3))
        scattered_point = (
            rng.gauss(0, 1),
            rng.expovariate(0.1),
            rng.choice([0.0, 0.0, 1e6]),
        )
        return rng.choice(
            [(1.0, 1.0, 1.0), grid_point, scattered_point, scattered_point]
        )

    points = np.array([random_point() for _ in range(size)])
    expected = []
    for point_id, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest_ids = [
            neighbour_id
            for neighbour_id in np.argsort(distances, kind="stable")
            if neighbour_id != point_id
        ][:5]
        expected += [
            (point_id, rank, neighbour_id, float(distances[neighbour_id]))
            for rank, neighbour_id in enumerate(nearest_ids, start=1)
        ]
    points_df = make_df(
        spark,
        "id bigint, x double, y double, z double",
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    assert_rows_equal(nearest_neighbours(points_df, "id", ["x", "y", "z"], 5), expected)


def test_neighbour_candidate_count_is_bounded_with_outliers_and_skewed_features(spark):
    points = np.random.default_rng(0).lognormal(0, [0.3, 0.5, 1, 1.5], (6_000, 4))
    points[:20] += np.random.default_rng(1).normal(0, 100, (20, 4))
    points_df = make_df(
        spark,
        "id bigint, a double, b double, c double, d double",
        zip(range(len(points)), *points.T),
    )
    candidate_counts_df = (
        find_neighbour_candidates(points_df, "id", "abcd", 5).groupBy("id").count()
    )
    min_count, mean_count, max_count = candidate_counts_df.agg(
        F.min("count"), avg("count"), F.max("count")
    ).first()
    assert min_count >= 6 and mean_count < 10 and max_count < 200


def test_iterative_operators_clean_up_intermediate_tables(spark):
    directed_edges_df = make_df(
        spark, "src bigint, dst bigint", [(node, node + 1) for node in range(6)]
    )
    edges_df = directed_edges_df.union(
        directed_edges_df.select("dst", "src")
    ).withColumn("weight", lit(1.0))
    nodes_df = edges_df.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree"), F.max("dst").alias("push")
    )
    # The scratch directory is not created until the first write.
    connected_components(directed_edges_df.limit(0))
    initial_table_count = len(get_scratch_dir(spark).names())
    results = [
        connected_components(directed_edges_df),
        shortest_path_lengths(nodes_df.where("node = 0"), directed_edges_df),
        solve_on_graph(
            nodes_df, edges_df, anchor=0, anchor_weight=1, relative_error=0.01
        ),
    ]
    assert (
        len(get_scratch_dir(spark).names()) == initial_table_count + 3
        and [result.count() for result in results] == [7] * 3
    )


def test_length_counts_characters_not_bytes(spark):
    df = make_df(
        spark,
        "id int, a string, b string",
        [(1, "😀" * 255, None), (2, "x" * 256, "é" * 300)],
    )
    assert_rows_equal(
        constraints.find_overlong_cells(df, "id"), [(2, "a", 256), (2, "b", 300)]
    )


def test_primary_key_check_accepts_full_bigint_range(spark):
    keys = [*range(-130, 130), 2**63 - 1, -(2**63), 2**40, 2**40 + 64]
    assert constraints.require_primary_key(
        make_df(spark, "id bigint", zip(keys)), "id", "players"
    ) == len(keys)


@pytest.mark.parametrize("keys", [[1, 1], [1, None], [-1, 63, -1]])
def test_duplicate_or_null_primary_keys_raise(spark, keys):
    with pytest.raises(ConstraintError, match="players.id"):
        constraints.require_primary_key(
            make_df(spark, "id int", zip(keys)), "id", "players"
        )


def test_empty_input_raises(spark):
    with pytest.raises(EmptyInputError, match="prices"):
        constraints.require_non_empty(spark.range(0), "prices")


def test_all_foreign_keys_are_checked_in_one_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def check_foreign_keys(*rows):
        facts_df = make_df(spark, "team bigint, day date", rows).mapInArrow(
            count_scanned_rows, "team bigint, day date"
        )
        parent_tables = {
            "team": spark.range(3),
            "day": make_df(spark, "listed date", [(date(2022, 1, 1),)]),
        }
        constraints.require_foreign_keys(
            facts_df, parent_tables, "facts", optional=["day"]
        )

    check_foreign_keys((1, date(2022, 1, 1)), (2, None))
    assert rows_scanned.value == 2
    for row, error_pattern in [
        ((3, None), "'3'"),
        ((None, None), "team"),
        ((1, date(2030, 1, 1)), "2030-01-01"),
    ]:
        with pytest.raises(ConstraintError, match=error_pattern):
            check_foreign_keys(row)
