"""Tests for cluster-scale concerns: data skew, predicate pushdown, column pruning and task retries."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from sidelined.operators.joins import lookup_join
from sidelined.operators.ordering import with_row_id
from sidelined.operators.timeline import Timeline
from sidelined.plans import crawl as crawl_plans
from sidelined.plans import crawl_health, players, star
from sidelined.queries import crawl, injury_reports, match_reports
from sidelined.session import settings
from sidelined.sources.catalog import Catalog
from sidelined.storage import materialize
from tests.support.measures import jobs_run, get_plan_shuffles
from tests.support.tables import assert_rows_equal

NUM_ROWS = 60_000
# AQE skew join thresholds, scaled down to suit the test data.
SKEW_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, SKEW_SETTINGS):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
        yield spark.range(0, NUM_ROWS, numPartitions=8).withColumn("key", key)


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition. Hashes all columns to prevent column pruning."""
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(xxhash64(*df.columns)))
        .collect()
    )
    return max(row_count for _, row_count, _ in partition_stats) / NUM_ROWS


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_join_against_aggregate_splits_skewed_key(skewed):
    assert (
        largest_partition_share(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        )
        < 0.15
    )


def test_timeline_splits_skewed_key(skewed):
    timeline = (
        Timeline.of(skewed, ["key"], ["id"])
        .running_totals(rows=lit(1))
        .lag(2, earlier=col("rows"))
    )
    assert largest_partition_share(timeline.rows) < 0.2
    assert timeline.rows.where("rows > 2 AND NOT earlier <=> rows - 2").isEmpty()


def test_task_retries_publish_rows_exactly_once_with_stable_row_ids(
    spark, as_if_large, warehouse
):
    @arrow_udf("bigint")
    def fail_first_attempt(values: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")
        return values

    df = spark.range(0, 1_000, numPartitions=3).withColumn(
        "before", fail_first_attempt("id")
    )
    numbered_df = with_row_id(df, "place", [-col("id")]).select(
        "before", fail_first_attempt("place").alias("after")
    )
    assert_rows_equal(
        warehouse.publish("numbers", numbered_df),
        [(n, 1_000 - n) for n in range(1_000)],
    )


def test_row_ids_are_stable_after_shuffle_output_loss(spark, skewed):
    numbered_df = with_row_id(skewed, "place", ["key", "id"])
    initial_rows = sorted(numbered_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == initial_rows
    assert [row["place"] for row in initial_rows] == list(range(1, NUM_ROWS + 1))


def test_page_filters_are_pushed_down_and_pages_are_parsed_once(
    spark, small_dir, capsys
):
    plan = get_query_plan(crawl.aligned_team_links(spark, small_dir), capsys)
    assert "EqualTo(http_status,200)" in plan and "StringContains(url," in plan
    assert plan.count(") ArrowEvalPython") == 1


def test_report_prunes_columns_and_uses_no_python_udfs(spark, small_dir, capsys):
    plan = get_query_plan(injury_reports.absence_spells(spark, small_dir), capsys)
    assert "date_until" in plan and "nationality" not in plan and "Python" not in plan


def test_top_ten_applies_partial_limit_before_shuffle(spark, small_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        match_reports.transfer_leaders(spark, small_dir), capsys
    )


def test_inner_lookup_join_filters_null_keys(skewed, capsys):
    materialized_df = materialize(skewed)
    plan = get_query_plan(
        lookup_join(materialized_df, skewed.select("key").distinct(), ["key"], "inner"),
        capsys,
    )
    assert "IsNotNull(key)" in plan


def test_fact_table_is_shuffled_only_twice_and_never_by_team_alone(
    spark, as_if_large, small_dir
):
    gameweeks_df, calendar_df = (
        Catalog(spark, small_dir)[name] for name in ("gameweeks", "calendar_days")
    )
    teams_df = materialize(star.build_dim_teams(gameweeks_df))
    fixtures_df = materialize(star.assign_fixture_ids(gameweeks_df))
    # The calendar is safe to broadcast because it does not grow with data volume.
    facts_df = star.build_fct_performance(
        gameweeks_df, teams_df, fixtures_df, broadcast(calendar_df)
    ).accepted
    fact_shuffles = [
        partitioning
        for partitioning, columns in get_plan_shuffles(facts_df)
        if "ict_index" in columns
    ]
    assert len(fact_shuffles) == 2 and all(
        "fixture#" in partitioning
        for partitioning in fact_shuffles
        if "team#" in partitioning
    )


def test_html_is_not_shuffled_when_scan_has_enough_splits(
    spark, as_if_large, small_dir, capsys
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        pages_df = Catalog(spark, small_dir)["crawl_pages"]
        injury_pages_df = crawl_plans.get_latest_injury_pages(pages_df)
        links_df = crawl_health.extract_link_targets(pages_df)
        assert "StringContains(url,/verletzungen/)" in get_query_plan(
            injury_pages_df, capsys
        )
        assert [
            "html" in columns
            for _, columns in get_plan_shuffles(injury_pages_df)
            + get_plan_shuffles(links_df)
        ] == [False, False]


def test_with_row_id_triggers_no_spark_jobs_for_small_materialized_table(spark):
    materialized_df = materialize(spark.range(100))
    with jobs_run(spark) as jobs:
        numbered_df = with_row_id(materialized_df, "place", [-col("id")])
    assert jobs == []
    assert_rows_equal(numbered_df, [(100 - n, n) for n in range(100)])


def max_rows_per_task(spark, build_report, num_rows: int) -> int:
    """Return the report's largest partition size for `num_rows` match rows (ten per player) and a 500-row target."""
    gameweeks_df = spark.range(num_rows).selectExpr(
        *(
            "id AS row_seq",
            "id div 10 AS id",
            "string(id % 10) AS fixture",
            "timestamp_seconds(id) AS kickoff_time",
        ),
        *("1 AS total_points", "90 AS minutes", "int(id % 10) AS value"),
    )
    with settings(spark, {"spark.sidelined.taskRows": "500"}):
        return (
            build_report(gameweeks_df)
            .groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )


@pytest.mark.parametrize("rows", [5_000, 20_000])
def test_form_partition_size_stays_bounded_as_input_grows(spark, rows):
    assert max_rows_per_task(spark, players.form, rows) < 1_000


@pytest.mark.parametrize("rows", [5_000, 20_000])
def test_price_changes_partition_size_stays_bounded_as_input_grows(spark, rows):
    assert max_rows_per_task(spark, players.price_changes, rows) < 1_000
