"""Tests for warehouse publishing, merging, compaction and the scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from sidelined.errors import (
    CommitError,
    ConstraintError,
    SchemaChangeError,
    SidelinedError,
    SourceError,
)
from sidelined.jobs import upkeep
from sidelined.session import settings
from sidelined.sinks.merge import MergeRule, combine_duplicates_only
from sidelined.sinks.warehouse import (
    MAX_SMALL_PARTS,
    Warehouse,
    select_parts_to_compact,
)
from sidelined.storage import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_scratch_dir,
    scratch_scope,
)
from tests.support.tables import assert_rows_equal, make_df

LATEST_VERSION_RULE = MergeRule(["key"], newest_by=["version"])


def test_read_returns_latest_commit(spark, warehouse):
    for num_rows in range(6):
        warehouse.publish("numbers", spark.range(num_rows))
        assert warehouse.read("numbers").count() == num_rows
    assert len(warehouse.unused_folders()) == 5


def test_reading_unpublished_table_raises_error_with_table_name(warehouse):
    with pytest.raises(SourceError, match="numbers"):
        warehouse.read("numbers")


def test_transaction_publishes_tables_atomically(spark, warehouse):
    warehouse.publish("facts", spark.range(1))
    initial_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        transaction.replace("facts", spark.range(2))
        transaction.replace("teams", transaction.read("facts"))
        assert warehouse.read("facts").count() == 1 and not warehouse.snapshot().has(
            "teams"
        )
    assert warehouse.read("facts").count() == warehouse.read("teams").count() == 2
    assert initial_snapshot.read("facts").count() == 1


def test_failed_write_rolls_back_and_leaves_no_orphan_files(spark, warehouse):
    warehouse.publish("facts", spark.range(3))
    failing_df = spark.range(0, 100, numPartitions=4).where(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException), warehouse.transaction() as transaction:
        transaction.replace("teams", spark.range(5))
        transaction.replace("facts", failing_df)
    assert (
        list(warehouse.snapshot().tables) == ["facts"]
        and warehouse.read("facts").count() == 3
    )
    assert warehouse.unused_folders() == [] and (warehouse.root / "teams").names() == []


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as slow_transaction:
        slow_transaction.replace("facts", spark.range(1))
        warehouse.publish("teams", spark.range(2))
    with pytest.raises(
        CommitError, match="teams"
    ), warehouse.transaction() as slow_transaction:
        slow_transaction.append("teams", spark.range(1))
        warehouse.publish("teams", spark.range(7))
    assert (warehouse.read("facts").count(), warehouse.read("teams").count()) == (1, 7)


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(ConstraintError), warehouse.transaction() as transaction:
        transaction.append("numbers", make_df(spark, "id string", [("1",)]))


def test_overwrite_rejects_schema_change_unless_allowed(spark, warehouse):
    warehouse.publish(
        "table", make_df(spark, "a int, b string, c date", [(1, "x", None)])
    )
    warehouse.publish(
        "table", make_df(spark, "c date, b string, a int", [(None, "y", 2)])
    )
    new_schema_df = make_df(spark, "a bigint, c date, d int", [(3, None, 4)])
    with pytest.raises(
        SchemaChangeError, match=r"a \(type\), b \(missing\), d \(extra\)"
    ):
        warehouse.publish("table", new_schema_df)
    assert_rows_equal(warehouse.read("table"), [(2, "y", None)])
    Warehouse(spark, warehouse.root.path, allow_new_schemas=True).publish(
        "table", new_schema_df
    )
    assert_rows_equal(warehouse.read("table"), [(3, None, 4)])


def merge(warehouse, batch_df, rule=LATEST_VERSION_RULE):
    with warehouse.transaction() as transaction:
        transaction.merge("table", batch_df, rule)


def append(warehouse, df):
    with warehouse.transaction() as transaction:
        transaction.append("table", df)


def test_merged_table_returns_latest_row_per_key(spark, warehouse):
    for rows in (
        [(1, 1), (2, 1), (None, 1)],
        [(3, 1)],
        [(1, 2), (2, 0), (None, 5), (4, 1), (4, 2)],
    ):
        merge(warehouse, make_df(spark, "key int, version int", rows))
    assert_rows_equal(
        warehouse.read("table"), [(1, 2), (2, 1), (3, 1), (4, 2), (None, 5)]
    )
    lookup_keys_df = make_df(spark, "key int", [(1,), (None,), (9,)])
    assert_rows_equal(
        warehouse.snapshot().look_up("table", lookup_keys_df), [(1, 2), (None, 5)]
    )


def test_merge_writes_batch_without_rewriting_existing_files(
    spark, as_if_large, warehouse
):
    merge(
        warehouse,
        spark.range(0, 20_000, numPartitions=32).selectExpr(
            "id AS key", "1 AS version"
        ),
    )
    initial_files = set(warehouse.read("table").inputFiles())
    merge(
        warehouse, spark.range(0, 20_000, 200).selectExpr("id AS key", "2 AS version")
    )
    assert len(initial_files) == 32 and initial_files < set(
        warehouse.read("table").inputFiles()
    )
    assert warehouse.snapshot().stored_rows("table") == 20_100
    assert_rows_equal(
        warehouse.read("table").groupBy("version").count(), [(1, 19_900), (2, 100)]
    )


def test_repeated_merges_trigger_compaction(spark, warehouse):
    sum_rule = MergeRule(["key"], totals={"n": "sum(n)"}, keep_if="n <> 0")
    for batch_id in range(MAX_SMALL_PARTS + 4):
        merge(
            warehouse,
            make_df(spark, "key int, n bigint", [(1, 1), (2, (-1) ** batch_id)]),
            sum_rule,
        )
    assert_rows_equal(warehouse.read("table"), [(1, MAX_SMALL_PARTS + 4)])
    assert len(warehouse.snapshot().parts("table")) <= 5


def test_compaction_bounds_part_count_and_write_amplification():
    parts, rows_rewritten = {}, 0
    for batch_id in range(10_000):
        parts[f"batch {batch_id}"] = 100
        if parts_to_compact := select_parts_to_compact(parts):
            parts[f"fold {batch_id}"] = sum(map(parts.pop, parts_to_compact))
            rows_rewritten += parts[f"fold {batch_id}"]
        assert len(parts) <= MAX_SMALL_PARTS
    assert rows_rewritten < 10 * sum(parts.values())


def test_append_during_compaction_does_not_lose_or_duplicate_rows(spark, warehouse):
    for start in range(0, 30, 10):
        append(warehouse, spark.range(start, start + 10, numPartitions=2))
    with warehouse.transaction() as compaction:
        assert upkeep.compact_small_files(compaction, "table") == (6, 1)
        append(warehouse, spark.range(30, 40, numPartitions=2))
    with warehouse.transaction() as slow_load:
        slow_load.append("table", spark.range(40, 50, numPartitions=1))
        assert upkeep.compact(warehouse, "table") == (3, 1)
    assert_rows_equal(warehouse.read("table"), zip(range(50)))
    assert (
        len(warehouse.read("table").inputFiles()) == 2
        and warehouse.unused_folders() == []
    )
    assert upkeep.compact(warehouse, "table", target_bytes=10) == (2, 2)


def test_compaction_does_not_restore_overwritten_rows(spark, warehouse):
    append(warehouse, spark.range(0, 10, numPartitions=2))
    with pytest.raises(CommitError), warehouse.transaction() as compaction:
        upkeep.compact_small_files(compaction, "table")
        warehouse.publish("table", spark.range(3))
    assert_rows_equal(warehouse.read("table"), zip(range(3)))


def test_combine_duplicates_only_skips_unique_keys(spark):
    def sum_and_negate(df):
        return df.groupBy("key").agg((-F.sum("n")).alias("n"))

    df = make_df(
        spark, "key int, n bigint", [(1, 1), (2, 1), (2, 5), (None, 3), (None, 4)]
    )
    assert_rows_equal(
        combine_duplicates_only(sum_and_negate, ["key"])(df),
        [(1, 1), (2, -6), (None, -7)],
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    (tmp_path / "someone_elses").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )
            get_scratch_dir(spark).remove()
    assert list(Path(tmp_path).iterdir()) == [tmp_path / "someone_elses"]


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    existing_df = materialize(spark.range(3))
    initial_entries = get_scratch_dir(spark).names()
    with pytest.raises(ZeroDivisionError), scratch_scope():
        materialize(existing_df).count() / 0
    assert (
        get_scratch_dir(spark).names() == initial_entries and existing_df.count() == 3
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(SidelinedError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_dir(cluster_session)


def test_compaction_does_not_shuffle_rows(spark, warehouse):
    for start in range(0, 300, 100):
        append(warehouse, spark.range(start, start + 100, numPartitions=1))
    with warehouse.transaction() as compaction:
        compaction.fold("table", compaction.parts("table"), files=2)
    compacted_df = warehouse.read("table")
    assert_rows_equal(compacted_df, zip(range(300)))
    assert len(compacted_df.inputFiles()) == 2
    assert (
        compacted_df.selectExpr("id div 100", "input_file_name()").distinct().count()
        == 3
    )


def test_compaction_writes_target_file_count_with_fewer_input_splits(spark, warehouse):
    append(warehouse, spark.range(0, 60, numPartitions=6))
    with settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ), warehouse.transaction() as compaction:
        compaction.fold("table", compaction.parts("table"), files=3)
    assert_rows_equal(warehouse.read("table"), zip(range(60)))
    assert len(warehouse.read("table").inputFiles()) == 3
