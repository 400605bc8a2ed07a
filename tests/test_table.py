"""Tests for tables with atomic, idempotent writes."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from airtally.operators.common import sum_by_keys
from airtally.sinks.counters import CounterStore
from airtally.sinks.table import WriteId, KeyedTable, Table
from tests.builders import make_df
from tests.compare import collect_sorted_rows

SCHEMA = "day string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def per_day(counts):
    return sum_by_keys(counts, ["day"], "n")


def test_new_table_is_empty_with_declared_schema(spark, output):
    empty_df = Table(spark, output, SCHEMA).read()
    assert (
        empty_df.dtypes == [("day", "string"), ("n", "bigint")] and empty_df.isEmpty()
    )


def test_writes_are_idempotent_per_writer_across_runs(spark, output, rows):
    for n, write_id in enumerate(
        [
            WriteId("a", 0),
            WriteId("a", 1),
            WriteId("a", 1),
            WriteId("a", 0),
            WriteId("b", 0),
        ]
    ):
        Table(spark, output, SCHEMA).append(rows(("01", n)), write_id)
    assert collect_sorted_rows(Table(spark, output, SCHEMA).read()) == [
        ("01", 0),
        ("01", 1),
        ("01", 4),
    ]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, output, rows):
    table = Table(spark, output, SCHEMA, "day")
    table.append(rows(("01", 1), ("02", 2)))
    with pytest.raises(SparkRuntimeException, match="midway"):
        table.rewrite(
            lambda df: df.selectExpr("day", "if(n = 2, raise_error('midway'), 9) AS n"),
            WriteId("a"),
        )
    assert collect_sorted_rows(table.read()) == [("01", 1), ("02", 2)]
    table.replace(rows(("03", 3)), WriteId("a"))
    assert collect_sorted_rows(table.read()) == [("03", 3)]


def test_reads_have_snapshot_isolation(spark, output, rows):
    table = Table(spark, output, SCHEMA)
    table.replace(rows(("01", 1)))
    snapshot_df = table.read()
    table.replace(rows(("01", 2)))
    assert collect_sorted_rows(snapshot_df) == [("01", 1)]


def test_merge_rewrites_only_affected_partitions(spark, output, rows):
    table = Table(spark, output, SCHEMA, "day")
    table.merge(rows(("01", 1), ("02", 1), ("02", 1)), per_day)
    original_dirs = table.folders(["01"])
    table.merge(rows(("02", 5), ("03", 1)), per_day)
    assert collect_sorted_rows(table.read()) == [("01", 1), ("02", 7), ("03", 1)]
    assert collect_sorted_rows(table.read(["02", "04"])) == [("02", 7)]
    assert table.folders(["01"]) == original_dirs


def test_second_concurrent_writer_fails_to_commit(spark, output, rows):
    def transform_with_concurrent_write(existing_df):
        Table(spark, output, SCHEMA).append(rows(("01", 1)))
        return rows(("01", 2))

    with pytest.raises(FileExistsError):
        Table(spark, output, SCHEMA).rewrite(transform_with_concurrent_write)
    assert collect_sorted_rows(Table(spark, output, SCHEMA).read()) == [("01", 1)]


def test_small_directories_are_compacted_without_rewriting_larger_ones(
    spark, output, rows
):
    table = Table(spark, output, SCHEMA, most_folders=2)
    dir_history = []
    for n in range(9):
        table.append(rows(("01", n)))
        dir_history.append(set(table.folders()))
    assert [len(dirs) for dirs in dir_history] == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert dir_history[2] < dir_history[7]
    assert collect_sorted_rows(table.read()) == [("01", n) for n in range(9)]


def test_cleanup_removes_only_expired_directories_from_current_run(spark, output, rows):
    previous_run_table = Table(spark, output, SCHEMA, "day")
    previous_run_table.replace(rows(("01", 0)))
    (previous_run_dir,) = previous_run_table.folders()
    table = Table(spark, output, SCHEMA, "day", kept_versions=1)
    for n in 1, 2, 3, 4:
        table.replace(rows(("01", n), ("02", n)))
    assert Path(previous_run_dir).exists()
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/data").select("n").distinct()
    ) == [(0,), (3,), (4,)]
    assert len(list(Path(output, "data").iterdir())) == 3


def test_partition_overwrite_preserves_other_partitions_from_same_write(
    spark, output, rows
):
    table = Table(spark, output, SCHEMA, "day", kept_versions=0)
    table.append(rows(("01", 1), ("02", 1)))
    table.replace_parts(rows(("02", 2)))
    assert collect_sorted_rows(table.read()) == [("01", 1), ("02", 2)]


def test_keyed_table_returns_one_row_per_key_before_and_after_compaction(
    spark, output, rows
):
    table = KeyedTable(spark, output, SCHEMA, per_day, most_folders=2)
    for upsert_count in 1, 2, 3:
        table.upsert(rows(("01", 1), ("01", 1)))
        assert collect_sorted_rows(table.read()) == [("01", 2 * upsert_count)]
    assert len(table.folders()) == 1


def test_counters_support_increment_overwrite_and_special_characters_in_buckets(
    spark, output
):
    def make_counters_df(*values):
        return make_df(spark, "metric string, bucket string, value double", values)

    store = CounterStore(spark, output)
    for _ in range(2):
        store.open_with(
            make_counters_df(
                ("moneys", "20240311", 0.125),
                ("moneys", "../=%", 1),
                ("up_orders", "20240311", 7),
            )
        )
        store.add(
            make_counters_df(("moneys", "20240311", 2), ("moneys", "20240401", 3)),
            WriteId("a", 0),
        )
    store.put(make_counters_df(("up_orders", "20240311", 9)), WriteId("a", 1))
    assert collect_sorted_rows(store.read()) == [
        ("moneys", "../=%", 1),
        ("moneys", "20240311", 2.125),
        ("moneys", "20240401", 3),
        ("up_orders", "20240311", 9),
    ]
