"""Tests for replaying stored tables through streaming jobs."""

import pytest

from airtally.plans.application import (
    recharge_stream_catch_up,
    recharge_stream_crash_recovery,
)
from airtally.plans.catalog import QUERIES, sql_of
from airtally.plans.playback import TopicPlayback
from airtally.sources.tables import table_path
from airtally.streaming.app import RechargeApp
from tests.builders import at, order, write_tables
from tests.compare import assert_same_result, query_duckdb, collect_sorted_rows

RECORDS = [("top-ups", 0, offset, at(minutes=offset), order()) for offset in range(6)]


def collect_batch_offsets(playback: TopicPlayback) -> list[list[list[int]]]:
    """Run the playback and return record offsets grouped by stream run, then by micro-batch."""
    offsets_by_run = []

    def record_offsets(batch_df, change):
        offsets_by_run[-1].append(
            [
                offset
                for (offset,) in collect_sorted_rows(batch_df.select("record_offset"))
            ]
        )

    def start_query(run):
        offsets_by_run.append([])
        return run.each_batch(playback.rows, record_offsets)

    playback.play(start_query)
    return offsets_by_run


@pytest.mark.parametrize(
    ("files", "in_order", "in_place", "expected"),
    [
        (1, False, False, [[0, 1, 2], [3, 4, 5]]),
        (2, False, True, [[0, 2, 4], [1, 3, 5]]),
        (3, False, True, [[0, 3], [1, 2, 4, 5]]),
        (2, True, False, [[0, 1, 2], [3, 4, 5]]),
    ],
)
def test_playback_always_restarts_and_copies_table_only_when_needed(
    spark, tmp_path, files, in_order, in_place, expected
):
    data_dir = write_tables(tmp_path, files, topic_records=RECORDS)
    playback = TopicPlayback(spark, data_dir, in_order=in_order)
    assert [
        sorted(sum(batches, [])) for batches in collect_batch_offsets(playback)
    ] == expected
    assert (playback.topics.path == table_path(data_dir, "topic_records")) == in_place


def test_ordered_playback_bounds_batch_size_with_skewed_timestamps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airtally.plans.playback.RECORDS_PER_CORE_AND_BATCH", 50)
    skewed_records = [
        ("top-ups", 0, offset, at(microseconds=offset**4), None)
        for offset in range(1_000)
    ]
    batches = sum(
        collect_batch_offsets(
            TopicPlayback(
                spark,
                write_tables(tmp_path, 3, topic_records=skewed_records),
                in_order=True,
            )
        ),
        [],
    )
    assert sum(batches, []) == list(range(1_000))
    assert max(map(len, batches)) <= 50 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "name", ["stream_dedup_orders", "stream_closed_minutes", "stream_retry_storms"]
)
def test_order_sensitive_jobs_match_reference_across_many_batches(
    spark, sample_data, monkeypatch, name
):
    monkeypatch.setattr("airtally.plans.playback.RECORDS_PER_CORE_AND_BATCH", 250)
    assert_same_result(
        QUERIES[name](spark, sample_data).toArrow(),
        query_duckdb(sample_data, sql_of(name)),
    )


def test_backlog_is_processed_in_offset_order_across_blocks(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr("airtally.operators.offsets.OFFSETS_PER_BLOCK", 16)
    expected = query_duckdb(
        awkward_data, sql_of("recharge_stream_catch_up").replace("// 10000", "// 70")
    )
    assert max(expected["batch_no"].to_pylist()) > 2
    assert_same_result(
        recharge_stream_catch_up(
            spark, awkward_data, records_per_partition=70
        ).toArrow(),
        expected,
    )


def test_crash_recovery_query_fails_once_then_recovers(spark, tmp_path, monkeypatch):
    queries = []
    original_start = RechargeApp.start

    def spy_start(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(RechargeApp, "start", spy_start)
    metrics_df = recharge_stream_crash_recovery(
        spark, write_tables(tmp_path, topic_records=RECORDS)
    )
    assert [query.exception() is not None for query in queries] == [True, False]
    assert collect_sorted_rows(metrics_df) == [("20240311", 6, 60, 6, 0, 6, 6, 60)]
