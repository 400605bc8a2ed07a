"""Tests for batch jobs, including reruns and recovery from partial failures. Malformed lines are synthetic."""

import json
from datetime import datetime, timedelta

import pytest

from airtally.jobs import archive
from airtally.jobs.distinct_orders import SKETCH_BITS, OrderIdSketches
from airtally.jobs.minute_summary import MinuteSummary
from airtally.jobs.order_table import OrderTable
from airtally.jobs.redrive import Redrive
from airtally.jobs.restatement import DailyStatement, HourlyStatement
from airtally.operators.messages import (
    validate_messages,
    extract_dead_letters,
    parse_messages,
)
from airtally.plans.archive import (
    archive_daily_backfill,
    archive_replay,
    archive_sql_report,
)
from airtally.sinks.reports import ReportStores
from airtally.sources.json_archive import MAX_COLUMNS
from tests.builders import (
    NOON,
    at,
    fail,
    make_df,
    make_notifications_df,
    order,
    orders,
    make_payment_payload,
    make_records_df,
    write_lines,
    write_tables,
)
from tests.compare import collect_sorted_rows


def test_rebuild_of_order_table_and_quarantine_is_idempotent(spark, output):
    notifications_df = make_notifications_df(
        spark,
        [
            (NOON, payload)
            for payload in (
                order(),
                order(),
                make_payment_payload(),
                "{}",
                order(chargefee="x"),
            )
        ],
    )
    table = OrderTable(spark, output)
    for _ in range(2):
        table.rebuild(notifications_df)
    assert collect_sorted_rows(table.orders.read(["20240311"]).select("record_id")) == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        table.quarantine.read().select("record_id", "reason")
    ) == [(3, "missing_field"), (4, "bad_amount")]


def test_backfill_overwrites_only_days_in_input(spark, output, tmp_path):
    backfill = archive.DailyBackfill(spark, output)
    backfill.run(
        write_lines(tmp_path / "first.json", [order(), order(time=at(days=1))])
    )
    backfill.run(
        write_lines(
            tmp_path / "repaired.json", [order(), order(ok=False), "{bad", "{bad"]
        )
    )
    assert collect_sorted_rows(backfill.daily.read()) == [
        ("20240311", 2, 1, 10, 2),
        ("20240312", 1, 1, 10, 1),
    ]
    assert collect_sorted_rows(backfill.quarantine.read()) == [
        ("repaired.json", "{bad", "bad_json", 2)
    ]


def test_archive_view_infers_typed_column_for_every_key(spark, tmp_path):
    lines = [
        '{"provinceCode": 311, "relay": {"hops": [1, 2]}, "zone": 1, "cached": true, "a b": "OBJECT"}',
        '{"provinceCode": "0311", "zone": "east", "zone": "west", "ChargeFee": "7", "unset": null}',
        '{"cut": "off',
        " \t",
    ]
    path = write_lines(tmp_path / "archive.json", lines)
    sql = "SELECT provinceCode, relay:hops[1]::int, zone, cached, `a b`, ChargeFee_2, unset FROM archive"
    assert collect_sorted_rows(archive.run_sql(spark, path, sql)) == [
        (None,) * 7,
        ("0311", None, "west", None, None, "7", None),
        ("311", 2, "1", True, "OBJECT", None, None),
    ]
    assert "cut" not in spark.table("archive").columns


def test_archive_view_handles_unusual_keys_and_deep_nesting(spark, tmp_path):
    unusual_keys_line = json.dumps(
        {
            "orderId": "1",
            "a`b": 1,
            "a.b": 1.5,
            "": [],
            "id": 10**30,
            "\ud800": 1,
            "k": 1,
            "K": 2,
        }
    )
    nested_line = (
        '{"orderId": "2", "a.b": 2, "deep": ' + '{"a":' * 300 + "1" + "}" * 301
    )
    path = write_lines(tmp_path / "archive.json", [unusual_keys_line, nested_line])
    sql = "SELECT orderId, `a``b`, `a.b`, id, K, k_2, deep IS NULL FROM archive"
    assert collect_sorted_rows(archive.run_sql(spark, path, sql)) == [
        ("1", 1, 1.5, str(10**30), 2, 1, True),
        ("2", None, 2, None, None, None, False),
    ]
    assert len(spark.table("archive").collect()) == 2


def test_archive_view_caps_column_count_and_keeps_all_keys_queryable(spark, tmp_path):
    sparse_lines = [
        json.dumps({"zone": 1, **{f"key_{line_no}_{n}": n for n in range(10)}})
        for line_no in range(10_000)
    ]
    path = write_lines(
        tmp_path / "archive.json", [*sparse_lines, '{"twice": 1, "twice": [2]}']
    )
    sql = "SELECT max(key_9999_7), sum(zone), sum(size(other_keys)), max(other_keys['tw' || 'ice']) FROM archive"
    assert collect_sorted_rows(archive.run_sql(spark, path, sql)) == [
        (7, 10_000, 100_002 - MAX_COLUMNS, "[2]")
    ]
    assert len(spark.table("archive").columns) == 8 + MAX_COLUMNS + 1


def test_archive_queries_preserve_leading_byte_order_mark(spark, tmp_path):
    bom_lines = [f"\ufeff{order(str(i))}" for i in range(8)]
    data_dir = write_tables(
        tmp_path, 3, archive_lines=[("a.json", *line) for line in enumerate(bom_lines)]
    )
    assert collect_sorted_rows(archive_replay(spark, data_dir)) == [
        ("recharge", line) for line in bom_lines
    ]
    assert collect_sorted_rows(archive_sql_report(spark, data_dir))[0] == (
        "by_service",
        None,
        8,
    )
    assert archive_daily_backfill(spark, data_dir).isEmpty()


def test_redrive_writes_recovered_orders_once_and_keeps_unresolved_dead_letters(
    spark, output, monkeypatch
):
    monkeypatch.setattr("airtally.operators.prefixes.ROWS_PER_BLOCK", 2)
    payloads = [
        order("充1"),
        order("22"),
        order("23"),
        order("4", chargefee="x"),
        make_payment_payload("5"),
    ]
    archive_df = make_df(
        spark, "line_text string", zip([*payloads, payloads[0], payloads[0] + "}"])
    )
    truncated_payloads = [
        payloads[0][:-9],
        payloads[0][:-9],
        payloads[1][:50],
        payloads[3][:-1],
        payloads[4][:-1],
        "{",
        "{lost",
        None,
    ]
    job = Redrive(ReportStores(spark, output))
    job.quarantine.append(
        extract_dead_letters(
            validate_messages(
                parse_messages(make_records_df(spark, truncated_payloads))
            )
        )
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patch.setattr(job.quarantine, "rewrite", fail)
        job.run(archive_df)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            job.run(archive_df).select("record_offset", "candidates", "status")
        )
    ] == [
        *[(1, "order")] * 2,
        (2, "ambiguous"),
        (1, "still_bad"),
        (1, "other_service"),
        (5, "ambiguous"),
        *[(0, "unmatched")] * 2,
    ]
    assert collect_sorted_rows(
        job.orders.read(["20240311"]).select("record_offset", "order_id")
    ) == [(0, "充1"), (1, "充1")]
    unresolved = collect_sorted_rows(
        job.quarantine.read().select("record_offset", "payload")
    )
    assert unresolved == [
        (offset, truncated_payloads[offset]) for offset in (2, 3, 5, 6, 7)
    ]


def test_minute_summary_incremental_loads_are_disjoint_idempotent_and_single_pass(
    spark, output
):
    def to_epoch_micros(*timestamps: datetime) -> list[int]:
        return [
            (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
            for ts in timestamps
        ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    notifications_df = make_notifications_df(
        spark, [(at(days=day), order()) for day in (0, 2, 3, 4)]
    )
    summary = MinuteSummary(spark, output)
    summary.load(
        notifications_df.mapInArrow(count_rows, notifications_df.schema),
        to_epoch_micros(NOON, at(days=1), at(days=2)),
    )
    assert rows_read.value == 4
    for end_time in at(days=2), at(days=3), at(days=3), NOON:
        summary.load(notifications_df, to_epoch_micros(end_time))
    assert collect_sorted_rows(summary.read()) == [("202403111200", "311", 1, 3, 30, 3)]


def test_restatement_rewrites_only_affected_days_and_recovers_from_failure(
    spark, output, monkeypatch
):
    statement = DailyStatement(spark, output)
    statement.publish_history(orders(spark, [order(time=at(days=-1)), order()]))
    unaffected_dirs = statement.table.folders(["20240310"])
    late_records_df = make_records_df(spark, [order(ok=False), order(time=at(days=1))])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patch.setattr(statement.table, "merge", fail)
        statement.restate(late_records_df)
    for _ in range(2):
        statement.restate(late_records_df)
    assert collect_sorted_rows(
        statement.read().select("day", "orders", "added_orders", "change")
    ) == [
        ("20240310", 1, 0, "kept"),
        ("20240311", 2, 1, "restated"),
        ("20240312", 1, 1, "new"),
    ]
    assert statement.table.folders(["20240310"]) == unaffected_dirs


def test_hourly_statement_merges_each_unconsumed_record_once(spark, output):
    statement = HourlyStatement(spark, output)
    statement.open_with(
        make_df(
            spark,
            "hour string, orders bigint, amount double, delta_rows bigint",
            [("2024031112", 5, 0.125, 2)],
        ),
        make_df(
            spark, "topic_partition string, next_offset bigint", [("top-ups-0", 1)]
        ),
    )
    statement.merge(make_records_df(spark, [order()] * 2))
    statement.merge(make_records_df(spark, [order()] * 3))
    assert collect_sorted_rows(statement.read()) == [
        ("2024031112", 7, 20.125, "updated")
    ]


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, output):
    def make_order_ids_df(day: str, start_id: int):
        range_df = spark.range(start_id, start_id + 200_000)
        return range_df.selectExpr(
            "'North' AS province", f"'{day}' AS day", "id AS order_id"
        )

    sketches = OrderIdSketches(spark, output)
    sketches.add(make_order_ids_df("20240229", 0))
    sketches.add(
        make_order_ids_df("20240229", 0)
        .union(make_order_ids_df("20240306", 100_000))
        .union(make_order_ids_df("20240307", 100_000))
    )
    assert [row[2:] for row in collect_sorted_rows(sketches.estimates())] == [
        pytest.approx((200_000, weekly_count), rel=0.03)
        for weekly_count in (200_000, 300_000, 200_000)
    ]
    assert all(
        len(row.sketch) < 2**SKETCH_BITS + 100
        for row in sketches.table.read().collect()
    )
