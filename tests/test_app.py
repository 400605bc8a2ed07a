"""Tests for streaming application restarts, crash recovery and configuration changes. Malformed data is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from airtally.sinks.reports import ReportStores
from airtally.streaming.app import RechargeApp
from airtally.streaming.reader import ConsumerGroupReader
from airtally.streaming.run import Run, await_termination
from tests.builders import (
    at,
    fail,
    as_live_run,
    order,
    make_payment_payload,
    running,
    write_lines,
)
from tests.compare import collect_sorted_rows


def read_daily_order_counts(stores: ReportStores) -> list[tuple]:
    return collect_sorted_rows(
        stores.counters.read().filter("metric = 'up_orders'").drop("metric")
    )


@pytest.mark.parametrize("checkpoint", ["kept", "lost"])
@pytest.mark.parametrize(
    ("store", "write"),
    [("counters", "add"), ("ranking", "replace"), ("offsets", "append")],
)
def test_recovers_from_store_failure_without_data_loss_or_duplicates(
    spark, province_file, output, topic, run, store, write, checkpoint
):
    topic.send(order(), order(ok=False), make_payment_payload())
    await_termination(
        RechargeApp(spark, province_file, output).start(topic.source, run)
    )

    topic.send(order(), order(time=at(days=-40), provinceCode="7"), "{bad")
    failing_app = RechargeApp(spark, province_file, output)
    setattr(getattr(failing_app.stores, store), write, fail)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_termination(failing_app.start(topic.source, run))
    stores = ReportStores(spark, output)
    assert collect_sorted_rows(stores.offsets.read()) == [("metrics", "top-ups-0", 3)]

    restart_run = run if checkpoint == "kept" else run.branch("new")
    await_termination(
        RechargeApp(spark, province_file, output).start(topic.source, restart_run)
    )
    assert read_daily_order_counts(stores) == [("20240131", 1), ("20240311", 3)]
    assert collect_sorted_rows(
        stores.province_deltas.read().select("batch_id", "province", "num", "n")
    ) == [
        (0, "North", 2, 1),
        (1, "North", 1, 1),
        (1, "未知", 1, 1),
    ]
    assert collect_sorted_rows(
        stores.hourly_deltas.read().select(
            "batch_id", "times", "order_sum", "order_moneys"
        )
    ) == [
        (0, "2024031112", 1, 10),
        (1, "2024013112", 1, 10),
        (1, "2024031112", 1, 10),
    ]
    assert collect_sorted_rows(stores.ranking.read()) == [
        (1, "North", "20240311", 3, 2, 2 / 3),
        (2, "未知", "20240131", 1, 1, 1),
    ]
    assert collect_sorted_rows(
        stores.quarantine.read().select("record_offset", "payload", "reason")
    ) == [(5, "{bad", "bad_json")]
    assert collect_sorted_rows(stores.offsets.read()) == [("metrics", "top-ups-0", 6)]


def test_resumes_from_saved_offsets_without_checkpoint(
    spark, province_file, output, topic, run
):
    app = RechargeApp(spark, province_file, output)
    topic.send(order(), order())
    await_termination(app.start(topic.source, run.branch("lost")))
    topic.send(order(ok=False))
    await_termination(app.start(topic.source, run.branch("new")))
    await_termination(app.start(topic.source, run.branch("nothing-left")))
    assert read_daily_order_counts(app.stores) == [("20240311", 3)]
    assert collect_sorted_rows(app.stores.ranking.read()) == [
        (1, "North", "20240311", 3, 2, 2 / 3)
    ]


def test_batch_is_limited_to_ten_thousand_records_per_partition(
    spark, province_file, output, topic, run
):
    topic.send(*[order()] * 30_000)
    topic.send(*[order(time=at(hours=1))] * 10_001, partition=1)
    app = RechargeApp(spark, province_file, output, outputs=["hourly_deltas"])
    await_termination(app.start(topic.source, run))
    assert collect_sorted_rows(
        app.stores.hourly_deltas.read().select("times", "batch_id", "order_sum")
    ) == [
        *[("2024031112", batch_id, 10_000) for batch_id in range(3)],
        ("2024031113", 0, 10_000),
        ("2024031113", 1, 1),
    ]


@pytest.mark.parametrize("checkpoint", ["kept", "lost"])
def test_batch_log_resumes_after_crash_mid_backlog(
    spark, province_file, output, topic, run, checkpoint
):
    app = RechargeApp(
        spark,
        province_file,
        output,
        outputs=["counters", "batch_log"],
        records_per_partition=2,
    )
    topic.send(order(), None, order(), order(ok=False), order())
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_termination(
            app.start(
                topic.source,
                run,
                after_outputs=lambda batch_id: batch_id == 1 and fail(),
            )
        )
    await_termination(
        app.start(topic.source, run if checkpoint == "kept" else run.branch("new"))
    )
    assert collect_sorted_rows(
        app.stores.batch_log.read().drop("topic", "partition_no")
    ) == [
        (0, 0, 2, 2, 3, 1, 1, 10),
        (1, 2, 4, 2, 1, 2, 1, 10),
        (2, 4, 5, 1, 0, 1, 1, 10),
    ]
    assert read_daily_order_counts(app.stores) == [("20240311", 4)]


def test_batch_limit_can_change_between_crash_and_restart(
    spark, province_file, output, topic, run
):
    def make_app(limit: int) -> RechargeApp:
        return RechargeApp(
            spark,
            province_file,
            output,
            outputs=["batch_log"],
            records_per_partition=limit,
        )

    topic.send(*[order()] * 7)
    topic.send(order(), partition=1)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_termination(
            make_app(2).start(
                topic.source,
                run,
                after_outputs=lambda batch_id: batch_id == 1 and fail(),
            )
        )
    await_termination(make_app(5).start(topic.source, run))
    batch_log_df = (
        make_app(5)
        .stores.batch_log.read()
        .select("batch_id", "from_offset", "until_offset")
    )
    assert collect_sorted_rows(batch_log_df) == [
        (0, 0, 2),
        (0, 7, 8),
        (1, 2, 4),
        (2, 4, 7),
    ]


def test_offset_only_reader_prunes_payload_column(spark, output, topic, run):
    topic.send(order(), None)
    stores = ReportStores(spark, output)
    query = ConsumerGroupReader(stores, "a/b", records_per_partition=None).start(
        spark, topic.source, run
    )
    await_termination(query)
    assert (
        "record_offset" in (plan := query._jsq.explainInternal(False))
        and "payload" not in plan
    )
    assert collect_sorted_rows(stores.offsets.read()) == [("a/b", "top-ups-0", 2)]


def test_dictionary_update_applies_from_next_batch(
    spark, province_file, output, topic, run, tmp_path
):
    app = RechargeApp(spark, province_file, output, outputs=["province_deltas"])
    with running(app.start(topic.source, as_live_run(run))) as query:
        topic.send_to(query, order(), order(provinceCode="7"))
        write_lines(tmp_path / "provinces.txt", ["311 Renamed", "7 Added"])
        topic.send_to(query, order(), order(provinceCode="7"))
    deltas_df = app.stores.province_deltas.read().select("batch_id", "province")
    assert collect_sorted_rows(deltas_df) == [
        (0, "North"),
        (0, "未知"),
        (1, "Added"),
        (1, "Renamed"),
    ]


def test_run_defaults_to_ten_second_processing_time_trigger():
    assert Run("checkpoint") == Run("checkpoint", batch_seconds=10, catch_up=False)


@pytest.mark.parametrize(
    ("name", "complaint"), [("top10", "unknown"), ("ranking", "province_deltas")]
)
def test_rejects_unknown_outputs_and_missing_dependencies(
    spark, province_file, output, name, complaint
):
    with pytest.raises(ValueError, match=complaint):
        RechargeApp(spark, province_file, output, outputs=[name])
