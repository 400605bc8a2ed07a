"""Batch-by-batch tests for the smaller streaming jobs, restarting before each batch. Malformed data is synthetic."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, udf

from airtally.operators.common import COPIES_PER_PIECE
from airtally.operators.messages import extract_orders_from_json
from airtally.sinks.counters import CounterStore
from airtally.sinks.reports import ReportStores
from airtally.sinks.table import Table
from airtally.sources.text_files import stream_lines
from airtally.streaming import metrics
from airtally.streaming.alerts import FailureAlerts
from airtally.streaming.closed_minutes import ClosedMinutes
from airtally.streaming.dedup import UniqueDailyTotals, deduplicate_keep_first
from airtally.streaming.goods import GoodsRevenue, HeavyHitterGoods
from airtally.streaming.landing import DeadLetters, LandedOrders
from airtally.streaming.order_status import OrderStatus
from airtally.streaming.payment_events import (
    EVENT_SCHEMA,
    Reach,
    hour_bucket,
    extract_payment_events,
)
from airtally.streaming.payment_waits import PaymentWaits, find_join_candidates
from airtally.streaming.run import Run, large_state_conf, await_termination
from airtally.streaming.storms import RetryStorms
from airtally.streaming.unanswered_payments import UnansweredPayments
from tests.builders import (
    NOON,
    at,
    catch_up,
    format_compact_timestamp,
    dictionary,
    as_live_run,
    order,
    orders,
    make_payment_payload,
    make_records_df,
    running,
    write_lines,
)
from tests.compare import get_physical_plan, collect_sorted_rows


def delete_last_commit(run: Run) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch's outputs were written."""
    for commits_dir in Path(run.checkpoint).rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, topic, run):
    """Return a function that runs a job on one new batch. With ``crash``, the job then reprocesses that batch."""

    def run_batch(start_query, *messages, crash=False):
        topic.send(*messages)
        await_termination(start_query(topic.source.stream(spark), run))
        if crash:
            delete_last_commit(run)
            await_termination(start_query(topic.source.stream(spark), run))

    return run_batch


def test_late_order_increments_its_event_time_counter(spark, output, feed):
    store = CounterStore(spark, output)

    def start_query(records_df, run):
        return metrics.start_counters(records_df, "minute", store, run)

    feed(start_query, order(), order(time=at(days=60)))
    feed(start_query, order(), crash=True)
    assert collect_sorted_rows(store.read().drop("metric")) == [
        ("202403111200", 2),
        ("202405101200", 1),
    ]


def test_province_day_reenters_top_ten_with_cumulative_totals(spark, output, feed):
    snapshot = ReportStores(spark, output).ranking

    def start_query(records_df, run):
        return metrics.start_ranking(
            records_df, dictionary(spark, "311 North"), snapshot, run
        )

    feed(
        start_query,
        order(ok=False),
        *[order(time=at(days=day)) for day in range(1, 11)] * 2,
    )
    assert snapshot.read().filter("day = '20240311'").isEmpty()
    feed(start_query, order(), order(), crash=True)
    top_rows = collect_sorted_rows(snapshot.read())
    assert len(top_rows) == 10 and top_rows[0] == (1, "North", "20240311", 3, 2, 2 / 3)


def test_orders_are_written_exactly_once_to_their_day_partition(spark, output, feed):
    job = LandedOrders(spark, output)
    feed(job.start, order(), make_payment_payload())
    feed(job.start, order(), order(time=at(days=-3)), crash=True)
    assert collect_sorted_rows(job.read().select("record_offset", "day")) == [
        (0, "20240311"),
        (2, "20240311"),
        (3, "20240308"),
    ]
    assert Path(output, "day=20240308").is_dir()


def test_dead_letters_are_written_exactly_once_with_raw_payload(spark, output, feed):
    job = DeadLetters(spark, output)
    feed(job.start, None, order(), " {bad\n", crash=True)
    assert collect_sorted_rows(job.read()) == [
        ("top-ups", 0, 0, None, "bad_json"),
        ("top-ups", 0, 2, " {bad\n", "bad_json"),
    ]


def test_deduplication_keeps_first_occurrence_of_each_order(spark, output, feed):
    job = UniqueDailyTotals(spark, output)
    feed(
        job.start,
        order(chargefee="x"),
        (at(seconds=2), order(chargefee="7")),
        (at(seconds=1), order(chargefee="5")),
    )
    retry = order(time=at(minutes=1), chargefee="20")
    feed(
        job.start, (at(days=90), order(chargefee="9")), (at(days=90), retry), crash=True
    )
    assert collect_sorted_rows(job.read()) == [("20240311", 2, 2, 25)]


def test_batch_is_recomputed_identically_after_losing_cached_blocks(spark, feed):
    batch_results = []

    def unpersist_and_collect(deduplicated_df, write_id):
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        assert cached_rdds
        for rdd in cached_rdds:
            rdd.unpersist(True)
        batch_results.append(collect_sorted_rows(deduplicated_df.select("amount")))

    def start_query(records_df, run):
        with large_state_conf(spark):
            return run.each_update(
                deduplicate_keep_first(extract_orders_from_json(records_df)),
                unpersist_and_collect,
            )

    feed(start_query, order("1", chargefee="1"))
    feed(start_query, order("1", chargefee="9"), order("2", chargefee="2"))
    assert batch_results == [[(1,)], [(2,)]]


def test_duplicate_is_counted_again_after_state_expires(spark, output, feed):
    job = UniqueDailyTotals(spark, output, memory="1 day")
    feed(job.start, order(), order())
    feed(job.start, (at(hours=5), order()), (at(days=3), order("2", at(days=3))))
    feed(job.start, (at(days=3), order()))
    assert collect_sorted_rows(job.read()) == [
        ("20240311", 2, 2, 20),
        ("20240314", 1, 1, 10),
    ]


def test_older_notification_does_not_overwrite_newer_status(spark, output, feed):
    job = OrderStatus(spark, output)
    for _ in range(2):
        job.load_history(
            orders(spark, [order("a", ms=5000, ok=False), order("b", ok=False)])
        )
    feed(job.start, order("a", ms=4000), order("b"), crash=True)
    assert collect_sorted_rows(
        job.read().select("order_id", "succeeded", "messages")
    ) == [("a", 0, 2), ("b", 1, 2)]


def test_unchanged_orders_are_not_shuffled_and_recent_updates_are_compacted(
    spark, output, feed
):
    job = OrderStatus(spark, output, fold_rows=2)
    job.load_history(orders(spark, [order("a"), order("b")]))
    feed(job.start, order("a"))
    unchanged_plan, _ = get_physical_plan(job.read()).split("Aggregate", 1)
    assert (
        "BroadcastHashJoin" in unchanged_plan
        and "hashpartitioning" not in unchanged_plan
    )
    feed(job.start, order("c"), crash=True)
    assert collect_sorted_rows(job.read().select("order_id", "messages")) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert not job.table.folders(["recent"])


def test_large_history_is_compacted_only_at_ratio_threshold_or_on_demand(
    spark, output, feed
):
    job = OrderStatus(spark, output, fold_rows=1, fold_share=0.25)
    job.load_history(orders(spark, [order(str(number)) for number in range(12)]))
    history_dirs = job.table.folders(["settled"])
    feed(job.start, order("0"), order("new"))
    assert job.table.folders(["settled"]) == history_dirs
    job.fold()
    assert job.table.read(["settled"]).count() == 13
    feed(job.start, order("0"), order("1"), order("new"))
    assert not job.table.folders(["recent"])
    assert collect_sorted_rows(
        job.read().filter("messages > 1").select("order_id", "messages")
    ) == [("0", 3), ("1", 2), ("new", 2)]


def test_minute_window_is_emitted_once_on_close_and_evicted_from_state(
    spark, output, topic, run, feed
):
    job = ClosedMinutes(spark, output)
    feed(
        job.start,
        order(),
        order("wrong clock", at(days=5000)),
        (at(minutes=10), order(time=at(minutes=10))),
    )
    assert job.read().isEmpty()

    close_time = at(minutes=11)
    messages = (
        (at(minutes=10), order(ok=False)),
        (close_time, order("slow")),
        (close_time, order(time=close_time)),
    )
    feed(job.start, *messages, crash=True)
    topic.send(order("lagging partition"))
    query = job.start(topic.source.stream(spark), run)
    await_termination(query)
    assert collect_sorted_rows(job.read()) == [("202403111200", 2, 1, 10)]
    assert job.minutes.read(["open"]).count() == 2
    assert collect_sorted_rows(job.untimely.read().select("order_id", "reason")) == [
        ("lagging partition", "missed"),
        ("slow", "late"),
        ("wrong clock", "future"),
    ]
    assert query._jsq.explainInternal(False).count("from_json(") == 1


def test_late_successes_retract_alert(spark, output, feed):
    job = FailureAlerts(spark, output, dictionary(spark, "311 North"))
    feed(job.start, *[order(ok=False)] * 3)
    assert collect_sorted_rows(job.read()) == [
        ("North", at(minutes=start), 3, 3, 1) for start in range(-4, 1)
    ]
    feed(job.start, *[order(time=at(minutes=1))] * 4, crash=True)
    assert collect_sorted_rows(job.read()) == [("North", at(minutes=-4), 3, 3, 1)]


def test_retry_storm_spans_batches_and_ends_after_gap_over_five_minutes(
    spark, output, feed
):
    job = RetryStorms(spark, output)
    feed(job.start, order(), (at(minutes=5), order(ok=False)))
    assert job.read().isEmpty()
    arrival_times = [
        at(minutes=10),
        at(minutes=15, milliseconds=1),
        at(hours=2),
        at(hours=2),
        at(hours=2),
    ]
    feed(job.start, *[(time, order()) for time in arrival_times], crash=True)
    assert collect_sorted_rows(job.read()) == [
        ("1", NOON, at(minutes=10), 3, 1),
        ("1", at(hours=2), at(hours=2), 3, 0),
    ]


def test_longer_grace_period_tolerates_lagging_partition(spark, output, feed):
    job = RetryStorms(spark, output, grace_seconds=7_200)
    feed(job.start, order(), order(), (at(hours=1), order("other")))
    feed(job.start, (at(minutes=1), order()))
    assert collect_sorted_rows(job.read()) == [("1", NOON, at(minutes=1), 3, 0)]


def test_joined_pairs_are_appended_once_regardless_of_arrival_order(
    spark, output, feed
):
    job = PaymentWaits(spark, output)
    night = at(hours=11, minutes=50)
    feed(
        job.start,
        make_payment_payload("a", night),
        order("b"),
        make_payment_payload("c"),
    )
    too_late = order("c", ms=900_001)
    too_early = order("c", ms=-1)
    feed(
        job.start,
        order("a", night, ms=900_000),
        make_payment_payload("b"),
        make_payment_payload("b"),
        too_late,
        too_early,
        crash=True,
    )
    assert collect_sorted_rows(job.read()) == [
        ("a", night, format_compact_timestamp(night), 1, 900_000),
        *[("b", NOON, format_compact_timestamp(NOON), 1, 1000)] * 2,
    ]


def test_overdue_payment_is_listed_until_late_notification_arrives(spark, output, feed):
    job = UnansweredPayments(spark, output)
    feed(
        job.start,
        make_payment_payload("a"),
        make_payment_payload("b"),
        (at(minutes=15), "{bad"),
    )
    assert job.read().isEmpty() and job.read_pending().count() == 2
    feed(job.start, (at(minutes=16), make_payment_payload("b")), crash=True)
    assert collect_sorted_rows(job.read()) == [
        ("a", NOON, at(minutes=15), 1),
        ("b", NOON, at(minutes=15), 2),
    ]
    feed(job.start, (at(days=9), order("b", ok=False)))
    assert collect_sorted_rows(job.read()) == [("a", NOON, at(minutes=15), 1)]


def test_live_stream_processes_late_notification_in_its_arrival_batch(
    spark, output, topic, run
):
    waits = PaymentWaits(spark, f"{output}/waits")
    unanswered = UnansweredPayments(spark, f"{output}/unanswered")
    with (
        running(
            waits.start(topic.source.stream(spark), as_live_run(run.branch("waits")))
        ) as waits_query,
        running(
            unanswered.start(
                topic.source.stream(spark), as_live_run(run.branch("unanswered"))
            )
        ) as unanswered_query,
    ):
        topic.send_to(
            unanswered_query,
            make_payment_payload("late"),
            (at(minutes=15, seconds=1), "{bad"),
        )
        assert unanswered.read().count() == 1
        topic.send_to(unanswered_query, (at(minutes=16), order("late")))
        catch_up(waits_query)
    assert unanswered.read().isEmpty()
    assert collect_sorted_rows(waits.read().select("order_id", "wait_ms")) == [
        ("late", 1000)
    ]


def test_batch_reads_only_hour_partitions_near_its_events(spark, output):
    def make_events_df(*times):
        return extract_payment_events(
            make_records_df(spark, [make_payment_payload(time=time) for time in times])
        )

    history = Table(spark, output, f"{EVENT_SCHEMA}, hour string", "hour")
    history.append(
        make_events_df(*[at(minutes=15 * slot) for slot in range(40)]).withColumn(
            "hour", hour_bucket("time")
        )
    )
    in_range_df = Reach.of(make_events_df(at(minutes=20), at(hours=9))).read(
        history, "time"
    )
    assert in_range_df.count() == 6 and len(in_range_df.inputFiles()) == 3


def test_skewed_join_key_is_split_across_tasks(spark, output, feed):
    times = [at(milliseconds=step) for step in range(1_500)]
    job = PaymentWaits(spark, output)
    feed(
        job.start,
        *[make_payment_payload("probe", time) for time in times],
        *[order("probe", time, ms=2_000) for time in times],
    )
    files_df = job.read().select(input_file_name().alias("file"))
    rows_per_task = [
        count for _, count in collect_sorted_rows(files_df.groupBy("file").count())
    ]
    assert sum(rows_per_task) == job.read().distinct().count() == 2_250_000
    assert max(rows_per_task) < 2_250_000 / 2


@pytest.mark.parametrize("payments_first", [True, False])
def test_skewed_join_key_is_split_regardless_of_batch_order(
    spark, output, feed, payments_first
):
    times = [at(milliseconds=step) for step in range(1_500)]
    join_sides = [
        [make_payment_payload("probe", time) for time in times],
        [order("probe", time, ms=2_000) for time in times],
    ]
    job = PaymentWaits(spark, output)
    for messages in join_sides if payments_first else reversed(join_sides):
        feed(job.start, *messages)
    rows_per_task = [
        count
        for _, count in collect_sorted_rows(
            job.read().groupBy(input_file_name()).count()
        )
    ]
    assert sum(rows_per_task) == job.read().distinct().count() == 2_250_000
    assert max(rows_per_task) < 2_250_000 / 2


def test_heavily_duplicated_pair_is_split_across_tasks(spark, output, feed):
    job = PaymentWaits(spark, output)
    feed(job.start, *[make_payment_payload("resent")] * COPIES_PER_PIECE)
    feed(job.start, *[order("resent")] * 30)
    rows_per_task = [
        count
        for _, count in collect_sorted_rows(
            job.read().groupBy(input_file_name()).count()
        )
    ]
    assert sum(rows_per_task) == 30 * COPIES_PER_PIECE
    assert max(rows_per_task) < 15 * COPIES_PER_PIECE


def test_batch_scans_and_joins_event_history_once(spark, output, feed, monkeypatch):
    job = PaymentWaits(spark, output)
    feed(job.start, make_payment_payload("a"), order("b"), make_payment_payload("c"))
    original_read = Reach.read
    original_append = Table.append
    rows_read = spark.sparkContext.accumulator(0)
    plans = []

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    def capture_plan_and_append(table, df, write_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_append(table, df, write_id)

    monkeypatch.setattr(
        Reach,
        "read",
        lambda *args: original_read(*args).filter(count_row.asNondeterministic()()),
    )
    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    feed(job.start, order("a"), make_payment_payload("b"))
    assert (
        rows_read.value,
        "".join(plans).count("Join Inner"),
        job.read().count(),
    ) == (3, 1, 2)


def test_event_history_is_filtered_to_join_candidates(spark):
    def make_events_df(*messages):
        return extract_payment_events(make_records_df(spark, messages))

    window_ms = 900_000
    matching = [
        order("a"),
        order("a", ms=window_ms),
        make_payment_payload("b"),
        make_payment_payload("b", at(minutes=-1)),
    ]
    non_matching = [
        order("c"),
        make_payment_payload("a"),
        order("a", ms=-1),
        order("a", ms=2 * window_ms),
        make_payment_payload("b", at(minutes=15)),
    ]
    candidates_df = find_join_candidates(
        make_events_df(*matching, *non_matching),
        make_events_df(
            make_payment_payload("a"), make_payment_payload("a"), order("b")
        ),
    )
    expected_df = make_events_df(*matching)
    assert collect_sorted_rows(
        candidates_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_incremental_join_matches_batch_join_with_duplicates_and_edge_cases(
    spark, output, feed
):
    rng = random.Random(7)
    ids = ["a", "A", "a ", "", None]
    offsets_ms = [-900_000, -1, 0, 1, 899_999, 900_000, 900_001, 1_800_000]
    payments = [(rng.choice(ids), rng.choice(offsets_ms)) for _ in range(80)]
    notifications = [
        (rng.choice(ids), rng.choice(offsets_ms), rng.random() < 0.5) for _ in range(80)
    ]
    messages = [
        make_payment_payload(order_id, at(milliseconds=ms)) for order_id, ms in payments
    ]
    messages += [order(order_id, ms=ms, ok=ok) for order_id, ms, ok in notifications]
    rng.shuffle(messages)
    # Synthetic malformed messages, which form a batch with no valid events.
    malformed = [
        None,
        "",
        "{bad",
        order("a", chargefee="free"),
        order("a", requestId=None),
    ]

    job = PaymentWaits(spark, output)
    for batch in (messages[0::3], malformed, messages[1::3], messages[2::3]):
        feed(job.start, *batch)
    assert collect_sorted_rows(job.read()) == sorted(
        (
            order_id,
            at(milliseconds=start),
            format_compact_timestamp(NOON),
            int(ok),
            end - start,
        )
        for order_id, start in payments
        for other_id, end, ok in notifications
        if order_id is not None and order_id == other_id and 0 <= end - start <= 900_000
    )


def test_on_time_events_do_not_rewrite_older_unanswered_payment_partitions(
    spark, output, feed
):
    job = UnansweredPayments(spark, output)
    feed(
        job.start,
        make_payment_payload("old"),
        (at(hours=2), make_payment_payload("new", at(hours=2))),
        (at(hours=2, minutes=16), "{bad"),
    )
    assert job.read().count() == 2
    (original_dir,) = job.open.folders(["2024031112"])
    feed(job.start, (at(hours=2, minutes=17), order("new", at(hours=2), ms=600_000)))
    assert collect_sorted_rows(job.read().select("order_id")) == [("old",)]
    assert job.open.folders(["2024031112"]) == [original_dir]


def test_shop_log_is_ingested_once_and_malformed_lines_are_quarantined(
    spark, output, run, tmp_path
):
    log_dir = tmp_path / "logs"
    job = GoodsRevenue(spark, output)
    write_lines(log_dir / "monday.log", ["u t pen 1 2.5", "u t pen", "u t pen 1 free"])
    await_termination(job.start(stream_lines(spark, str(log_dir)), run))
    delete_last_commit(run)
    backdated_log = write_lines(
        log_dir / "old.log", ["u t pen 1 -1", "u t Pen 1 4 more"]
    )
    os.utime(backdated_log, (1, 1))
    await_termination(job.start(stream_lines(spark, str(log_dir)), run))
    assert collect_sorted_rows(job.read()) == [("Pen", 4, 4), ("pen", 1.5, 1.5)]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("monday.log", "u t pen", "short_line"),
        ("monday.log", "u t pen 1 free", "bad_amount"),
    ]


def test_heavy_hitters_are_found_when_cardinality_far_exceeds_counter_capacity(
    spark, output, run, tmp_path
):
    log_dir = tmp_path / "logs"
    job = HeavyHitterGoods(spark, output)
    for day in range(2):
        names = (
            ["heavy"] * 200
            + ["light"] * 99
            + [f"once-{day}-{number}" for number in range(19_701)]
        )
        write_lines(log_dir / f"{day}.log", [f"u t {name} 1 1" for name in names])
        await_termination(job.start(stream_lines(spark, str(log_dir)), run))
    assert collect_sorted_rows(job.read()) == [
        ("heavy", pytest.approx(400, abs=40), 40_000)
    ]
