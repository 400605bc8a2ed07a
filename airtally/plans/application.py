"""Queries that run the streaming application and its five metrics over the stored topic records."""

from bisect import bisect_right
from collections.abc import Collection
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from airtally.functions.times import epoch_micros
from airtally.jobs.migration import migrate_stores
from airtally.operators import deltas
from airtally.operators.common import sum_by_keys
from airtally.operators.offsets import PARTITION_KEYS
from airtally.operators.stored_results import pivot_counters, pivot_daily_counters
from airtally.operators.totals import cast_amount_for_report
from airtally.plans.inputs import dictionary
from airtally.plans.playback import BacklogPlayback, Playback, TopicPlayback
from airtally.plans.sql import counters_sql, statement, top_province_days_sql
from airtally.settings import METRICS_GROUP, RECORDS_PER_PARTITION
from airtally.sinks.reports import ReportStores
from airtally.sources.tables import read_table, table_path
from airtally.streaming import metrics
from airtally.streaming.app import OUTPUTS, RechargeApp
from airtally.streaming.reader import ConsumerGroupReader
from airtally.streaming.run import Run


def _build_app(
    spark: SparkSession,
    data_dir: str,
    playback: Playback,
    outputs: Collection[str],
    max_records: int | None = None,
) -> RechargeApp:
    """Build the application. Without a per-partition ``max_records`` limit, the playback determines batch size."""
    dictionary_path = table_path(data_dir, "province_lines")
    return RechargeApp(
        spark,
        dictionary_path,
        playback.output,
        outputs=outputs,
        records_per_partition=max_records,
    )


def _run_playback(
    app: RechargeApp, playback: TopicPlayback | BacklogPlayback
) -> ReportStores:
    playback.play(lambda run: app.start(playback.topics, run))
    return app.stores


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def recharge_stream_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming application and return the union of its final outputs."""
    playback = TopicPlayback(spark, data_dir)
    stores = _run_playback(
        _build_app(spark, data_dir, playback, OUTPUTS, RECORDS_PER_PARTITION), playback
    )
    counters = stores.counters.read()
    province_days = deltas.province_totals(stores.province_deltas.read())

    def label_output(name: str, df: DataFrame, bucket: str, *columns: str) -> DataFrame:
        return df.selectExpr(f"'{name}' AS output", f"{bucket} AS bucket", *columns)

    return _union_all(
        label_output(
            "daily",
            pivot_counters(counters, "day"),
            "day",
            "orders",
            "succeeded",
            "amount",
            "secs",
        ),
        label_output("minute", pivot_counters(counters, "minute"), "minute", "orders"),
        label_output(
            "hourly_failures",
            pivot_counters(counters, "hour"),
            "hour",
            "failed AS orders",
        ),
        label_output(
            "hourly_success",
            deltas.hourly_totals(stores.hourly_deltas.read()),
            "hour",
            "orders",
            "amount",
        ),
        label_output(
            "province_day", province_days, "day", "province", "orders", "succeeded"
        ),
        label_output(
            "top10",
            stores.ranking.read(),
            "day",
            "province",
            "orders",
            "succeeded",
            "success_rate",
        ),
    ).selectExpr(
        "output",
        "bucket",
        "province",
        "bigint(orders) AS orders",
        "bigint(succeeded) AS succeeded",
        "amount",
        "bigint(secs) AS secs",
        "success_rate",
    )


RECHARGE_STREAM_APP_SQL = statement(f"""
    SELECT 'daily' AS output, day AS bucket, NULL::varchar AS province, count(*) AS orders,
        sum(succeeded)::bigint AS succeeded, sum(amount)::double AS amount, sum(secs)::bigint AS secs,
        NULL::double AS success_rate
    FROM streamed_orders GROUP BY day
    UNION ALL SELECT 'minute', minute, NULL, count(*), NULL, NULL, NULL, NULL
    FROM streamed_orders GROUP BY minute
    UNION ALL SELECT 'hourly_failures', hour, NULL, count(*), NULL, NULL, NULL, NULL
    FROM streamed_orders WHERE succeeded = 0 GROUP BY hour
    UNION ALL SELECT 'hourly_success', hour, NULL, count(*), NULL, sum(fee), NULL, NULL
    FROM streamed_orders WHERE succeeded = 1 GROUP BY hour
    UNION ALL SELECT 'province_day', day, province, count(*), sum(succeeded)::bigint, NULL, NULL, NULL
    FROM streamed_orders GROUP BY day, province
    UNION ALL SELECT 'top10', day, province, orders, succeeded, NULL, NULL, success_rate
    FROM ({top_province_days_sql("streamed_orders")})
""")


def recharge_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the application from the migrated offsets and counters, and return the updated counters."""
    playback = TopicPlayback(spark, data_dir)
    app = _build_app(spark, data_dir, playback, ["counters"])
    migrate_stores(spark, data_dir, app.stores, ["saved_offsets", "stored_counters"])
    return _run_playback(app, playback).counters.read()


RECHARGE_STREAM_RESUME_SQL = statement(f"""
    SELECT metric, bucket, sum(value) AS value
    FROM ({counters_sql("unread_orders")} UNION ALL SELECT hash_name, hash_field, total FROM stored_counters)
    GROUP BY metric, bucket
""")


def recharge_stream_catch_up(
    spark: SparkSession,
    data_dir: str,
    records_per_partition: int = RECORDS_PER_PARTITION,
) -> DataFrame:
    """Process the backlog in size-limited batches and return offset ranges and totals per batch and partition."""
    playback = BacklogPlayback(spark, data_dir)
    app = _build_app(
        spark, data_dir, playback, ["counters", "batch_log"], records_per_partition
    )
    migrate_stores(spark, data_dir, app.stores, ["saved_offsets"])
    columns = (
        "from_offset",
        "until_offset",
        "records",
        "orders",
        "succeeded",
        "amount",
        "remaining",
    )
    return cast_amount_for_report(
        _run_playback(app, playback)
        .batch_log.read()
        .selectExpr("batch_id + 1 AS batch_no", *PARTITION_KEYS, *columns)
    )


RECHARGE_STREAM_CATCH_UP_SQL = statement("""
    SELECT (place - 1) // 10000 + 1 AS batch_no, topic, partition_no, min(record_offset) AS from_offset,
        max(record_offset) + 1 AS until_offset, count(*) AS records, count(*) FILTER (verdict = 'order') AS orders,
        count(*) FILTER (verdict = 'order' AND u.succeeded = 1) AS succeeded,
        coalesce(sum(u.amount) FILTER (verdict = 'order'), 0)::double AS amount, min(total - place) AS remaining
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS place,
            count(*) OVER (PARTITION BY topic, partition_no) AS total
        FROM unread) u
    GROUP BY 1, 2, 3
""")


def offset_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the metrics group's unread records and return each stored offset with its change type."""
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    playback = TopicPlayback(spark, data_dir)
    stores = ReportStores(spark, playback.output)
    migrate_stores(spark, data_dir, stores, ["saved_offsets"])
    reader = ConsumerGroupReader(stores, METRICS_GROUP, records_per_partition=None)
    playback.play(lambda run: reader.start(spark, playback.topics, run))
    return (
        stores.offsets.read()
        .join(
            saved_offsets.withColumnRenamed("next_offset", "before"),
            ["group_id", "topic_partition"],
            "left",
        )
        .selectExpr(
            *saved_offsets.columns,
            """CASE WHEN before IS NULL THEN 'inserted'
                    WHEN before < next_offset THEN 'updated'
                    ELSE 'kept'
               END AS change""",
        )
    )


OFFSET_COMMIT_SQL = statement("""
    SELECT group_id, topic_partition, coalesce(reached, s.next_offset) AS next_offset,
        CASE WHEN reached IS NULL THEN 'kept' WHEN s.next_offset IS NULL THEN 'inserted' ELSE 'updated' END AS change
    FROM saved_offsets s FULL JOIN (
        SELECT 'metrics' AS group_id, topic || '-' || partition_no AS topic_partition,
            max(record_offset) + 1 AS reached
        FROM unread GROUP BY topic, partition_no
    ) USING (group_id, topic_partition)
""")


def province_ranking_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore running totals from the province delta log, consume the unread records and return the top ten."""
    playback = TopicPlayback(spark, data_dir)
    app = _build_app(spark, data_dir, playback, ["province_deltas", "ranking"])
    migrate_stores(spark, data_dir, app.stores, ["saved_offsets", "province_deltas"])
    return _run_playback(app, playback).ranking.read()


PROVINCE_RANKING_RESTORE_SQL = statement(f"""
    WITH counted AS (
        SELECT province, times AS day, num, n AS succeeded FROM province_deltas
        UNION ALL SELECT province, day, 1, succeeded FROM unread_orders
    ) {top_province_days_sql("counted", orders="num")}
""")


def recharge_stream_crash_recovery(
    spark: SparkSession, data_dir: str, crash_in_batch: int = 1
) -> DataFrame:
    """Simulate a crash before an offset commit and return daily totals from every store after recovery.

    The checkpoint is also lost, so the application restarts from its offset store. The per-partition
    record limit is lowered if a small table would otherwise fit into fewer than three batches.
    """
    crash_message = (
        "recovery drill: stopping between a batch's outputs and its positions"
    )

    def inject_crash(batch_id: int) -> None:
        if batch_id == crash_in_batch:
            raise RuntimeError(crash_message)

    partition_counts = (
        read_table(spark, data_dir, "topic_records").groupBy(PARTITION_KEYS).count()
    )
    (max_records,) = partition_counts.selectExpr(
        f"least(ceil(max(count) / 3), {RECORDS_PER_PARTITION})"
    ).first()
    playback = BacklogPlayback(spark, data_dir)
    try:
        _build_app(spark, data_dir, playback, OUTPUTS, max_records).start(
            playback.topics, playback.run, inject_crash
        ).awaitTermination()
    except StreamingQueryException as exc:
        if crash_message not in str(exc):
            raise
        recovery_run = playback.run.branch("after-crash")
        _build_app(spark, data_dir, playback, OUTPUTS, max_records).start(
            playback.topics, recovery_run
        ).awaitTermination()

    stores = ReportStores(spark, playback.output)
    all_deltas = _union_all(
        stores.province_deltas.read().selectExpr("times AS day", "num"),
        stores.hourly_deltas.read().selectExpr(
            "left(times, 8) AS day", "order_sum", "order_moneys"
        ),
    )
    return (
        pivot_daily_counters(stores.counters.read())
        .join(
            sum_by_keys(all_deltas, ["day"], "num", "order_sum", "order_moneys"),
            "day",
            "full",
        )
        .fillna(0)
        .selectExpr(
            "day",
            "bigint(up_orders) AS orders",
            "moneys AS amount",
            "bigint(up_mint_orders) AS minute_orders",
            "bigint(up_f_h_orders) AS failed",
            "num AS province_orders",
            "order_sum AS hourly_succeeded",
            "double(order_moneys) AS hourly_amount",
        )
    )


RECHARGE_STREAM_CRASH_RECOVERY_SQL = statement("""
    SELECT day, count(*) AS orders, sum(o.amount)::double AS amount, count(*) AS minute_orders,
        sum(1 - succeeded)::bigint AS failed, count(*) AS province_orders,
        sum(succeeded)::bigint AS hourly_succeeded, sum(o.amount)::double AS hourly_amount
    FROM streamed_orders o GROUP BY day
""")


def _run_counter_stream(spark: SparkSession, data_dir: str, bucket: str) -> DataFrame:
    playback = TopicPlayback(spark, data_dir)
    store = ReportStores(spark, playback.output).counters
    playback.play(lambda run: metrics.start_counters(playback.rows, bucket, store, run))
    return pivot_counters(store.read(), bucket)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily totals of orders, successes, amount and processing seconds."""
    return _run_counter_stream(spark, data_dir, "day").selectExpr(
        "day",
        "bigint(orders) AS orders",
        "bigint(succeeded) AS succeeded",
        "amount",
        "bigint(secs) AS secs",
    )


STREAM_DAILY_TOTALS_SQL = statement("""
    SELECT day, count(*) AS orders, sum(succeeded)::bigint AS succeeded, sum(amount)::double AS amount,
        sum(secs)::bigint AS secs
    FROM streamed_orders GROUP BY day
""")


def stream_minute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running nationwide count of orders per minute."""
    return _run_counter_stream(spark, data_dir, "minute").selectExpr(
        "minute", "bigint(orders) AS orders"
    )


STREAM_MINUTE_ORDERS_SQL = statement(
    "SELECT minute, count(*) AS orders FROM streamed_orders GROUP BY minute"
)


def stream_hourly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running nationwide count of failed orders per hour."""
    return _run_counter_stream(spark, data_dir, "hour").selectExpr(
        "hour", "bigint(failed) AS failed"
    )


STREAM_HOURLY_FAILURES_SQL = statement("""
    SELECT hour, count(*) AS failed FROM streamed_orders WHERE succeeded = 0 GROUP BY hour
""")


def stream_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed province deltas into order and success counts per province and day."""
    playback = TopicPlayback(spark, data_dir)
    stores = _run_playback(
        _build_app(spark, data_dir, playback, ["province_deltas"]), playback
    )
    return deltas.province_totals(stores.province_deltas.read())


def stream_hourly_success_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed hourly deltas into the count and amount of successful recharges per hour."""
    playback = TopicPlayback(spark, data_dir)
    stores = _run_playback(
        _build_app(spark, data_dir, playback, ["hourly_deltas"]), playback
    )
    return cast_amount_for_report(deltas.hourly_totals(stores.hourly_deltas.read()))


# SQL equivalents of the two queries above, excluding ``delta_rows`` because it depends on batch boundaries.
SUMMED_PROVINCE_LOG_SQL = statement("""
    SELECT province, day, count(*) AS orders, sum(succeeded)::bigint AS succeeded FROM streamed_orders GROUP BY ALL
""")

SUMMED_HOURLY_LOG_SQL = statement("""
    SELECT hour, count(*) AS orders, sum(fee)::double AS amount
    FROM streamed_orders WHERE succeeded = 1 GROUP BY hour
""")


def stream_province_day_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the top ten province-days by order count, with their success rates."""
    playback = TopicPlayback(spark, data_dir)
    snapshot = ReportStores(spark, playback.output).ranking
    province_names = dictionary(spark, data_dir)
    playback.play(
        lambda run: metrics.start_ranking(playback.rows, province_names, snapshot, run)
    )
    return snapshot.read()


STREAM_PROVINCE_DAY_TOP10_SQL = statement(top_province_days_sql("streamed_orders"))


def stream_dictionary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and successes per province and day, refreshing the dictionary without restarting the stream.

    Each version in ``province_versions`` takes effect between batches, once the stream reaches its ``valid_from``.
    """
    versions = read_table(spark, data_dir, "province_versions").withColumn(
        "saved", epoch_micros("valid_from")
    )
    version_times = sorted(
        timestamp for (timestamp,) in versions.select("saved").distinct().collect()
    )
    snapshots = [
        read_table(spark, data_dir, "province_lines"),
        *(versions.filter(f"saved = {timestamp}") for timestamp in version_times),
    ]
    playback = TopicPlayback(spark, data_dir, in_order=True, cuts=version_times)

    def get_current_snapshot() -> DataFrame:
        return snapshots[bisect_right(version_times, playback.deliveries.latest_start)]

    app = RechargeApp(
        spark,
        get_current_snapshot,
        playback.output,
        outputs=["province_deltas"],
        records_per_partition=None,
    )
    query = app.start(playback.topics, Run(playback.run.checkpoint, batch_seconds=0.02))
    try:
        for _ in playback.deliveries:
            # The first call may return early if a poll listed the input directory just before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    return deltas.province_totals(app.stores.province_deltas.read()).drop("delta_rows")


STREAM_DICTIONARY_REFRESH_SQL = statement("""
    WITH names AS (
        SELECT valid_from, regexp_extract(line_text, '^[^[:space:]]*') AS code,
            arg_max(regexp_extract(line_text, '[[:space:]]([^[:space:]]*)', 1), line_no) AS name
        FROM province_versions WHERE regexp_matches(line_text, '[[:space:]]') GROUP BY 1, 2
    ), dated AS (
        SELECT *, (SELECT max(valid_from) FROM province_versions WHERE valid_from <= broker_time) AS saved
        FROM streamed_orders
    )
    SELECT CASE WHEN saved IS NULL THEN province ELSE coalesce(name, '未知') END AS province, day,
        count(*) AS orders, sum(succeeded)::bigint AS succeeded
    FROM dated LEFT JOIN names ON valid_from = saved AND code = province_code GROUP BY 1, 2
""")
