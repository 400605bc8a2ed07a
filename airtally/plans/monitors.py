"""Streams that follow single orders and short stretches of time, played over the stored topic records."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.totals import cast_amount_for_report
from airtally.plans.inputs import dictionary, read_landed_orders
from airtally.plans.playback import TopicPlayback
from airtally.plans.sql import statement
from airtally.streaming.alerts import FailureAlerts
from airtally.streaming.closed_minutes import ClosedMinutes
from airtally.streaming.dedup import UniqueDailyTotals
from airtally.streaming.order_status import OrderStatus
from airtally.streaming.payment_waits import PaymentWaits
from airtally.streaming.storms import RetryStorms
from airtally.streaming.unanswered_payments import UnansweredPayments

_PAYMENTS_SQL = """payments AS (
        SELECT order_id, request_time AS pay_time, request_time + INTERVAL 15 MINUTES AS deadline
        FROM streamed WHERE lower(service_name) = 'payreq' AND order_id IS NOT NULL AND request_time IS NOT NULL
    )"""


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed orders into the landed history and return the latest record for each order ID."""
    playback = TopicPlayback(spark, data_dir)
    job = OrderStatus(spark, playback.output)
    job.load_history(read_landed_orders(spark, data_dir))
    return playback.result_of(job)


ORDER_STATUS_UPSERT_SQL = statement("""
    SELECT *, count(*) OVER (PARTITION BY order_id) AS messages
    FROM (SELECT order_id, request_id, province_code, succeeded, fee, notify_time FROM landed_orders
          UNION ALL SELECT order_id, request_id, province_code, succeeded, fee, notify_time FROM streamed_orders)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY notify_time DESC, succeeded DESC, request_id DESC, fee DESC, province_code DESC) = 1
""")


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals after deduplicating resent notifications, keeping the first arrival of each."""
    playback = TopicPlayback(spark, data_dir, in_order=True)
    return cast_amount_for_report(
        playback.result_of(UniqueDailyTotals(spark, playback.output))
    )


STREAM_DEDUP_ORDERS_SQL = statement("""
    SELECT day, count(*) AS orders, sum(succeeded)::bigint AS succeeded, sum(amount)::double AS amount
    FROM (
        SELECT * FROM streamed_orders QUALIFY row_number() OVER (
            PARTITION BY order_id, request_id ORDER BY broker_time, topic, partition_no, record_offset) = 1)
    GROUP BY day
""")


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final totals for each one-minute window closed by a ten-minute watermark."""
    playback = TopicPlayback(spark, data_dir, in_order=True)
    return cast_amount_for_report(
        playback.result_of(ClosedMinutes(spark, playback.output))
    )


STREAM_CLOSED_MINUTES_SQL = statement("""
    WITH on_time AS (
        SELECT * FROM streamed_orders
        WHERE broker_time BETWEEN request_time AND request_time + INTERVAL 10 MINUTES
    )
    SELECT minute, count(*) AS orders, sum(succeeded)::bigint AS succeeded, sum(amount)::double AS amount
    FROM on_time
    WHERE date_trunc('minute', request_time) + INTERVAL 11 MINUTES <= (SELECT max(request_time) FROM on_time)
    GROUP BY minute
""")


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute sliding windows where a province has at least three failures and a failure rate >= 50%."""
    playback = TopicPlayback(spark, data_dir)
    return playback.result_of(
        FailureAlerts(spark, playback.output, dictionary(spark, data_dir))
    )


STREAM_FAILURE_ALERTS_SQL = statement("""
    SELECT province, window_start, count(*) AS orders, sum(1 - succeeded)::bigint AS failed,
        avg(1 - succeeded) AS failure_rate
    FROM (
        SELECT province, succeeded,
            date_trunc('minute', request_time) - to_minutes(unnest(range(5))) AS window_start
        FROM streamed_orders)
    GROUP BY province, window_start HAVING failed >= 3 AND 2 * failed >= count(*)
""")


def stream_retry_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session windows (five-minute gap) with three or more notifications for the same order ID."""
    playback = TopicPlayback(spark, data_dir, in_order=True)
    return playback.result_of(RetryStorms(spark, playback.output))


STREAM_RETRY_STORMS_SQL = statement("""
    WITH marked AS (
        SELECT order_id, broker_time, succeeded,
            broker_time > lag(broker_time) OVER (PARTITION BY order_id ORDER BY broker_time)
                + INTERVAL 5 MINUTES AS opens
        FROM streamed_orders
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY broker_time) AS number FROM marked
    )
    SELECT order_id, min(broker_time) AS first_time, max(broker_time) AS last_time, count(*) AS messages,
        sum(1 - succeeded)::bigint AS failed
    FROM numbered GROUP BY order_id, number HAVING count(*) >= 3
""")


def stream_pay_notify_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its recharge notifications in the next 15 minutes and compute the customer's wait time."""
    playback = TopicPlayback(spark, data_dir)
    return playback.result_of(PaymentWaits(spark, playback.output))


STREAM_PAY_NOTIFY_JOIN_SQL = statement(f"""
    WITH {_PAYMENTS_SQL}
    SELECT order_id, pay_time, request_id, succeeded, epoch_ms(notify_time) - epoch_ms(pay_time) AS wait_ms
    FROM payments JOIN streamed_orders USING (order_id) WHERE notify_time BETWEEN pay_time AND deadline
""")


def stream_unanswered_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no matching recharge notification within 15 minutes."""
    playback = TopicPlayback(spark, data_dir)
    return playback.result_of(UnansweredPayments(spark, playback.output))


STREAM_UNANSWERED_PAYMENTS_SQL = statement(f"""
    WITH {_PAYMENTS_SQL}
    SELECT order_id, pay_time, deadline, count(*) AS copies FROM payments p
    WHERE deadline < (SELECT max(broker_time) FROM topic_records) AND NOT EXISTS (
        SELECT 1 FROM streamed_orders o
        WHERE o.order_id = p.order_id AND notify_time BETWEEN pay_time AND deadline)
    GROUP BY ALL
""")
