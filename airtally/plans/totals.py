"""Business metric queries over landed orders."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.distinct_orders import OrderIdSketches
from airtally.jobs.minute_summary import MinuteSummary, split_arrival_range
from airtally.operators import timeseries, totals
from airtally.operators.stored_results import with_daily_ratios
from airtally.plans.inputs import read_landed_orders, read_orders_with_province
from airtally.plans.sql import counters_sql, statement
from airtally.sinks.counters import CounterStore
from airtally.sources.tables import read_table
from airtally.workspace import new_workspace_path


def daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, successes, amount and processing seconds by day, with success rate and mean duration."""
    return with_daily_ratios(
        totals.cast_amount_for_report(
            totals.daily_totals(read_landed_orders(spark, data_dir))
        )
    )


DAILY_ORDER_TOTALS_SQL = statement("""
    SELECT day, count(*) AS orders, sum(succeeded)::bigint AS succeeded, sum(amount)::double AS amount,
        sum(secs)::bigint AS secs, avg(succeeded) AS success_rate, avg(secs) AS mean_secs
    FROM landed_orders GROUP BY day
""")


def minute_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nationwide orders per minute."""
    return totals.minute_orders(read_landed_orders(spark, data_dir))


MINUTE_ORDER_COUNTS_SQL = statement(
    "SELECT minute, count(*) AS orders FROM landed_orders GROUP BY minute"
)


def hourly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nationwide failed orders per hour."""
    return totals.hourly_failures(read_landed_orders(spark, data_dir))


HOURLY_FAILURES_SQL = statement("""
    SELECT hour, count(*) AS failed FROM landed_orders WHERE succeeded = 0 GROUP BY hour
""")


def hourly_success_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nationwide count and total amount of successful orders per hour."""
    return totals.cast_amount_for_report(
        totals.hourly_successes(read_landed_orders(spark, data_dir))
    )


HOURLY_SUCCESS_AMOUNT_SQL = statement("""
    SELECT hour, count(*) AS orders, sum(fee)::double AS amount
    FROM landed_orders WHERE succeeded = 1 GROUP BY hour
""")


def metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of all six counters and return the counter store's contents."""
    store = CounterStore(spark, new_workspace_path(spark, "counters"))
    store.replace(totals.compute_all_counters(read_landed_orders(spark, data_dir)))
    return store.read()


METRIC_STORE_SQL = statement(counters_sql("landed_orders"))


def minute_base_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table by minute, province code and outcome in three incremental loads by arrival time."""
    notifications = read_table(spark, data_dir, "notifications")
    summary = MinuteSummary(spark, new_workspace_path(spark, "minutes"))
    summary.load(notifications, split_arrival_range(notifications, 3))
    return totals.cast_amount_for_report(summary.read(), "fees")


MINUTE_BASE_ROLLUP_SQL = statement("""
    SELECT minute, province_code, succeeded, count(*) AS orders, sum(fee)::double AS fees,
        sum(secs)::bigint AS secs
    FROM landed_orders GROUP BY ALL
""")


def order_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders by province, day and hour. A null dimension marks a subtotal over all of its values."""
    return totals.with_success_rate(
        totals.cast_amount_for_report(
            totals.compute_subtotals(read_orders_with_province(spark, data_dir))
        )
    )


ORDER_SUBTOTALS_SQL = statement("""
    SELECT province, day, hour, count(*) AS orders, sum(succeeded)::bigint AS succeeded,
        sum(amount)::double AS amount, avg(succeeded) AS success_rate
    FROM landed_orders GROUP BY ROLLUP (province), ROLLUP (day, hour) HAVING count(*) > 0
""")


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order ID counts per province for each day and the seven-day window ending on it."""
    sketches = OrderIdSketches(spark, new_workspace_path(spark, "sketches"))
    sketches.add(read_orders_with_province(spark, data_dir))
    return sketches.estimates()


def minute_order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled time series of orders per minute for charting, with a 15-minute moving average."""
    return timeseries.build_minute_series(read_landed_orders(spark, data_dir))


MINUTE_ORDER_SERIES_SQL = statement("""
    WITH grid AS (
        SELECT midnight + to_minutes(unnest(range(1440))) AS start
        FROM (SELECT DISTINCT request_time::date::timestamp AS midnight FROM landed_orders)
    ), counted AS (
        SELECT start, count(minute) AS orders
        FROM grid LEFT JOIN landed_orders ON minute = strftime(start, '%Y%m%d%H%M') GROUP BY start
    )
    SELECT strftime(start, '%Y%m%d%H%M') AS minute, orders,
        sum(orders) OVER (ORDER BY start RANGE INTERVAL 14 MINUTES PRECEDING) / 15 AS moving_avg
    FROM counted
""")


def intraday_running_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly count and amount of successful top-ups, with running totals within each day."""
    return timeseries.compute_running_amounts(read_landed_orders(spark, data_dir))


INTRADAY_RUNNING_AMOUNT_SQL = statement("""
    SELECT hour, count(*) AS orders, sum(fee)::double AS amount,
        (sum(count(*)) OVER so_far)::bigint AS running_orders,
        (sum(sum(fee)) OVER so_far)::double AS running_amount,
        running_amount / nullif(sum(sum(fee)) OVER (PARTITION BY day), 0) AS day_share
    FROM landed_orders WHERE succeeded = 1 GROUP BY day, hour
    WINDOW so_far AS (PARTITION BY day ORDER BY hour)
""")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of each day's orders to help choose a late-data threshold."""
    return timeseries.profile_lateness(read_landed_orders(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = statement("""
    SELECT day, count(*) AS orders, count(*) FILTER (micros < 0) AS early,
        count(*) FILTER (micros BETWEEN 0 AND 60000000) AS within_minute,
        count(*) FILTER (micros BETWEEN 0 AND 600000000) AS within_10_minutes,
        count(*) FILTER (micros BETWEEN 0 AND 3600000000) AS within_hour,
        count(*) FILTER (micros BETWEEN 0 AND 86400000000) AS within_day,
        count(*) FILTER (micros > 86400000000) AS later
    FROM (SELECT day, epoch_us(arrived_at) - epoch_us(request_time) AS micros FROM landed_orders)
    GROUP BY day
""")


def orders_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent top-ups per hour, for capacity planning."""
    return timeseries.compute_peak_concurrency(read_landed_orders(spark, data_dir))


ORDERS_IN_FLIGHT_SQL = statement("""
    WITH flights AS (
        SELECT * FROM landed_orders WHERE duration_ms BETWEEN 1 AND 86400000
    ), levels AS (
        SELECT *, sum(step) OVER (ORDER BY instant) AS level
        FROM (SELECT hour, request_time AS instant, 1 AS step FROM flights
              UNION ALL SELECT NULL, notify_time, -1 FROM flights)
    )
    SELECT hour, count(*) AS started, max(level)::bigint AS peak,
        first(instant ORDER BY level DESC, instant) AS peak_time
    FROM levels WHERE step = 1 GROUP BY hour
""")
