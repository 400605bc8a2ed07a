"""Time series metrics for order traffic.

Window functions run over aggregates within a day, so partition size is bounded regardless of data volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airtally.functions.numbers import as_double, ratio, round_down
from airtally.functions.times import (
    HOUR,
    MILLIS_PER_DAY,
    MILLIS_PER_HOUR,
    MILLIS_PER_MINUTE,
    MINUTE,
    MINUTES_PER_DAY,
    to_time_bucket,
    bucket_start,
    timestamp_from_millis,
)
from airtally.operators.common import sum_by_keys
from airtally.operators.totals import hourly_successes, minute_orders
from airtally.workspace import checkpoint_dataframe, written

# Durations that are non-positive or longer than a day are caused by clock skew.
HAS_PLAUSIBLE_DURATION = f"duration_ms BETWEEN 1 AND {MILLIS_PER_DAY}"

# Lateness report column -> maximum lag it counts, in minutes (inclusive).
LATENESS_LIMITS = {
    "within_minute": 1,
    "within_10_minutes": 10,
    "within_hour": 60,
    "within_day": 1440,
}


def build_minute_series(orders: DataFrame, window_size: int = 15) -> DataFrame:
    """Build a zero-filled minute series for each day with orders, with a ``window_size``-minute moving average."""
    counts = checkpoint_dataframe(
        minute_orders(orders).select(bucket_start("minute").alias("time"), "orders")
    )
    # Pad each day with the last minutes of the previous day so its first averages have a full window.
    time_spine = (
        counts.selectExpr("CAST(CAST(time AS date) AS timestamp_ntz) AS midnight")
        .distinct()
        .selectExpr(
            "midnight",
            f"explode(sequence({1 - window_size}, {MINUTES_PER_DAY - 1})) AS place",
        )
        .selectExpr("*", "midnight + INTERVAL '1' MINUTE * place AS time")
    )
    trailing_window = (
        f"OVER (PARTITION BY midnight ORDER BY place ROWS {window_size - 1} PRECEDING)"
    )
    return (
        time_spine.join(counts, "time", "left")
        .fillna({"orders": 0})
        .withColumn(
            "moving_avg", expr(f"sum(orders) {trailing_window} / {window_size}")
        )
        .filter("place >= 0")
        .select(to_time_bucket("time", MINUTE).alias("minute"), "orders", "moving_avg")
    )


def compute_running_amounts(orders: DataFrame) -> DataFrame:
    """Compute the hourly count and amount of successful orders, with running totals that reset daily."""
    running_totals = hourly_successes(orders, "day").selectExpr(
        "*",
        "sum(orders) OVER (PARTITION BY day ORDER BY hour) AS running_orders",
        "sum(amount) OVER (PARTITION BY day ORDER BY hour) AS running_amount",
        "sum(amount) OVER (PARTITION BY day) AS day_amount",
    )
    return running_totals.withColumn(
        "day_share", ratio("running_amount", "day_amount")
    ).select(
        "hour",
        "orders",
        as_double("amount"),
        "running_orders",
        as_double("running_amount"),
        "day_share",
    )


def profile_lateness(orders: DataFrame) -> DataFrame:
    """Count the orders that arrived within each of the ``LATENESS_LIMITS``, per request day."""
    zero_interval = "INTERVAL '0' MINUTE"
    count_exprs = [
        expr(
            f"count_if(lag BETWEEN {zero_interval} AND INTERVAL '{minutes}' MINUTE) AS {name}"
        )
        for name, minutes in LATENESS_LIMITS.items()
    ]
    return (
        orders.selectExpr("day", "arrived_at - request_time AS lag")
        .groupBy("day")
        .agg(
            expr("count(*) AS orders"),
            expr(f"count_if(lag < {zero_interval}) AS early"),
            *count_exprs,
        )
        .selectExpr("*", "orders - early - within_day AS later")
    )


def compute_peak_concurrency(orders: DataFrame) -> DataFrame:
    """Compute the peak number of in-flight orders per request hour and when it was first reached.

    Concurrency is a running sum of start and end events. It is computed within each minute and added
    to the carryover from the day's earlier minutes, so no window partition exceeds 60,000 timestamps.
    """
    deltas = written(_compute_concurrency_deltas(orders))
    carryover = (
        sum_by_keys(deltas, ["minute"], "step")
        .withColumn("midnight", round_down("minute", MILLIS_PER_DAY))
        .selectExpr(
            "minute",
            "sum(step) OVER (PARTITION BY midnight ORDER BY minute) - step AS carried",
        )
    )
    running_sums = deltas.selectExpr(
        "*", "sum(step) OVER (PARTITION BY minute ORDER BY instant) AS level"
    )
    minute_peaks = (
        _aggregate_peaks(running_sums.filter("started > 0"), "minute")
        .join(carryover, "minute")
        .withColumns(
            {
                "level": expr("carried + level"),
                "hour": round_down("minute", MILLIS_PER_HOUR),
            }
        )
    )
    return (
        _aggregate_peaks(minute_peaks, "hour")
        .withColumns(
            {
                "hour": timestamp_from_millis("hour"),
                "peak_time": timestamp_from_millis("instant"),
            }
        )
        .select(
            to_time_bucket("hour", HOUR).alias("hour"),
            "started",
            col("level").alias("peak"),
            "peak_time",
        )
    )


def _aggregate_peaks(concurrency: DataFrame, period_col: str) -> DataFrame:
    """Return the number of orders started, the peak ``level`` and its earliest timestamp for each period."""
    return (
        concurrency.selectExpr(
            "*", f"max(level) OVER (PARTITION BY {period_col}) AS highest"
        )
        .groupBy(period_col)
        .agg(
            expr("sum(started) AS started"),
            expr("max(level) AS level"),
            expr("min(instant) FILTER (WHERE level = highest) AS instant"),
        )
    )


def _compute_concurrency_deltas(orders: DataFrame) -> DataFrame:
    """Compute the number of orders started and the net change in concurrency per millisecond timestamp.

    An order that reaches or crosses midnight gets an extra +1 event at midnight, so each day's
    running sum can start from zero, independently of earlier days.
    """
    intervals = orders.filter(HAS_PLAUSIBLE_DURATION).withColumn(
        "midnight", round_down("notify_ms", MILLIS_PER_DAY)
    )
    events = intervals.selectExpr(
        """stack(3, request_ms, 1, 1,
                    notify_ms, -1, 0,
                    if(request_ms < midnight, midnight, NULL), 1, 0) AS (instant, step, started)"""
    )
    deltas = sum_by_keys(
        events.filter("instant IS NOT NULL"), ["instant"], "step", "started"
    )
    return deltas.withColumn("minute", round_down("instant", MILLIS_PER_MINUTE))
