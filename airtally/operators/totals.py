"""The core business metrics.

All metrics are sums of ``orders``, ``succeeded``, ``amount`` and ``secs``, so they accept individual
orders or pre-aggregated totals, in batch or streaming mode. Spark partially aggregates in each task
before the shuffle, so skew toward one day or province does not slow them down.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airtally.functions.numbers import TOTAL_TYPE, as_double, ratio
from airtally.functions.times import DAY, HOUR
from airtally.operators.common import sum_by_keys

# Counter store hashes, keyed by the names dashboards use: name -> (granularity, measure).
COUNTERS = {
    "up_orders": ("day", "orders"),
    "s_orders": ("day", "succeeded"),
    "moneys": ("day", "amount"),
    "up_times": ("day", "secs"),
    "up_mint_orders": ("minute", "orders"),
    "up_f_h_orders": ("hour", "failed"),
}

MEASURES = ("orders", "succeeded", "amount", "secs")


def daily_totals(orders: DataFrame) -> DataFrame:
    """Return the daily order count, success count, successful amount and duration of all orders in seconds."""
    return sum_by_keys(orders, ["day"], *MEASURES)


def minute_orders(orders: DataFrame) -> DataFrame:
    """Count orders per minute, regardless of outcome."""
    return sum_by_keys(orders, ["minute"], "orders")


def hourly_failures(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Count failures per hour, omitting hours with none."""
    return sum_by_keys(
        with_failed(orders).filter("failed > 0"), [*extra_keys, "hour"], "failed"
    )


def hourly_successes(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the hourly count (as ``orders``) and amount of successful orders, omitting hours with none."""
    successes = orders.filter("succeeded > 0").withColumn("orders", col("succeeded"))
    return sum_by_keys(successes, [*extra_keys, "hour"], "orders", "amount")


def province_days(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Count orders and successes per province and day."""
    return sum_by_keys(orders, [*extra_keys, "province", "day"], "orders", "succeeded")


def with_failed(orders: DataFrame) -> DataFrame:
    return orders.selectExpr("*", "orders - succeeded AS failed")


def with_success_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("success_rate", ratio("succeeded", "orders"))


def cast_amount_for_report(totals: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Cast an exact amount to double for reporting. Apply this last, after all aggregation."""
    return totals.withColumn(amount_col, as_double(amount_col))


def minute_rollup(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to the finest grain (minute, province code and outcome), from which every metric can be derived."""
    return orders.groupBy(*extra_keys, "minute", "province_code", "succeeded").agg(
        expr("count(*) AS orders"), expr("sum(fee) AS fees"), expr("sum(secs) AS secs")
    )


def rollup_as_orders(rollup: DataFrame) -> DataFrame:
    """Convert a ``minute_rollup`` to the time bucket and measure columns that the metrics expect of orders."""
    return rollup.selectExpr(
        f"left(minute, {DAY}) AS day",
        f"left(minute, {HOUR}) AS hour",
        "minute",
        "province_code",
        "orders",
        "succeeded * orders AS succeeded",
        "if(succeeded = 1, fees, 0) AS amount",
        "secs",
    )


def get_counter_names(granularity: str) -> list[str]:
    """Return the names of the counters with the given granularity: 'day', 'hour' or 'minute'."""
    return [
        name
        for name, (counter_granularity, _) in COUNTERS.items()
        if counter_granularity == granularity
    ]


def unpivot_to_counters(totals: DataFrame, names: Iterable[str]) -> DataFrame:
    """Unpivot each row of totals into one (metric, bucket, value) row per named counter."""
    row_exprs = []
    for name in names:
        granularity, measure = COUNTERS[name]
        row_exprs.append(f"'{name}', {granularity}, CAST({measure} AS {TOTAL_TYPE})")
    return totals.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (metric, bucket, value)"
    )


def compute_all_counters(orders: DataFrame) -> DataFrame:
    """Compute all six counters in one pass over the orders. The failure counter omits hours without failures."""
    minute_totals = sum_by_keys(orders, ["minute"], *MEASURES).selectExpr(
        "*", f"left(minute, {DAY}) AS day", f"left(minute, {HOUR}) AS hour"
    )
    counters = unpivot_to_counters(with_failed(minute_totals), COUNTERS).filter(
        "metric != 'up_f_h_orders' OR value > 0"
    )
    return sum_by_keys(counters, ["metric", "bucket"], "value")


def compute_subtotals(orders: DataFrame) -> DataFrame:
    """Compute overall, daily and hourly totals, both nationwide and per province."""
    hourly_totals = sum_by_keys(
        orders, ["province", "day", "hour"], "orders", "succeeded", "amount"
    )
    grouping_sets = [
        region + period
        for region in ([], ["province"])
        for period in ([], ["day"], ["day", "hour"])
    ]
    return hourly_totals.groupingSets(grouping_sets, "province", "day", "hour").agg(
        *[expr(f"sum({name}) AS {name}") for name in ("orders", "succeeded", "amount")]
    )
