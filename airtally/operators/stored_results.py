"""Reports and consistency checks on the results that jobs write to their stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airtally.functions.numbers import ratio
from airtally.functions.times import DAY
from airtally.operators.totals import COUNTERS, get_counter_names, with_success_rate


def pivot_daily_counters(counters: DataFrame) -> DataFrame:
    """Pivot to one row per day with each counter's daily sum as a column, null if the counter has no rows."""
    return counters.groupBy(expr(f"left(bucket, {DAY}) AS day")).agg(
        *[
            expr(f"sum(if(metric = '{name}', value, NULL)) AS {name}")
            for name in COUNTERS
        ]
    )


def pivot_counters(counters: DataFrame, granularity: str) -> DataFrame:
    """Pivot the counters of one granularity ('day', 'hour' or 'minute') into columns named after their measures."""
    names = get_counter_names(granularity)
    return (
        counters.filter(col("metric").isin(names))
        .groupBy(expr(f"bucket AS {granularity}"))
        .agg(
            *[
                expr(f"max(if(metric = '{name}', value, NULL)) AS {COUNTERS[name][1]}")
                for name in names
            ]
        )
    )


def with_daily_ratios(totals: DataFrame) -> DataFrame:
    return with_success_rate(totals).withColumn("mean_secs", ratio("secs", "orders"))


def build_dashboard(counters: DataFrame) -> DataFrame:
    """Return the daily counters with success rate, mean duration and each day's peak minute."""
    peaks = (
        counters.filter("metric = 'up_mint_orders'")
        .groupBy(expr(f"left(bucket, {DAY}) AS day"))
        .agg(
            expr("min_by(bucket, struct(-value, bucket)) AS peak_minute"),
            expr("max(value) AS peak_orders"),
        )
    )
    return with_daily_ratios(pivot_counters(counters, "day")).join(peaks, "day", "left")


def find_store_discrepancies(
    counters: DataFrame, province_deltas: DataFrame, hourly_deltas: DataFrame
) -> DataFrame:
    """Compute the daily differences between totals that should match across the stores."""
    success_diffs = (
        province_deltas.selectExpr("times", "n AS successes")
        .union(hourly_deltas.selectExpr("times", "-order_sum"))
        .groupBy(expr(f"left(times, {DAY}) AS day"))
        .agg(expr("sum(successes) AS delta_gap"))
    )
    return (
        pivot_daily_counters(counters)
        .join(success_diffs, "day", "full")
        .fillna(0)
        .selectExpr(
            "day",
            "up_orders - up_mint_orders AS minute_gap",
            "up_orders - s_orders - up_f_h_orders AS failure_gap",
            "delta_gap",
        )
        .selectExpr(
            "*", "minute_gap = 0 AND failure_gap = 0 AND delta_gap = 0 AS consistent"
        )
    )
