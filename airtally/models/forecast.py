"""Hourly order forecasts per province."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.times import HOUR, to_time_bucket, bucket_start
from airtally.operators.common import sum_by_keys
from airtally.workspace import checkpoint_dataframe

# A day's recency weight falls to one half at this age, and to one tenth at three times this age.
HALF_LIFE_DAYS = 28
# Order count at which a province's daily shape has the same weight as the nationwide prior.
SHAPE_PRIOR_ORDERS = 50
# Order count at which a weekday's level has the same weight as the average-day prior.
WEEKDAY_PRIOR_ORDERS = 30


def forecast_hourly_orders(
    orders: DataFrame, first_day: str, days: int = 3
) -> DataFrame:
    """Forecast hourly orders for ``days`` days starting at ``first_day`` (yyyyMMdd), alongside ``actual`` counts.

    The forecast is the province's baseline for that hour of day, multiplied by a nationwide weekday factor.
    It uses all orders before ``first_day``, weighted by recency, and covers every province with such an order.
    """
    origin = datetime.strptime(first_day, "%Y%m%d")
    hourly_counts = checkpoint_dataframe(
        sum_by_keys(orders, ["province", "hour"], "orders").withColumn(
            "start", bucket_start("hour")
        )
    )
    past_counts = hourly_counts.filter(f"start < TIMESTAMP_NTZ '{origin}'")
    history = checkpoint_dataframe(_build_weighted_history(past_counts, origin))
    forecast_grid = (
        past_counts.select("province")
        .distinct()
        .selectExpr("province", f"explode(sequence(0, {24 * days - 1})) AS ahead")
        .selectExpr(
            "province", f"TIMESTAMP_NTZ '{origin}' + INTERVAL '1' HOUR * ahead AS start"
        )
        .selectExpr(
            "*", "hour(start) AS hour_of_day", "weekday(date(start)) AS weekday"
        )
    )
    return (
        forecast_grid.join(
            _compute_baseline_counts(history), ["province", "hour_of_day"], "left"
        )
        .join(_compute_weekday_factors(history), "weekday", "left")
        .join(hourly_counts, ["province", "start"], "left")
        .select(
            "province",
            to_time_bucket("start", HOUR).alias("hour"),
            expr("coalesce(orders, 0) AS actual"),
            expr("coalesce(usual, 0) * coalesce(factor, 1) AS forecast"),
        )
    )


def _build_weighted_history(hourly_counts: DataFrame, origin: datetime) -> DataFrame:
    """Cap spikes in the hourly counts, and add each day's recency ``weight`` and the weighted number of ``days``.

    Late messages and clock skew make days outside the recorded period look like low-traffic days, so a day
    with less than half the median traffic counts as a partial day. The median is weighted by the square root
    of daily traffic, so neither many spurious days nor a single spike can dominate it. The window functions
    run over days rather than individual orders.
    """
    dated_counts = hourly_counts.selectExpr(
        "province", "orders", "date(start) AS date", "hour(start) AS hour_of_day"
    )
    daily_weights = (
        sum_by_keys(dated_counts, ["date"], "orders")
        .selectExpr(
            "date",
            "least(1, 2 * orders / percentile(orders, 0.5, ceil(sqrt(orders))) OVER ()) AS fullness",
            f"1 / (1 + pow(datediff(DATE '{origin.date()}', date) / {HALF_LIFE_DAYS}, 2)) AS weight",
        )
        .selectExpr(
            "*",
            "sum(weight * fullness) OVER () AS days",
            "count_if(fullness = 1) OVER () AS full_days",
        )
    )
    # Hours without orders have no row, so they are implicit zeros at the end of the descending counts.
    sorted_counts_sql = "sort_array(collect_list(orders) OVER (PARTITION BY province, hour_of_day), false)"
    return (
        dated_counts.join(daily_weights, "date")
        .selectExpr(
            "*",
            f"coalesce(get({sorted_counts_sql}, int(full_days div 2)), 0) AS typical",
        )
        .withColumn(
            "orders", expr("least(orders, 1.5 * typical + 3 * sqrt(typical + 1))")
        )
    )


def _compute_baseline_counts(history: DataFrame) -> DataFrame:
    """Compute average orders per province and hour of day, smoothing sparse provinces toward the nationwide shape."""
    weighted_history = history.withColumn("orders", expr("orders * weight"))
    province_counts = weighted_history.groupBy("province", "days").agg(
        expr(
            f"array({', '.join(f'sum(if(hour_of_day = {hour}, orders, 0))' for hour in range(24))}) AS counts"
        ),
        expr("sum(orders) AS total"),
    )
    nationwide_share_sql = "sum(count) OVER (PARTITION BY hour_of_day) / sum(total) OVER (PARTITION BY hour_of_day)"
    smoothed_share_sql = f"(count + {SHAPE_PRIOR_ORDERS} * {nationwide_share_sql}) / (total + {SHAPE_PRIOR_ORDERS})"
    return province_counts.selectExpr(
        "*", "posexplode(counts) AS (hour_of_day, count)"
    ).selectExpr(
        "province", "hour_of_day", f"total / days * {smoothed_share_sql} AS usual"
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute each weekday's volume relative to an average day. The median keeps one holiday from skewing it."""
    weekday_stats = (
        sum_by_keys(history.filter("fullness = 1"), ["date"], "orders")
        .groupBy(expr("weekday(date) AS weekday"))
        .agg(
            expr("median(orders) AS typical"),
            expr("sum(orders) AS total"),
            expr("count(*) AS dates"),
        )
        .selectExpr("*", "sum(total) OVER () / sum(dates) OVER () AS average")
    )
    prior = WEEKDAY_PRIOR_ORDERS
    return weekday_stats.selectExpr(
        "weekday",
        f"(dates * typical + {prior}) / (dates * average + {prior}) AS factor",
    )
