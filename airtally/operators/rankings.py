"""Top-N rankings. Explicit tie-breaker columns make the results deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number, unix_date

from airtally.functions.numbers import percent, ratio
from airtally.functions.times import HOUR, to_time_bucket, bucket_start, floor_to_hour
from airtally.operators.common import sum_by_keys
from airtally.operators.totals import province_days, with_success_rate
from airtally.workspace import checkpoint_dataframe

TOP_N = 10
TOP_N_FEES = 5


def top_n_by_orders(
    totals: DataFrame,
    ties: Sequence[str],
    within: Sequence[str] = (),
    count: int = TOP_N,
) -> DataFrame:
    """Return the top ``count`` rows by orders with a ``rank`` column, overall or ``within`` each group.

    In both cases Spark applies the limit in each task before the shuffle.
    """
    sort_cols = [desc("orders"), *ties]
    if within:
        rank = row_number().over(Window.partitionBy(*within).orderBy(*sort_cols))
        return totals.select(rank.alias("rank"), "*").filter(f"rank <= {count}")
    return (
        totals.orderBy(*sort_cols)
        .limit(count)
        .selectExpr(
            f"sort_array(collect_list(struct(-orders, {', '.join(ties)}, struct(*) AS row))) AS top"
        )
        .selectExpr("posexplode(top) AS (place, entry)")
        .selectExpr("place + 1 AS rank", "entry.row.*")
    )


def with_success_pct(totals: DataFrame) -> DataFrame:
    return totals.withColumn("success_pct", percent("succeeded", "orders"))


def top_province_days(totals: DataFrame) -> DataFrame:
    """Return the top ten ``province_days`` rows by orders across all days, with their success rate."""
    return with_success_rate(top_n_by_orders(totals, ties=["day", "province"]))


def top_provinces(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Return the top ten provinces by orders with their success percentage, overall or per ``group_cols``."""
    totals = sum_by_keys(orders, [*group_cols, "province"], "orders", "succeeded")
    top = top_n_by_orders(totals, ties=["province"], within=group_cols)
    return with_success_pct(
        top.select(*group_cols, "rank", "province", "orders", "succeeded")
    )


def top_fees(orders: DataFrame) -> DataFrame:
    """Return each province's five most frequent fees, with their share of its orders and their success rate."""
    fee_totals = checkpoint_dataframe(
        sum_by_keys(orders, ["province", "fee"], "orders", "succeeded")
    )
    province_totals = fee_totals.groupBy("province").agg(
        expr("sum(orders) AS all_orders")
    )
    top = top_n_by_orders(
        fee_totals, ties=["fee"], within=["province"], count=TOP_N_FEES
    ).join(province_totals, "province")
    return with_success_rate(top).select(
        "province",
        "rank",
        "fee",
        "orders",
        ratio("orders", "all_orders").alias("share"),
        "success_rate",
    )


def compute_ranking_history(orders: DataFrame) -> DataFrame:
    """Return a snapshot of ``top_province_days`` as of the end of each hour in which orders arrived.

    The running total of a (province, day) pair is valid until the next hour with arrivals for that
    pair. Totals never decrease, so a total outside the top ten of its own hour cannot rank later.
    Only each hour's top ten are therefore forward-filled, instead of every pair into every hour.
    """
    arrivals = checkpoint_dataframe(
        province_days(orders.withColumn("as_of", floor_to_hour("broker_time")), "as_of")
    )
    # The unpartitioned window is safe: there is one row per hour regardless of data volume.
    hours = (
        arrivals.select("as_of")
        .distinct()
        .selectExpr(
            "as_of",
            "row_number() OVER (ORDER BY as_of) AS step",
            "count(*) OVER () AS steps",
        )
    )
    running_window = "OVER (PARTITION BY province, day ORDER BY step)"
    running_totals = arrivals.join(hours, "as_of").selectExpr(
        "province",
        "day",
        "step",
        f"coalesce(lead(step) {running_window} - 1, steps) AS last_step",
        f"sum(orders) {running_window} AS orders",
        f"sum(succeeded) {running_window} AS succeeded",
    )
    tie_breakers = ["day", "province"]
    candidates = top_n_by_orders(
        running_totals, tie_breakers, within=["step"]
    ).selectExpr(
        "province",
        "day",
        "orders",
        "succeeded",
        "explode(sequence(step, last_step)) AS step",
    )
    top = top_n_by_orders(candidates, tie_breakers, within=["step"]).join(hours, "step")
    as_of = to_time_bucket("as_of", HOUR).alias("as_of")
    return with_success_rate(
        top.select(as_of, "rank", "province", "day", "orders", "succeeded")
    )


def compare_with_prior_days(totals: DataFrame) -> DataFrame:
    """Compare each ``province_days`` row with the same province one day and one week earlier."""
    ranked = totals.withColumns(
        {
            "day_number": unix_date(bucket_start("day").cast("date")),
            "rank": expr(
                "row_number() OVER (PARTITION BY day ORDER BY orders DESC, province)"
            ),
        }
    )

    def lookback_window(days: int) -> str:
        frame = f"RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
        return f"OVER (PARTITION BY province ORDER BY day_number {frame})"

    return ranked.selectExpr(
        "province",
        "day",
        "orders",
        "rank",
        f"coalesce(max(orders) {lookback_window(1)}, 0) AS day_before",
        f"coalesce(max(orders) {lookback_window(7)}, 0) AS week_before",
        f"max(rank) {lookback_window(1)} AS rank_before",
    ).withColumns(
        {
            "day_ratio": ratio("orders", "day_before"),
            "week_ratio": ratio("orders", "week_before"),
        }
    )
