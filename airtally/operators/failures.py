"""Top-up failure breakdowns, outage detection and anomaly scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.numbers import as_double, ratio, round_down
from airtally.functions.times import (
    MILLIS_PER_MINUTE,
    bucket_start,
    timestamp_from_millis,
)
from airtally.operators.common import sum_by_keys
from airtally.operators.totals import hourly_failures, with_failed
from airtally.workspace import checkpoint_dataframe

MIN_FAILURES = 3
# An interval is an outage if its failures reach MIN_FAILURES and make up at least half of its orders.
IS_MAJORITY_FAILED = f"failed >= {MIN_FAILURES} AND 2 * failed >= orders"

OUTAGE_SLOT_MILLIS = 5 * MILLIS_PER_MINUTE
BASELINE_HOURS = 168
ALERT_Z_SCORE = 3


def compute_province_failure_shares(orders: DataFrame) -> DataFrame:
    """Count failures per province and hour, with each province's share of the hourly total."""
    return (
        hourly_failures(orders, "province")
        .selectExpr("*", "sum(failed) OVER (PARTITION BY hour) AS hour_failed")
        .withColumn("share", ratio("failed", "hour_failed"))
    )


def count_failures_by_code(orders: DataFrame) -> DataFrame:
    """Count daily failures by business and gateway result code."""
    keys = ["day", "bussiness_rst", "inter_fac_rst"]
    failures_by_code = checkpoint_dataframe(
        orders.filter("succeeded = 0")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS failed"),
            expr("sum(fee) AS fees"),
            expr("count(DISTINCT province_code) AS province_codes"),
        )
    )
    # Codes are free text with unbounded cardinality, so one day may be too large for a window partition.
    daily_totals = failures_by_code.groupBy("day").agg(
        expr("sum(failed) AS day_failed")
    )
    return failures_by_code.join(daily_totals, "day").select(
        *keys,
        "failed",
        as_double("fees"),
        "province_codes",
        ratio("failed", "day_failed").alias("share"),
    )


def detect_outages(orders: DataFrame) -> DataFrame:
    """Find each province's runs of consecutive five-minute slots that satisfy ``IS_MAJORITY_FAILED``."""
    slotted = with_failed(orders).withColumns(
        {
            "slot": round_down("request_ms", OUTAGE_SLOT_MILLIS),
            "failed_fees": expr("fee - amount"),
        }
    )
    outage_slots = sum_by_keys(
        slotted, ["province", "slot"], "orders", "failed", "failed_fees"
    ).filter(IS_MAJORITY_FAILED)
    # Gaps and islands: subtracting row_number() slots gives consecutive slots the same key.
    run_key = f"slot - {OUTAGE_SLOT_MILLIS}L * row_number() OVER (PARTITION BY province ORDER BY slot)"
    return (
        outage_slots.withColumn("run", expr(run_key))
        .groupBy("province", "run")
        .agg(
            timestamp_from_millis("min(slot)").alias("start_time"),
            timestamp_from_millis(f"max(slot) + {OUTAGE_SLOT_MILLIS}").alias(
                "end_time"
            ),
            expr("sum(orders) AS orders"),
            expr("sum(failed) AS failed"),
            expr("double(sum(failed_fees)) AS failed_fees"),
        )
        .drop("run")
    )


def score_hourly_anomalies(orders: DataFrame) -> DataFrame:
    """Score each province's hourly failures against its own trailing one-week baseline.

    The score is a binomial z-score: the number of standard deviations by which failures exceed
    the count expected at the baseline failure rate.
    """
    hourly_totals = sum_by_keys(
        with_failed(orders), ["province", "hour"], "orders", "failed"
    )
    baseline_window = f"""OVER (PARTITION BY province ORDER BY start RANGE BETWEEN
                     INTERVAL '{BASELINE_HOURS}' HOUR PRECEDING AND INTERVAL '1' HOUR PRECEDING)"""
    with_baseline = hourly_totals.withColumn("start", bucket_start("hour")).selectExpr(
        "* EXCEPT (start)",
        f"coalesce(sum(orders) {baseline_window}, 0) AS base_orders",
        f"coalesce(sum(failed) {baseline_window}, 0) AS base_failed",
    )
    # Cast first because products of counts can overflow a bigint.
    z_score = ratio(
        "CAST(failed AS decimal(18,0)) * base_orders - CAST(orders AS decimal(18,0)) * base_failed",
        "sqrt(double(orders) * base_failed * (base_orders - base_failed))",
    )
    return with_baseline.withColumn("score", z_score).selectExpr(
        "*",
        f"coalesce(failed >= {MIN_FAILURES} AND score > {ALERT_Z_SCORE}, false) AS alert",
    )
