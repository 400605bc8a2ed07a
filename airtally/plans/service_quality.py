"""Failure and processing time queries over landed orders."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import durations, failures, spikes
from airtally.plans.inputs import read_landed_orders, read_orders_with_province
from airtally.plans.sql import statement


def hourly_failures_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed top-ups per province and hour, with each province's share of that hour's failures."""
    return failures.compute_province_failure_shares(
        read_orders_with_province(spark, data_dir)
    )


HOURLY_FAILURES_BY_PROVINCE_SQL = statement("""
    SELECT province, hour, count(*) AS failed, (sum(count(*)) OVER (PARTITION BY hour))::bigint AS hour_failed,
        failed / hour_failed AS share
    FROM landed_orders WHERE succeeded = 0 GROUP BY province, hour
""")


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily failures by business and gateway result code, with the total fees of the failed orders."""
    return failures.count_failures_by_code(read_landed_orders(spark, data_dir))


FAILURE_CODE_BREAKDOWN_SQL = statement("""
    SELECT day, bussiness_rst, inter_fac_rst, count(*) AS failed, sum(fee)::double AS fees,
        count(DISTINCT province_code) AS province_codes,
        count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM landed_orders WHERE succeeded = 0 GROUP BY day, bussiness_rst, inter_fac_rst
""")


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages per province: runs of consecutive time windows with a high top-up failure rate."""
    return failures.detect_outages(read_orders_with_province(spark, data_dir))


OUTAGE_EPISODES_SQL = statement("""
    WITH bad AS (
        SELECT province, time_bucket(INTERVAL 5 MINUTES, request_time) AS slot, count(*) AS orders,
            sum(1 - succeeded) AS failed, sum(fee) FILTER (succeeded = 0) AS fees
        FROM landed_orders GROUP BY 1, 2 HAVING failed >= 3 AND 2 * failed >= count(*)
    ), marked AS (
        SELECT *, lag(slot) OVER (PARTITION BY province ORDER BY slot)
            IS DISTINCT FROM slot - INTERVAL 5 MINUTES AS opens
        FROM bad
    ), numbered AS (
        SELECT *, sum(opens::int) OVER (PARTITION BY province ORDER BY slot) AS episode FROM marked
    )
    SELECT province, min(slot) AS start_time, max(slot) + INTERVAL 5 MINUTES AS end_time,
        sum(orders)::bigint AS orders, sum(failed)::bigint AS failed, sum(fees)::double AS failed_fees
    FROM numbered GROUP BY province, episode
""")


def failure_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each province's hourly failures against its trailing seven-day baseline and flag anomalies."""
    return failures.score_hourly_anomalies(read_orders_with_province(spark, data_dir))


FAILURE_RATE_ANOMALIES_SQL = statement("""
    WITH hourly AS (
        SELECT province, hour, date_trunc('hour', request_time) AS start, count(*) AS orders,
            sum(1 - succeeded)::bigint AS failed
        FROM landed_orders GROUP BY ALL
    ), compared AS (
        SELECT h.province, h.hour, h.orders, h.failed,
            coalesce(sum(b.orders), 0)::bigint AS base_orders, coalesce(sum(b.failed), 0)::bigint AS base_failed
        FROM hourly h LEFT JOIN hourly b
            ON b.province = h.province AND b.start < h.start AND b.start >= h.start - INTERVAL 168 HOURS
        GROUP BY ALL
    )
    SELECT *, (failed * base_orders - orders * base_failed)
            / nullif(sqrt(orders * base_failed * (base_orders - base_failed)), 0) AS score,
        coalesce(failed >= 3 AND score > 3, false) AS alert
    FROM compared
""")


def failure_spike_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failure rate spikes and rank the five most likely combinations of causes for each."""
    return spikes.rank_spike_causes(read_orders_with_province(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact processing time percentiles per province and day."""
    return durations.exact_percentiles(
        read_orders_with_province(spark, data_dir), ["province", "day"]
    )


DURATION_PERCENTILES_SQL = statement("""
    SELECT province, day, orders, negative, sorted[(50 * orders + 99) // 100] AS p50_ms,
        sorted[(95 * orders + 99) // 100] AS p95_ms, sorted[(99 * orders + 99) // 100] AS p99_ms,
        sorted[orders] AS max_ms
    FROM (
        SELECT province, day, count(*) AS orders, count(*) FILTER (duration_ms < 0) AS negative,
            list(duration_ms ORDER BY duration_ms) AS sorted
        FROM landed_orders GROUP BY province, day)
""")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate nationwide processing time quantiles per hour, for low-cost monitoring."""
    return durations.approximate_quantiles(
        read_landed_orders(spark, data_dir), ["hour"]
    )


def duration_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's baseline processing time, excluding clock errors and stalls that skew the mean."""
    return durations.clipped_baseline(read_orders_with_province(spark, data_dir))
