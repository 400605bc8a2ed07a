"""Province ranking and comparison queries."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import rankings
from airtally.operators.messages import extract_orders_from_json
from airtally.operators.provinces import with_province
from airtally.operators.totals import province_days
from airtally.plans.inputs import dictionary, read_orders_with_province
from airtally.plans.sql import statement, top_province_days_sql
from airtally.sources.tables import read_table

_COUNTS_SQL = "count(*) AS orders, sum(succeeded)::bigint AS succeeded"
_SUCCESS_PCT_SQL = "floor(1000 * sum(succeeded) / count(*) + 0.5) / 10 AS success_pct"


def province_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and successful orders per province and day."""
    return province_days(read_orders_with_province(spark, data_dir))


PROVINCE_DAY_ORDERS_SQL = statement(
    f"SELECT province, day, {_COUNTS_SQL} FROM landed_orders GROUP BY ALL"
)


def province_day_success_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, success counts and the success percentage (one decimal place) per province and day."""
    return rankings.with_success_pct(province_day_orders(spark, data_dir))


PROVINCE_DAY_SUCCESS_PCT_SQL = statement(f"""
    SELECT province, day, {_COUNTS_SQL}, {_SUCCESS_PCT_SQL} FROM landed_orders GROUP BY province, day
""")


def province_day_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (province, day) pairs by landed order count, with their success rate."""
    return rankings.top_province_days(province_day_orders(spark, data_dir))


PROVINCE_DAY_TOP10_SQL = statement(top_province_days_sql("landed_orders"))


def province_top_ten_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by order count across all days, with their success percentage."""
    return rankings.top_provinces(read_orders_with_province(spark, data_dir))


PROVINCE_TOP_TEN_OVERALL_SQL = statement(f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, province)::int AS rank, province,
        {_COUNTS_SQL}, {_SUCCESS_PCT_SQL}
    FROM landed_orders GROUP BY province QUALIFY rank <= 10
""")


def province_top_ten_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by order count for each day, with their success percentage."""
    return rankings.top_provinces(read_orders_with_province(spark, data_dir), "day")


PROVINCE_TOP_TEN_PER_DAY_SQL = statement(f"""
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province)::int AS rank, province,
        {_COUNTS_SQL}, {_SUCCESS_PCT_SQL}
    FROM landed_orders GROUP BY day, province QUALIFY rank <= 10
""")


def province_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's order count day over day and week over week, and its rank day over day."""
    return rankings.compare_with_prior_days(province_day_orders(spark, data_dir))


PROVINCE_DAY_CHANGE_SQL = statement("""
    WITH ranked AS (
        SELECT province, day, min(request_time::date) AS dated, count(*) AS orders,
            row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province)::int AS rank
        FROM landed_orders GROUP BY province, day
    )
    SELECT r.province, r.day, r.orders, r.rank,
        coalesce(d.orders, 0) AS day_before, coalesce(w.orders, 0) AS week_before, d.rank AS rank_before,
        r.orders / d.orders AS day_ratio, r.orders / w.orders AS week_ratio
    FROM ranked r
    LEFT JOIN ranked d ON d.province = r.province AND d.dated = r.dated - 1
    LEFT JOIN ranked w ON w.province = r.province AND w.dated = r.dated - 7
""")


def fee_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent top-up amounts per province, with their order share and success rate."""
    return rankings.top_fees(read_orders_with_province(spark, data_dir))


FEE_MIX_SQL = statement("""
    SELECT province, row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, fee)::int AS rank, fee,
        count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY province) AS share,
        avg(succeeded) AS success_rate
    FROM landed_orders GROUP BY province, fee QUALIFY rank <= 5
""")


def province_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the streaming top-ten ranking as of the end of each hour in which topic records arrived."""
    orders = extract_orders_from_json(read_table(spark, data_dir, "topic_records"))
    return rankings.compute_ranking_history(
        with_province(orders, dictionary(spark, data_dir))
    )


PROVINCE_RANKING_HISTORY_SQL = statement("""
    WITH arrivals AS (
        SELECT strftime(broker_time, '%Y%m%d%H') AS arrived, province, day, succeeded FROM streamed_orders
    )
    SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, day, province)::int AS rank,
        province, day, count(*) AS orders, sum(succeeded)::bigint AS succeeded, avg(succeeded) AS success_rate
    FROM (SELECT DISTINCT arrived AS as_of FROM arrivals) JOIN arrivals ON arrived <= as_of
    GROUP BY as_of, province, day QUALIFY rank <= 10
""")
