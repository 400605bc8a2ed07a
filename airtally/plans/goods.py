"""Revenue and best-seller queries over the shop log."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import goods
from airtally.operators.totals import cast_amount_for_report
from airtally.plans.playback import LinePlayback
from airtally.plans.sql import statement
from airtally.sources.tables import read_table
from airtally.streaming.goods import GoodsRevenue, HeavyHitterGoods


def goods_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid log line count and revenue for each product."""
    return cast_amount_for_report(
        goods.aggregate_revenue(
            goods.parse_sales(read_table(spark, data_dir, "goods_log"))
        )
    )


GOODS_REVENUE_SQL = statement("""
    SELECT goods, count(*) AS lines, sum(money)::double AS amount FROM sales GROUP BY goods
""")


def goods_revenue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shop log files into the stored revenue counters in two runs and return the updated counters."""
    playback = LinePlayback(spark, data_dir, "goods_log")
    job = GoodsRevenue(spark, playback.output)
    job.open_with(read_table(spark, data_dir, "goods_counters"))
    return playback.result_of(job)


GOODS_REVENUE_MERGE_SQL = statement("""
    SELECT goods, coalesce(earned, 0) AS added, coalesce(total, 0) + added AS amount
    FROM (SELECT goods, sum(money)::double AS earned FROM sales GROUP BY goods)
    FULL JOIN goods_counters USING (goods)
""")


def goods_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute their cumulative share."""
    return goods.rank_by_revenue(
        goods.parse_sales(read_table(spark, data_dir, "goods_log"))
    )


GOODS_REVENUE_RANKING_SQL = statement("""
    SELECT goods, count(*) AS lines, sum(money)::double AS amount, row_number() OVER best_first AS rank,
        (sum(sum(money)) OVER best_first)::double / nullif(sum(sum(money)) OVER (), 0) AS cumulative_share
    FROM sales GROUP BY goods WINDOW best_first AS (ORDER BY sum(money) DESC, goods)
""")


def approx_heavy_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products on at least 1% of streamed lines) without keeping a counter per product."""
    playback = LinePlayback(spark, data_dir, "goods_log")
    return playback.result_of(HeavyHitterGoods(spark, playback.output))
