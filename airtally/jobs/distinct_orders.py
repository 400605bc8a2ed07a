"""Approximate distinct order id counts per province, using stored HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from airtally.functions.times import bucket_start
from airtally.sinks.table import Table

# 2 ** 14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
SKETCH_BITS = 14


class OrderIdSketches:
    """One HyperLogLog sketch per province and day. Weekly counts union the sketches without rereading orders."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            "province string, day string, sketch binary, month string",
            "month",
        )

    def add(self, orders: DataFrame) -> None:
        """Merge orders into the stored sketches. Adding the same order again has no effect."""
        # Hash the ids first because sketches ignore empty strings.
        sketches = orders.groupBy("province", "day").agg(
            expr(f"hll_sketch_agg(xxhash64(order_id), {SKETCH_BITS}) AS sketch")
        )
        self.table.merge(
            sketches.selectExpr("*", "left(day, 6) AS month"), _union_sketches
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct order ids per province for each day and its trailing seven-day window."""
        week_window = "OVER (PARTITION BY province ORDER BY start RANGE INTERVAL '6' DAY PRECEDING)"
        return (
            self.table.read()
            .withColumn("start", bucket_start("day"))
            .selectExpr(
                "province",
                "day",
                "hll_sketch_estimate(sketch) AS day_ids",
                f"hll_sketch_estimate(hll_union_agg(sketch) {week_window}) AS week_ids",
            )
        )


def _union_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("month", "province", "day").agg(
        expr("hll_union_agg(sketch) AS sketch")
    )
