"""Revenue metrics from the shop log, whose line format is ``buyer time goods quantity money``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, spark_partition_id

from airtally.functions.numbers import as_double, parse_amount, ratio
from airtally.operators.common import with_columns_no_pushdown
from airtally.workspace import checkpoint_dataframe

# Zero-based positions of the two tokens extracted from each line.
GOODS_TOKEN_INDEX = 2
MONEY_TOKEN_INDEX = 4


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse ``goods`` and ``money`` from log lines. Each space is a delimiter; invalid lines get null ``money``."""
    return with_columns_no_pushdown(
        lines.selectExpr(
            "*", f"split(line_text, ' ', {MONEY_TOKEN_INDEX + 2}) AS tokens"
        ),
        goods=expr(f"get(tokens, {GOODS_TOKEN_INDEX})"),
        money=parse_amount(f"get(tokens, {MONEY_TOKEN_INDEX})"),
        is_short=expr(f"size(tokens) <= {MONEY_TOKEN_INDEX}"),
    ).drop("tokens")


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    return sales.filter("money IS NOT NULL")


def filter_rejected_sales(sales: DataFrame) -> DataFrame:
    """Return the invalid parsed lines with their rejection ``reason``."""
    return sales.filter("money IS NULL").selectExpr(
        "*", "if(is_short, 'short_line', 'bad_amount') AS reason"
    )


def aggregate_revenue(sales: DataFrame) -> DataFrame:
    """Return the valid line count and exact revenue for each ``goods`` value."""
    return (
        filter_valid_sales(sales)
        .groupBy("goods")
        .agg(expr("count(*) AS lines"), expr("sum(money) AS amount"))
    )


def rank_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank all goods by revenue, with the cumulative share of total revenue at each rank.

    Goods are range-partitioned by revenue and each range is ranked in its own task. Only one
    summary row per range goes to a single partition, to compute each range's rank and revenue offsets.
    """
    by_revenue = aggregate_revenue(sales).repartitionByRange(desc("amount"), "goods")
    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitioning.
    partitioned = checkpoint_dataframe(
        by_revenue.withColumn("range_no", spark_partition_id())
    )
    range_offsets = (
        partitioned.groupBy("range_no")
        .agg(expr("count(*) AS size"), expr("sum(amount) AS worth"))
        .selectExpr(
            "range_no",
            "sum(size) OVER (ORDER BY range_no) - size AS goods_before",
            "sum(worth) OVER (ORDER BY range_no) - worth AS amount_before",
            "sum(worth) OVER () AS total",
        )
    )
    running_window = "OVER (PARTITION BY range_no ORDER BY amount DESC, goods ROWS UNBOUNDED PRECEDING)"
    ranked = partitioned.join(range_offsets, "range_no").selectExpr(
        "*",
        f"goods_before + count(*) {running_window} AS rank",
        f"amount_before + sum(amount) {running_window} AS reached",
    )
    return ranked.select(
        "goods",
        "lines",
        as_double("amount"),
        "rank",
        ratio("reached", "total").alias("cumulative_share"),
    )
