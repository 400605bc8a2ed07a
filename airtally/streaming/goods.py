"""Streaming jobs over the shop log directory. The checkpoint tracks which files have been processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.common import sum_by_keys
from airtally.operators.goods import (
    parse_sales,
    filter_rejected_sales,
    filter_valid_sales,
)
from airtally.session import cached, run_concurrently
from airtally.sinks.counters import BALANCE_EXPR, BALANCE_SCHEMA, OPENING_WRITE_ID
from airtally.sinks.table import WriteId, KeyedTable, Table
from airtally.streaming.run import Run

HEAVY_HITTER_SHARE = 0.01


class GoodsRevenue:
    """Maintains a revenue counter per item. Invalid lines are written to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._counters = KeyedTable(
            spark,
            f"{folder}/counters",
            f"goods string, {BALANCE_SCHEMA}",
            _sum_by_goods,
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            "file_name string, line_text string, reason string",
        )

    def open_with(self, balances_df: DataFrame) -> None:
        """Load (goods, total) opening balances from a legacy system. Subsequent calls are no-ops."""
        self._counters.load(
            balances_df.selectExpr("goods", "total AS opening", "0 AS added"),
            OPENING_WRITE_ID,
        )

    def start(self, lines_df: DataFrame, run: Run) -> StreamingQuery:
        # The raw text is only needed for rejected lines.
        sales_df = parse_sales(lines_df).withColumn(
            "line_text", expr("if(money IS NULL, line_text, NULL)")
        )
        return run.each_batch(sales_df, self._add)

    def read(self) -> DataFrame:
        """Return each item's revenue from the logs (``added``) and its total with the opening balance (``amount``)."""
        return self._counters.read().selectExpr(
            "goods", "CAST(added AS double) AS added", f"{BALANCE_EXPR} AS amount"
        )

    def _add(self, sales_df: DataFrame, write_id: WriteId) -> None:
        revenue_df = filter_valid_sales(sales_df).selectExpr(
            "goods", "0D AS opening", "money AS added"
        )
        with cached(sales_df):
            run_concurrently(
                sales_df.sparkSession,
                partial(self._counters.upsert, revenue_df, write_id),
                partial(
                    self.quarantine.append, filter_rejected_sales(sales_df), write_id
                ),
            )


def _sum_by_goods(rows: DataFrame) -> DataFrame:
    return sum_by_keys(rows, ["goods"], "opening", "added")


class HeavyHitterGoods:
    """Tracks items that appear in at least ``share`` of all lines, using a fixed-size frequent-items sketch.

    The streaming state holds only the sketch and a count. With 40 / ``share`` counters, the estimation
    error is below 10% of the share. A reporting threshold of 75% of the share therefore includes
    every item that reaches the share and excludes every item below half of it.
    """

    def __init__(
        self, spark: SparkSession, path: str, share: float = HEAVY_HITTER_SHARE
    ):
        self._table = Table(
            spark, path, "goods string, lines bigint, total_lines bigint"
        )
        self._share = share

    def start(self, lines_df: DataFrame, run: Run) -> StreamingQuery:
        top_k = round(2 / self._share)
        max_items_tracked = round(40 / self._share)
        summary_df = filter_valid_sales(parse_sales(lines_df)).selectExpr(
            f"approx_top_k(goods, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_lines",
        )
        return run.each_update(summary_df, self._publish, "complete")

    def read(self) -> DataFrame:
        return self._table.read()

    def _publish(self, summary_df: DataFrame, write_id: WriteId) -> None:
        estimates_df = summary_df.selectExpr(
            "inline(top) AS (goods, lines)", "total_lines"
        )
        self._table.replace(
            estimates_df.filter(f"lines >= {0.75 * self._share} * total_lines"),
            write_id,
        )
