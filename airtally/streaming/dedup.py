"""Daily totals with resent notifications deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import TOTAL_TYPE
from airtally.functions.times import DAY, epoch_micros
from airtally.operators.common import sum_by_keys
from airtally.operators.messages import extract_orders_from_json
from airtally.sinks.table import WriteId, Table
from airtally.streaming.run import Run, large_state_conf

_MEASURES = ("orders", "succeeded", "amount")


def deduplicate_keep_first(orders: DataFrame) -> DataFrame:
    """Deduplicate a stream by (order_id, request_id), keeping the first arrival. Requires update mode.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates to one
    task. An aggregation selects by arrival order and combines duplicates before the shuffle. It emits a key
    in every batch that contains it, so a key is new exactly when its first and last batch are the same.
    State is never evicted, since a duplicate may arrive at any time.
    """
    return (
        orders.withColumn("batch_time", current_timestamp())
        .groupBy("order_id", "request_id")
        .agg(
            expr(
                "min(struct(broker_time, topic, partition_no, record_offset, succeeded, amount)) AS first"
            ),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
        .selectExpr(
            f"left(request_id, {DAY}) AS day",
            "1L AS orders",
            "first.succeeded",
            "first.amount",
        )
    )


def deduplicate_within_watermark(orders: DataFrame, memory: str) -> DataFrame:
    """Like ``deduplicate_keep_first``, but with state bounded by the watermark delay ``memory``.

    Duplicates arriving after that delay are counted again. Within a batch, an arbitrary duplicate is kept.
    """
    return (
        orders.withColumn("arrival", timestamp_micros(epoch_micros("broker_time")))
        .withWatermark("arrival", memory)
        .select("order_id", "request_id", "arrival", "day", *_MEASURES)
        .dropDuplicatesWithinWatermark(["order_id", "request_id"])
        .select("day", *_MEASURES)
    )


class UniqueDailyTotals:
    """Daily order count, success count and amount, excluding duplicates.

    Deduplication state is kept indefinitely unless ``memory`` sets a watermark delay, such as '2 days'.
    """

    def __init__(self, spark: SparkSession, path: str, memory: str | None = None):
        self._table = Table(
            spark,
            path,
            f"day string, orders bigint, succeeded bigint, amount {TOTAL_TYPE}",
        )
        self._memory = memory

    def start(self, records: DataFrame, run: Run) -> StreamingQuery:
        orders = extract_orders_from_json(records)
        deduped_df = (
            deduplicate_within_watermark(orders, self._memory)
            if self._memory
            else deduplicate_keep_first(orders)
        )
        with large_state_conf(records.sparkSession):
            return run.each_update(deduped_df, self._add, shrink=_sum_by_day)

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, deduped_df: DataFrame, write_id: WriteId) -> None:
        self._table.merge(deduped_df, _sum_by_day, write_id)


def _sum_by_day(rows: DataFrame) -> DataFrame:
    return sum_by_keys(rows, ["day"], *_MEASURES)
