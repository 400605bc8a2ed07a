"""Finalized per-minute aggregates with allowed lateness and bounded state."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import TOTAL_TYPE, round_down
from airtally.functions.times import MILLIS_PER_MINUTE
from airtally.operators.messages import extract_orders_from_json
from airtally.session import cached
from airtally.sinks.table import WriteId, Table
from airtally.streaming.landing import ORDER_SCHEMA
from airtally.streaming.run import Run

LATENESS_MINUTES = 10

_MEASURES = ("orders", "succeeded", "amount")
_MINUTE_SCHEMA = f"""
    minute string, orders bigint, succeeded bigint, amount {TOTAL_TYPE}, request_ms bigint, state string"""
_UNTIMELY_SCHEMA = f"{ORDER_SCHEMA}, broker_time timestamp_ntz, reason string"


class ClosedMinutes:
    """Appends each one-minute window once its allowed lateness has passed, then evicts its state.

    Only orders that are on time relative to ``broker_time`` close windows, so a request dated 2037 cannot
    close every earlier window. Excluded orders go to the side table ``untimely`` with the reason 'late',
    'future', or 'missed' if a lagging partition delivered them after their window closed.
    Spark's watermark would drop those silently, so open windows are stored in a table partition instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness_minutes: int = LATENESS_MINUTES
    ):
        self.minutes = Table(spark, f"{folder}/minutes", _MINUTE_SCHEMA, "state")
        self.untimely = Table(spark, f"{folder}/untimely", _UNTIMELY_SCHEMA)
        self._lateness = lateness_minutes

    def start(self, records: DataFrame, run: Run) -> StreamingQuery:
        """Start the stream. No order is 'missed' if batches arrive in ``broker_time`` order."""
        reason_expr = f"""
            CASE WHEN broker_time < request_time THEN 'future'
                 WHEN broker_time > request_time + INTERVAL '{self._lateness}' MINUTE THEN 'late'
            END AS reason"""
        orders = extract_orders_from_json(records).selectExpr("*", reason_expr)
        return run.each_batch(
            orders.select(*self.untimely.columns, "request_ms", "orders"), self._advance
        )

    def read(self) -> DataFrame:
        return self.minutes.read(["closed"]).select("minute", *_MEASURES)

    def _advance(self, orders: DataFrame, write_id: WriteId) -> None:
        # Each open window stores its maximum request time, and the latest window is always open.
        (max_request_ms,) = self.minutes.read(["open"]).agg(F.max("request_ms")).first()
        missed_reason = when(self._is_closed(lit(max_request_ms)), "missed")
        with cached(orders):
            classified_orders = orders.withColumn(
                "reason", coalesce("reason", missed_reason)
            )
            # Write the side table first: a retried batch must be classified against the previous window state.
            self.untimely.append(
                classified_orders.filter("reason IS NOT NULL"), write_id
            )
            on_time_orders = classified_orders.filter("reason IS NULL").select(
                "minute", *_MEASURES, "request_ms"
            )
            self.minutes.rewrite(
                partial(self._closing, on_time_orders), write_id, ["open"]
            )

    def _closing(self, on_time_orders: DataFrame, open_windows: DataFrame) -> DataFrame:
        combined_df = open_windows.drop("state").union(on_time_orders)
        sum_exprs = [F.sum(name).alias(name) for name in _MEASURES]
        minute_totals = combined_df.groupBy("minute").agg(
            *sum_exprs, F.max("request_ms").alias("request_ms")
        )
        is_closed = self._is_closed(expr("max(request_ms) OVER ()"))
        return minute_totals.withColumn(
            "state", when(is_closed, "closed").otherwise("open")
        )

    def _is_closed(self, max_request_ms: Column) -> Column:
        return (
            round_down("request_ms", MILLIS_PER_MINUTE)
            + (1 + self._lateness) * MILLIS_PER_MINUTE
            <= max_request_ms
        )
