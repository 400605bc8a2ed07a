"""Batch jobs that incrementally update published totals from topic records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally.functions.numbers import TOTAL_TYPE
from airtally.operators.common import sum_by_keys
from airtally.operators.messages import extract_orders_from_json
from airtally.operators.offsets import (
    OFFSET_SCHEMA,
    furthest,
    get_next_offsets,
    filter_unread,
)
from airtally.operators.totals import MEASURES, daily_totals, hourly_successes
from airtally.sinks.counters import BALANCE_EXPR, BALANCE_SCHEMA
from airtally.sinks.table import WriteId, Table, Transform


class _IdempotentTotals:
    """A totals table that counts each topic record exactly once, even if it is redelivered.

    Each update has a version number. Its end offsets are written under that version first and
    only take effect once the totals are committed with the same version. If the job stops between
    the two writes, the previous offsets and totals remain in effect.
    """

    _WRITER = "topics"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Transform,
        split_by: str | None = None,
    ):
        self.table = Table(spark, f"{folder}/totals", schema, split_by)
        self._positions = Table(
            spark, f"{folder}/positions", f"update bigint, {OFFSET_SCHEMA}"
        )
        self._combine = combine

    def open_with(self, totals: DataFrame, offsets: DataFrame | None = None) -> None:
        """Initialize the table with totals covering the records before ``offsets``. No-op if already initialized."""
        if self.table.progress(self._WRITER) is None:
            if offsets is not None:
                self._positions.replace(offsets.withColumn("update", lit(0)))
            self.table.replace(totals, WriteId(self._WRITER, 0))

    def add(
        self, records: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``aggregate`` to the orders in unprocessed records and merge the result into the totals."""
        version = self.table.progress(self._WRITER) or 0
        committed_offsets = self._positions.read().filter(col("update") == version)
        new_records = filter_unread(records, committed_offsets.drop("update"))
        next_offsets = furthest(
            committed_offsets.drop("update").unionByName(get_next_offsets(new_records))
        )
        self._positions.replace(
            committed_offsets.unionByName(
                next_offsets.withColumn("update", lit(version + 1))
            )
        )
        self.table.merge(
            aggregate(extract_orders_from_json(new_records)),
            self._combine,
            WriteId(self._WRITER, version + 1),
        )


class DailyStatement:
    """Daily totals, partitioned by day so that new and late orders rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = _IdempotentTotals(
            spark,
            folder,
            f"day string, orders bigint, succeeded bigint, amount {TOTAL_TYPE}, secs bigint, added_orders bigint",
            lambda df: sum_by_keys(df, ["day"], *MEASURES, "added_orders"),
            split_by="day",
        )
        self.table = self._totals.table

    def publish_history(self, orders: DataFrame) -> None:
        """Initialize the daily totals from historical orders. Later calls have no effect."""
        self._totals.open_with(
            daily_totals(orders).selectExpr("*", "0L AS added_orders")
        )

    def restate(self, records: DataFrame) -> None:
        """Merge orders from topic records into the totals, skipping records that were already processed."""
        self._totals.add(
            records,
            lambda orders: daily_totals(orders).selectExpr(
                "*", "orders AS added_orders"
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "*",
            "CASE added_orders WHEN 0 THEN 'kept' WHEN orders THEN 'new' ELSE 'restated' END AS change",
        )


class HourlyStatement:
    """Successful order counts and amounts with one row per hour, replacing an unbounded delta log."""

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = _IdempotentTotals(
            spark,
            folder,
            f"hour string, orders bigint, {BALANCE_SCHEMA}, delta_rows bigint, added_orders bigint",
            lambda df: sum_by_keys(
                df, ["hour"], "orders", "opening", "added", "delta_rows", "added_orders"
            ),
        )

    def open_with(self, log_totals: DataFrame, offsets: DataFrame) -> None:
        """Initialize from the ``hourly_totals`` of a delta log whose writer stopped at ``offsets``."""
        initial_totals = log_totals.selectExpr(
            "*", "amount AS opening", "0 AS added", "0L AS added_orders"
        )
        self._totals.open_with(initial_totals, offsets)

    def merge(self, records: DataFrame) -> None:
        """Upsert hourly totals of successful orders, skipping records that were already processed."""
        columns = (
            "hour",
            "orders",
            "0D AS opening",
            "amount AS added",
            "0L AS delta_rows",
            "orders AS added_orders",
        )
        self._totals.add(
            records, lambda orders: hourly_successes(orders).selectExpr(*columns)
        )

    def read(self) -> DataFrame:
        return self._totals.table.read().selectExpr(
            "hour",
            "orders",
            f"{BALANCE_EXPR} AS amount",
            "CASE WHEN delta_rows = 0 THEN 'inserted' WHEN added_orders = 0 THEN 'kept' ELSE 'updated' END AS change",
        )
