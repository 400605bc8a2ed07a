"""Incrementally maintain a materialized ``minute_rollup`` of the landed messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from airtally.functions.numbers import TOTAL_TYPE
from airtally.functions.times import DAY, epoch_micros, timestamp_from_micros
from airtally.operators.common import sum_by_keys
from airtally.operators.messages import extract_orders_from_fields
from airtally.operators.totals import minute_rollup
from airtally.session import computed
from airtally.sinks.table import WriteId, Table

_SCHEMA = f"""
    minute string, province_code string, succeeded int, orders bigint, fees {TOTAL_TYPE}, secs bigint, day string"""
_ARRIVALS = "arrivals"


class MinuteSummary:
    """Per-minute summary, partitioned by request day, with a high-water mark on arrival time."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA, "day")

    def load(self, notifications: DataFrame, cutoffs: Sequence[int]) -> None:
        """Merge one increment per cutoff (in epoch microseconds), covering arrivals since the previous cutoff.

        The input is read once for all increments and only needs to include new files. Each cutoff is
        committed with its merged rows, so increments never overlap or get double-counted.
        """
        arrived_at = col("arrived_at")
        high_water_mark = self._table.progress(_ARRIVALS)
        pending_cutoffs = sorted(
            cutoff
            for cutoff in cutoffs
            if high_water_mark is None or cutoff > high_water_mark
        )
        if not pending_cutoffs:
            return
        if high_water_mark is not None:
            notifications = notifications.filter(
                arrived_at > timestamp_from_micros(high_water_mark)
            )
        increment = coalesce(
            *[
                when(arrived_at <= timestamp_from_micros(cutoff), cutoff)
                for cutoff in pending_cutoffs
            ]
        )
        orders = extract_orders_from_fields(
            notifications.withColumn("increment", increment).filter(
                "increment IS NOT NULL"
            )
        )
        with computed(
            minute_rollup(orders, "increment").selectExpr(
                "*", f"left(minute, {DAY}) AS day"
            )
        ) as rollup_df:
            for cutoff in pending_cutoffs:
                increment_df = rollup_df.filter(f"increment = {cutoff}").drop(
                    "increment"
                )
                self._table.merge(
                    increment_df, _aggregate_by_minute, WriteId(_ARRIVALS, cutoff)
                )

    def read(self) -> DataFrame:
        return self._table.read().drop("day")


def split_arrival_range(notifications: DataFrame, num_splits: int) -> list[int]:
    """Split the arrival time range into at most ``num_splits`` equal intervals and return their inclusive cutoffs."""
    start, end = notifications.agg(
        epoch_micros("min(arrived_at)"), epoch_micros("max(arrived_at)")
    ).first()
    return (
        []
        if start is None
        else sorted(
            {start + (end - start) * i // num_splits for i in range(1, num_splits + 1)}
        )
    )


def _aggregate_by_minute(rows: DataFrame) -> DataFrame:
    return sum_by_keys(
        rows, ["day", "minute", "province_code", "succeeded"], "orders", "fees", "secs"
    )
