"""Rebuild lost delta logs from the records still retained in the topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.times import floor_to_interval
from airtally.operators.common import sum_by_keys
from airtally.operators.deltas import hourly_deltas, province_deltas
from airtally.operators.messages import extract_orders_from_json
from airtally.operators.provinces import with_province
from airtally.session import cached, run_concurrently
from airtally.settings import BATCH_SECONDS
from airtally.sinks.reports import HOURLY_DELTA_SCHEMA, PROVINCE_DELTA_SCHEMA
from airtally.sinks.table import Table

_BATCH_START = "batch_start timestamp_ntz"


class RebuiltDeltas:
    """Province and hourly delta logs as a stream with no backlog would have written them, plus ``batch_start``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.province = Table(
            spark,
            f"{folder}/province_deltas",
            f"{_BATCH_START}, {PROVINCE_DELTA_SCHEMA}",
        )
        self.hourly = Table(
            spark, f"{folder}/hourly_deltas", f"{_BATCH_START}, {HOURLY_DELTA_SCHEMA}"
        )

    def rebuild(
        self,
        records: DataFrame,
        province_lookup: DataFrame,
        batch_seconds: int = BATCH_SECONDS,
    ) -> None:
        """Overwrite both logs. Late orders are batched by arrival time and bucketed by request time."""
        orders = extract_orders_from_json(records).withColumn(
            "batch_start", floor_to_interval("broker_time", batch_seconds)
        )
        group_keys = ["batch_start", "day", "hour", "province_code"]
        with cached(
            sum_by_keys(orders, group_keys, "orders", "succeeded", "amount")
        ) as batch_totals:
            run_concurrently(
                records.sparkSession,
                partial(
                    self.province.replace,
                    province_deltas(
                        with_province(batch_totals, province_lookup), "batch_start"
                    ),
                ),
                partial(
                    self.hourly.replace, hourly_deltas(batch_totals, "batch_start")
                ),
            )
