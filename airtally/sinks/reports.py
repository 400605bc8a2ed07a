"""Schemas and directory layout of the streaming application's output."""

from pyspark.sql import SparkSession

from airtally.functions.numbers import TOTAL_TYPE
from airtally.operators.offsets import OFFSET_RANGE_SCHEMA, furthest
from airtally.sinks.counters import CounterStore
from airtally.sinks.table import KeyedTable, Table
from airtally.sources.tables import SCHEMAS

PROVINCE_DELTA_SCHEMA = (
    "province string, num bigint, n bigint, times string, delta_rows bigint"
)
HOURLY_DELTA_SCHEMA = (
    f"times string, order_sum bigint, order_moneys {TOTAL_TYPE}, delta_rows bigint"
)
PROVINCE_DAY_SCHEMA = "province string, day string, orders bigint, succeeded bigint"
RANKING_SCHEMA = f"rank int, {PROVINCE_DAY_SCHEMA}, success_rate double"
BATCH_LOG_SCHEMA = f"batch_id bigint, {OFFSET_RANGE_SCHEMA}, orders bigint, succeeded bigint, amount {TOTAL_TYPE}"
DEAD_LETTER_SCHEMA = "topic string, partition_no bigint, record_offset bigint, payload string, reason string"


class ReportStores:
    """Provides access to all stores in an output directory, for both the application and downstream readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.counters = CounterStore(spark, f"{folder}/counters")
        self.province_deltas = self.table(
            "province_deltas", f"{PROVINCE_DELTA_SCHEMA}, batch_id bigint"
        )
        self.hourly_deltas = self.table(
            "hourly_deltas", f"{HOURLY_DELTA_SCHEMA}, batch_id bigint"
        )
        self.province_totals = self.table("province_totals", PROVINCE_DAY_SCHEMA)
        self.ranking = self.table("ranking", RANKING_SCHEMA)
        self.batch_log = self.table("batch_log", BATCH_LOG_SCHEMA)
        self.quarantine = self.table(
            "quarantine", f"{DEAD_LETTER_SCHEMA}, arrival_day string", "arrival_day"
        )
        self.offsets = KeyedTable(
            spark, f"{folder}/offsets", SCHEMAS["saved_offsets"], furthest
        )

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Table:
        """Return the named table in the output directory."""
        return Table(self._spark, f"{self._folder}/{name}", schema, partition_by)
