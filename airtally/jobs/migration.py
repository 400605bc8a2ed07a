"""Migrate state from a legacy system so the application resumes where that system stopped."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.deltas import inherited
from airtally.session import run_concurrently
from airtally.sinks.counters import OPENING_WRITE_ID
from airtally.sinks.reports import ReportStores
from airtally.sources.tables import read_stored_counters, read_table

MIGRATED_TABLES = (
    "saved_offsets",
    "stored_counters",
    "province_deltas",
    "hourly_deltas",
)


def migrate_stores(
    spark: SparkSession,
    data_dir: str,
    stores: ReportStores,
    tables: Collection[str] = MIGRATED_TABLES,
) -> None:
    """Copy the given tables from ``data_dir`` into the stores. Each table is migrated only once."""

    def read_source(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    steps = {
        "saved_offsets": lambda: stores.offsets.append(
            read_source("saved_offsets"), OPENING_WRITE_ID
        ),
        "stored_counters": lambda: stores.counters.open_with(
            read_stored_counters(spark, data_dir)
        ),
        "province_deltas": lambda: stores.province_deltas.append(
            inherited(read_source("province_deltas")), OPENING_WRITE_ID
        ),
        "hourly_deltas": lambda: stores.hourly_deltas.append(
            inherited(read_source("hourly_deltas")), OPENING_WRITE_ID
        ),
    }
    run_concurrently(spark, *[steps[name] for name in tables])
