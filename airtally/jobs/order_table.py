"""Validate landed messages and load them into the typed order table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numbers import AMOUNT_TYPE
from airtally.operators.messages import (
    extract_orders_from_fields,
    extract_rejects_from_fields,
)
from airtally.session import run_concurrently
from airtally.sinks.table import Table
from airtally.sources.tables import SCHEMAS

_ORDER_COLUMNS = f"""
    record_id bigint, order_id string, request_id string, province_code string, bussiness_rst string,
    inter_fac_rst string, request_time timestamp_ntz, notify_time timestamp_ntz, day string, hour string,
    minute string, succeeded int, fee {AMOUNT_TYPE}, amount {AMOUNT_TYPE}, secs bigint"""


class OrderTable:
    """The ``orders`` table, partitioned by day, and a ``quarantine`` table of rejected rows with their reasons."""

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = Table(spark, f"{folder}/orders", _ORDER_COLUMNS, "day")
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"{SCHEMAS['notifications']}, reason string"
        )

    def rebuild(self, notifications: DataFrame) -> None:
        """Overwrite both tables. Scanning the source once per table is cheaper than caching all of it."""
        run_concurrently(
            notifications.sparkSession,
            partial(self.orders.replace, extract_orders_from_fields(notifications)),
            partial(
                self.quarantine.replace,
                extract_rejects_from_fields(notifications).hint("rebalance"),
            ),
        )
