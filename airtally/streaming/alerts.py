"""Streaming alerts for provinces in which most top-ups fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import ratio
from airtally.functions.times import DAY, to_time_bucket
from airtally.operators.common import sum_by_keys
from airtally.operators.failures import IS_MAJORITY_FAILED
from airtally.operators.messages import extract_orders_from_json
from airtally.operators.provinces import with_province
from airtally.operators.totals import with_failed
from airtally.sinks.table import WriteId, Table
from airtally.streaming.run import Run, large_state_conf

WINDOW_DURATION = "5 minutes"
SLIDE_DURATION = "1 minute"

_SCHEMA = """
    province string, window_start timestamp_ntz, orders bigint, failed bigint, failure_rate double,
    day string"""


class FailureAlerts:
    """A table of the sliding windows that match ``IS_MAJORITY_FAILED``, partitioned by day.

    Windows never close, so late successes can bring one below the threshold and retract its alert.
    """

    def __init__(self, spark: SparkSession, path: str, dictionary: DataFrame):
        self._table = Table(spark, path, _SCHEMA, "day")
        self._dictionary = dictionary

    def start(self, records: DataFrame, run: Run) -> StreamingQuery:
        orders = with_failed(
            with_province(extract_orders_from_json(records), self._dictionary)
        )
        windowed_orders = orders.withColumn(
            "window", window("request_time", WINDOW_DURATION, SLIDE_DURATION)
        )
        window_totals = (
            sum_by_keys(windowed_orders, ["province", "window"], "orders", "failed")
            .selectExpr("province", "window.start AS window_start", "orders", "failed")
            .withColumns(
                {
                    "failure_rate": ratio("failed", "orders"),
                    "day": to_time_bucket("window_start", DAY),
                }
            )
        )
        with large_state_conf(records.sparkSession):
            return run.each_update(window_totals, self._update)

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def _update(self, updated_windows: DataFrame, write_id: WriteId) -> None:
        def merge_alerts(alerts: DataFrame) -> DataFrame:
            unchanged_alerts = alerts.join(
                updated_windows, ["province", "window_start"], "left_anti"
            )
            return unchanged_alerts.unionByName(
                updated_windows.filter(IS_MAJORITY_FAILED)
            )

        self._table.rewrite(
            merge_alerts, write_id, self._table.parts_of(updated_windows)
        )
