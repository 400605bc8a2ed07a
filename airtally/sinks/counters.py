"""Counter storage, with one value per metric and time bucket."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numbers import TOTAL_TYPE
from airtally.operators.common import sum_by_keys
from airtally.sinks.table import WriteId, Table

OPENING_WRITE_ID = WriteId("opening balances")

# Opening balances are doubles and are stored separately from the exact decimal increments,
# so a counter's value does not depend on how the increments were batched.
BALANCE_SCHEMA = f"opening double, added {TOTAL_TYPE}"
BALANCE_EXPR = "opening + CAST(added AS double)"

_DAY_EXPR = "if(bucket RLIKE '^[0-9]{8}', left(bucket, 8), 'other') AS day"


class CounterStore:
    """Stores counters as (metric, bucket, value) rows. Updates rewrite only the affected day partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark,
            path,
            f"metric string, bucket string, {BALANCE_SCHEMA}, day string",
            "day",
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "metric", "bucket", f"{BALANCE_EXPR} AS value"
        )

    def open_with(self, balances: DataFrame) -> None:
        """Import opening balances from a legacy system. Subsequent calls are no-ops."""
        opening_rows = balances.selectExpr(
            "metric", "bucket", "value AS opening", "0 AS added", _DAY_EXPR
        )
        self._table.merge(opening_rows, _sum_counters, OPENING_WRITE_ID)

    def add(self, increments: DataFrame, write_id: WriteId) -> None:
        """Increment counters by the given values. New counters start at 0."""
        self._table.merge(_to_storage_rows(increments), _sum_counters, write_id)

    def put(self, totals: DataFrame, write_id: WriteId) -> None:
        """Upsert the given counter values, leaving all other counters unchanged."""
        updates = _to_storage_rows(totals)
        self._table.rewrite(
            lambda existing: existing.join(
                updates, ["metric", "bucket"], "left_anti"
            ).unionByName(updates),
            write_id,
            self._table.parts_of(updates),
        )

    def replace(self, totals: DataFrame) -> None:
        """Overwrite the entire store with the given values."""
        self._table.replace(_to_storage_rows(totals))


def _to_storage_rows(counters: DataFrame) -> DataFrame:
    return counters.selectExpr(
        "metric", "bucket", "0D AS opening", "value AS added", _DAY_EXPR
    )


def _sum_counters(rows: DataFrame) -> DataFrame:
    return sum_by_keys(rows, ["day", "metric", "bucket"], "opening", "added")
