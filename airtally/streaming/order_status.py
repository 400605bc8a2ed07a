"""Track the latest status of each order id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import AMOUNT_TYPE
from airtally.operators.messages import extract_orders_from_json
from airtally.sinks.table import WriteId, Table
from airtally.streaming.run import Run

COMPACTION_ROWS = 2_000_000
COMPACTION_RATIO = 0.01
# Maximum number of recent order id hashes (8 bytes each) to broadcast.
MAX_BROADCAST_IDS = 2 * COMPACTION_ROWS

# The latest message is the maximum by these columns, so the result is independent of arrival order.
_PRECEDENCE = ("notify_time", "succeeded", "request_id", "fee", "province_code")
_SCHEMA = f"""
    order_id string, request_id string, province_code string, succeeded int, fee {AMOUNT_TYPE},
    notify_time timestamp_ntz, messages bigint"""


class OrderStatus:
    """A merge-on-read table with the latest notification and the notification count for each order id.

    The ``settled`` partition has one row per id. Batches only append to the ``recent`` partition, which is
    compacted once it reaches both ``fold_rows`` rows and ``fold_share`` of the settled row count. Compaction
    rewrites all settled rows, so the ratio keeps the amortized cost per message from growing with the table.
    With up to ``MAX_BROADCAST_IDS`` recent rows, reads and compactions shuffle only the affected settled rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_rows: int = COMPACTION_ROWS,
        fold_share: float = COMPACTION_RATIO,
    ):
        self.table = Table(spark, path, f"{_SCHEMA}, part string", "part")
        self._fold_rows = fold_rows
        self._fold_share = fold_share

    def load_history(self, orders_df: DataFrame) -> None:
        """Backfill the table from landed orders. Subsequent calls are no-ops."""

        def merge_history(settled_df: DataFrame) -> DataFrame:
            return _with_partition(
                _get_latest_status(
                    settled_df.drop("part").unionByName(_to_status_rows(orders_df))
                ),
                "settled",
            )

        self.table.rewrite(merge_history, WriteId("history"), ["settled"])

    def start(self, records_df: DataFrame, run: Run) -> StreamingQuery:
        return run.each_batch(
            _to_status_rows(extract_orders_from_json(records_df)), self._upsert
        )

    def read(self) -> DataFrame:
        return _merge_on_read(self.table.read())

    def fold(self) -> None:
        """Compact recent rows into the settled partition now, for example before a series of large reads."""
        self.table.rewrite(
            lambda stored_df: _with_partition(_merge_on_read(stored_df), "settled")
        )

    def _upsert(self, batch_df: DataFrame, write_id: WriteId) -> None:
        self.table.append(
            _with_partition(_get_latest_status(batch_df), "recent"), write_id
        )
        if self._is_due(self.table.read(["recent"]).count()):
            self.fold()

    def _is_due(self, recent_count: int) -> bool:
        """Return whether compaction is due.

        The settled row count never decreases, so it is only recomputed once the previous threshold is reached.
        """
        if recent_count >= self._fold_rows:
            self._fold_rows = max(
                self._fold_rows,
                int(self._fold_share * self.table.read(["settled"]).count()),
            )
        return recent_count >= self._fold_rows


def _merge_on_read(stored_df: DataFrame) -> DataFrame:
    """Merge recent rows into the settled rows. Hash collisions only cause redundant aggregation."""
    hashed_df = stored_df.withColumn("id_hash", xxhash64("order_id"))
    settled_df = hashed_df.filter("part = 'settled'")
    recent_df = hashed_df.filter("part = 'recent'")
    recent_hashes_df = recent_df.select("id_hash")
    if recent_hashes_df.count() <= MAX_BROADCAST_IDS:
        recent_hashes_df = broadcast(recent_hashes_df)
    merged_df = _get_latest_status(
        settled_df.join(recent_hashes_df, "id_hash", "left_semi").unionByName(recent_df)
    )
    return (
        settled_df.join(recent_hashes_df, "id_hash", "left_anti")
        .select(merged_df.columns)
        .union(merged_df)
    )


def _with_partition(df: DataFrame, partition: str) -> DataFrame:
    return df.withColumn("part", lit(partition))


def _to_status_rows(orders_df: DataFrame) -> DataFrame:
    return orders_df.selectExpr("order_id", *_PRECEDENCE, "orders AS messages")


def _get_latest_status(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("order_id")
        .agg(
            expr(f"max(struct({', '.join(_PRECEDENCE)})) AS latest"),
            expr("sum(messages) AS messages"),
        )
        .selectExpr("order_id", "latest.*", "messages")
        .selectExpr(
            "order_id",
            "request_id",
            "province_code",
            "succeeded",
            "fee",
            "notify_time",
            "messages",
        )
    )
