"""Detect retry storms: bursts of resends and retries for the same order id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.times import floor_to_interval
from airtally.operators.messages import extract_orders_from_json
from airtally.operators.totals import with_failed
from airtally.session import cached
from airtally.sinks.table import WriteId, Table
from airtally.streaming.run import Run

SESSION_GAP_SECONDS = 300
GRACE_SECONDS = 600
IS_STORM = "messages >= 3"

_SCHEMA = """
    order_id string, first_time timestamp_ntz, last_time timestamp_ntz, messages bigint, failed bigint,
    state string"""


class RetryStorms:
    """Sessionizes each order id's messages by inactivity gap and keeps the sessions that are retry storms.

    Spark's ``session_window`` only emits a session after it closes, which would hide ongoing storms.
    Instead, open sessions are stored in one table partition that every batch rewrites. Closed sessions move
    to the other partition, or are dropped if they are below the storm threshold. A topic partition can lag
    behind the others by up to ``grace_seconds`` without a session being closed prematurely.
    """

    def __init__(
        self, spark: SparkSession, path: str, grace_seconds: int = GRACE_SECONDS
    ):
        self._table = Table(spark, path, _SCHEMA, "state")
        self._grace = grace_seconds

    def start(self, records_df: DataFrame, run: Run) -> StreamingQuery:
        """Start the query. Records must arrive in ``broker_time`` order, to within the grace period."""
        messages_df = with_failed(extract_orders_from_json(records_df)).selectExpr(
            "order_id",
            "broker_time AS first_time",
            "broker_time AS last_time",
            "orders AS messages",
            "failed",
        )
        return run.each_batch(messages_df, self._advance)

    def read(self) -> DataFrame:
        return self._table.read().filter(IS_STORM).drop("state")

    def _advance(self, messages_df: DataFrame, write_id: WriteId) -> None:
        session_timeout = f"INTERVAL '{SESSION_GAP_SECONDS + self._grace}' SECOND"
        spans_df = _preaggregate_by_slot(messages_df)

        def update_sessions(open_sessions_df: DataFrame) -> DataFrame:
            return (
                sessionize(open_sessions_df.drop("state").unionByName(spans_df))
                .withColumn("now", spans_df.agg(F.max("last_time")).scalar())
                .selectExpr(
                    "*",
                    f"if(last_time + {session_timeout} < now, 'closed', 'open') AS state",
                )
                .filter(f"state = 'open' OR {IS_STORM}")
            )

        with cached(spans_df):
            self._table.rewrite(update_sessions, write_id, ["open"])


def sessionize(spans_df: DataFrame) -> DataFrame:
    """Merge each order id's time spans into sessions, splitting at gaps longer than ``SESSION_GAP_SECONDS``."""
    slots_df = _preaggregate_by_slot(spans_df)
    window_spec = "PARTITION BY order_id ORDER BY first_time"
    previous_end_expr = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized_df = slots_df.selectExpr(
        "*",
        f"first_time > {previous_end_expr} + INTERVAL '{SESSION_GAP_SECONDS}' SECOND AS after_pause",
    ).selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS session")
    return _merge_spans(sessionized_df, "session")


def _preaggregate_by_slot(spans_df: DataFrame) -> DataFrame:
    """Reduce hot order ids to a few rows by merging spans that start in the same slot.

    A slot is one session gap long, so these spans always belong to the same session.
    """
    return _merge_spans(
        spans_df.withColumn(
            "slot", floor_to_interval("first_time", SESSION_GAP_SECONDS)
        ),
        "slot",
    )


def _merge_spans(spans_df: DataFrame, group_col: str) -> DataFrame:
    return (
        spans_df.groupBy("order_id", group_col)
        .agg(
            expr("min(first_time) AS first_time"),
            expr("max(last_time) AS last_time"),
            expr("sum(messages) AS messages"),
            expr("sum(failed) AS failed"),
        )
        .drop(group_col)
    )
