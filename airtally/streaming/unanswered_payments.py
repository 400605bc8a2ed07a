"""Track payments that have no top-up outcome by their deadline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import round_down
from airtally.functions.times import MILLIS_PER_HOUR, timestamp_from_millis
from airtally.operators.common import sum_by_keys
from airtally.session import cached, run_concurrently
from airtally.sinks.table import WriteId, Table
from airtally.streaming.payment_events import (
    MAX_WAIT_MILLIS,
    Reach,
    hour_bucket,
    explode_candidate_slots,
    extract_payment_events,
)
from airtally.streaming.run import Run

# How long an open payment stays in the 'recent' partition, so that on-time events never rewrite its hour partition.
RECENT_MILLIS = MILLIS_PER_HOUR

_ANSWER_SCHEMA = (
    "order_id string, slot bigint, earliest bigint, latest bigint, hour string"
)
_PAYMENT_SCHEMA = (
    "order_id string, time bigint, copies bigint, overdue boolean, part string"
)


class UnansweredPayments:
    """Tracks payments without an outcome and reports those past their deadline.

    The current time is the maximum ``broker_time`` seen, so a replay gives the same result as the
    live stream. A matching outcome removes its payment no matter how late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._clock = Table(spark, f"{folder}/clock", "arrival_micros bigint")
        self._answers = Table(spark, f"{folder}/answers", _ANSWER_SCHEMA, "hour")
        self.open = Table(spark, f"{folder}/open", _PAYMENT_SCHEMA, "part")

    def start(self, records_df: DataFrame, run: Run) -> StreamingQuery:
        return run.each_batch(extract_payment_events(records_df), self._update)

    def read(self) -> DataFrame:
        return _with_deadline(self.open.read().filter("overdue"))

    def read_pending(self) -> DataFrame:
        """Return the payments without an outcome that are not yet overdue."""
        return _with_deadline(self.open.read(["recent"]).filter("NOT overdue"))

    def _update(self, records_df: DataFrame, write_id: WriteId) -> None:
        with cached(records_df):
            events_df = records_df.filter("time IS NOT NULL")
            now_micros, candidate_slots, _ = run_concurrently(
                records_df.sparkSession,
                partial(self._advance_clock, records_df, write_id),
                partial(Reach.of, events_df),
                partial(
                    self._answers.append,
                    _aggregate_answers_by_slot(events_df),
                    write_id,
                ),
            )
            recent_cutoff_millis = now_micros // 1000 - RECENT_MILLIS

            def update_open_payments(open_df: DataFrame) -> DataFrame:
                payments_df = open_df.unionByName(
                    events_df.filter("is_payment"), allowMissingColumns=True
                )
                payment_counts_df = sum_by_keys(
                    payments_df, ["order_id", "time"], "copies"
                )
                return _filter_unanswered(
                    payment_counts_df, candidate_slots.read(self._answers, "slot")
                ).withColumns(
                    {
                        "overdue": expr(
                            f"(time + {MAX_WAIT_MILLIS}) * 1000 < {now_micros}"
                        ),
                        "part": when(
                            col("time") < recent_cutoff_millis, hour_bucket("time")
                        ).otherwise("recent"),
                    }
                )

            self.open.rewrite(
                update_open_payments,
                write_id,
                {"recent", *candidate_slots.hours_before(recent_cutoff_millis)},
            )

    def _advance_clock(self, records_df: DataFrame, write_id: WriteId) -> int:
        def get_latest_arrival(arrivals_df: DataFrame) -> DataFrame:
            return arrivals_df.selectExpr("max(arrival_micros) AS arrival_micros")

        self._clock.merge(
            records_df.select("arrival_micros"), get_latest_arrival, write_id
        )
        return self._clock.read().first().arrival_micros or 0


def _with_deadline(payments_df: DataFrame) -> DataFrame:
    pay_time = timestamp_from_millis("time")
    deadline = timestamp_from_millis(f"time + {MAX_WAIT_MILLIS}")
    return payments_df.select(
        "order_id", pay_time.alias("pay_time"), deadline.alias("deadline"), "copies"
    )


def _aggregate_answers_by_slot(events_df: DataFrame) -> DataFrame:
    return (
        events_df.filter("NOT is_payment")
        .groupBy("order_id", round_down("time", MAX_WAIT_MILLIS).alias("slot"))
        .agg(expr("min(time) AS earliest"), expr("max(time) AS latest"))
        .withColumn("hour", hour_bucket("slot"))
    )


def _filter_unanswered(payments_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Drop answered payments without joining them to individual outcomes.

    A payment's wait window covers the rest of its own slot and the start of the next. If any outcome
    in a slot falls within that window, so does the slot's earliest or latest outcome.
    """
    answered_df = (
        explode_candidate_slots(payments_df)
        .join(answers_df, ["order_id", "slot"])
        .filter(f"latest >= time AND earliest <= time + {MAX_WAIT_MILLIS}")
    )
    return payments_df.join(answered_df, ["order_id", "time"], "left_anti")
