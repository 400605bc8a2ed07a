"""Measure how long customers wait between a payment and its top-up outcome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import round_down
from airtally.functions.times import timestamp_from_millis
from airtally.operators.common import COPIES_PER_PIECE, sum_by_keys, repeat_rows
from airtally.session import cached, get_shuffle_partitions
from airtally.sinks.table import WriteId, Table
from airtally.streaming.payment_events import (
    EVENT_SCHEMA,
    EVENT_KEYS,
    MAX_WAIT_MILLIS,
    Reach,
    hour_bucket,
    explode_candidate_slots,
    extract_payment_events,
)
from airtally.streaming.run import Run

PAIRS_PER_SALT = 50_000

_PAIR_SCHEMA = "order_id string, pay_time timestamp_ntz, request_id string, succeeded int, wait_ms bigint"
_JOIN_KEYS = ["order_id", "slot", "is_new"]


class PaymentWaits:
    """Appends each matching payment-outcome pair in the stream exactly once, with the customer's wait time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._pairs = Table(spark, f"{folder}/pairs", _PAIR_SCHEMA)
        self._seen = Table(
            spark, f"{folder}/seen", f"{EVENT_SCHEMA}, hour string", "hour"
        )

    def start(self, records_df: DataFrame, run: Run) -> StreamingQuery:
        return run.each_batch(
            extract_payment_events(records_df)
            .filter("time IS NOT NULL")
            .drop("arrival_micros"),
            self._match,
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _match(self, events_df: DataFrame, write_id: WriteId) -> None:
        with cached(sum_by_keys(events_df, EVENT_KEYS, "copies")) as new_df:
            history_df = Reach.of(new_df).read(self._seen, "time").drop("hour")
            with cached(find_join_candidates(history_df, new_df)) as old_df, cached(
                find_skewed_keys(old_df, new_df)
            ) as skew_df:
                # The count also materializes the caches, so the join is planned with the actual number of skewed keys.
                has_many_copies = skew_df.filter("many_copies").count() > 0
                # Write the pairs first, so that a retried batch is never joined against its own events in the history.
                self._pairs.append(
                    repeat_rows(
                        join_new_pairs(old_df, new_df, skew_df),
                        "pairs",
                        has_many_copies,
                    ),
                    write_id,
                )
            self._seen.append(new_df.withColumn("hour", hour_bucket("time")), write_id)


def find_join_candidates(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the old events that could match a new one: same order id, opposite event type and a compatible slot.

    The result scales with the batch and its pairs, whereas the candidate slots can span the entire history.
    """
    slotted_df = new_df.withColumn("slot", round_down("time", MAX_WAIT_MILLIS))
    slots_expr = f"explode(array(slot, if(is_payment, slot + {MAX_WAIT_MILLIS}, slot - {MAX_WAIT_MILLIS}))) AS slot"
    keys_df = slotted_df.selectExpr(
        "order_id", "NOT is_payment AS is_payment", slots_expr
    )
    return (
        old_df.withColumn("slot", round_down("time", MAX_WAIT_MILLIS))
        .join(keys_df, keys_df.columns, "left_semi")
        .drop("slot")
    )


def find_skewed_keys(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the few join keys that need skew handling.

    These need several salt buckets (``pieces``) or may have a pair with too many duplicates for one task (``many_copies``).
    """

    def count_salt_buckets(payment_filter: str, outcome_filter: str) -> Column:
        payment_count = f"count_if({payment_filter})"
        outcome_count = f"count_if({outcome_filter})"
        return expr(
            f"greatest(1, least({payment_count}, ceil({payment_count} * {outcome_count} / {PAIRS_PER_SALT})))"
        )

    # Count a payment in both of its candidate slots, and an outcome only in its own slot.
    events_df = explode_candidate_slots(_union_old_and_new(old_df, new_df)).filter(
        "is_payment OR slot <= time"
    )
    max_copies_expr = "max(if(is_payment, copies, 0)) * max(if(is_payment, 0, copies))"
    return (
        events_df.groupBy("order_id", "slot")
        .agg(
            count_salt_buckets("is_payment", "NOT is_payment AND is_new").alias(
                "for_new"
            ),
            count_salt_buckets(
                "is_payment AND is_new", "NOT is_payment AND NOT is_new"
            ).alias("for_old"),
            expr(f"{max_copies_expr} > {COPIES_PER_PIECE} AS many_copies"),
        )
        .selectExpr("*", "stack(2, true, for_new, false, for_old) AS (is_new, pieces)")
        .filter("pieces > 1 OR many_copies")
        .select(*_JOIN_KEYS, "pieces", "many_copies")
    )


def join_new_pairs(
    old_df: DataFrame, new_df: DataFrame, skew_df: DataFrame
) -> DataFrame:
    """Join payments to outcomes within the wait window where at least one side is new, with a ``pairs`` count.

    A hot order id produces far more output rows than input rows, but Spark sizes tasks by input only.
    The join is therefore salted: payments are hashed into buckets and outcomes are replicated to each bucket.
    """
    events_df = _union_old_and_new(old_df, new_df)
    outcomes_df = events_df.filter("NOT is_payment").withColumn(
        "slot", round_down("time", MAX_WAIT_MILLIS)
    )
    # On the payment side, ``is_new`` becomes a join key that selects new or old outcomes.
    is_new_expr = "explode(if(is_new, array(true, false), array(true))) AS is_new"
    payments_df = explode_candidate_slots(events_df.filter("is_payment")).selectExpr(
        "order_id", "slot", "time AS paid", "copies AS payments", is_new_expr
    )

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(skew_df, _JOIN_KEYS, "left").fillna({"pieces": 1})
        return joined_df.withColumn("piece", expr(salt_expr)).repartition(
            get_shuffle_partitions(df), *_JOIN_KEYS, "piece"
        )

    return (
        salt_and_repartition(payments_df, "pmod(xxhash64(paid), pieces)")
        .join(
            salt_and_repartition(outcomes_df, "explode(sequence(0L, pieces - 1))"),
            [*_JOIN_KEYS, "piece"],
        )
        .withColumns(
            {"pay_time": timestamp_from_millis("paid"), "wait_ms": expr("time - paid")}
        )
        .filter(f"wait_ms BETWEEN 0 AND {MAX_WAIT_MILLIS}")
        .selectExpr(
            "order_id",
            "pay_time",
            "request_id",
            "succeeded",
            "wait_ms",
            "payments * copies AS pairs",
        )
    )


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return new_df.selectExpr("*", "true AS is_new").unionByName(
        old_df.selectExpr("*", "false AS is_new")
    )
