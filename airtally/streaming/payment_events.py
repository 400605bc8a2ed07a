"""Shared helpers for jobs that join payments to the outcomes that follow within 15 minutes.

Either side can arrive first and lateness is unbounded, so a stream-stream join could never evict state or
report a payment as unanswered. It would also send all rows of a hot order id to one task. Event history
is stored in tables partitioned by hour instead. Duplicates are collapsed into one row with a count, the join
keys are order id and 15-minute slot, and a batch reads only the slots around its events, however late they are.

Times are epoch milliseconds until they are converted for output.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airtally.functions.numbers import round_down
from airtally.functions.times import (
    HOUR,
    MILLIS_PER_MINUTE,
    millis_to_time_bucket,
    epoch_micros,
)
from airtally.operators.messages import (
    IS_ORDER,
    IS_PAYMENT,
    validate_messages,
    parse_messages,
    with_measures,
)
from airtally.sinks.table import Table

# Maximum time between a payment and its outcome.
MAX_WAIT_MILLIS = 15 * MILLIS_PER_MINUTE

EVENT_KEYS = ("order_id", "time", "is_payment", "request_id", "succeeded")
EVENT_SCHEMA = "order_id string, time bigint, is_payment boolean, request_id string, succeeded int, copies bigint"


def extract_payment_events(records_df: DataFrame) -> DataFrame:
    """Return one event per record. ``time`` is the payment or outcome time, or null for any other record."""
    validated_df = with_measures(validate_messages(parse_messages(records_df)))
    return validated_df.withColumn(
        "arrival_micros", epoch_micros("broker_time")
    ).selectExpr(
        "arrival_micros",
        "order_id",
        f"CASE WHEN {IS_ORDER} THEN notify_ms WHEN {IS_PAYMENT} AND order_id IS NOT NULL THEN request_ms END AS time",
        f"NOT {IS_ORDER} AS is_payment",
        f"if({IS_ORDER}, request_id, NULL) AS request_id",
        f"if({IS_ORDER}, succeeded, NULL) AS succeeded",
        "1L AS copies",
    )


def explode_candidate_slots(payments_df: DataFrame) -> DataFrame:
    """Explode each payment into two rows, one for each ``slot`` that could contain its outcome."""
    slotted_df = payments_df.withColumn("slot", round_down("time", MAX_WAIT_MILLIS))
    return slotted_df.withColumn(
        "slot", expr(f"explode(array(slot, slot + {MAX_WAIT_MILLIS}))")
    )


def hour_bucket(millis_col: str) -> Column:
    return millis_to_time_bucket(millis_col, HOUR)


class Reach(NamedTuple):
    """The candidate slots that could contain matches for a set of events, mapped to their hour partitions."""

    hours: dict[int, str]

    @classmethod
    def of(cls, events_df: DataFrame) -> "Reach":
        slots_df = events_df.select(
            round_down("time", MAX_WAIT_MILLIS).alias("slot")
        ).distinct()
        candidates_df = slots_df.selectExpr(
            f"explode(array(slot - {MAX_WAIT_MILLIS}, slot, slot + {MAX_WAIT_MILLIS})) AS slot"
        )
        return cls(dict(candidates_df.select("slot", hour_bucket("slot")).collect()))

    def hours_before(self, cutoff_millis: int) -> set[str]:
        return {hour for slot, hour in self.hours.items() if slot < cutoff_millis}

    def read(self, history_table: Table, time_col: str) -> DataFrame:
        """Read the rows of an hour-partitioned table whose ``time_col`` falls in a candidate slot."""
        df = history_table.read(set(self.hours.values()))
        slots_sql = ", ".join(map(str, self.hours)) or "NULL"
        return df.filter(
            f"{time_col} - pmod({time_col}, {MAX_WAIT_MILLIS}) IN ({slots_sql})"
        )
