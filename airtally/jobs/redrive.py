"""Redrive quarantined messages that were truncated in transit by restoring them from the gateway archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.operators.json_objects import with_json_fields
from airtally.operators.messages import (
    IS_REJECT,
    validate_messages,
    parse_messages,
    with_measures,
)
from airtally.operators.offsets import OFFSET_KEYS
from airtally.operators.prefixes import find_completions
from airtally.sinks.reports import ReportStores
from airtally.streaming.landing import ORDER_SCHEMA
from airtally.workspace import written

_MAYBE_TRUNCATED_FILTER = "reason = 'bad_json' AND startswith(payload, '{')"
_STATUS_EXPR = f"""
    CASE WHEN candidates = 0 THEN 'unmatched'
         WHEN candidates > 1 THEN 'ambiguous'
         WHEN {IS_REJECT} THEN 'still_bad'
         ELSE verdict
    END"""


class Redrive:
    """Recovers ``orders`` from ``quarantine``, keeping their original offsets. The application must be stopped."""

    def __init__(self, stores: ReportStores):
        self.quarantine = stores.quarantine
        self.orders = stores.table("recovered_orders", ORDER_SCHEMA, "day")

    def run(self, archive_lines: DataFrame) -> DataFrame:
        """Remove dead letters resolved by exactly one archived line, and return every dead letter's ``status``.

        Orders are written idempotently before their dead letters are removed, so an interrupted run is safe to retry.
        """
        status_df = written(restore_dead_letters(self.quarantine.read(), archive_lines))
        recovered_df = status_df.filter("status = 'order'")
        self.orders.append(
            recovered_df.join(
                self.orders.read(self.orders.parts_of(recovered_df)),
                OFFSET_KEYS,
                "left_anti",
            )
        )
        resolved_df = status_df.filter("status IN ('order', 'other_service')")
        self.quarantine.rewrite(
            lambda dead_letters: dead_letters.join(
                resolved_df, OFFSET_KEYS, "left_anti"
            )
        )
        return status_df


def restore_dead_letters(
    dead_letters: DataFrame, archive_lines: DataFrame
) -> DataFrame:
    """Add the ``candidates`` count, the ``restored`` text for unique matches, its parsed fields and the ``status``.

    A candidate is a distinct archived line that starts with the full payload and is a single JSON object.
    """
    json_lines = with_json_fields(
        archive_lines.selectExpr("line_text AS text"), "text", {}
    ).filter("is_object")
    completions = written(
        find_completions(
            dead_letters.filter(_MAYBE_TRUNCATED_FILTER).selectExpr(
                "payload AS prefix"
            ),
            json_lines,
        )
    )
    joined_df = dead_letters.join(
        completions.toDF("payload", "candidates", "restored"), "payload", "left"
    ).fillna({"candidates": 0})
    return with_measures(
        validate_messages(parse_messages(joined_df, "restored"))
    ).withColumn("status", expr(_STATUS_EXPR))
