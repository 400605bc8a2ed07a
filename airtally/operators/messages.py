"""Parsing and validation of raw messages into typed orders.

``parse_messages`` extracts the eight string fields from JSON, ``validate_messages`` assigns each
message a verdict, and ``extract_orders`` and ``extract_rejects`` select the valid and invalid ones.
Malformed messages never fail a job, and messages are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.numbers import parse_amount
from airtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_time_bucket,
    floor_to_hour,
    millis_from_digits,
    parse_time_digits,
    timestamp_from_millis,
)
from airtally.operators.common import with_columns_no_pushdown
from airtally.operators.json_objects import with_json_fields

# Maps message JSON keys, in the gateways' original spelling, to column names.
MESSAGE_FIELDS = {
    "serviceName": "service_name",
    "orderId": "order_id",
    "bussinessRst": "bussiness_rst",
    "chargefee": "chargefee",
    "interFacRst": "inter_fac_rst",
    "provinceCode": "province_code",
    "requestId": "request_id",
    "receiveNotifyTime": "receive_notify_time",
}

# Gateway service names for top-up results and payments, and the gateway success code.
RECHARGE_SERVICE = "reChargeNotifyReq"
PAYMENT_SERVICE = "payReq"
SUCCESS_CODE = "0000"

REJECT_REASONS = ("bad_json", "missing_field", "bad_time", "bad_amount")

IS_RECHARGE = f"lower(service_name) = '{RECHARGE_SERVICE.lower()}'"
IS_PAYMENT = f"lower(service_name) = '{PAYMENT_SERVICE.lower()}'"
IS_ORDER = "verdict = 'order'"
IS_REJECT = f"verdict IN {REJECT_REASONS}"
_IS_COMPLETE = " AND ".join(
    f"{column} IS NOT NULL" for column in MESSAGE_FIELDS.values()
)


def parse_messages(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Parse a JSON string column into ``is_object`` and the eight message fields, without validating them."""
    return with_json_fields(df, json_col, MESSAGE_FIELDS)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``verdict``: 'order', 'other_service', or the first of the ``REJECT_REASONS`` that applies.

    Also adds the parsed values, each null if invalid: ``fee``, plus ``request_ms`` and ``notify_ms``
    in epoch milliseconds. Messages ingested as separate fields have no ``is_object`` column and
    are never rejected as bad JSON.
    """
    digit_cols = {
        "request_digits": parse_time_digits("request_id"),
        "notify_digits": parse_time_digits("receive_notify_time"),
    }
    typed = with_columns_no_pushdown(
        messages.withColumns(digit_cols),
        request_ms=millis_from_digits("request_digits"),
        notify_ms=millis_from_digits("notify_digits"),
        fee=parse_amount("chargefee"),
    )
    is_object = "is_object" if "is_object" in messages.columns else "true"
    verdict_expr = f"""
        CASE WHEN NOT {is_object} THEN 'bad_json'
             WHEN NOT ({IS_RECHARGE}) THEN 'other_service'
             WHEN NOT ({_IS_COMPLETE}) THEN 'missing_field'
             WHEN request_ms IS NULL OR notify_ms IS NULL THEN 'bad_time'
             WHEN fee IS NULL THEN 'bad_amount'
             ELSE 'order'
        END AS verdict"""
    return typed.selectExpr(f"* EXCEPT ({', '.join(digit_cols)})", verdict_expr)


def extract_orders(validated: DataFrame) -> DataFrame:
    """Extract orders from validated messages, adding timestamps, time buckets and additive measures.

    Buckets use the request's event time, so late-arriving orders land in the correct bucket. The
    measures are ``orders`` (always 1), ``succeeded``, ``amount`` (the fee if successful) and ``secs``
    (``duration_ms`` in seconds, truncated toward zero).
    """
    return with_measures(validated.filter(IS_ORDER))


def with_measures(validated: DataFrame) -> DataFrame:
    """Add the columns described in ``extract_orders``. They are only meaningful for order rows."""
    is_success = f"bussiness_rst = '{SUCCESS_CODE}'"
    return validated.selectExpr(
        "*",
        f"left(request_id, {DAY}) AS day",
        f"left(request_id, {HOUR}) AS hour",
        f"left(request_id, {MINUTE}) AS minute",
        "1L AS orders",
        f"int({is_success}) AS succeeded",
        f"if({is_success}, fee, 0) AS amount",
        "notify_ms - request_ms AS duration_ms",
        "(notify_ms - request_ms) div 1000 AS secs",
    ).withColumns(
        {
            "request_time": timestamp_from_millis("request_ms"),
            "notify_time": timestamp_from_millis("notify_ms"),
        }
    )


def extract_rejects(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their rejection ``reason``."""
    return validated.filter(IS_REJECT).withColumnRenamed("verdict", "reason")


def extract_dead_letters(validated: DataFrame) -> DataFrame:
    """Return rejected topic records with ``arrival_day``, the quarantine's partition column."""
    return extract_rejects(validated).withColumn(
        "arrival_day", to_time_bucket("broker_time", DAY)
    )


def extract_orders_from_fields(messages: DataFrame) -> DataFrame:
    """Extract orders from messages that are already parsed into fields."""
    return extract_orders(
        validate_messages(messages.filter(f"{_IS_COMPLETE} AND {IS_RECHARGE}"))
    )


def extract_rejects_from_fields(messages: DataFrame) -> DataFrame:
    """Extract rejects from messages that are already parsed into fields."""
    return extract_rejects(
        validate_messages(messages.filter(f"service_name IS NULL OR {IS_RECHARGE}"))
    )


def extract_orders_from_json(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Extract orders from a JSON string column."""
    # Pre-filter payments, which are half of all messages and have no end time.
    # An order contains that key either literally or with Unicode escapes.
    may_be_order = (
        rf"contains({json_col}, 'receiveNotifyTime') OR contains({json_col}, r'\u')"
    )
    return extract_orders_from_fields(parse_messages(df.filter(may_be_order), json_col))


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Count all topic records by topic, arrival hour and verdict."""
    counts = validated.groupBy(
        "topic", floor_to_hour("broker_time").alias("arrival_hour")
    ).agg(
        expr("count(*) AS records"),
        expr(f"count_if({IS_ORDER}) AS orders"),
        *[
            expr(f"count_if(verdict = '{name}') AS {name}")
            for name in ("other_service", *REJECT_REASONS)
        ],
    )
    return counts.withColumn("arrival_hour", to_time_bucket("arrival_hour", HOUR))
