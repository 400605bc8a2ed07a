"""Reconciliation of messages that belong to the same order.

Matching aggregates both sides together instead of joining them. Partial aggregation reduces a
skewed id with millions of rows to one row per task before the shuffle, and there is no join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.times import DAY
from airtally.operators.messages import (
    IS_ORDER,
    IS_PAYMENT,
    validate_messages,
    with_measures,
)


def compute_duplicate_impact(orders: DataFrame) -> DataFrame:
    """Compute daily totals before and after deduplication, which keeps the first record loaded."""
    attempt_totals = orders.groupBy("order_id", "request_id").agg(
        expr("count(*) AS orders"),
        expr("sum(amount) AS amount"),
        expr("min_by(amount, record_id) AS original_amount"),
        expr("min(succeeded) != max(succeeded) OR min(fee) != max(fee) AS disagree"),
    )
    return attempt_totals.groupBy(expr(f"left(request_id, {DAY}) AS day")).agg(
        expr("sum(orders) AS orders"),
        expr("double(sum(amount)) AS amount"),
        expr("count(*) AS unique_orders"),
        expr("double(sum(original_amount)) AS unique_amount"),
        expr("count_if(disagree) AS conflicts"),
    )


def reconcile_payments(messages: DataFrame) -> DataFrame:
    """Return the paid amount, credited amount and reconciliation status for each order id."""
    order_summary = (
        with_measures(validate_messages(messages.filter("order_id IS NOT NULL")))
        .filter(f"{IS_ORDER} OR ({IS_PAYMENT} AND fee IS NOT NULL)")
        .groupBy("order_id")
        .agg(
            expr(f"max(if({IS_ORDER}, NULL, fee)) AS paid"),
            expr(f"max(if({IS_ORDER} AND succeeded = 1, fee, NULL)) AS credited"),
            expr(f"bool_or({IS_ORDER}) AS answered"),
        )
    )
    return order_summary.selectExpr(
        "order_id",
        """CASE WHEN paid IS NULL THEN 'unpaid'
                WHEN NOT answered THEN 'unanswered'
                WHEN credited IS NULL THEN 'failed'
                WHEN paid != credited THEN 'amount_differs'
                ELSE 'settled'
           END AS status""",
        "paid",
        "credited",
    )


def aggregate_attempts(orders: DataFrame) -> DataFrame:
    """Return one row per order id and request id, marked as succeeded if any of its messages reports success."""
    return orders.groupBy("order_id", "request_id").agg(
        expr("max(succeeded) AS succeeded")
    )


def count_retry_outcomes(orders: DataFrame) -> DataFrame:
    """Count the order ids that succeeded on the first attempt, on a retry or never, by day of first attempt."""
    order_summary = (
        aggregate_attempts(orders)
        .groupBy("order_id")
        .agg(
            expr("count(*) AS attempts"),
            expr("min(request_id) AS first_attempt"),
            expr("min(if(succeeded = 1, request_id, NULL)) AS first_success"),
        )
    )
    return order_summary.groupBy(expr(f"left(first_attempt, {DAY}) AS day")).agg(
        expr("count(*) AS order_ids"),
        expr("sum(attempts) AS attempts"),
        expr("max(attempts) AS most_attempts"),
        expr("count_if(first_success = first_attempt) AS first_try"),
        expr("count_if(first_success > first_attempt) AS recovered"),
        expr("count_if(first_success IS NULL) AS never"),
    )


def find_source_mismatches(archived: DataFrame, streamed: DataFrame) -> DataFrame:
    """Return the attempts that differ in presence, fee or row count between the archive and the topics."""
    combined = archived.selectExpr(
        "order_id", "request_id", "fee AS archive_fee"
    ).unionByName(
        streamed.selectExpr("order_id", "request_id", "fee AS topic_fee"),
        allowMissingColumns=True,
    )
    comparison = combined.groupBy("order_id", "request_id").agg(
        expr("count(archive_fee) AS archive_orders"),
        expr("count(topic_fee) AS topic_orders"),
        expr("max(archive_fee) AS archive_fee"),
        expr("max(topic_fee) AS topic_fee"),
    )
    return comparison.selectExpr(
        "order_id",
        "request_id",
        """CASE WHEN topic_orders = 0 THEN 'archive_only'
                WHEN archive_orders = 0 THEN 'topic_only'
                WHEN archive_fee != topic_fee THEN 'fee_differs'
                WHEN archive_orders != topic_orders THEN 'count_differs'
           END AS status""",
        "* EXCEPT (order_id, request_id)",
    ).filter("status IS NOT NULL")
