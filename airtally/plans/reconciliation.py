"""Reconciliation queries for duplicate, retry and payment messages that belong to the same order."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import linking, reconciliation
from airtally.operators.messages import extract_orders_from_json
from airtally.plans.inputs import read_landed_orders
from airtally.plans.sql import statement
from airtally.sources.tables import read_table


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate (resent or reloaded) messages inflate daily order counts and amounts."""
    return reconciliation.compute_duplicate_impact(read_landed_orders(spark, data_dir))


DUPLICATE_IMPACT_SQL = statement("""
    SELECT day, count(*) AS orders, sum(amount)::double AS amount, count(*) FILTER (original) AS unique_orders,
        (sum(amount) FILTER (original))::double AS unique_amount,
        count(*) FILTER (original AND variants > 1) AS conflicts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, request_id ORDER BY record_id) = 1 AS original,
            count(DISTINCT (succeeded, fee)) OVER (PARTITION BY order_id, request_id) AS variants
        FROM landed_orders)
    GROUP BY day
""")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments against top-ups and return the settlement status of each order ID."""
    return reconciliation.reconcile_payments(
        read_table(spark, data_dir, "notifications")
    )


PAYMENT_RECONCILIATION_SQL = statement("""
    WITH payments AS (
        SELECT order_id, max(fee) AS paid FROM landed
        WHERE lower(service_name) = 'payreq' AND order_id IS NOT NULL AND fee IS NOT NULL GROUP BY order_id
    ), outcomes AS (
        SELECT order_id, count(*) AS answers, max(fee) FILTER (succeeded = 1) AS credited
        FROM landed_orders GROUP BY order_id
    )
    SELECT order_id,
        CASE WHEN paid IS NULL THEN 'unpaid' WHEN answers IS NULL THEN 'unanswered'
             WHEN credited IS NULL THEN 'failed' WHEN paid != credited THEN 'amount_differs'
             ELSE 'settled' END AS status,
        paid, credited
    FROM payments FULL JOIN outcomes USING (order_id)
""")


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order IDs per day that succeed on the first attempt, succeed on retry, or never succeed."""
    return reconciliation.count_retry_outcomes(read_landed_orders(spark, data_dir))


RETRY_OUTCOMES_SQL = statement("""
    WITH ids AS (
        SELECT min(day) AS day, count(*) AS tries, first(ok ORDER BY request_id) AS at_once, max(ok) AS ever
        FROM (SELECT order_id, request_id, day, max(succeeded) AS ok FROM landed_orders GROUP BY ALL)
        GROUP BY order_id
    )
    SELECT day, count(*) AS order_ids, sum(tries)::bigint AS attempts, max(tries) AS most_attempts,
        sum(at_once)::bigint AS first_try, sum(ever - at_once)::bigint AS recovered,
        sum(1 - ever)::bigint AS never
    FROM ids GROUP BY day
""")


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order IDs linked by retries and rebookings into connected components, one per customer top-up."""
    return linking.group_linked_orders(read_landed_orders(spark, data_dir))


LINKED_ORDER_GROUPS_SQL = statement("""
    WITH RECURSIVE tried AS (
        SELECT DISTINCT order_id, request_id, succeeded FROM landed_orders WHERE order_id != ''
    ), reached AS (
        SELECT order_id, order_id AS origin FROM tried
        UNION
        SELECT b.order_id, origin FROM reached JOIN tried a USING (order_id) JOIN tried b USING (request_id)
        WHERE origin < b.order_id
    ), members AS (
        SELECT order_id, min(origin) AS group_id FROM reached GROUP BY order_id
    ), figures AS (
        SELECT group_id, count(DISTINCT order_id) AS order_ids, count(DISTINCT request_id) AS requests,
            max(succeeded) AS succeeded
        FROM members JOIN tried USING (order_id) GROUP BY group_id
    )
    SELECT order_id, group_id, order_ids, requests, succeeded FROM members JOIN figures USING (group_id)
""")


def archive_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing, duplicated or mismatched between the archive and the topics."""
    archived_orders = extract_orders_from_json(
        read_table(spark, data_dir, "archive_lines"), "line_text"
    )
    streamed_orders = extract_orders_from_json(
        read_table(spark, data_dir, "topic_records")
    )
    return reconciliation.find_source_mismatches(archived_orders, streamed_orders)


ARCHIVE_TOPIC_RECONCILE_SQL = statement("""
    SELECT order_id, request_id,
        CASE WHEN t.n IS NULL THEN 'archive_only' WHEN a.n IS NULL THEN 'topic_only'
             WHEN a.fee != t.fee THEN 'fee_differs' WHEN a.n != t.n THEN 'count_differs' END AS status,
        coalesce(a.n, 0) AS archive_orders, coalesce(t.n, 0) AS topic_orders,
        a.fee AS archive_fee, t.fee AS topic_fee
    FROM (SELECT order_id, request_id, count(*) AS n, max(fee) AS fee FROM archived_orders GROUP BY ALL) a
    FULL JOIN (SELECT order_id, request_id, count(*) AS n, max(fee) AS fee FROM streamed_orders GROUP BY ALL) t
        USING (order_id, request_id)
    WHERE status IS NOT NULL
""")
