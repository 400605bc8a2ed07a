"""Grouping of order ids linked by retries and rebookings.

Aggregates are materialized before joins on potentially skewed keys. Spark only splits a skewed join
if both sides come directly from a shuffle, which the output of an unmaterialized aggregation does not.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.operators.components import connected_components
from airtally.operators.reconciliation import aggregate_attempts
from airtally.workspace import written


def group_linked_orders(orders: DataFrame) -> DataFrame:
    """Assign each order id to the group of ids transitively connected to it by shared request ids.

    Order ids that share a request are linked to the smallest of them, so n ids produce n - 1 edges.
    Most ids have no edges and never enter the graph.
    """
    attempts = written(aggregate_attempts(orders.filter("order_id != ''")))
    requests = attempts.groupBy("request_id").agg(
        expr("min(order_id) AS parent"), expr("count(*) AS ids")
    )
    shared_requests = written(requests.filter("ids > 1"))
    edges = (
        attempts.join(shared_requests, "request_id")
        .filter("order_id != parent")
        .selectExpr("order_id AS node", "parent")
    )
    members = connected_components(edges).toDF("order_id", "group_id")

    group_stats = written(
        attempts.join(members, "order_id")
        .groupBy("group_id")
        .agg(
            expr("count(DISTINCT order_id) AS order_ids"),
            expr("count(DISTINCT request_id) AS requests"),
            expr("max(succeeded) AS succeeded"),
        )
    )
    unlinked_orders = (
        attempts.join(members, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(expr("count(*) AS requests"), expr("max(succeeded) AS succeeded"))
        .selectExpr(
            "order_id",
            "order_id AS group_id",
            "1L AS order_ids",
            "requests",
            "succeeded",
        )
    )
    return unlinked_orders.unionByName(members.join(group_stats, "group_id"))
