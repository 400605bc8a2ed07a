"""Province dictionary parsing and name lookup."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from airtally.operators.common import broadcast_if_small

# Fallback name ("unknown") shown in reports for codes missing from the dictionary.
UNKNOWN_PROVINCE = "未知"

_IS_ENTRY = r"line_text RLIKE r'\s'"

_log = logging.getLogger(__name__)


def build_dictionary(lines: DataFrame) -> DataFrame:
    """Build a ``code`` to ``name`` lookup table from numbered lines, keeping the last line for duplicate codes.

    Each whitespace character is a delimiter, so two spaces after a code produce an empty name.
    """
    return (
        lines.filter(_IS_ENTRY)
        .selectExpr("line_no", r"split(line_text, r'\s', 3) AS tokens")
        .groupBy(expr("tokens[0] AS code"))
        .agg(expr("max_by(tokens[1], line_no) AS name"))
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``build_dictionary`` skips, with their rejection reason."""
    return lines.filter(f"NOT {_IS_ENTRY}").selectExpr(
        "line_no",
        "line_text",
        "if(line_text = '', 'empty_line', 'no_separator') AS reason",
    )


def warn_of_rejected_lines(lines: DataFrame) -> None:
    """Log a warning with the count and first line number of any rejected lines."""
    rejected_count, first_line_no = (
        get_rejected_lines(lines).selectExpr("count(*)", "min(line_no)").first()
    )
    if rejected_count:
        _log.warning(
            "Skipped %d lines of the province dictionary; the first is line %d.",
            rejected_count,
            first_line_no,
        )


def with_province(
    df: DataFrame, dictionary: DataFrame, unknown: str = UNKNOWN_PROVINCE
) -> DataFrame:
    """Look up ``province_code`` to add the ``province`` name, defaulting to ``unknown``, and a ``known`` flag."""
    lookup = dictionary.selectExpr("code AS province_code", "name AS province")
    return df.join(broadcast_if_small(lookup), "province_code", "left").withColumns(
        {
            "known": expr("province IS NOT NULL"),
            "province": coalesce("province", lit(unknown)),
        }
    )


def compute_coverage(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the usage status and order totals for every code in the orders or the dictionary."""
    order_totals = (
        orders.groupBy(expr("province_code AS code"), "day")
        .agg(expr("sum(orders) AS orders"), expr("sum(amount) AS amount"))
        # String min/max requires a sort-based aggregation, so pre-aggregate to reduce the row count first.
        .groupBy("code")
        .agg(
            expr("sum(orders) AS orders"),
            expr("sum(amount) AS amount"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
        )
    )
    return order_totals.join(dictionary, "code", "full").selectExpr(
        "code",
        "CASE WHEN name IS NULL THEN 'unknown' WHEN orders IS NULL THEN 'unused' ELSE 'used' END AS status",
        "name",
        "coalesce(orders, 0) AS orders",
        "CAST(coalesce(amount, 0) AS double) AS amount",
        "first_day",
        "last_day",
    )
