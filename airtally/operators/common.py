"""Shared DataFrame helpers that keep query plans cheap and tasks balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline, struct

from airtally import files
from airtally.session import get_shuffle_partitions

COPIES_PER_PIECE = 10_000
# Maximum on-disk size of the broadcast side of a join.
BROADCAST_BYTES = 4 * 2**20
BROADCAST_FILES = 32


def sum_by_keys(rows: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum measures per key, preserving their column names so the result can be re-aggregated."""
    return rows.groupBy(*keys).agg(
        *[expr(f"sum({name}) AS {name}") for name in measures]
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input files are within the broadcast limits.

    Only meaningful for file-backed DataFrames whose row count has not grown since the scan.
    """
    paths = rows.inputFiles()
    if not 0 < len(paths) <= BROADCAST_FILES:
        return False
    return sum(files.size(rows.sparkSession, path) for path in paths) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame ``is_small``. Otherwise Spark shuffles and splits skewed partitions."""
    return broadcast(rows) if is_small(rows) else rows


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the column's expression, which would
    parse the same text once per predicate. Filters on a generator's output are never pushed down.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def repeat_rows(
    rows: DataFrame, count_col: str, split_large_counts: bool = True
) -> DataFrame:
    """Repeat each row ``count_col`` times. Only large counts are shuffled, in chunks spread across tasks.

    Finding large counts evaluates the input a second time. If no count exceeds ``COPIES_PER_PIECE``,
    disable ``split_large_counts`` to skip that pass; the result is the same either way.
    """
    if split_large_counts:
        chunks = (
            rows.filter(f"{count_col} > {COPIES_PER_PIECE}")
            .withColumn(
                "done",
                expr(f"explode(sequence(0, {count_col} - 1, {COPIES_PER_PIECE}))"),
            )
            .repartition(get_shuffle_partitions(rows), *rows.columns, "done")
            .withColumn(
                count_col, expr(f"least({count_col} - done, {COPIES_PER_PIECE})")
            )
            .drop("done")
        )
        rows = rows.filter(f"{count_col} <= {COPIES_PER_PIECE}").union(chunks)
    return rows.withColumn("copy", expr(f"explode(sequence(1, {count_col}))")).drop(
        count_col, "copy"
    )
