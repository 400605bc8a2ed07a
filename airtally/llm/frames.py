"""DataFrame and Column helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    inline,
    least,
    lit,
    sequence,
    transform,
    when,
)

from airtally.workspace import CheckpointFn

BROADCAST_ROWS = 500_000
RUNNING_BLOCK = 256


def document_text() -> Column:
    """Return the ``text`` column, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return an array like Python's ``range``. Spark's ``sequence`` would count down instead of being empty."""
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 running aggregates of an array of n integers, starting with an initial value of zero.

    Each append copies the array, so long results are built block by block.
    """

    def scan(bound_values: Column) -> Column:
        def append_value(acc: Column, index: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), bound_values[index]))

        def append_block(acc: Column, start: Column) -> Column:
            indices = index_range(
                start, least(start + RUNNING_BLOCK, F.size(bound_values))
            )
            block = aggregate(indices, array(element_at(acc, -1)), append_value)
            return concat(acc, F.slice(block, 2, RUNNING_BLOCK))

        return aggregate(
            sequence(lit(0), F.size(bound_values), lit(RUNNING_BLOCK)),
            array(lit(0)),
            append_block,
        )

    return let(values, scan)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns of the same name.

    The struct is evaluated once per row, because Catalyst does not inline generators into later filters or projections.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in rows.select(fields).columns}
    other_columns = [
        f"`{name.replace('`', '``')}`"
        for name in rows.columns
        if name.lower() not in field_names
    ]
    return rows.select(*other_columns, fields)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(rows: DataFrame, entry_count: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if its row count, or total ``entry_count``, is small enough.

    Above the threshold, Spark shuffles both sides of the join and splits skewed partitions.
    """
    size = (
        rows.count()
        if entry_count is None
        else rows.agg(F.sum(entry_count)).first()[0] or 0
    )
    return broadcast(rows) if size <= BROADCAST_ROWS else rows


def estimate_file_count(docs: DataFrame, documents_per_file: int = 250_000) -> int:
    """Return the number of files to use for intermediate tables, scaled to the document count."""
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        docs.count() // documents_per_file,
    )


def repartitioning_writer(checkpoint: CheckpointFn, files: int) -> CheckpointFn:
    """Wrap ``checkpoint`` to write narrow tables as ``files`` evenly sized files, not a tiny one per shuffle partition.

    Round-robin repartitioning distributes rows in sorted order, so a retried task must produce exactly the same rows.
    """
    return lambda rows: checkpoint(rows.repartition(files))
