"""Consumer offset tracking for message topics: unread records and starting offsets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airtally.operators.common import broadcast_if_small

PARTITION_KEYS = ["topic", "partition_no"]
OFFSET_KEYS = [*PARTITION_KEYS, "record_offset"]
OFFSET_SCHEMA = "topic_partition string, next_offset bigint"
# The key that identifies a partition in the offset store.
TOPIC_PARTITION = "concat(topic, '-', partition_no) AS topic_partition"
OFFSET_RANGE_SCHEMA = """
    topic string, partition_no bigint, from_offset bigint, until_offset bigint, records bigint, remaining bigint"""

OFFSETS_PER_BLOCK = 2**17


def get_group_offsets(committed_offsets: DataFrame, group_id: str) -> DataFrame:
    """Return a consumer group's ``next_offset`` for each ``topic_partition``."""
    return committed_offsets.filter(col("group_id") == group_id).select(
        "topic_partition", "next_offset"
    )


def filter_unread(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return records at or after the consumer's offsets. Partitions without an offset are returned in full."""
    return (
        records.selectExpr("*", TOPIC_PARTITION)
        .join(broadcast_if_small(offsets), "topic_partition", "left")
        .filter("next_offset IS NULL OR record_offset >= next_offset")
        .drop("topic_partition", "next_offset")
    )


def get_next_offsets(records: DataFrame) -> DataFrame:
    """Return the offsets to commit after consuming these records."""
    next_offsets = records.groupBy(*PARTITION_KEYS).agg(
        expr("max(record_offset) + 1 AS next_offset")
    )
    return next_offsets.selectExpr(TOPIC_PARTITION, "next_offset")


def assign_chunks(records: DataFrame, chunk_size: int) -> DataFrame:
    """Split each topic partition into chunks of up to ``chunk_size`` records, in offset order.

    Adds ``portion``, the zero-based chunk index, and ``remaining``, the partition's backlog after that chunk.
    Records are numbered within offset blocks so that no task sorts a whole partition.
    """
    partition_by = f"PARTITION BY {', '.join(PARTITION_KEYS)}"
    with_block = records.selectExpr(
        "*", f"record_offset div {OFFSETS_PER_BLOCK} AS block"
    )
    block_counts = with_block.groupBy(*PARTITION_KEYS, "block").count()
    prior_count = f"sum(count) OVER ({partition_by} ORDER BY block) - count"
    total_count = f"sum(count) OVER ({partition_by})"
    return (
        with_block.selectExpr(
            "*",
            f"row_number() OVER ({partition_by}, block ORDER BY record_offset) - 1 AS place",
        )
        .join(
            block_counts.selectExpr(
                "*", f"{prior_count} AS earlier", f"{total_count} AS total"
            ),
            [*PARTITION_KEYS, "block"],
        )
        .selectExpr("*", f"(earlier + place) div {chunk_size} AS portion")
        .selectExpr(
            *records.columns,
            "portion",
            f"greatest(total - (portion + 1) * {chunk_size}, 0) AS remaining",
        )
    )


def get_offset_ranges(batch: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return a batch's offset range per partition as ``OFFSET_RANGE_SCHEMA``, plus any extra aggregates."""
    offset_aggs = (
        "min(record_offset) AS from_offset",
        "max(record_offset) + 1 AS until_offset",
    )
    count_aggs = ("count(*) AS records", "max(remaining) AS remaining")
    return batch.groupBy(*PARTITION_KEYS).agg(
        *map(expr, (*offset_aggs, *count_aggs, *extra_aggs))
    )


def within(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return records within their partition's ``[from_offset, until_offset)`` range."""
    return _filter_by_range(
        records, ranges, "record_offset >= from_offset AND record_offset < until_offset"
    )


def filter_after_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return records after their partition's offset range. Partitions without a range are excluded."""
    return _filter_by_range(records, ranges, "record_offset >= until_offset")


def _filter_by_range(
    records: DataFrame, ranges: DataFrame, condition: str
) -> DataFrame:
    bounds = broadcast_if_small(
        ranges.select(*PARTITION_KEYS, "from_offset", "until_offset")
    )
    return (
        records.join(bounds, PARTITION_KEYS).filter(condition).select(records.columns)
    )


def furthest(offsets: DataFrame) -> DataFrame:
    """Keep the highest offset for each partition so that offsets never move backward."""
    keys = [name for name in offsets.columns if name != "next_offset"]
    return offsets.groupBy(*keys).agg(expr("max(next_offset) AS next_offset"))


def resolve_start_offsets(
    committed_offsets: DataFrame, records: DataFrame
) -> DataFrame:
    """Parse committed offsets and validate them against the records still retained in the topics."""
    # Split on the last hyphen because topic names may also contain hyphens.
    pattern = r"r'(?s)^(.+)-(0|[1-9][0-9]{0,17})\z'"
    parsed_offsets = committed_offsets.selectExpr(
        "*",
        f"nullif(regexp_extract(topic_partition, {pattern}, 1), '') AS topic",
        f"try_cast(regexp_extract(topic_partition, {pattern}, 2) AS bigint) AS partition_no",
    )
    retained_ranges = records.groupBy(*PARTITION_KEYS).agg(
        expr("min(record_offset) AS first_offset"),
        expr("max(record_offset) AS last_offset"),
    )
    return parsed_offsets.join(retained_ranges, PARTITION_KEYS, "left").selectExpr(
        "group_id",
        "topic_partition",
        *PARTITION_KEYS,
        """CASE WHEN topic IS NULL THEN 'malformed'
                WHEN first_offset IS NULL THEN 'gone'
                WHEN next_offset < first_offset THEN 'expired'
                WHEN next_offset - 1 > last_offset THEN 'ahead'
                ELSE 'ok'
           END AS status""",
        "if(first_offset IS NULL, NULL, greatest(first_offset, next_offset)) AS start_offset",
    )
