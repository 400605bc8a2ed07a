"""Consumer lag and offset gap metrics for topics.

Topic partitions may be heavily skewed, so nothing here sorts a whole partition. Offsets are
bucketed into blocks; records are sorted within a block, and blocks within a partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from airtally.functions.numbers import round_down
from airtally.functions.times import floor_to_interval
from airtally.operators.common import broadcast_if_small
from airtally.operators.offsets import PARTITION_KEYS, TOPIC_PARTITION
from airtally.settings import BATCH_SECONDS, RECORDS_PER_PARTITION
from airtally.workspace import checkpoint_dataframe

BLOCK_BITS = 14


def compute_consumer_lag(
    offsets: DataFrame, records: DataFrame, batch_size: int = RECORDS_PER_PARTITION
) -> DataFrame:
    """Compute the unread records and the batches needed to catch up, per consumer group and topic.

    ``offsets`` holds the committed offsets. A batch reads up to ``batch_size`` records per partition.

    Groups are never joined with records, or with partitions where they have no committed offset. Those
    partitions are entirely unread, so only the largest and the oldest matter; both are looked up by rank.
    """
    record_stats = records.selectExpr(
        "topic",
        TOPIC_PARTITION,
        f"shiftright(record_offset, {BLOCK_BITS}) AS block",
        "record_offset AS place",
        "1L AS records",
        "broker_time AS oldest",
    )
    blocks = checkpoint_dataframe(
        _count_and_oldest(record_stats, "topic", "topic_partition", "block")
    )
    partitions = _count_and_oldest(blocks, "topic", "topic_partition").selectExpr(
        "topic",
        "topic_partition",
        "records AS held",
        "oldest AS first_arrival",
        "row_number() OVER (PARTITION BY topic ORDER BY records DESC, topic_partition) AS size_rank",
        "row_number() OVER (PARTITION BY topic ORDER BY oldest, topic_partition) AS age_rank",
    )
    progress = (
        offsets.join(
            _count_remaining_records(offsets, record_stats, blocks),
            ["topic_partition", "next_offset"],
        )
        .join(partitions, "topic_partition")
        .groupBy("group_id", "topic")
        .agg(
            expr("sum(held - records) AS read"),
            expr("count_if(records = 0) AS finished"),
            expr("max(records) AS most_unread"),
            expr("min(oldest) AS oldest"),
            _first_missing_rank("size_rank"),
            _first_missing_rank("age_rank"),
        )
    )
    return (
        _with_every_topic(offsets.select("group_id").distinct(), partitions)
        .join(progress, ["group_id", "topic"], "left")
        .fillna({"read": 0, "finished": 0, "size_rank": 1, "age_rank": 1})
        .join(
            partitions.select("topic", "size_rank", "held"),
            ["topic", "size_rank"],
            "left",
        )
        .join(
            partitions.select("topic", "age_rank", "first_arrival"),
            ["topic", "age_rank"],
            "left",
        )
        .selectExpr(
            "group_id",
            "topic",
            "topic_records - read AS unread",
            "topic_partitions - finished AS lagging_partitions",
            "greatest(most_unread, held) AS worst_partition",
            f"(worst_partition + {batch_size - 1}) div {batch_size} AS batches",
            "least(oldest, first_arrival) AS oldest_unread",
        )
    )


def _count_and_oldest(stats: DataFrame, *group_cols: str) -> DataFrame:
    return stats.groupBy(*group_cols).agg(
        expr("sum(records) AS records"), expr("min(oldest) AS oldest")
    )


def _first_missing_rank(rank_col: str) -> Column:
    """Build an aggregate expression for the lowest rank missing from a group of one topic's partitions."""
    return expr(
        f"array_min(array_except(sequence(1, int(count(*)) + 1), collect_list({rank_col}))) AS {rank_col}"
    )


def _with_every_topic(groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return one row per consumer group and topic, with the topic's record and partition counts.

    The collected topic list is broker metadata and does not grow with data volume.
    """
    topics = partitions.groupBy("topic").agg(
        expr("sum(held) AS topic_records"), expr("count(*) AS topic_partitions")
    )
    topic_array = topics.agg(collect_list(struct(*topics.columns))).scalar()
    return groups.withColumn("topics", topic_array).selectExpr(
        "group_id", "inline(topics)"
    )


def _count_remaining_records(
    offsets: DataFrame, record_stats: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the count and earliest arrival time of the records at or after each distinct committed offset."""
    offset_keys = ["topic_partition", "next_offset"]
    block_keys = ["topic_partition", "block"]
    markers = offsets.selectExpr(
        *offset_keys, f"shiftright(next_offset, {BLOCK_BITS}) AS block"
    ).distinct()
    block_records = record_stats.join(
        broadcast_if_small(markers.select(block_keys).distinct()),
        block_keys,
        "left_semi",
    )
    same_block_lag = _sum_from_markers(
        block_records, markers.selectExpr("*", "next_offset AS place"), block_keys
    )
    later_blocks_lag = _sum_from_markers(
        blocks.selectExpr("*", "block AS place"),
        markers.selectExpr("*", "block + 1 AS place"),
        ["topic_partition"],
    )
    return _count_and_oldest(same_block_lag.union(later_blocks_lag), *offset_keys)


def _sum_from_markers(
    stats: DataFrame, markers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the record count and earliest arrival time at or after each marker's ``place`` within its group."""
    remaining_window = (
        f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY place DESC)"
    )
    return (
        stats.unionByName(markers, allowMissingColumns=True)
        .selectExpr(
            "topic_partition",
            "next_offset",
            f"coalesce(sum(records) {remaining_window}, 0) AS records",
            f"min(oldest) {remaining_window} AS oldest",
        )
        .filter("next_offset IS NOT NULL")
    )


def compute_partition_health(
    records: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute offset gap statistics and the peak record count per batch interval for each partition."""
    bitmap_spans = _build_bitmap_spans(records).selectExpr(
        "*", f"shiftright(first_offset, {BLOCK_BITS}) AS block"
    )
    spans = _merge_spans(
        _merge_spans(bitmap_spans, [*PARTITION_KEYS, "block"]), PARTITION_KEYS
    )
    peaks = (
        records.groupBy(
            *PARTITION_KEYS, floor_to_interval("broker_time", batch_seconds)
        )
        .count()
        .groupBy(*PARTITION_KEYS)
        .agg(expr("max(count) AS peak_records"))
    )
    return spans.join(peaks, PARTITION_KEYS).selectExpr(
        *PARTITION_KEYS,
        "records",
        "first_offset",
        "last_offset",
        "gaps",
        "last_offset - first_offset - (records - 1) AS missing",
        "largest_gap",
        "peak_records",
    )


def _build_bitmap_spans(records: DataFrame) -> DataFrame:
    """Summarize each range of 64 offsets as one span, shuffling a single bitmap instead of 64 rows.

    The bitmap's binary string starts at the highest offset present, and its interior runs of
    zeros are the gaps.
    """
    return (
        records.groupBy(*PARTITION_KEYS, round_down("record_offset", 64).alias("base"))
        .agg(
            expr("count(*) AS records"),
            expr("bin(bit_or(shiftleft(1L, int(pmod(record_offset, 64))))) AS bits"),
        )
        .selectExpr("*", "trim(TRAILING '0' FROM bits) AS span")
        .selectExpr(
            *PARTITION_KEYS,
            "records",
            "base + (length(bits) - length(span)) AS first_offset",
            "base + (length(bits) - 1) AS last_offset",
            "regexp_count(span, '0+') AS gaps",
            "length(array_max(split(span, '1+'))) AS largest_gap",
        )
    )


def _merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's disjoint offset spans into one, also counting the gaps between them."""
    prev_last_offset = f"lag(last_offset) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY first_offset)"
    return (
        spans.selectExpr(
            "*", f"coalesce(first_offset - {prev_last_offset} - 1, 0) AS gap"
        )
        .groupBy(*group_cols)
        .agg(
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) AS last_offset"),
            expr("sum(records) AS records"),
            expr("sum(gaps) + count_if(gap > 0) AS gaps"),
            expr("max(greatest(largest_gap, gap)) AS largest_gap"),
        )
    )
