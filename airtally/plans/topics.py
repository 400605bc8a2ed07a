"""Monitoring queries for message topics and their consumer groups."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import offsets, topic_health
from airtally.sources.tables import read_table


def start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved offset and validate it against the partition's retained offset range."""
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    return offsets.resolve_start_offsets(
        saved_offsets, read_table(spark, data_dir, "topic_records")
    )


START_OFFSETS_SQL = """
    WITH split AS (
        SELECT *, string_split(topic_partition, '-')[-1] AS digits,
            length(topic_partition) - length(digits) - 1 AS topic_length,
            topic_length > 0 AND regexp_full_match(digits, '0|[1-9][0-9]{0,17}') AS readable
        FROM saved_offsets
    ), decoded AS (
        SELECT group_id, topic_partition, next_offset,
            CASE WHEN readable THEN left(topic_partition, topic_length) END AS topic,
            CASE WHEN readable THEN digits::bigint END AS partition_no
        FROM split
    ), held AS (
        SELECT topic, partition_no, min(record_offset) AS low, max(record_offset) AS high
        FROM topic_records GROUP BY ALL
    )
    SELECT group_id, topic_partition, topic, partition_no,
        CASE WHEN topic IS NULL THEN 'malformed' WHEN low IS NULL THEN 'gone'
             WHEN next_offset < low THEN 'expired' WHEN next_offset > high + 1 THEN 'ahead'
             ELSE 'ok' END AS status,
        CASE WHEN status = 'expired' THEN low WHEN status IN ('ahead', 'ok') THEN next_offset END AS start_offset
    FROM decoded LEFT JOIN held USING (topic, partition_no)
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per topic and the number of rate-limited batches needed to catch up."""
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    return topic_health.compute_consumer_lag(
        saved_offsets, read_table(spark, data_dir, "topic_records")
    )


CONSUMER_LAG_SQL = """
    WITH behind AS (
        SELECT g.group_id, topic, partition_no,
            count(*) FILTER (next_offset IS NULL OR record_offset >= next_offset) AS n,
            min(broker_time) FILTER (next_offset IS NULL OR record_offset >= next_offset) AS oldest
        FROM (SELECT DISTINCT group_id FROM saved_offsets) g
        JOIN topic_records ON true
        LEFT JOIN saved_offsets s ON s.group_id = g.group_id AND topic_partition = topic || '-' || partition_no
        GROUP BY ALL
    )
    SELECT group_id, topic, sum(n)::bigint AS unread, count(oldest) AS lagging_partitions,
        max(n) AS worst_partition, ceil(max(n) / 10000)::bigint AS batches, min(oldest) AS oldest_unread
    FROM behind GROUP BY ALL
"""


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's offset gaps and peak record count per ten-second batch."""
    return topic_health.compute_partition_health(
        read_table(spark, data_dir, "topic_records")
    )


PARTITION_HEALTH_SQL = """
    SELECT topic, partition_no, count(*) AS records, min(record_offset) AS first_offset,
        max(record_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
        coalesce(sum(gap), 0)::bigint AS missing, coalesce(max(gap), 0) AS largest_gap,
        max(in_batch) AS peak_records
    FROM (
        SELECT *,
            record_offset - 1 - lag(record_offset) OVER (
                PARTITION BY topic, partition_no ORDER BY record_offset) AS gap,
            count(*) OVER (
                PARTITION BY topic, partition_no, time_bucket(INTERVAL 10 SECONDS, broker_time)) AS in_batch
        FROM topic_records)
    GROUP BY ALL
"""
