"""Replay archived files into a topic."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airtally import files
from airtally.functions.numbers import row_index_in_partition
from airtally.sinks.table import WriteId, Table
from airtally.sinks.topics import Publisher
from airtally.sources.text_files import stream_lines
from airtally.streaming.run import Run


@dataclass(frozen=True)
class RateLimit:
    """Limits on the lines published per second and the files read per micro-batch."""

    lines_per_second: float = 100
    files_per_batch: int = 1

    def __post_init__(self) -> None:
        if self.lines_per_second <= 0 or self.files_per_batch <= 0:
            raise ValueError(f"a rate limit must be positive: {self}")


def start_replay(
    spark: SparkSession,
    folder: str,
    publisher: Publisher,
    rate_limit: RateLimit,
    run: Run,
) -> StreamingQuery:
    """Publish each line of each file as one message, unchanged, even if it is empty or malformed.

    Regardless of file size, at most one trigger interval's worth of lines is published at a time. Each
    micro-batch is split into chunks of that size and staged in an outbox, so a restart sees the same chunks
    and resumes from the first one without a completion marker.
    """
    outbox = Table(
        spark,
        f"{run.checkpoint}/outbox",
        "portion bigint, payload string",
        kept_versions=0,
    )
    chunk_size = int(rate_limit.lines_per_second * run.batch_seconds)

    def publish_batch(messages_df: DataFrame, write_id: WriteId) -> None:
        outbox.replace(_assign_chunks(messages_df, chunk_size), write_id)
        staged_df = outbox.read()
        (num_chunks,) = staged_df.selectExpr("coalesce(max(portion) + 1, 0)").first()
        for chunk_index in range(num_chunks):
            marker_path = f"{run.checkpoint}/sent/{write_id}/{chunk_index}"
            if not files.exists(spark, marker_path):
                chunk_df = staged_df.filter(col("portion") == chunk_index)
                next_send_time = (
                    time.monotonic() + chunk_df.count() / rate_limit.lines_per_second
                )
                publisher.publish(chunk_df, WriteId(str(write_id), chunk_index))
                files.make_directory(spark, marker_path)
                time.sleep(max(next_send_time - time.monotonic(), 0))

    lines_df = stream_lines(spark, folder, rate_limit.files_per_batch)
    return run.each_batch(lines_df.selectExpr("line_text AS payload"), publish_batch)


def _assign_chunks(messages_df: DataFrame, chunk_size: int) -> DataFrame:
    """Assign messages to chunks of about ``chunk_size``. Each chunk draws from every partition to balance the load."""
    rows_per_task = max(chunk_size // max(messages_df.rdd.getNumPartitions(), 1), 1)
    return messages_df.withColumn("row", row_index_in_partition()).selectExpr(
        f"row div {rows_per_task} AS portion", "payload"
    )
