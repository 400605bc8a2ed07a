"""Configure and run streaming queries with exactly-once writes to their sinks."""

import json
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally import files
from airtally.session import computed, is_single_machine, session_settings
from airtally.settings import BATCH_SECONDS
from airtally.sinks.table import WriteId, Transform

BatchWriter = Callable[[DataFrame, WriteId], None]
Streams = StreamingQuery | Sequence[StreamingQuery]

CORES_PER_SMALL_STATE_PARTITION = 16

# Let AQE scale the task count to the size of each micro-batch. Otherwise Spark would use the cluster's
# full partition count for every cached result and every stage downstream of a stateful operator.
_ADAPTIVE_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    The query triggers every ``batch_seconds`` until it is stopped. With ``catch_up`` it instead
    processes all available data as fast as possible and then terminates.
    """

    checkpoint: str
    batch_seconds: float = BATCH_SECONDS
    catch_up: bool = False

    def branch(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def is_first(self, spark: SparkSession) -> bool:
        """Return True if no query has used this checkpoint yet."""
        return not files.exists(spark, f"{self.checkpoint}/metadata")

    def writer(self, df: DataFrame, output_mode: str = "append") -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint location and trigger."""
        writer = df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.catch_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.batch_seconds * 1000)} milliseconds"
        )

    def each_batch(
        self, df: DataFrame, write: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``write`` with each micro-batch and its ``WriteId``.

        After a crash, Spark replays the last batch with the same write id, so tables that have already committed
        it skip it. The write id includes the query id because batch ids restart from 0 with a new checkpoint.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                files.read_text(batch_df.sparkSession, f"{self.checkpoint}/metadata")
            )["id"]
            with session_settings(batch_df.sparkSession, _ADAPTIVE_BATCH_CONF):
                write(batch_df, WriteId(query_id, batch_id))

        return self.writer(df, output_mode).foreachBatch(write_batch).start()

    def each_update(
        self,
        totals_df: DataFrame,
        write: BatchWriter,
        output_mode: str = "update",
        shrink: Transform = lambda df: df,
    ) -> StreamingQuery:
        """Run ``each_batch`` on an aggregation, passing the updated rows, or all rows in 'complete' mode.

        The rows are cached, so use ``shrink`` to aggregate large outputs further first.
        """

        def write_totals(batch_df: DataFrame, write_id: WriteId) -> None:
            # Materializing the batch commits the state exactly once, even if every table then skips the batch.
            with computed(shrink(batch_df)) as materialized_df:
                write(materialized_df, write_id)

        return self.each_batch(totals_df, write_totals, output_mode)


class StreamJob(Protocol):
    """A job that maintains a persisted result from a stream of records or lines."""

    def start(self, df: DataFrame, run: Run, /) -> Streams:
        """Start the job, or resume it from the checkpoint of ``run``."""

    def read(self) -> DataFrame:
        """Return the current result."""


def await_termination(queries: Streams) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries) if isinstance(queries, Sequence) else [queries]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def small_state_conf(spark: SparkSession) -> AbstractContextManager:
    """Apply settings for starting a query whose state has only a few rows per minute, regardless of traffic.

    Every state partition writes files in every micro-batch, so small state should use few partitions.
    """
    num_partitions = (
        spark.sparkContext.defaultParallelism // CORES_PER_SMALL_STATE_PARTITION
    )
    return session_settings(
        spark, {_SHUFFLE_PARTITIONS_KEY: str(max(num_partitions, 2))}
    )


def large_state_conf(spark: SparkSession) -> AbstractContextManager:
    """Apply settings for state that does not fit in memory: the RocksDB state store with changelog checkpointing."""
    settings = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count for progress metrics would cost an extra lookup per write.
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_single_machine(spark):
        settings[_SHUFFLE_PARTITIONS_KEY] = spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
        )
    return session_settings(spark, settings)
