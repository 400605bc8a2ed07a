"""Read topics as a consumer group in size-limited batches, exactly once, with or without a Spark checkpoint."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from airtally.operators import offsets
from airtally.session import cached
from airtally.sinks.reports import ReportStores
from airtally.sinks.table import WriteId, Table, Transform
from airtally.sources.topics import TopicSource
from airtally.streaming.run import BatchWriter, Run
from airtally.workspace import scratch_folder

_JOURNAL_SCHEMA = (
    f"writer string, number bigint, delivery string, {offsets.OFFSET_RANGE_SCHEMA}"
)


class _Batch(NamedTuple):
    """A batch's write id, and the id of the Spark micro-batch (``delivery``) it was split from."""

    writer: str
    number: int
    delivery: str


class ConsumerGroupReader:
    """Applies ``prepare`` to a group's unread records, calls ``write`` on each batch, then commits its offsets.

    Spark's sources only limit the file count or the total across partitions, so each micro-batch is split into
    batches of at most ``records_per_partition``, in offset order. ``None`` disables the limit. The ``remaining``
    column holds how many records of the row's partition are left in the micro-batch after this batch.

    A batch's write id and offset ranges are recorded in a write-ahead journal before any other write. After a
    crash, Spark replays the micro-batch from its checkpoint; without one, the ranges are re-read from the source.
    Either way the batch keeps its write id, so stores that have already committed it skip it.
    """

    def __init__(
        self,
        stores: ReportStores,
        group: str,
        records_per_partition: int | None,
        prepare: Transform = lambda records_df: records_df.select(offsets.OFFSET_KEYS),
        write: BatchWriter = lambda batch_df, write_id: None,
    ):
        if records_per_partition is not None and records_per_partition < 1:
            raise ValueError(
                f"a batch must take at least one record per partition, not {records_per_partition}"
            )
        self._offsets = stores.offsets
        self._journal = stores.table(
            f"journals/{quote(group, safe='')}", _JOURNAL_SCHEMA
        )
        self._group = group
        self._cap = records_per_partition
        self._prepare = prepare
        self._write = write
        self._last: _Batch | None = None

    def start(
        self,
        spark: SparkSession,
        source: TopicSource,
        run: Run,
        on_first_start: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Resume from the checkpoint of ``run``, or from the group's committed offsets if the checkpoint is new.

        A partition with no committed offset is read from its earliest record.
        """
        if self._journal.folders():
            self._last = _Batch(*self._journal.read().select(*_Batch._fields).first())
        starting_offsets = Table(
            spark, f"{run.checkpoint}/opening", offsets.OFFSET_SCHEMA
        )
        if run.is_first(spark):
            self._finish_last_batch(
                lambda ranges_df: self._prepare(source.read(spark, ranges_df))
            )
            on_first_start()
            if self._offsets.folders():
                starting_offsets.replace(
                    offsets.get_group_offsets(self._offsets.read(), self._group)
                )
        offsets_df = starting_offsets.read()
        return run.each_batch(
            self._prepare(
                offsets.filter_unread(source.stream(spark, offsets_df), offsets_df)
            ),
            self._take,
        )

    def _finish_last_batch(self, read_ranges: Transform) -> None:
        if (
            self._last
            and self._offsets.progress(self._last.writer) != self._last.number
        ):
            ranges_df = self._journal.read()
            backlog_df = ranges_df.select(*offsets.PARTITION_KEYS, "remaining")
            with cached(
                read_ranges(ranges_df).join(backlog_df, offsets.PARTITION_KEYS)
            ) as batch_df:
                self._process(batch_df)

    def _take(self, records_df: DataFrame, micro_batch_id: WriteId) -> None:
        if self._last and self._last.delivery == str(micro_batch_id):
            self._finish_last_batch(partial(offsets.within, records_df))
            records_df = offsets.filter_after_ranges(records_df, self._journal.read())
        with cached(records_df.withColumn("remaining", lit(0))) as micro_batch_df:
            # Safe to collect: one row per partition.
            ranges = offsets.get_offset_ranges(micro_batch_df).toArrow()
            max_records = max(ranges["records"].to_pylist(), default=0)
            if self._cap is not None and max_records > self._cap:
                self._take_in_portions(
                    micro_batch_df.drop("remaining"),
                    -(-max_records // self._cap),
                    micro_batch_id,
                )
            elif max_records:
                self._begin(
                    records_df.sparkSession.createDataFrame(ranges), micro_batch_id
                )
                self._process(micro_batch_df)

    def _take_in_portions(
        self, records_df: DataFrame, num_chunks: int, micro_batch_id: WriteId
    ) -> None:
        spark = records_df.sparkSession
        chunked_df = offsets.assign_chunks(records_df, self._cap)
        with scratch_folder(spark, "portions") as folder:
            chunked_df.write.parquet(folder, partitionBy="portion")
            for chunk_index in range(num_chunks):
                batch_df = spark.read.schema(chunked_df.drop("portion").schema).parquet(
                    f"{folder}/portion={chunk_index}"
                )
                self._begin(offsets.get_offset_ranges(batch_df), micro_batch_id)
                self._process(batch_df)

    def _begin(self, ranges_df: DataFrame, micro_batch_id: WriteId) -> None:
        """Assign the next batch a write id and journal it. The writer is always the id of the group's first query."""
        writer, batch_number = (
            (self._last.writer, self._last.number + 1)
            if self._last
            else (micro_batch_id.writer, 0)
        )
        self._last = _Batch(writer, batch_number, str(micro_batch_id))
        id_columns = {
            field: lit(value) for field, value in self._last._asdict().items()
        }
        self._journal.replace(ranges_df.withColumns(id_columns).coalesce(1))

    def _process(self, batch_df: DataFrame) -> None:
        write_id = WriteId(self._last.writer, self._last.number)
        self._write(batch_df, write_id)
        next_offsets_df = self._journal.read().selectExpr(
            offsets.TOPIC_PARTITION, "until_offset AS next_offset"
        )
        self._offsets.append(
            next_offsets_df.withColumn("group_id", lit(self._group)), write_id
        )
