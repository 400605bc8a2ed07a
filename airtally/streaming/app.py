"""Streaming application that processes raw topic messages and updates all report stores."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from airtally.operators import deltas, messages, offsets, totals
from airtally.operators.provinces import (
    build_dictionary,
    warn_of_rejected_lines,
    with_province,
)
from airtally.operators.rankings import top_province_days
from airtally.session import computed, run_concurrently
from airtally.settings import METRICS_GROUP, RECORDS_PER_PARTITION
from airtally.sinks.database import Database
from airtally.sinks.reports import ReportStores
from airtally.sinks.table import WriteId
from airtally.sources.text_files import read_dictionary_lines
from airtally.sources.topics import TopicSource
from airtally.streaming.reader import ConsumerGroupReader
from airtally.streaming.run import Run

OUTPUTS = ("counters", "province_deltas", "hourly_deltas", "ranking", "batch_log")

# Columns retained in each batch. Only rejected records still need their raw payload.
_BATCH_COLUMNS = (
    "topic",
    "partition_no",
    "record_offset",
    "broker_time",
    "verdict",
    f"if({messages.IS_REJECT}, payload, NULL) AS payload",
    "minute",
    "province_code",
    "succeeded",
    "fee",
    "secs",
)


class RechargeApp:
    """Updates the counters, both delta logs and the top-ten ranking in a single pass over the topics.

    Each batch is parsed once and aggregated to a ``minute_rollup``, from which all ``outputs`` are
    derived concurrently. Invalid messages are quarantined. Consumer group offsets are committed last.
    Every store tracks its applied batches, so a crash causes no data loss or duplicates. A batch is
    limited to ``records_per_partition``, and the batch log records its offset range in each partition.

    Running totals are held in the stores, not in Spark's state, so late orders are never dropped and the
    cluster can be resized between runs. The ``dictionary``, a file path or a function returning its lines, is
    reloaded for every batch. If ``database`` is set, each batch's deltas and ranking are exported in one transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        dictionary: str | Callable[[], DataFrame],
        output: str,
        group: str = METRICS_GROUP,
        outputs: Collection[str] = OUTPUTS,
        database: Database | None = None,
        records_per_partition: int | None = RECORDS_PER_PARTITION,
    ):
        writers = {
            "counters": self._add_to_counters,
            "province_deltas": self._append_province_deltas,
            "hourly_deltas": self._append_hourly_deltas,
            "ranking": self._update_ranking,
        }
        if unknown := set(outputs) - set(OUTPUTS):
            raise ValueError(
                f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}"
            )
        if "ranking" in outputs and "province_deltas" not in outputs:
            raise ValueError(
                "the ranking needs the output 'province_deltas', from which it is restored"
            )
        if database is not None and "ranking" not in outputs:
            raise ValueError("a database needs the output 'ranking'")
        self._spark = spark
        self._database = database
        self._dictionary = dictionary
        self._group = group
        self._cap = records_per_partition
        self._writers = [write for name, write in writers.items() if name in outputs]
        self._record_writers = [
            self._quarantine,
            *([self._log_batch] if "batch_log" in outputs else []),
        ]
        self._keeps_ranking = "ranking" in outputs
        self._needs_names = self._keeps_ranking or "province_deltas" in outputs
        self.stores = ReportStores(spark, output)

    def start(
        self,
        source: TopicSource,
        run: Run,
        after_outputs: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start the stream, or resume from the checkpoint of ``run``.

        With a new checkpoint, complete any batch interrupted by a crash, rebuild the ranking from the
        province delta log, and start at the group's committed offsets in the offset store. ``after_outputs``
        is called with each batch ID after the outputs are written and before the offsets are committed.
        """

        def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
            self._write_outputs(batch_df, write_id)
            if after_outputs is not None:
                after_outputs(write_id.number)

        reader = ConsumerGroupReader(
            self.stores, self._group, self._cap, _parse_and_validate, write_batch
        )
        return reader.start(self._spark, source, run, self._prepare_first_start)

    def _prepare_first_start(self) -> None:
        """Validate the dictionary and restore the running totals."""
        tasks = []
        if self._needs_names:
            tasks.append(partial(warn_of_rejected_lines, self._dictionary_lines()))
        if self._keeps_ranking and self.stores.province_deltas.folders():
            tasks.append(self._restore_ranking)
        run_concurrently(self._spark, *tasks)

    def _dictionary_lines(self) -> DataFrame:
        if callable(self._dictionary):
            return self._dictionary()
        return read_dictionary_lines(self._spark, self._dictionary)

    def _restore_ranking(self) -> None:
        running_totals = self.stores.province_totals
        running_totals.replace(
            deltas.province_totals(self.stores.province_deltas.read())
        )
        self.stores.ranking.replace(top_province_days(running_totals.read()))

    def _write_outputs(self, batch_df: DataFrame, write_id: WriteId) -> None:
        rollup = totals.rollup_as_orders(
            totals.minute_rollup(batch_df.filter(messages.IS_ORDER))
        )
        if self._needs_names:
            rollup = with_province(rollup, build_dictionary(self._dictionary_lines()))
        with computed(rollup) as orders:
            run_concurrently(
                self._spark,
                *[partial(write, batch_df, write_id) for write in self._record_writers],
                *[partial(write, orders, write_id) for write in self._writers],
            )
            if self._database is not None:
                delta_dfs = deltas.province_deltas(orders), deltas.hourly_deltas(orders)
                self._database.export(
                    str(write_id), *delta_dfs, self.stores.ranking.read()
                )

    def _quarantine(self, batch_df: DataFrame, write_id: WriteId) -> None:
        self.stores.quarantine.append(messages.extract_dead_letters(batch_df), write_id)

    def _log_batch(self, batch_df: DataFrame, write_id: WriteId) -> None:
        is_success = f"{messages.IS_ORDER} AND succeeded = 1"
        measures = (
            f"count_if({messages.IS_ORDER}) AS orders",
            f"count_if({is_success}) AS succeeded",
            f"sum(if({is_success}, fee, 0)) AS amount",
        )
        offset_ranges = offsets.get_offset_ranges(batch_df, *measures)
        self.stores.batch_log.append(
            offset_ranges.withColumn("batch_id", lit(write_id.number)), write_id
        )

    def _add_to_counters(self, orders: DataFrame, write_id: WriteId) -> None:
        self.stores.counters.add(totals.compute_all_counters(orders), write_id)

    def _append_province_deltas(self, orders: DataFrame, write_id: WriteId) -> None:
        delta_df = deltas.province_deltas(orders)
        self.stores.province_deltas.append(
            delta_df.withColumn("batch_id", lit(write_id.number)), write_id
        )

    def _append_hourly_deltas(self, orders: DataFrame, write_id: WriteId) -> None:
        delta_df = deltas.hourly_deltas(orders)
        self.stores.hourly_deltas.append(
            delta_df.withColumn("batch_id", lit(write_id.number)), write_id
        )

    def _update_ranking(self, orders: DataFrame, write_id: WriteId) -> None:
        running_totals = self.stores.province_totals
        running_totals.merge(
            totals.province_days(orders), totals.province_days, write_id
        )
        self.stores.ranking.replace(top_province_days(running_totals.read()), write_id)


def _parse_and_validate(records: DataFrame) -> DataFrame:
    validated_df = messages.validate_messages(messages.parse_messages(records))
    return messages.with_measures(validated_df).selectExpr(*_BATCH_COLUMNS)
