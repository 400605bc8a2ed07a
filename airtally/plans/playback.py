"""Replay an entire stored table, unmodified, through a streaming job in several micro-batches with a restart.

Playback processes historical data, so there is no trigger interval and batch size scales with the cluster.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.deliveries import stage_lines, stage_records
from airtally.sources.tables import read_table, table_path
from airtally.sources.text_files import stream_lines
from airtally.sources.topics import FolderTopics
from airtally.streaming.run import Run, StreamJob, Streams, await_termination
from airtally.workspace import new_workspace_path

FILES_PER_CORE_AND_BATCH = 4
RECORDS_PER_CORE_AND_BATCH = 250_000


class Playback:
    """Base class that gives a job a streaming DataFrame, ``rows``, and a new ``output`` directory and checkpoint.

    Each step through ``deliveries`` makes the next chunk of input available. The job starts from its
    checkpoint after each delivery and stops once it has processed all available data.
    """

    rows: DataFrame
    deliveries: Iterable[int]

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_workspace_path(spark, "playback")
        self._cores = spark.sparkContext.defaultParallelism
        self.run = Run(f"{self._folder}/checkpoint", catch_up=True)
        self.output = f"{self._folder}/output"

    def play(self, start_job: Callable[[Run], Streams]) -> None:
        for _ in self.deliveries:
            await_termination(start_job(self.run))

    def result_of(self, job: StreamJob) -> DataFrame:
        """Run ``job`` over the input stream and return its output."""
        self.play(lambda run: job.start(self.rows, run))
        return job.read()


class TopicPlayback(Playback):
    """Replay the stored topic records in at least two deliveries, also exposing them as the ``topics`` source.

    The table is streamed in place: one batch of files first, then the rest. It is staged in chunks
    only if it is a single file, or if ``in_order`` is set because the job needs records in arrival order.
    Each chunk is one micro-batch, and a new chunk also starts at each timestamp in ``cuts`` (epoch microseconds).
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        in_order: bool = False,
        cuts: Sequence[int] = (),
    ):
        super().__init__(spark)
        records = read_table(spark, data_dir, "topic_records")
        paths = sorted(records.inputFiles())
        if in_order or len(paths) < 2:
            self.deliveries = stage_records(
                records, self._folder, RECORDS_PER_CORE_AND_BATCH * self._cores, cuts
            )
            self.topics = FolderTopics(self.deliveries.inbox, files_per_batch=None)
        else:
            initial_paths = paths[
                : min(len(paths) // 2, FILES_PER_CORE_AND_BATCH * self._cores)
            ]
            self.topics = FolderTopics(
                table_path(data_dir, "topic_records"),
                files_per_batch=len(initial_paths),
            )
            self.deliveries = self._first_files_then_all(
                [unquote(path.rpartition("/")[2]) for path in initial_paths]
            )

    @property
    def rows(self) -> DataFrame:
        return self.topics.stream(self._spark)

    def _first_files_then_all(self, initial_files: Sequence[str]) -> Iterator[int]:
        for index, file_filter in enumerate((initial_files, None)):
            self.topics = replace(self.topics, only_files=file_filter)
            yield index


class BacklogPlayback(Playback):
    """Replay the stored topic records in place, with the entire backlog available on ``topics`` at once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.deliveries = [0]
        # The file stream source can only read a single file through a glob pattern.
        self.topics = FolderTopics(
            table_path(data_dir, "{topic_records}"), files_per_batch=None
        )


class LinePlayback(Playback):
    """Replay a table of stored lines as text files, delivered to the ``inbox`` directory in two chunks."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str):
        super().__init__(spark)
        self.deliveries = stage_lines(
            read_table(spark, data_dir, table), self._folder, 2
        )
        self.inbox = self.deliveries.inbox
        self.rows = stream_lines(
            spark, self.inbox, FILES_PER_CORE_AND_BATCH * self._cores
        )
