"""Replay a stored table, complete and unmodified, as batches for a file-source streaming job."""

import math
from collections.abc import Iterator, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from airtally import files
from airtally.functions.times import epoch_micros
from airtally.settings import RECORDS_PER_FILE
from airtally.sources.text_files import write_lines

# Batch boundaries are approximate quantiles, which may be off by this fraction of a batch.
_QUANTILE_ERROR = 0.05


class StagedBatches:
    """Moves one batch folder, ``instalment=<n>``, from ``waiting`` to ``inbox`` per iteration step.

    An empty table yields one empty batch. For time-based batches, ``starts`` holds each batch's start
    in ``epoch_micros``, and ``latest_start`` is the start of the most recently delivered batch.
    """

    def __init__(self, spark: SparkSession, folder: str, starts: Sequence[float] = ()):
        self._spark = spark
        self._starts = starts
        self.latest_start = -math.inf
        self.waiting = f"{folder}/waiting"
        self.inbox = f"{folder}/inbox"
        files.make_directory(spark, self.inbox)

    def __iter__(self) -> Iterator[int]:
        batch_ids = sorted(
            int(name.partition("=")[2])
            for name in files.list_names(self._spark, self.waiting)
        )
        if not batch_ids:
            yield 0
        for batch_id in batch_ids:
            if self._starts:
                self.latest_start = self._starts[batch_id]
            files.move(
                self._spark,
                f"{self.waiting}/instalment={batch_id}",
                f"{self.inbox}/instalment={batch_id}",
            )
            yield batch_id


def stage_records(
    records: DataFrame, folder: str, max_records: int, split_points: Sequence[int] = ()
) -> StagedBatches:
    """Stage topic records as two or more batches ordered by ``broker_time``, written without a shuffle.

    Each has at most ``max_records``, except that records with equal timestamps stay together. None spans a split point.
    """
    spark = records.sparkSession
    row_count = records.count()
    num_batches = max(2, math.ceil(row_count * (1 + 2 * _QUANTILE_ERROR) / max_records))
    timestamped_df = records.withColumn("micros", epoch_micros("broker_time"))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (ends,) = timestamped_df.agg(
        percentile_approx("micros", quantiles, math.ceil(num_batches / _QUANTILE_ERROR))
    ).first()
    starts = [-math.inf, *sorted({*(end + 1 for end in ends or [0]), *split_points})]

    batches = StagedBatches(spark, folder, starts)
    bucketed_df = Bucketizer(
        splits=[*starts, math.inf], inputCol="micros", outputCol="instalment"
    ).transform(timestamped_df)
    # Write enough files to use all cores, but keep the per-file limit at least that of a live topic.
    records_per_file = max(
        row_count // (num_batches * spark.sparkContext.defaultParallelism),
        RECORDS_PER_FILE,
    )
    bucketed_df.select(*records.columns, col("instalment").cast("int")).write.save(
        batches.waiting,
        "parquet",
        partitionBy="instalment",
        maxRecordsPerFile=records_per_file,
    )
    return batches


def stage_lines(lines: DataFrame, folder: str, num_batches: int) -> StagedBatches:
    """Stage lines as text files in ``num_batches`` batches of roughly equal size."""
    batches = StagedBatches(lines.sparkSession, folder)
    for batch_id in range(num_batches):
        batch_df = lines.filter(
            f"pmod(xxhash64(file_name, line_no), {num_batches}) = {batch_id}"
        )
        write_lines(batch_df, f"{batches.waiting}/instalment={batch_id}")
    return batches
