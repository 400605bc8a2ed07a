"""Message topics as streams of (topic, partition_no, record_offset, broker_time, payload)."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import convert_timezone, lit, regexp_extract

from airtally.functions.times import timestamp_from_micros
from airtally.operators import offsets
from airtally.settings import RECORDS_PER_FILE, RECORDS_PER_PARTITION
from airtally.sources.folders import folder_reader
from airtally.sources.tables import SCHEMAS

# Kafka's sentinel value for the earliest available offset in a partition.
EARLIEST_OFFSET = -2

_PARTITION_NUMBER_PATTERN = "0|[1-9][0-9]{0,5}"


class TopicSource(Protocol):
    def stream(
        self, spark: SparkSession, committed_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Open the stream. A seekable source may skip records before ``committed_offsets``."""

    def read(self, spark: SparkSession, offset_ranges: DataFrame) -> DataFrame:
        """Read the records in the given offset ranges, at most one range per partition."""


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topic source. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``partitions`` maps each topic to its partition count; additional partitions with a committed offset are
    included. ``records_per_partition`` is the average per-partition limit for a batch, or ``None`` for no limit.
    ``time_zone`` is the gateways' time zone, so that broker times can be compared with request times.
    """

    servers: str
    partitions: Mapping[str, int]
    records_per_partition: int | None = RECORDS_PER_PARTITION
    time_zone: str = "UTC"
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, committed_offsets: Mapping[str, int]) -> dict[str, str]:
        """Build reader options to start at ``committed_offsets``. An existing checkpoint takes precedence."""
        partition_counts = dict(self.partitions)
        for topic, _, partition in (name.rpartition("-") for name in committed_offsets):
            if topic in partition_counts and re.fullmatch(
                _PARTITION_NUMBER_PATTERN, partition
            ):
                partition_counts[topic] = max(
                    partition_counts[topic], int(partition) + 1
                )
        starting_offsets = {
            topic: {
                str(partition): committed_offsets.get(
                    f"{topic}-{partition}", EARLIEST_OFFSET
                )
                for partition in range(count)
            }
            for topic, count in partition_counts.items()
        }
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.partitions),
            "startingOffsets": (
                json.dumps(starting_offsets) if committed_offsets else "earliest"
            ),
        }
        if self.records_per_partition is not None:
            options["maxOffsetsPerTrigger"] = str(
                self.records_per_partition * sum(partition_counts.values())
            )
        return options | dict(self.extra_options)

    def stream(
        self, spark: SparkSession, committed_offsets: DataFrame | None = None
    ) -> DataFrame:
        starting_offsets = {}
        if committed_offsets is not None:
            topic = regexp_extract(
                "topic_partition", rf"(?s)^(.*)-(?:{_PARTITION_NUMBER_PATTERN})\z", 1
            )
            starting_offsets = dict(
                committed_offsets.filter(topic.isin(*self.partitions)).collect()
            )
        kafka_df = (
            spark.readStream.format("kafka")
            .options(**self.options(starting_offsets))
            .load()
        )
        return from_kafka_rows(kafka_df, self.time_zone)

    def range_options(self, offset_ranges: Iterable[Row]) -> dict[str, str]:
        """Build reader options for exactly the given offset ranges."""
        starting_offsets, ending_offsets = {}, {}
        for row in offset_ranges:
            starting_offsets.setdefault(row.topic, {})[
                row.partition_no
            ] = row.from_offset
            ending_offsets.setdefault(row.topic, {})[
                row.partition_no
            ] = row.until_offset
        return {
            "kafka.bootstrap.servers": self.servers,
            "assign": json.dumps(
                {
                    topic: list(partitions)
                    for topic, partitions in starting_offsets.items()
                }
            ),
            "startingOffsets": json.dumps(starting_offsets),
            "endingOffsets": json.dumps(ending_offsets),
            **self.extra_options,
        }

    def read(self, spark: SparkSession, offset_ranges: DataFrame) -> DataFrame:
        kafka_df = (
            spark.read.format("kafka")
            .options(**self.range_options(offset_ranges.collect()))
            .load()
        )
        return from_kafka_rows(kafka_df, self.time_zone)


def from_kafka_rows(kafka_df: DataFrame, time_zone: str) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records. Message keys are ignored."""
    broker_time = convert_timezone(
        lit("UTC"), lit(time_zone), timestamp_from_micros("unix_micros(timestamp)")
    )
    return kafka_df.withColumn("broker_time", broker_time).selectExpr(
        "topic",
        "CAST(partition AS bigint) AS partition_no",
        "offset AS record_offset",
        "broker_time",
        "CAST(value AS string) AS payload",
    )


@dataclass(frozen=True)
class FolderTopics:
    """Topic source backed by a folder of Parquet files, read recursively.

    Each micro-batch reads up to ``files_per_batch`` files, or all available files if ``None``.
    If ``only_files`` is set, the stream reads only files with those names.
    """

    path: str
    files_per_batch: int | None = 1
    only_files: Sequence[str] | None = None

    @classmethod
    def capped(
        cls,
        path: str,
        num_partitions: int,
        records_per_partition: int = RECORDS_PER_PARTITION,
    ) -> "FolderTopics":
        """Create a source whose rate limit is converted to whole files of at most ``RECORDS_PER_FILE`` records."""
        return cls(
            path, max(num_partitions * records_per_partition // RECORDS_PER_FILE, 1)
        )

    def stream(
        self, spark: SparkSession, committed_offsets: DataFrame | None = None
    ) -> DataFrame:
        reader = folder_reader(spark, self.files_per_batch).schema(
            SCHEMAS["topic_records"]
        )
        if self.only_files is not None:
            escaped_names = ",".join(
                re.sub(r"\W", r"\\\g<0>", name) for name in self.only_files
            )
            reader = reader.option("pathGlobFilter", f"{{{escaped_names}}}")
        return reader.parquet(self.path)

    def read(self, spark: SparkSession, offset_ranges: DataFrame) -> DataFrame:
        records = spark.read.schema(SCHEMAS["topic_records"]).parquet(
            self.path, recursiveFileLookup=True
        )
        return offsets.within(records, offset_ranges)
