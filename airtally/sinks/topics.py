"""Topic publishers for messages that have a ``payload`` and no key."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, localtimestamp, spark_partition_id

from airtally import files
from airtally.functions.numbers import MAX_ROWS_PER_PARTITION, row_index_in_partition
from airtally.settings import RECORDS_PER_FILE
from airtally.sinks.table import WriteId
from airtally.sources.tables import SCHEMAS


class Publisher(Protocol):
    def publish(self, messages: DataFrame, write_id: WriteId) -> None:
        """Publish one batch of messages."""


@dataclass(frozen=True)
class KafkaPublisher:
    """Publishes to a Kafka topic. Spark's Kafka sink is not transactional, so a crash may duplicate a batch."""

    servers: str
    topic: str
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.extra_options,
        }

    def publish(self, messages: DataFrame, write_id: WriteId) -> None:
        messages.selectExpr("payload AS value").write.format("kafka").options(
            **self.options()
        ).save()


@dataclass(frozen=True)
class FolderPublisher:
    """Publishes to a folder that ``FolderTopics`` can read. Each batch is written atomically and exactly once."""

    path: str
    topic: str
    partitions: int = 1

    def publish(self, messages: DataFrame, write_id: WriteId) -> None:
        spark = messages.sparkSession
        published_batches = files.list_names(spark, self.path)
        if str(write_id) in published_batches:
            return
        # Each task writes one partition. Offsets increase across batches but are not contiguous.
        records = messages.coalesce(self.partitions).select(
            lit(self.topic).alias("topic"),
            spark_partition_id().cast("bigint").alias("partition_no"),
            (
                len(published_batches) * MAX_ROWS_PER_PARTITION
                + row_index_in_partition()
            ).alias("record_offset"),
            localtimestamp().alias("broker_time"),
            "payload",
        )
        staging_path = f"{self.path}/.{uuid.uuid4().hex}"
        records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).parquet(
            staging_path
        )
        files.move(spark, staging_path, f"{self.path}/{write_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        batch_paths = [
            f"{self.path}/{name}" for name in files.list_names(spark, self.path)
        ]
        return spark.read.schema(SCHEMAS["topic_records"]).parquet(*batch_paths)
