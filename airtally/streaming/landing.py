"""Land topic records in plain Parquet tables for downstream batch processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.functions.numbers import AMOUNT_TYPE
from airtally.operators.messages import (
    validate_messages,
    extract_orders_from_json,
    parse_messages,
    extract_rejects,
)
from airtally.sinks.reports import DEAD_LETTER_SCHEMA
from airtally.streaming.run import Run

ORDER_SCHEMA = f"""
    topic string, partition_no bigint, record_offset bigint, order_id string, request_id string,
    province_code string, request_time timestamp_ntz, notify_time timestamp_ntz, day string, hour string,
    minute string, succeeded int, fee {AMOUNT_TYPE}, amount {AMOUNT_TYPE}, secs bigint"""


class ParquetStreamSink:
    """An append-only Parquet directory for a single stream. Spark's file sink guarantees exactly-once output."""

    def __init__(self, spark: SparkSession, path: str, schema: str, *split_by: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._split_by = split_by

    def fill(self, df: DataFrame, run: Run) -> StreamingQuery:
        return (
            run.writer(df.to(self._schema))
            .partitionBy(*self._split_by)
            .format("parquet")
            .start(self._path)
        )

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(self._schema).parquet(self._path).to(self._schema)
        )


class LandedOrders(ParquetStreamSink):
    """Writes each order exactly once, partitioned by request day even if it arrives late."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ORDER_SCHEMA, "day")

    def start(self, records_df: DataFrame, run: Run) -> StreamingQuery:
        return self.fill(extract_orders_from_json(records_df), run)


class DeadLetters(ParquetStreamSink):
    """Writes each invalid record exactly once, with its offset, raw text and rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DEAD_LETTER_SCHEMA)

    def start(self, records_df: DataFrame, run: Run) -> StreamingQuery:
        return self.fill(
            extract_rejects(validate_messages(parse_messages(records_df))), run
        )
