"""The platform's stored tables. Each is a file or folder named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "notifications": """
        record_id bigint, arrived_at timestamp_ntz, service_name string, order_id string,
        bussiness_rst string, chargefee string, inter_fac_rst string, province_code string,
        request_id string, receive_notify_time string, ret_msg string""",
    "topic_records": """
        topic string, partition_no bigint, record_offset bigint, broker_time timestamp_ntz,
        payload string""",
    "archive_lines": "file_name string, line_no bigint, line_text string",
    "goods_log": "file_name string, line_no bigint, line_text string",
    "province_lines": "line_no bigint, line_text string",
    "province_versions": "valid_from timestamp_ntz, line_no bigint, line_text string",
    "saved_offsets": "group_id string, topic_partition string, next_offset bigint",
    "stored_counters": "hash_name string, hash_field string, total double",
    "goods_counters": "goods string, total double",
    "province_deltas": "province string, num bigint, n bigint, times string",
    "hourly_deltas": "times string, order_sum bigint, order_moneys double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy counters with the ``CounterStore`` columns (metric, bucket, value)."""
    return read_table(spark, data_dir, "stored_counters").toDF(
        "metric", "bucket", "value"
    )
