"""Tests for reading from and replaying into topics. Addresses and malformed lines are synthetic."""

import json
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from airtally.sinks.topics import FolderPublisher, KafkaPublisher
from airtally.sources.topics import EARLIEST_OFFSET, KafkaTopics, from_kafka_rows
from airtally.streaming.replay import RateLimit, start_replay
from airtally.streaming.run import await_termination
from tests.builders import NOON, fail, make_records_df, write_lines
from tests.compare import collect_sorted_rows


class SpyPublisher:
    """Publisher wrapper that records each batch's time and size, optionally failing after ``fail_after`` batches."""

    def __init__(self, target: FolderPublisher, fail_after: int | None = None):
        self._target = target
        self._fail_after = fail_after
        self.times: list[float] = []
        self.sizes: list[int] = []

    def publish(self, messages_df, write_id) -> None:
        self.times.append(time.monotonic())
        self.sizes.append(messages_df.count())
        self._target.publish(messages_df, write_id)
        if len(self.times) == self._fail_after:
            fail()


def test_large_file_is_published_in_rate_limited_batches(spark, output, run, tmp_path):
    write_lines(tmp_path / "archive/a.json", map(str, range(5)))
    publisher = SpyPublisher(FolderPublisher(output, "top-ups"))
    limit = RateLimit(lines_per_second=1)
    await_termination(
        start_replay(
            spark,
            str(tmp_path / "archive"),
            publisher,
            limit,
            replace(run, batch_seconds=2),
        )
    )
    assert publisher.sizes == [2, 2, 1]
    assert publisher.times[2] - publisher.times[0] > 3.5


def test_replay_publishes_lines_exactly_once_and_in_order_after_mid_file_crash(
    spark, output, run, tmp_path
):
    lines = ["{bad", "", " \t", "充值 ", "same", "same", "last"]
    archive_dir = str(tmp_path / "archive")
    write_lines(tmp_path / "archive/a.json", lines)
    topic = FolderPublisher(output, "top-ups")
    fast_run = replace(run, batch_seconds=0.01)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_termination(
            start_replay(
                spark,
                archive_dir,
                SpyPublisher(topic, fail_after=2),
                RateLimit(200),
                fast_run,
            )
        )

    resumed_publisher = SpyPublisher(topic)
    await_termination(
        start_replay(spark, archive_dir, resumed_publisher, RateLimit(900), fast_run)
    )
    assert resumed_publisher.sizes == [2, 2, 1]
    assert [
        payload
        for _, payload in collect_sorted_rows(
            topic.read(spark).select("record_offset", "payload")
        )
    ] == lines


def test_zero_rate_limit_is_rejected():
    with pytest.raises(ValueError, match="positive"):
        RateLimit(lines_per_second=0)


def test_kafka_defaults_to_earliest_offsets_with_per_trigger_limit():
    assert KafkaTopics("broker.test:9092", {"top-ups": 2, "relay": 1}).options({}) == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "top-ups,relay",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "30000",
    }


def test_kafka_partitions_without_saved_offset_start_from_earliest():
    options = KafkaTopics(
        "broker.test:9092", {"top-ups": 2}, records_per_partition=None
    ).options({"top-ups-1": 7})
    assert json.loads(options["startingOffsets"]) == {
        "top-ups": {"0": EARLIEST_OFFSET, "1": 7}
    }
    assert "maxOffsetsPerTrigger" not in options


def test_kafka_resumes_every_partition_in_offset_store():
    saved_offsets = {
        "top-ups-0": 5,
        "top-ups-2": 7,
        "top-ups-03": 1,
        "top-ups-relay-9": 1,
    }
    options = KafkaTopics("broker.test:9092", {"top-ups": 1}).options(saved_offsets)
    assert json.loads(options["startingOffsets"]) == {
        "top-ups": {"0": 5, "1": EARLIEST_OFFSET, "2": 7}
    }
    assert options["maxOffsetsPerTrigger"] == "30000"


def test_interrupted_batch_is_fetched_from_kafka_by_offset_range():
    offset_ranges = [
        Row(topic="top-ups", partition_no=1, from_offset=5, until_offset=9)
    ]
    options = KafkaTopics("broker.test:9092", {"top-ups": 2}).range_options(
        offset_ranges
    )
    topic_options = [
        json.loads(options[name])["top-ups"]
        for name in ("assign", "startingOffsets", "endingOffsets")
    ]
    assert topic_options == [[1], {"1": 5}, {"1": 9}]


def test_kafka_rows_are_converted_to_topic_records_in_gateway_time_zone(spark):
    kafka_df = spark.sql(
        f"""SELECT binary('k') AS key, binary('充') AS value, 'top-ups' AS topic, 0 AS partition, 0L AS offset,
                   TIMESTAMP '{NOON}+08:00' AS timestamp"""
    )
    actual_df = from_kafka_rows(kafka_df, "Asia/Shanghai")
    expected_df = make_records_df(spark, ["充"])
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_extra_kafka_options_are_forwarded_but_omitted_from_repr():
    # Dummy password.
    publisher = KafkaPublisher(
        "broker.test:9092", "top-ups", {"kafka.ssl.key.password": "made-up"}
    )
    assert publisher.options()["kafka.ssl.key.password"] == "made-up"
    assert "made-up" not in repr(publisher)
