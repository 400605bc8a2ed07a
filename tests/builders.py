"""Builders for small test inputs. All messages, names and malformed texts are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.messages import MESSAGE_FIELDS, extract_orders_from_json
from airtally.operators.provinces import build_dictionary
from airtally.sources.tables import SCHEMAS
from airtally.sources.topics import FolderTopics
from airtally.streaming.run import Run

NOON = datetime(2024, 3, 11, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``NOON``."""
    return NOON + timedelta(**offset)


def format_compact_timestamp(time: datetime) -> str:
    return f"{time.year:04d}{time:%m%d%H%M%S}{time.microsecond // 1000:03d}"


def order(
    order_id: str = "1",
    time: datetime = NOON,
    ms: int = 1000,
    ok: bool = True,
    **overrides: object,
) -> str:
    """Build a valid recharge message with a duration of ``ms`` milliseconds. ``overrides`` set individual JSON keys."""
    message = {
        "serviceName": "reChargeNotifyReq",
        "orderId": order_id,
        "bussinessRst": "0000" if ok else "0001",
        "chargefee": "10",
        "interFacRst": "0000",
        "provinceCode": "311",
        "requestId": format_compact_timestamp(time),
        "receiveNotifyTime": format_compact_timestamp(
            time + timedelta(milliseconds=ms)
        ),
    }
    return json.dumps(message | overrides, ensure_ascii=False)


def make_payment_payload(order_id: str = "1", time: datetime = NOON) -> str:
    return json.dumps(
        {
            "serviceName": "payReq",
            "orderId": order_id,
            "requestId": format_compact_timestamp(time),
            "chargefee": "10",
        }
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_records_df(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of records from payloads, all in one topic partition."""
    rows = [
        ("top-ups", 0, offset, NOON, payload) for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, SCHEMAS["topic_records"], rows)


def orders(spark: SparkSession, payloads: Iterable[str]) -> DataFrame:
    """Parse payloads into typed orders, using the province code as the province name."""
    return extract_orders_from_json(make_records_df(spark, payloads)).selectExpr(
        "*", "province_code AS province"
    )


def make_notifications_df(
    spark: SparkSession, arrivals: Iterable[tuple[datetime, str]]
) -> DataFrame:
    """Build landed notification rows from (arrival time, payload) pairs, with record ids starting at 0."""
    rows = [
        (record_id, arrived_at, *map(json.loads(payload).get, MESSAGE_FIELDS), None)
        for record_id, (arrived_at, payload) in enumerate(arrivals)
    ]
    return make_df(spark, SCHEMAS["notifications"], rows)


def dictionary(spark: SparkSession, *lines: str) -> DataFrame:
    return build_dictionary(make_df(spark, SCHEMAS["province_lines"], enumerate(lines)))


def fail(*args: object) -> None:
    """Always raise. Use as a stub to inject a failure into any step."""
    raise RuntimeError("made-up failure")


def write_tables(folder: Path, files: int = 1, **tables: Iterable[Sequence]) -> str:
    """Write each table's rows round-robin across ``files`` Parquet files. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        (folder / f"{name}.parquet").mkdir()
        for file_index in range(files):
            pq.write_table(
                table[file_index::files],
                folder / f"{name}.parquet/{file_index}.parquet",
            )
    return str(folder)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def as_live_run(run: Run) -> Run:
    """Return settings for a long-running stream with the same checkpoint and a short trigger interval."""
    return Run(run.checkpoint, batch_seconds=0.1)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()


def catch_up(query: StreamingQuery) -> None:
    # Call twice: the first call may return after a poll that started before the latest messages were sent.
    query.processAllAvailable()
    query.processAllAvailable()


class Topic:
    """A directory-backed topic that tests append to one file at a time."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.source = FolderTopics(str(folder), files_per_batch=None)
        self._next_offset = 0

    def send(
        self, *messages: str | None | tuple[datetime, str], partition: int = 0
    ) -> None:
        """Append messages as one file. Each is an (arrival time, payload) pair or a payload arriving at ``NOON``."""
        arrivals = [
            message if isinstance(message, tuple) else (NOON, message)
            for message in messages
        ]
        rows = [
            ("top-ups", partition, offset, *message)
            for offset, message in enumerate(arrivals, self._next_offset)
        ]
        staging_path = self.folder / ".draft"
        pq.write_table(make_arrow_table(SCHEMAS["topic_records"], rows), staging_path)
        staging_path.rename(self.folder / f"{self._next_offset}.parquet")
        self._next_offset += len(rows)

    def send_to(
        self, query: StreamingQuery, *messages: str | None | tuple[datetime, str]
    ) -> None:
        """Send messages and wait until the running query has processed them."""
        self.send(*messages)
        catch_up(query)
