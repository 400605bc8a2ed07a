"""Run the top-up analytics jobs and queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airtally import files
from airtally.jobs import archive
from airtally.jobs.migration import migrate_stores
from airtally.jobs.redrive import Redrive
from airtally.operators.deltas import compact_province_deltas
from airtally.operators.provinces import build_dictionary
from airtally.plans.catalog import QUERIES
from airtally.plans.stores import report_database_export
from airtally.session import build_session
from airtally.settings import BATCH_SECONDS, METRICS_GROUP, RECORDS_PER_PARTITION
from airtally.sinks.database import Database
from airtally.sinks.reports import ReportStores
from airtally.sinks.topics import FolderPublisher, KafkaPublisher
from airtally.sources.text_files import read_dictionary_lines, read_lines, stream_lines
from airtally.sources.topics import FolderTopics, KafkaTopics, TopicSource
from airtally.streaming.alerts import FailureAlerts
from airtally.streaming.app import RechargeApp
from airtally.streaming.closed_minutes import ClosedMinutes
from airtally.streaming.dedup import UniqueDailyTotals
from airtally.streaming.goods import GoodsRevenue
from airtally.streaming.landing import DeadLetters, LandedOrders
from airtally.streaming.order_status import OrderStatus
from airtally.streaming.payment_waits import PaymentWaits
from airtally.streaming.replay import RateLimit, start_replay
from airtally.streaming.run import Run, await_termination
from airtally.streaming.storms import RetryStorms
from airtally.streaming.unanswered_payments import UnansweredPayments
from airtally.workspace import written

KAFKA_PREFIX = "kafka://"
STORES = (
    "counters",
    "province_deltas",
    "hourly_deltas",
    "ranking",
    "batch_log",
    "quarantine",
    "offsets",
)
TOPIC_JOBS = {
    "orders": LandedOrders,
    "dead_letters": DeadLetters,
    "order_status": OrderStatus,
    "unique_totals": UniqueDailyTotals,
    "closed_minutes": ClosedMinutes,
    "retry_storms": RetryStorms,
    "payment_waits": PaymentWaits,
    "unanswered_payments": UnansweredPayments,
}

_TOPIC_HELP = f"a folder, or {KAFKA_PREFIX}HOST:PORT[,HOST:PORT]/TOPIC"


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    options.command(spark or build_session(local_cores=options.local), options)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the streaming application."""
    settings = {
        "database": _database(options),
        "records_per_partition": options.records_per_partition,
    }
    app = RechargeApp(
        spark, options.dictionary, options.output, options.group, **settings
    )
    await_termination(
        app.start(_build_source(spark, options), _build_run_config(options))
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one of the further tables current from the topics."""
    job = TOPIC_JOBS[options.job](spark, options.output)
    await_termination(
        job.start(
            _build_source(spark, options).stream(spark), _build_run_config(options)
        )
    )
    _write_or_show(job.read(), options)


def alert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table of the provinces and five-minute windows in which most top-ups fail."""
    # The windows are kept by name, so this stream holds on to a copy of the dictionary.
    names = written(build_dictionary(read_dictionary_lines(spark, options.dictionary)))
    job = FailureAlerts(spark, options.output, names)
    await_termination(
        job.start(
            _build_source(spark, options).stream(spark), _build_run_config(options)
        )
    )
    _write_or_show(job.read(), options)


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy an earlier system's positions, counters and delta logs into the application's stores."""
    migrate_stores(spark, options.data, ReportStores(spark, options.output))


def show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read one of the application's stores."""
    _write_or_show(
        getattr(_open_existing_stores(spark, options), options.store).read(), options
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Shrink the stopped application's province log to one row per province and day."""
    _open_existing_stores(spark, options).province_deltas.rewrite(
        compact_province_deltas
    )


def redrive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore the stopped application's cut-off dead letters from archived files, and land their orders."""
    judged = Redrive(_open_existing_stores(spark, options)).run(
        read_lines(spark, options.archive)
    )
    _write_or_show(judged.groupBy("status").count(), options)


def replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish archived files to a topic, line by line."""
    if kafka := _parse_kafka_address(options.target):
        target = KafkaPublisher(*kafka, options.kafka_options)
    else:
        partitions = options.partitions or spark.sparkContext.defaultParallelism
        target = FolderPublisher(
            options.target, options.target.rstrip("/").rpartition("/")[2], partitions
        )
    limit = RateLimit(options.lines_per_second, options.files_per_batch)
    await_termination(
        start_replay(spark, options.archive, target, limit, _build_run_config(options))
    )


def goods(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add new shop logs to the revenue counters."""
    revenue = GoodsRevenue(spark, options.output)
    if options.balances:
        revenue.open_with(spark.read.parquet(options.balances))
    await_termination(
        revenue.start(stream_lines(spark, options.logs), _build_run_config(options))
    )
    _write_or_show(revenue.read(), options)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute daily totals from archived files."""
    job = archive.DailyBackfill(spark, options.output)
    job.run(options.archive)
    _write_or_show(job.daily.read(), options)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the archived messages per service, and the recharges of one province."""
    _write_or_show(
        archive.build_service_report(spark, options.archive, options.province_code),
        options,
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a statement over archived files, which it sees as the view "archive"."""
    _write_or_show(archive.run_sql(spark, options.archive, options.statement), options)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a data folder's two delta logs, and their top ten, into a database."""
    held = report_database_export(
        spark, options.data, _database(options), options.export_id
    )
    held.groupBy("table_name").count().show()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, *groups: argparse.ArgumentParser, **places: str
    ) -> argparse.ArgumentParser:
        purpose = function.__doc__
        added = commands.add_parser(
            function.__name__, help=purpose, description=purpose, parents=groups
        )
        added.set_defaults(command=function)
        for name, meaning in places.items():
            added.add_argument(name, help=meaning)
        return added

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    result.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    pace = argparse.ArgumentParser(add_help=False)
    pace.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="restart data; keep it between runs",
    )
    pace.add_argument("--batch-seconds", type=float, default=BATCH_SECONDS)
    pace.add_argument(
        "--catch-up", action="store_true", help="process what is waiting, then stop"
    )

    topic = argparse.ArgumentParser(add_help=False)
    topic.add_argument(
        "--partitions",
        type=int,
        help="the topic's number of partitions; needed to read Kafka",
    )
    topic.add_argument(
        "--kafka-options",
        type=_json_file,
        default={},
        metavar="FILE",
        help="JSON with further options",
    )

    intake = argparse.ArgumentParser(add_help=False, parents=[pace, topic])
    intake.add_argument(
        "--records-per-partition",
        type=int,
        default=RECORDS_PER_PARTITION,
        help="cap per batch",
    )
    intake.add_argument(
        "--time-zone",
        default=KafkaTopics.time_zone,
        help="the gateways' zone, for Kafka's times",
    )

    login = argparse.ArgumentParser(add_help=False)
    login.add_argument(
        "--jdbc-properties",
        type=_json_file,
        default={},
        metavar="FILE",
        help="JSON with the login",
    )

    stores = "folder of the stores"
    lines = "folder of JSON-lines files"
    tables = "folder of Parquet tables"

    added = command(
        stream,
        intake,
        login,
        source=_TOPIC_HELP,
        dictionary="the province file",
        output=stores,
    )
    added.add_argument(
        "--group",
        default=METRICS_GROUP,
        help="the name under which positions are saved",
    )
    added.add_argument(
        "--jdbc-url", help="also load each batch into this report database"
    )

    added = command(
        watch, intake, result, source=_TOPIC_HELP, output="folder of the table"
    )
    added.add_argument("job", choices=TOPIC_JOBS)

    command(
        alert,
        intake,
        result,
        source=_TOPIC_HELP,
        dictionary="the province file",
        output="folder of the table",
    )

    added = command(replay, pace, topic, archive=lines, target=_TOPIC_HELP)
    added.add_argument(
        "--lines-per-second", type=float, default=RateLimit.lines_per_second
    )
    added.add_argument("--files-per-batch", type=int, default=RateLimit.files_per_batch)

    added = command(
        goods, pace, result, logs="folder of shop logs", output="folder of the counters"
    )
    added.add_argument(
        "--balances", metavar="PARQUET", help="opening (goods, total) rows"
    )

    added = command(query, result, data=tables)
    added.add_argument("name", choices=sorted(QUERIES), metavar="name")
    added.formatter_class = argparse.RawDescriptionHelpFormatter
    added.epilog = "\n".join(
        f"{name}: {inspect.getdoc(QUERIES[name]).splitlines()[0]}"
        for name in sorted(QUERIES)
    )

    command(adopt, data=tables, output=stores)
    command(show, result, output=stores).add_argument("store", choices=STORES)
    command(compact, output=stores)
    command(redrive, result, output=stores, archive=lines)
    command(backfill, result, archive=lines, output="folder of the daily table")
    command(report, result, archive=lines).add_argument(
        "--province-code", type=int, default=archive.REPORTED_PROVINCE
    )
    command(sql, result, archive=lines, statement="a Spark SQL statement")
    command(
        export,
        login,
        data=tables,
        jdbc_url="the database",
        export_id="a name; a finished export is not repeated",
    )
    return parser


def _json_file(path: str) -> dict[str, str]:
    """Options come in a file, because they may hold passwords."""
    return {
        key: str(value) for key, value in json.loads(Path(path).read_text()).items()
    }


def _parse_kafka_address(location: str) -> tuple[str, str] | None:
    if not location.startswith(KAFKA_PREFIX):
        return None
    servers, _, topic = location.removeprefix(KAFKA_PREFIX).partition("/")
    return servers, topic


def _build_source(spark: SparkSession, options: argparse.Namespace) -> TopicSource:
    if kafka := _parse_kafka_address(options.source):
        servers, topic = kafka
        if options.partitions is None:
            raise SystemExit("--partitions is needed to read a Kafka topic")
        partitions = {topic: options.partitions}
        return KafkaTopics(
            servers,
            partitions,
            options.records_per_partition,
            options.time_zone,
            options.kafka_options,
        )
    partitions = options.partitions or spark.sparkContext.defaultParallelism
    return FolderTopics.capped(
        options.source, partitions, options.records_per_partition
    )


def _open_existing_stores(
    spark: SparkSession, options: argparse.Namespace
) -> ReportStores:
    if not files.exists(spark, options.output):
        raise SystemExit(f"there are no stores at {options.output}")
    return ReportStores(spark, options.output)


def _build_run_config(options: argparse.Namespace) -> Run:
    return Run(options.checkpoint, options.batch_seconds, options.catch_up)


def _database(options: argparse.Namespace) -> Database | None:
    return (
        Database(options.jdbc_url, options.jdbc_properties)
        if options.jdbc_url
        else None
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
