"""End-to-end tests for the CLI commands. The malformed line and the broker address are synthetic."""

import itertools

import pytest

from airtally.cli import main
from airtally.plans.catalog import QUERIES
from tests.builders import order, make_payment_payload, write_lines, write_tables
from tests.compare import collect_sorted_rows


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def result(spark, command, tmp_path):
    """Return a function that runs a command and reads back its saved result."""
    output_dirs = (str(tmp_path / f"result-{i}") for i in itertools.count())

    def run_and_collect(*args):
        output_dir = next(output_dirs)
        command(*args, "--save", output_dir)
        return collect_sorted_rows(spark.read.parquet(output_dir))

    return run_and_collect


@pytest.fixture
def catch_up(tmp_path):
    return lambda name: ["--checkpoint", tmp_path / "checkpoints" / name, "--catch-up"]


@pytest.fixture
def archive(tmp_path):
    write_lines(
        tmp_path / "archive/a.json",
        [order(), order(ok=False), order(ok=False), make_payment_payload(), "{bad"],
    )
    return tmp_path / "archive"


def test_replayed_files_are_streamed_into_migrated_stores(
    command, result, catch_up, archive, province_file, tmp_path
):
    topic_dir = tmp_path / "top-ups"
    stores_dir = tmp_path / "stores"
    legacy_dir = write_tables(
        tmp_path,
        saved_offsets=[("metrics", "top-ups-0", 1)],
        province_deltas=[("North", 8, 5, "20240311")],
    )
    command("adopt", legacy_dir, stores_dir)
    command("replay", archive, topic_dir, *catch_up("replay"))
    command("stream", topic_dir, province_file, stores_dir, *catch_up("stream"))
    command("compact", stores_dir)
    assert result("show", stores_dir, "ranking") == [
        (1, "North", "20240311", 10, 5, 0.5)
    ]
    assert result("show", stores_dir, "province_deltas") == [
        ("North", 10, 5, "20240311", 2, None)
    ]
    assert result("show", stores_dir, "offsets") == [("metrics", "top-ups-0", 5)]
    assert result("redrive", stores_dir, archive) == [("unmatched", 1)]


def test_watch_and_alert_build_tables_from_topic(
    result, catch_up, topic, province_file, tmp_path
):
    topic.send(*[order(ok=False)] * 3)
    unique_totals = result(
        "watch", topic.folder, tmp_path / "totals", "unique_totals", *catch_up("totals")
    )
    assert unique_totals == [("20240311", 1, 0, 0)]
    assert (
        len(
            result(
                "alert",
                topic.folder,
                province_file,
                tmp_path / "alerts",
                *catch_up("alerts"),
            )
        )
        == 5
    )


def test_report_sql_and_backfill_read_archived_files(result, archive, output):
    assert result("report", archive) == [
        ("by_service", None, 1),
        ("by_service", "payReq", 1),
        ("by_service", "reChargeNotifyReq", 3),
        ("province_311", "reChargeNotifyReq", 3),
    ]
    assert result(
        "sql",
        archive,
        "SELECT count(*) AS n FROM archive WHERE bussinessRst RLIKE '0{4}'",
    ) == [(1,)]
    assert result("backfill", archive, output) == [("20240311", 3, 1, 10, 3)]


def test_goods_adds_sales_revenue_to_opening_balances(
    result, catch_up, output, tmp_path
):
    write_tables(tmp_path, goods_counters=[("pen", 10)])
    write_lines(tmp_path / "logs/a.log", ["u t pen 1 2.5"])
    balance_args = ["--balances", tmp_path / "goods_counters.parquet"]
    assert result(
        "goods", tmp_path / "logs", output, *balance_args, *catch_up("goods")
    ) == [("pen", 2.5, 12.5)]


def test_show_fails_when_stores_are_missing(command, output):
    with pytest.raises(SystemExit, match="no stores"):
        command("show", output, "ranking")


def test_kafka_source_requires_partition_count(
    command, catch_up, province_file, output
):
    with pytest.raises(SystemExit, match="--partitions"):
        command(
            "stream",
            "kafka://broker.test:9092/top-ups",
            province_file,
            output,
            *catch_up("stream"),
        )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in QUERIES)
