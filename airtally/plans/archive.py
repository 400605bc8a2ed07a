"""Queries over the gateways' archived JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs import archive
from airtally.operators.json_objects import profile_fields
from airtally.operators.totals import cast_amount_for_report
from airtally.plans.inputs import export_archive_files
from airtally.plans.playback import LinePlayback
from airtally.plans.sql import statement
from airtally.sinks.topics import FolderPublisher
from airtally.sources.tables import read_table
from airtally.streaming.replay import RateLimit, start_replay
from airtally.workspace import new_workspace_path

REPLAY_LINES_PER_SECOND_AND_CORE = 50_000

RESULT_CODES_BY_SERVICE = f"""
    SELECT serviceName AS service_name, bussinessRst AS result_code, count(*) AS records,
        count(DISTINCT provinceCode) AS province_codes
    FROM {archive.VIEW} GROUP BY serviceName, bussinessRst
"""

_RECORDS_SQL = (
    r"records AS (SELECT * FROM archived WHERE regexp_matches(line_text, '[^ \t]'))"
)


def archive_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch report: the recharge message count for province 311 and record counts per service."""
    return archive.build_service_report(spark, export_archive_files(spark, data_dir))


ARCHIVE_SQL_REPORT_SQL = statement(f"""
    WITH {_RECORDS_SQL}
    SELECT 'province_311' AS statement, 'reChargeNotifyReq' AS service_name, count(*) AS records
    FROM records r
    WHERE r.service_name = 'reChargeNotifyReq' AND regexp_full_match(province_code, ' *[+-]?[0-9]+ *')
        AND try_cast(province_code AS bigint) = 311
    UNION ALL SELECT 'by_service', service_name, count(*) FROM records GROUP BY service_name
""")


def archive_adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = RESULT_CODES_BY_SERVICE
) -> DataFrame:
    """Run ad hoc ``sql`` against the ``archive`` view. The default query summarizes result codes by service."""
    return archive.run_sql(spark, export_archive_files(spark, data_dir), sql)


ARCHIVE_ADHOC_SQL_SQL = statement(f"""
    WITH {_RECORDS_SQL}
    SELECT service_name, bussiness_rst AS result_code, count(*) AS records,
        count(DISTINCT province_code) AS province_codes
    FROM records GROUP BY ALL
""")


def archive_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily table from the archived files and return it."""
    backfill = archive.DailyBackfill(spark, new_workspace_path(spark, "backfill"))
    backfill.run(export_archive_files(spark, data_dir))
    return cast_amount_for_report(backfill.daily.read())


ARCHIVE_DAILY_BACKFILL_SQL = statement("""
    SELECT day, count(*) AS orders, sum(succeeded)::bigint AS succeeded, sum(amount)::double AS amount,
        sum(secs)::bigint AS secs
    FROM archived_orders GROUP BY day
""")


def archive_replay(
    spark: SparkSession, data_dir: str, topic: str = "recharge"
) -> DataFrame:
    """Replay the archived files into a topic, restarting midway, and return the published records."""
    cores = spark.sparkContext.defaultParallelism
    playback = LinePlayback(spark, data_dir, "archive_lines")
    publisher = FolderPublisher(playback.output, topic, partitions=cores)
    rate_limit = RateLimit(
        REPLAY_LINES_PER_SECOND_AND_CORE * cores, files_per_batch=cores
    )
    playback.play(
        lambda run: start_replay(spark, playback.inbox, publisher, rate_limit, run)
    )
    return publisher.read(spark).select("topic", "payload")


ARCHIVE_REPLAY_SQL = (
    "SELECT 'recharge' AS topic, line_text AS payload FROM archive_lines"
)


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archived messages' JSON fields: their types, frequency and the first file they appear in."""
    return profile_fields(read_table(spark, data_dir, "archive_lines"))


JSON_FIELD_PROFILE_SQL = statement("""
    WITH entries AS (
        SELECT file_name, names, unnest(list_distinct(names)) AS field,
            list_reverse(json_type(body, '$.*')) AS kinds
        FROM archived WHERE is_object
    )
    SELECT field,
        CASE kinds[list_position(names, field)]
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
        count(*) AS lines, count(*) / (SELECT count(body) FROM archived) AS share,
        count(DISTINCT file_name) AS files, min(file_name) AS first_file
    FROM entries GROUP BY 1, 2
""")
