"""Batch jobs over a folder of archived JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numbers import TOTAL_TYPE
from airtally.operators import messages
from airtally.operators.common import sum_by_keys
from airtally.operators.totals import MEASURES
from airtally.session import cached
from airtally.sinks.table import Table
from airtally.sources.json_archive import read_json_archive
from airtally.sources.text_files import read_lines

VIEW = "archive"
REPORTED_PROVINCE = 311

_DAILY_COLUMNS = (
    f"day string, orders bigint, succeeded bigint, amount {TOTAL_TYPE}, secs bigint"
)
_BAD_LINE_COLUMNS = "file_name string, line_text string, reason string, copies bigint"


def run_sql(
    spark: SparkSession, folder: str, statement: str, view: str = VIEW, **params: object
) -> DataFrame:
    """Register the files as a temporary view and run a statement, binding ``params`` to its ``:name`` markers."""
    read_json_archive(spark, folder, statement).createOrReplaceTempView(view)
    return spark.sql(statement, params)


def build_service_report(
    spark: SparkSession, folder: str, province_code: int = REPORTED_PROVINCE
) -> DataFrame:
    """Count records per service and recharge messages for one province, without validating them."""
    # Each service contributes to its own row and the province row, so one scan produces both counts.
    statement = f"""
        WITH services AS (
            SELECT serviceName, count(*) AS records, count_if(provinceCode RLIKE :code) AS in_province
            FROM {VIEW} GROUP BY serviceName
        ), cells AS (
            SELECT stack(2, 'by_service', serviceName, records,
                            :label, :service, if(serviceName = :service, in_province, 0L))
                AS (statement, service_name, records)
            FROM services
            UNION ALL SELECT :label, :service, 0L
        )
        SELECT statement, service_name, sum(records) AS records FROM cells GROUP BY statement, service_name
    """
    return run_sql(
        spark,
        folder,
        statement,
        code=rf"^ *\+?0*{province_code:d} *\z",
        label=f"province_{province_code}",
        service=messages.RECHARGE_SERVICE,
    )


class DailyBackfill:
    """Backfills the ``daily`` totals table, partitioned by day, from archived files.

    ``quarantine`` holds the rejected lines from the latest run, with their occurrence counts per file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.daily = Table(spark, f"{folder}/daily", _DAILY_COLUMNS, "day")
        self.quarantine = Table(spark, f"{folder}/quarantine", _BAD_LINE_COLUMNS)

    def run(self, archive_dir: str) -> None:
        """Overwrite each day partition that has orders in the archive, which must contain all orders for those days."""
        validated_df = messages.validate_messages(
            messages.parse_messages(read_lines(self._spark, archive_dir), "line_text")
        )
        # Both tables share one aggregation, so the raw files are parsed once and never cached.
        keyed_df = messages.with_measures(
            validated_df.filter("verdict != 'other_service'")
        ).selectExpr(
            "verdict",
            f"if({messages.IS_ORDER}, day, NULL) AS day",
            f"if({messages.IS_ORDER}, NULL, file_name) AS file_name",
            f"if({messages.IS_ORDER}, NULL, line_text) AS line_text",
            *MEASURES,
        )
        with cached(
            sum_by_keys(
                keyed_df, ["verdict", "day", "file_name", "line_text"], *MEASURES
            )
        ) as summary_df:
            self.quarantine.replace(
                messages.extract_rejects(summary_df).withColumnRenamed(
                    "orders", "copies"
                )
            )
            self.daily.replace_parts(summary_df.filter(messages.IS_ORDER))
