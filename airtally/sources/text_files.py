"""Text file I/O for message archives, shop logs and the province dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from airtally.functions.numbers import row_index_in_partition
from airtally.sources.folders import folder_reader
from airtally.sources.tables import SCHEMAS

_LINE_COLUMNS = ("_metadata.file_name AS file_name", "value AS line_text")
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all lines under a folder, including empty ones, as (file_name, line_text)."""
    return spark.read.text(folder, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line_text`` so that it round-trips through ``read_lines``.

    Readers strip a byte order mark (BOM) at the start of a file, so a leading BOM on the first line is doubled.
    """
    line = col("line_text")
    has_leading_bom = (col("row") == 0) & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = when(has_leading_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    lines.withColumn("row", row_index_in_partition()).select(escaped_line).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the streaming equivalent of ``read_lines``."""
    return folder_reader(spark, files_per_batch).text(folder).selectExpr(*_LINE_COLUMNS)


def read_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the dictionary as (line_no, line_text) from a text file or a ``.parquet`` table of lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["province_lines"]).parquet(path)
    # Later lines take precedence, and Spark only preserves line order if the file is read whole.
    split_expr = r"split(regexp_replace(value, r'^\x{FEFF}|\r?\n\z', ''), r'\r?\n')"
    return (
        spark.read.text(path, wholetext=True)
        .selectExpr(f"posexplode({split_expr}) AS (place, line_text)")
        .selectExpr("place + 1L AS line_no", "line_text")
    )
