"""Shared inputs for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.messages import extract_orders_from_fields
from airtally.operators.provinces import build_dictionary, with_province
from airtally.sources.tables import read_table
from airtally.sources.text_files import write_lines
from airtally.workspace import new_workspace_path


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dictionary(read_table(spark, data_dir, "province_lines"))


def read_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical orders from the landed notifications."""
    return extract_orders_from_fields(read_table(spark, data_dir, "notifications"))


def read_orders_with_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of ``read_landed_orders`` enriched with province names."""
    return with_province(
        read_landed_orders(spark, data_dir), dictionary(spark, data_dir)
    )


def export_archive_files(spark: SparkSession, data_dir: str) -> str:
    """Export the stored archive lines as text files and return the output directory."""
    output_dir = new_workspace_path(spark, "archive")
    write_lines(read_table(spark, data_dir, "archive_lines"), output_dir)
    return output_dir
