"""Read corpus tables. Each is stored as a ``<name>.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns:

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality, toxic (0 or 1, for a subset of the documents)
    - ``benchmark``: item_id, text
    - ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(table_path(data_dir, name))
