"""Streaming file source that watches a folder for new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def folder_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a recursive file stream reader, oldest files first. Files must appear atomically."""
    # By default, Spark silently skips files more than a week older than the newest one read.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
