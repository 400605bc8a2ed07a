"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.files import OwnedPaths
from airtally.session import is_single_machine

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A function that materializes a DataFrame to shared storage and reads it back, such as ``written``.
CheckpointFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    The setting is required except in single-machine sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="airtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a path from ``new_workspace_path`` and delete it on exit."""
    owned_paths = OwnedPaths(spark)
    folder = new_workspace_path(spark, prefix)
    owned_paths.add(folder)
    try:
        yield folder
    finally:
        owned_paths.remove(folder)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so a plan that reads it several times computes it only once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Prefer this to ``checkpoint_dataframe`` for large results and iterative jobs. Parquet is compressed,
    supports column pruning and gives the optimizer accurate size statistics, whereas a checkpoint
    inherits a size estimate that every join in a loop multiplies.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_workspace_path(spark, "step")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, prefix: str) -> Iterator[CheckpointFn]:
    """Yield ``written`` bound to a scratch directory that is deleted on exit."""
    with scratch_folder(spark, prefix) as folder:
        yield partial(written, folder=folder)
