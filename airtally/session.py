"""SparkSession setup and utilities."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 100_000


def build_session(
    app_name: str = "airtally",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the configured cluster, or in local mode if ``local_cores`` is given.

    These settings do not affect results, so the library also works with any other session.
    """
    defaults = {
        "spark.ui.enabled": "false",
        # A single micro-batch uses more generated classes than the default cache size of 100, so every
        # batch would otherwise recompile them all.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site of each expression triples the number of JVM calls.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if local_cores is not None:
        defaults |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | dict(settings or {}))
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors share the driver's local filesystem."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages that adaptive execution must not coalesce."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost cache blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def computed(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but materialize the DataFrame eagerly and coalesce it based on its row count.

    Micro-batch aggregates fit in one partition, so downstream transformations need no further shuffle.
    """
    with cached(df):
        yield df.coalesce(1 + df.count() // ROWS_PER_TASK)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all to finish, then return their results or raise."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
