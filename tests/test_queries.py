"""Tests for every catalog query against an independent reference implementation."""

import os
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from airtally.plans.catalog import QUERIES, sql_of
from tests import brute_force
from tests.compare import assert_same_result, query_duckdb, get_physical_plan

MAX_CONCURRENT_QUERIES = 5
UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def check(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark.newSession(), data_dir)
    actual = result_df.toArrow()
    if sql := sql_of(name):
        assert_same_result(actual, query_duckdb(data_dir, sql))
    else:
        getattr(brute_force, name)(actual, data_dir)
    assert_scalable_plan(result_df)


def assert_scalable_plan(df: DataFrame) -> None:
    assert not re.search(UNSCALABLE_OPERATORS_PATTERN, get_physical_plan(df))


@pytest.fixture(scope="module")
def checked_writes() -> Iterator[None]:
    """Check the physical plan of every intermediate DataFrame written by batch and streaming jobs."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def checks(
    spark, request, empty_data, checked_writes
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query on small data leaves most cores idle."""
    # Warm up ``foreachBatch``: PySpark initializes it on first use, and that step is not thread-safe.
    QUERIES["goods_revenue_merge"](spark, empty_data)
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["data"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
        if case["data"] != "sample_data" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_result(checks, request, name, data):
    request.getfixturevalue(data)
    checks[name, data].result()
