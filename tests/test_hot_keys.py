"""Tests that operators return the same results when they split large groups to handle data skew."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from airtally.operators.common import COPIES_PER_PIECE, repeat_rows
from airtally.operators.components import connected_components
from airtally.operators.durations import exact_percentiles
from airtally.operators.goods import parse_sales, rank_by_revenue
from airtally.session import session_settings
from tests.builders import make_df
from tests.compare import collect_sorted_rows

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_connected_components_span_arrow_batches(spark):
    nodes = [f"{i:03d}" for i in range(150)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:80]
    star = nodes[80:140]
    cycle = nodes[140:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star[1:]],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    with session_settings(
        spark,
        NO_COALESCE_OR_BROADCAST_CONF
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"},
    ):
        components_df = connected_components(
            make_df(spark, "node string, parent string", edges)
        )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


def test_revenue_ranking_with_many_ties_is_consecutive_across_partitions(spark):
    amounts = {f"g{i:03d}": 5 if i % 3 else i - 20 for i in range(300)}
    lines_df = make_df(
        spark,
        "line_text string",
        [(f"u t {goods} 1 {amount}",) for goods, amount in amounts.items()],
    )
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        actual = collect_sorted_rows(
            rank_by_revenue(parse_sales(lines_df)).select(
                "rank", "goods", "cumulative_share"
            )
        )
    ranked_goods = sorted(amounts, key=lambda goods: (-amounts[goods], goods))
    cumulative_shares = np.cumsum([amounts[goods] for goods in ranked_goods]) / sum(
        amounts.values()
    )
    assert actual == list(
        zip(range(1, 301), ranked_goods, cumulative_shares, strict=True)
    )


@pytest.mark.parametrize("step", [1, 100_003])
def test_percentiles_of_one_large_group_are_exact(spark, step):
    durations_df = spark.range(100_001).selectExpr(
        "'all' AS day",
        "1L AS orders",
        f"if(id % 3 = 0, 7, (id * id % 999983 - 5000) * {step}) AS duration_ms",
    )
    sorted_durations = np.sort(durations_df.toArrow()["duration_ms"])
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        actual = collect_sorted_rows(exact_percentiles(durations_df, ["day"]))
    assert actual == [
        (
            "all",
            100_001,
            (sorted_durations < 0).sum(),
            *sorted_durations[[50_000, 95_000, 99_000, -1]],
        )
    ]


def test_repeat_rows_spreads_hot_key_across_partitions(spark):
    copies = 30 * COPIES_PER_PIECE + 1
    expanded_df = repeat_rows(
        make_df(spark, "name string, n bigint", [("hot", copies), ("rare", 1)]), "n"
    )
    assert collect_sorted_rows(expanded_df.groupBy("name").count()) == [
        ("hot", copies),
        ("rare", 1),
    ]
    partition_counts_df = (
        expanded_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert (
        max(count for _, count in collect_sorted_rows(partition_counts_df)) < copies / 2
    )
