"""Top-up duration statistics.

Exact statistics are computed from a histogram of integer milliseconds, so only distinct durations
are shuffled and a duration shared by millions of orders takes a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    percentile_approx,
    shiftright,
)

from airtally.operators.common import sum_by_keys, is_small
from airtally.workspace import checkpoint_dataframe, written

# Durations are bucketed into blocks of about a second, which roll up into blocks of about an hour.
BLOCK_BITS = (10, 12)
QUANTILE_ACCURACY = 2000
CLIP_DEVIATIONS = 3
CLIP_PASSES = 10


def exact_percentiles(
    orders: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of ``duration_ms`` per group without sorting a whole group in one task.

    Block counts identify the block containing each percentile and its rank (``place``) within it.
    The search then drills down into finer blocks, so each step sorts only a few thousand rows.
    """
    output_cols = {percentile: f"p{percentile}_ms" for percentile in percentiles} | {
        100: "max_ms"
    }
    histograms = _build_block_histograms(orders, keys)
    target_ranks = (
        histograms[0]
        .groupBy(*keys, "parent")
        .agg(
            expr("sum(size) AS orders"), expr("sum(if(block < 0, size, 0)) AS negative")
        )
        .withColumn("percentile", explode(lit(list(output_cols))))
        .selectExpr("*", "(percentile * orders + 99) div 100 AS place")
    )
    block_window = (
        f"OVER (PARTITION BY {', '.join(keys)}, parent, percentile ORDER BY block)"
    )
    for histogram in histograms:
        target_ranks = (
            # Histograms compress so well that Spark may underestimate their size and broadcast millions of rows.
            histogram.join(target_ranks.hint("shuffle_hash"), [*keys, "parent"])
            .withColumn("place", expr(f"place - (sum(size) {block_window} - size)"))
            .filter("place BETWEEN 1 AND size")
            .selectExpr("* EXCEPT (parent, block, size)", "block AS parent")
        )
    agg_exprs = [
        expr(f"max(if(percentile = {percentile}, parent, NULL)) AS {name}")
        for percentile, name in output_cols.items()
    ]
    return target_ranks.groupBy(*keys, "orders", "negative").agg(*agg_exprs)


def _build_block_histograms(orders: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Build per-group histograms with each block's ``size`` and ``parent``, from coarsest to single durations."""
    durations = orders.selectExpr(*keys, "duration_ms AS block", "orders AS size")
    blocks = written(sum_by_keys(durations, [*keys, "block"], "size"))
    levels = []
    for bits in BLOCK_BITS:
        levels.insert(0, blocks.withColumn("parent", shiftright("block", bits)))
        blocks = checkpoint_dataframe(
            sum_by_keys(levels[0], [*keys, "parent"], "size").withColumnRenamed(
                "parent", "block"
            )
        )
    return [blocks.selectExpr("*", "0L AS parent"), *levels]


def approximate_quantiles(
    orders: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of ``duration_ms`` from mergeable sketches, with a rank error of at most 0.05%."""
    quantiles = percentile_approx(
        "duration_ms",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        orders.groupBy(*keys)
        .agg(expr("count(*) AS orders"), quantiles.alias("quantiles"))
        .selectExpr(
            *keys,
            "orders",
            *[
                f"quantiles[{i}] AS p{percentile}_ms"
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def clipped_baseline(orders: DataFrame, max_iterations: int = CLIP_PASSES) -> DataFrame:
    """Compute each province's mean duration after iterative sigma clipping at three standard deviations.

    The retained durations always form a contiguous range, so each iteration only narrows the
    per-province bounds and rereads the same histogram.
    """
    histogram = written(sum_by_keys(orders, ["province", "duration_ms"], "orders"))
    stats = written(
        _compute_clip_stats(histogram.selectExpr("*", "orders AS kept", "0 AS rounds"))
    )
    # The set of provinces is the same in every iteration, so one size check is enough.
    can_broadcast = is_small(stats)
    for _ in range(max_iterations):
        if stats.filter("drops").isEmpty():
            break
        bounds = stats.selectExpr(
            "province", "low", "high", "rounds + int(drops) AS rounds"
        )
        bounded = histogram.join(
            broadcast(bounds) if can_broadcast else bounds, "province"
        )
        clipped = bounded.selectExpr(
            "*", "if(duration_ms BETWEEN low AND high, orders, 0) AS kept"
        )
        stats = checkpoint_dataframe(_compute_clip_stats(clipped))
    return stats.drop("low", "high", "drops")


def _compute_clip_stats(histogram: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each province's ``kept`` durations, and the next clip bounds.

    Given n durations with sum s, a duration is retained if n * duration is within 3 * n * stddev of s.
    This check needs only integer arithmetic, so rounding errors cannot drop a duration on the boundary.
    """
    return (
        _compute_moments(histogram)
        .selectExpr("*", f"{CLIP_DEVIATIONS} * n_times_deviation AS reach")
        .selectExpr("*", "CAST(reach - reach % 1 AS decimal(30,0)) AS whole_reach")
        .selectExpr(
            "*", "s - whole_reach AS n_times_low", "s + whole_reach AS n_times_high"
        )
        .selectExpr(
            "province",
            "orders",
            "n AS kept",
            "rounds",
            "double(s) / n AS mean_ms",
            "n_times_deviation / n AS stddev_ms",
            "greatest(shortest, (n_times_low + pmod(-n_times_low, n)) div n) AS low",
            "least(longest, (n_times_high - pmod(n_times_high, n)) div n) AS high",
            "low > shortest OR high < longest AS drops",
        )
    )


def _compute_moments(histogram: DataFrame) -> DataFrame:
    """Compute the count ``n``, exact sum ``s``, range and ``n * stddev`` of each province's retained durations."""
    decimal_duration = "CAST(duration_ms AS decimal(15,0))"
    sums = histogram.groupBy("province", "rounds").agg(
        expr("sum(orders) AS orders"),
        expr("sum(kept) AS n"),
        expr(f"sum(kept * {decimal_duration}) AS s"),
        expr(f"sum(kept * {decimal_duration} * {decimal_duration}) AS squares"),
        expr("min(if(kept > 0, duration_ms, NULL)) AS shortest"),
        expr("max(if(kept > 0, duration_ms, NULL)) AS longest"),
    )
    # n * squares - s * s, rearranged so the large terms cancel before they are multiplied by n.
    centered_squares = "(squares - (s div n) * (s + s % n))"
    correction = "(s % n) * (s % n)"
    scaled_variance = f"coalesce(try_multiply(n, {centered_squares}) - {correction}, n * double({centered_squares}))"
    return sums.selectExpr("*", f"sqrt({scaled_variance}) AS n_times_deviation")
