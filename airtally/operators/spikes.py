"""Spike detection and root cause analysis for the nationwide failure rate."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.numbers import fee_band, round_down
from airtally.functions.times import (
    MILLIS_PER_DAY,
    MILLIS_PER_HOUR,
    MILLIS_PER_MINUTE,
    timestamp_from_millis,
)
from airtally.operators.common import sum_by_keys
from airtally.operators.totals import with_failed
from airtally.workspace import checkpoint_dataframe

DIMENSIONS = ("province", "fee_band", "bussiness_rst", "inter_fac_rst")

SLOT_MILLIS = 15 * MILLIS_PER_MINUTE
BASELINE_DAYS = 7
# A slot is part of a spike if it passes all three thresholds: failure count, ratio to the baseline
# failure rate, and z-score of the increase.
MIN_FAILURES = 5
MIN_RATE_RATIO = 1.5
MIN_Z_SCORE = 4

_SPIKE_COLUMNS = ("start_time", "end_time", "failure_rate", "usual_rate")


def rank_spike_causes(orders: DataFrame, causes: int = 5) -> DataFrame:
    """Rank the combinations of ``DIMENSIONS`` values that best explain each spike. Null means any value.

    A combination's excess is its failures above the baseline from the same hours of the preceding
    days. Its score is the share of the spike's excess it accounts for (``explained``) times the share
    of its own failures that were unexpected (``surprise``). Ties go to the one with fewer dimensions.
    """
    enriched = with_failed(orders).withColumns(
        {"fee_band": fee_band("fee"), "slot": round_down("request_ms", SLOT_MILLIS)}
    )
    totals = sum_by_keys(enriched, ["slot", *DIMENSIONS], "orders", "failed")
    segments = checkpoint_dataframe(
        totals.withColumn("hour", round_down("slot", MILLIS_PER_HOUR))
    )
    spikes = _group_into_spikes(
        _find_anomalous_slots(
            sum_by_keys(segments, ["hour", "slot"], "orders", "failed")
        )
    )

    wildcard_count = " + ".join(f"int({dimension} IS NULL)" for dimension in DIMENSIONS)
    sort_order = (
        f"explained * surprise DESC, {wildcard_count} DESC, {', '.join(DIMENSIONS)}"
    )
    return (
        _find_candidate_causes(spikes, segments)
        .selectExpr(
            "*",
            "least((failed - expected) / excess, 1) AS explained",
            "1 - expected / failed AS surprise",
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY start_time ORDER BY {sort_order}) AS rank",
        )
        .filter(f"rank <= {causes}")
        .select(
            *_SPIKE_COLUMNS,
            "rank",
            *DIMENSIONS,
            "failed",
            "expected",
            "explained",
            "surprise",
        )
    )


def _find_anomalous_slots(slots: DataFrame) -> DataFrame:
    """Return the slots with a large and statistically significant increase over the baseline failure rate.

    Failure rates are higher at night, so the baseline is the same hour of the preceding days. The
    two-proportion z-test accounts for the uncertainty of a baseline with few orders.
    """
    baseline_window = f"""OVER (PARTITION BY pmod(hour, {MILLIS_PER_DAY}) ORDER BY hour
                       RANGE BETWEEN {BASELINE_DAYS * MILLIS_PER_DAY} PRECEDING AND {MILLIS_PER_DAY} PRECEDING)"""
    return (
        slots.selectExpr(
            "*",
            f"sum(orders) {baseline_window} AS base_orders",
            f"sum(failed) {baseline_window} AS base_failed",
        )
        .selectExpr(
            "*",
            "failed / orders AS rate",
            "base_failed / base_orders AS base_rate",
            "(failed + base_failed) / (orders + base_orders) AS pooled",
            "sqrt(pooled * (1 - pooled) * (1 / orders + 1 / base_orders)) AS standard_error",
        )
        .filter(f"failed >= {MIN_FAILURES} AND rate >= {MIN_RATE_RATIO} * base_rate")
        .filter(f"rate - base_rate > {MIN_Z_SCORE} * standard_error")
    )


def _group_into_spikes(slots: DataFrame) -> DataFrame:
    """Group consecutive anomalous slots into spikes and add the spike's metrics to each slot.

    The unpartitioned window is safe: a year has about 35,000 slots and few are anomalous.
    """
    spike_window = "OVER (PARTITION BY run)"
    return (
        slots.selectExpr(
            "*", f"slot - {SLOT_MILLIS}L * row_number() OVER (ORDER BY slot) AS run"
        )
        .selectExpr(
            "hour",
            "slot AS spike_slot",
            "orders / base_orders AS scale",
            f"min(slot) {spike_window} AS start_time",
            f"max(slot) {spike_window} + {SLOT_MILLIS} AS end_time",
            f"sum(failed) {spike_window} / sum(orders) {spike_window} AS failure_rate",
            f"sum(orders * base_rate) {spike_window} / sum(orders) {spike_window} AS usual_rate",
            f"sum(failed - orders * base_rate) {spike_window} AS excess",
        )
        .withColumns(
            {name: timestamp_from_millis(name) for name in ("start_time", "end_time")}
        )
    )


def _find_candidate_causes(spikes: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each spike's combinations of dimension values where ``failed`` exceeds ``expected``."""
    spike_segments = (
        spikes.selectExpr("*", f"explode(sequence(0L, {BASELINE_DAYS})) AS days_back")
        .withColumn("hour", expr(f"hour - days_back * {MILLIS_PER_DAY}"))
        .join(segments.filter("failed > 0"), "hour")
    )
    spike_cols = [*_SPIKE_COLUMNS, "excess"]
    subsets = [
        subset
        for size in range(1, len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    return (
        spike_segments.groupingSets(
            [[*spike_cols, *subset] for subset in subsets], *spike_cols, *DIMENSIONS
        )
        .agg(
            expr("sum(if(slot = spike_slot, failed, 0)) AS failed"),
            expr("sum(if(days_back > 0, failed * scale, 0)) AS expected"),
        )
        .filter("failed > expected")
    )
