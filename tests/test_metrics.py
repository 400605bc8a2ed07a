"""Tests for the core metrics on a single-day dataset small enough to verify by hand."""

from datetime import datetime

import pytest

from airtally.operators import rankings, totals
from airtally.operators.durations import clipped_baseline
from airtally.operators.messages import extract_orders_from_json
from airtally.operators.provinces import with_province
from tests.builders import (
    at,
    dictionary,
    order,
    orders,
    make_payment_payload,
    make_records_df,
)
from tests.compare import get_physical_plan, collect_sorted_rows

# Synthetic messages; the last three are intentionally invalid.
DAY_PAYLOADS = [
    order("1", at(seconds=13), ms=30_320, chargefee="1000"),
    order("1", at(seconds=13), ms=30_320, chargefee="1000"),
    order(
        "2",
        at(seconds=59),
        ms=-1499,
        ok=False,
        chargefee="500",
        serviceName="RECHARGENOTIFYREQ",
    ),
    order("3", at(hours=1), ms=999, chargefee=30.5, provinceCode=999),
    order(
        "4",
        datetime(2024, 3, 11, 23, 59, 59),
        ms=1900,
        chargefee="20",
        provinceCode="100",
    ),
    make_payment_payload(),
    "{bad",
    order("5", chargefee=None),
    order("6", requestId="2024"),
]


@pytest.fixture(params=["single orders", "minute rollup"])
def day(spark, request):
    """Return the day's orders at each grain the metrics accept: per order and per minute."""
    orders_df = extract_orders_from_json(make_records_df(spark, DAY_PAYLOADS))
    if request.param == "minute rollup":
        orders_df = totals.rollup_as_orders(totals.minute_rollup(orders_df))
    return with_province(orders_df, dictionary(spark, "311 North", "100 Capital"))


def test_daily_totals_count_duplicates_and_truncate_each_duration(day):
    assert collect_sorted_rows(totals.daily_totals(day)) == [
        ("20240311", 5, 4, 2050.5, 30 + 30 - 1 + 0 + 1)
    ]


def test_hourly_successes(day):
    assert collect_sorted_rows(totals.hourly_successes(day)) == [
        ("2024031112", 2, 2000),
        ("2024031113", 1, 30.5),
        ("2024031123", 1, 20),
    ]


def test_computes_all_six_counters(day):
    assert collect_sorted_rows(totals.compute_all_counters(day)) == [
        ("moneys", "20240311", 2050.5),
        ("s_orders", "20240311", 4),
        ("up_f_h_orders", "2024031112", 1),
        ("up_mint_orders", "202403111200", 3),
        ("up_mint_orders", "202403111300", 1),
        ("up_mint_orders", "202403112359", 1),
        ("up_orders", "20240311", 5),
        ("up_times", "20240311", 60),
    ]


def test_ranking_breaks_ties_by_name(day):
    assert collect_sorted_rows(
        rankings.top_province_days(totals.province_days(day))
    ) == [
        (1, "North", "20240311", 3, 2, 2 / 3),
        (2, "Capital", "20240311", 1, 1, 1),
        (3, "未知", "20240311", 1, 1, 1),
    ]


def test_amounts_sum_without_precision_loss(spark):
    fees = ["9999999999999999.99", "0.01", "-9999999999999999.99"] * 20
    (total,) = (
        totals.daily_totals(orders(spark, [order(chargefee=fee) for fee in fees]))
        .select("amount")
        .first()
    )
    assert str(total) == "0.20"


def test_baseline_keeps_duration_at_exactly_three_standard_deviations(spark):
    # With nine identical values, one outlier falls exactly on the threshold; with ten, it exceeds it.
    payloads = [
        order(ms=ms, provinceCode=str(inlier_count))
        for inlier_count in (9, 10)
        for ms in [7] * inlier_count + [10**12 + 1]
    ]
    baseline_df = clipped_baseline(orders(spark, payloads))
    assert collect_sorted_rows(baseline_df.select("province", "orders", "kept")) == [
        ("10", 11, 10),
        ("9", 10, 10),
    ]


def test_top_n_rankings_avoid_global_sort(spark):
    orders_df = orders(spark, DAY_PAYLOADS)
    assert "TakeOrderedAndProject" in get_physical_plan(
        rankings.top_provinces(orders_df)
    )
    assert "10, Partial" in get_physical_plan(rankings.top_provinces(orders_df, "day"))
