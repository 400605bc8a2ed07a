"""Tests for models and detectors on synthetic traffic with known ground truth."""

import pytest

from airtally.models import outcomes
from airtally.models.forecast import forecast_hourly_orders
from airtally.models.load_shapes import LoadShapeClusters
from airtally.operators.spikes import DIMENSIONS, rank_spike_causes
from tests.builders import at, order, orders
from tests.compare import collect_sorted_rows


def make_orders_for_provinces(spark, *codes: str):
    return orders(spark, [order(provinceCode=code) for code in codes])


def test_saved_risk_model_separates_provinces_and_gives_unseen_province_intermediate_risk(
    spark, output
):
    failure_counts = {"1": 30, "3": 150}
    history = [
        order(ok=n >= failure_counts[code], provinceCode=code)
        for code in failure_counts
        for n in range(300)
    ]
    outcomes.train_failure_risk(orders(spark, history), output)
    scored_df = outcomes.with_failure_risk(
        make_orders_for_provinces(spark, "1", "2", "3"), output
    )
    low, unseen, high = (
        risk
        for _, risk in collect_sorted_rows(scored_df.select("province_code", "risk"))
    )
    assert (low, high) == pytest.approx((0.1, 0.5), abs=0.03) and low < unseen < high


def test_saved_duration_model_is_robust_to_clock_skew(spark, output):
    history = [order(ms=2000, provinceCode="1"), order(ms=8000, provinceCode="2")] * 200
    history += [
        order(ms=10**11, provinceCode="1"),
        order(ms=-5000, provinceCode="2"),
    ] * 20
    outcomes.train_duration(orders(spark, history), output)
    predictions_df = outcomes.with_predicted_duration(
        make_orders_for_provinces(spark, "1", "2"), output
    )
    predictions_by_code = dict(
        collect_sorted_rows(predictions_df.select("province_code", "predicted_ms"))
    )
    assert predictions_by_code == pytest.approx({"1": 2000, "2": 8000}, rel=0.05)


def test_forecast_follows_daily_seasonality_and_ignores_spikes_and_future_data(spark):
    baseline = [
        order(time=at(days=-day, hours=hour))
        for day in range(1, 15)
        for hour in [0] * 20 + [6] * 5
    ]
    spike = [order(time=at(days=-3, hours=6))] * 500
    holdout = [order()] * 300
    forecast_df = forecast_hourly_orders(
        orders(spark, baseline + spike + holdout), "20240311", days=1
    )
    counts_by_hour = {
        hour: (actual, predicted)
        for _, hour, actual, predicted in collect_sorted_rows(forecast_df)
    }
    assert len(counts_by_hour) == 24 and counts_by_hour["2024031100"] == (0, 0)
    assert counts_by_hour["2024031112"] == pytest.approx((300, 20), abs=1)
    assert counts_by_hour["2024031118"] == pytest.approx((0, 5), abs=1)


def test_forecast_downweights_older_orders(spark):
    def make_payloads(code: str, days_ago: range) -> list[str]:
        return [
            order(time=at(days=-age), provinceCode=code)
            for age in days_ago
            for _ in range(20)
        ]

    history = (
        make_payloads("steady", range(1, 60))
        + make_payloads("old", range(29, 60))
        + make_payloads("new", range(1, 32))
    )
    noon_df = forecast_hourly_orders(orders(spark, history), "20240311").filter(
        "hour = '2024031112'"
    )
    forecasts = dict(collect_sorted_rows(noon_df.select("province", "forecast")))
    assert (
        3
        < forecasts["old"]
        < 10
        < forecasts["new"]
        < forecasts["steady"]
        == pytest.approx(20, abs=1)
    )


def test_day_is_reassigned_to_nearest_cluster(spark, output):
    # Hour offsets from noon. Most of the last day's orders are after noon, but it is closer to the morning cluster.
    hours_by_day = [
        [-1] * 9,
        [-1] * 9,
        [5] * 9,
        [5] * 9,
        [5] * 9,
        [5] * 9,
        [-1] * 4 + [0, 1, 2, 3, 4],
    ]
    payloads = [
        order(time=at(days=day, hours=hour))
        for day, hours in enumerate(hours_by_day)
        for hour in hours
    ]
    model = LoadShapeClusters(spark, output)
    assignments_df = model.fit(orders(spark, payloads))
    assert [
        cluster
        for _, cluster in collect_sorted_rows(assignments_df.select("day", "cluster"))
    ] == [1, 1, 2, 2, 2, 2, 1]
    assert collect_sorted_rows(
        model.means.read().selectExpr("cluster", "members", "mean_shape[17]")
    ) == [(1, 3, 0), (2, 4, 1)]


def test_spike_is_attributed_to_root_cause_dimensions(spark):
    baseline = [
        order(time=at(days=-day), ok=n > 0, provinceCode=code, chargefee=fee)
        for day in range(8)
        for code in "12"
        for fee in ("10", "500")
        for n in range(10)
    ]
    spike = [
        order(time=at(minutes=minute), ok=False, provinceCode="2", chargefee="550")
        for minute in (14, 15)
    ] * 20
    causes_df = rank_spike_causes(orders(spark, baseline + spike), causes=1)
    assert collect_sorted_rows(
        causes_df.select("start_time", "end_time", *DIMENSIONS, "failed")
    ) == [(at(), at(minutes=30), "2", 500, None, None, 41)]
