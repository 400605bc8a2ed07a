"""Plain Python checks for queries that have no exact SQL reference result.

Each check takes the query result and its data directory, and validates it against row-level data.
"""

import math
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from airtally.operators.spikes import DIMENSIONS
from airtally.plans.application import SUMMED_HOURLY_LOG_SQL, SUMMED_PROVINCE_LOG_SQL
from airtally.plans.predictions import FIRST_FORECAST_DAY, FIRST_SCORED_DAY
from airtally.plans.sql import statement
from tests.compare import assert_same_result, query_duckdb

# Minimum order counts for accuracy checks; on smaller samples, accuracy is mostly noise.
ENOUGH_FOR_A_MODEL = 2000
ENOUGH_FOR_A_FORECAST = 1000


def landed_orders(data_dir: str) -> pd.DataFrame:
    columns = """record_id, order_id, province, province_code, day, hour, succeeded, duration_ms,
        bussiness_rst, inter_fac_rst, fee::double AS fee, request_time"""
    return query_duckdb(
        data_dir, statement(f"SELECT {columns} FROM landed_orders")
    ).to_pandas()


def check_stream_province_day(result: pa.Table, data_dir: str) -> None:
    _check_aggregated_log(result, query_duckdb(data_dir, SUMMED_PROVINCE_LOG_SQL))


def check_stream_hourly_success_amount(result: pa.Table, data_dir: str) -> None:
    _check_aggregated_log(result, query_duckdb(data_dir, SUMMED_HOURLY_LOG_SQL))


def _check_aggregated_log(result: pa.Table, expected: pa.Table) -> None:
    assert_same_result(result.drop_columns("delta_rows"), expected)
    assert all(1 <= row["delta_rows"] <= row["orders"] for row in result.to_pylist())


def check_approx_distinct_orders(result: pa.Table, data_dir: str) -> None:
    ids = {
        key: set(group)
        for key, group in landed_orders(data_dir).groupby(["province", "day"]).order_id
    }
    rows = result.to_pylist()
    assert sorted((row["province"], row["day"]) for row in rows) == sorted(ids)
    for row in rows:
        week_ids = set().union(
            *(
                day_ids
                for (province, day), day_ids in ids.items()
                if province == row["province"]
                and 0 <= (_parse_date(row["day"]) - _parse_date(day)).days <= 6
            )
        )
        for estimate, exact in (
            row["day_ids"],
            len(ids[row["province"], row["day"]]),
        ), (row["week_ids"], len(week_ids)):
            assert estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def check_approx_duration_quantiles(result: pa.Table, data_dir: str) -> None:
    durations_by_hour = {
        hour: group.to_numpy()
        for hour, group in landed_orders(data_dir).groupby("hour").duration_ms
    }
    assert sorted(result["hour"].to_pylist()) == sorted(durations_by_hour)
    for row in result.to_pylist():
        durations = durations_by_hour[row["hour"]]
        assert row["orders"] == len(durations)
        assert (
            durations.min()
            <= row["p50_ms"]
            <= row["p90_ms"]
            <= row["p99_ms"]
            <= durations.max()
        )
        for percentile in 50, 90, 99:
            assert (
                durations < row[f"p{percentile}_ms"]
            ).mean() <= percentile / 100 + 0.005
            assert (
                durations <= row[f"p{percentile}_ms"]
            ).mean() >= percentile / 100 - 0.005


def check_approx_heavy_goods(result: pa.Table, data_dir: str) -> None:
    counts = (
        query_duckdb(data_dir, statement("SELECT goods FROM sales"))
        .to_pandas()
        .goods.value_counts()
    )
    total = counts.sum()
    heavy_hitters = result["goods"].to_pylist()
    assert len(heavy_hitters) == len(set(heavy_hitters))
    assert (
        set(counts[counts >= 0.01 * total].index)
        <= set(heavy_hitters)
        <= set(counts[counts >= 0.005 * total].index)
    )
    for row in result.to_pylist():
        assert row["total_lines"] == total
        assert abs(row["lines"] - counts[row["goods"]]) <= 0.005 * total


def check_duration_clipped_baseline(result: pa.Table, data_dir: str) -> None:
    durations = {
        name: group.tolist()
        for name, group in landed_orders(data_dir).groupby("province").duration_ms
    }
    assert sorted(result["province"].to_pylist()) == sorted(durations)
    for row in result.to_pylist():
        inliers, rounds = durations[row["province"]], 0
        while True:
            mean = Fraction(sum(inliers), len(inliers))
            variance = (
                Fraction(sum(ms * ms for ms in inliers), len(inliers)) - mean * mean
            )
            next_inliers = [ms for ms in inliers if (ms - mean) ** 2 <= 9 * variance]
            if rounds == 10 or len(next_inliers) == len(inliers):
                break
            inliers, rounds = next_inliers, rounds + 1
        assert (row["orders"], row["kept"], row["rounds"]) == (
            len(durations[row["province"]]),
            len(inliers),
            rounds,
        )
        assert (row["mean_ms"], row["stddev_ms"]) == pytest.approx(
            (float(mean), math.sqrt(variance)), rel=1e-12
        )


def check_province_load_clusters(result: pa.Table, data_dir: str) -> None:
    orders = landed_orders(data_dir)
    hourly_counts = {
        key: np.bincount(group.str[8:].astype(int), minlength=24)
        for key, group in orders.groupby(["province", "day"]).hour
    }
    result_df = result.to_pandas()
    keys = list(zip(result_df.province, result_df.day, strict=True))
    assert sorted(keys) == sorted(hourly_counts)
    if not keys:
        return
    counts = np.array([hourly_counts[key] for key in keys])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def centroid_distances(labels: np.ndarray) -> dict[int, np.ndarray]:
        return {
            label: ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for label in set(labels)
        }

    def within_cluster_distances(labels: np.ndarray) -> np.ndarray:
        return sum(
            distance * (labels == label)
            for label, distance in centroid_distances(labels).items()
        )

    clusters = result_df.cluster.to_numpy()
    assert result_df.orders.tolist() == counts.sum(axis=1).tolist()
    assert set(clusters) <= {0, 1, 2, 3}
    assert result_df.distance.to_numpy() == pytest.approx(
        within_cluster_distances(clusters), abs=1e-9
    )
    assert (
        np.min(list(centroid_distances(clusters).values()), axis=0)
        >= result_df.distance - 1e-9
    ).mean() >= 0.95
    assert (
        result_df.distance.sum()
        <= within_cluster_distances(
            counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
        ).sum()
        + 1e-9
    )


def check_failure_risk_model(result: pa.Table, data_dir: str) -> None:
    train, scored = _split_train_and_scored(result, data_dir)
    assert (scored.failed == 1 - scored.succeeded).all()
    assert scored.risk.between(0, 1).all()
    if min(len(train), len(scored)) >= ENOUGH_FOR_A_MODEL:
        failed = 1 - train.succeeded
        baseline_risk = scored.province_code.map(
            failed.groupby(train.province_code).mean()
        ).fillna(failed.mean())
        assert abs(scored.risk.mean() - failed.mean()) <= 0.05
        assert _area_under_roc(scored.risk, scored.failed) >= _area_under_roc(
            baseline_risk, scored.failed
        )


def duration_model(result: pa.Table, data_dir: str) -> None:
    train, scored = _split_train_and_scored(result, data_dir)
    assert (scored.actual_ms == scored.duration_ms).all()
    assert (np.isfinite(scored.predicted_ms) & (scored.predicted_ms >= 0)).all()
    if min(len(train), len(scored)) >= ENOUGH_FOR_A_MODEL:
        median_abs_error = (scored.predicted_ms - scored.actual_ms).abs().median()
        assert (
            median_abs_error
            <= 0.8 * (train.duration_ms.median() - scored.actual_ms).abs().median()
        )


def _split_train_and_scored(
    result: pa.Table, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    orders = landed_orders(data_dir).drop_duplicates("record_id")
    scored = orders[orders.day >= FIRST_SCORED_DAY]
    assert sorted(result["record_id"].to_pylist()) == sorted(scored.record_id)
    return orders[orders.day < FIRST_SCORED_DAY], scored.merge(
        result.to_pandas(), on="record_id"
    )


def _area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


def check_hourly_order_forecast(result: pa.Table, data_dir: str) -> None:
    orders = landed_orders(data_dir)
    counts = orders.groupby(["province", "hour"]).size().to_dict()
    hours = [
        _parse_date(FIRST_FORECAST_DAY) + timedelta(hours=offset)
        for offset in range(72)
    ]
    week_earlier = {
        f"{hour:%Y%m%d%H}": f"{hour - timedelta(7):%Y%m%d%H}" for hour in hours
    }
    result_df = result.to_pandas()
    keys = list(zip(result_df.province, result_df.hour, strict=True))
    provinces = orders[orders.day < FIRST_FORECAST_DAY].province.unique()
    assert sorted(keys) == sorted(
        (province, hour) for province in provinces for hour in week_earlier
    )
    assert result_df.actual.tolist() == [counts.get(key, 0) for key in keys]
    assert (np.isfinite(result_df.forecast) & (result_df.forecast >= 0)).all()
    if result_df.actual.sum() >= ENOUGH_FOR_A_FORECAST:
        baseline = np.array(
            [counts.get((province, week_earlier[hour]), 0) for province, hour in keys]
        )
        assert result_df.forecast.sum() == pytest.approx(
            result_df.actual.sum(), rel=0.25
        )
        assert (result_df.forecast - result_df.actual).abs().sum() <= 0.9 * (
            baseline - result_df.actual
        ).abs().sum()


def check_failure_spike_causes(result: pa.Table, data_dir: str) -> None:
    orders = landed_orders(data_dir)
    fee_digits = [str(int(max(fee, 0))) for fee in orders.fee]
    orders["fee_band"] = [
        int(digits[0].ljust(len(digits), "0")) for digits in fee_digits
    ]
    reported_slots = set()
    for row in result.to_pylist():
        orders["hit"] = orders.succeeded == 0
        for dimension in DIMENSIONS:
            if row[dimension] is not None:
                orders["hit"] &= orders[dimension] == row[dimension]
        slots = pd.date_range(
            row["start_time"], row["end_time"], freq="15min", inclusive="left"
        )
        reported_slots.update(slots)
        pairs = [_get_slot_and_baseline_orders(orders, slot) for slot in slots]
        spike_orders = pd.concat(current for current, _ in pairs)
        assert all(
            1 - current.succeeded.mean() >= 1.5 * (1 - baseline.succeeded.mean())
            for current, baseline in pairs
        )
        assert row["failure_rate"] == pytest.approx(1 - spike_orders.succeeded.mean())
        assert row["expected"] == pytest.approx(
            sum(len(current) * baseline.hit.mean() for current, baseline in pairs)
        )
        assert row["failed"] == spike_orders.hit.sum() > row["expected"]
    assert reported_slots == _find_spike_slots(orders)


def _find_spike_slots(orders: pd.DataFrame) -> set[datetime]:
    """Return the 15-minute slots with a statistically significant failure rate of at least 1.5x their baseline."""
    failure_times = orders.request_time[orders.succeeded == 0]
    failure_counts = Counter(
        ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0)
        for ts in failure_times
    )
    spikes = set()
    for slot in (slot for slot, count in failure_counts.items() if count >= 5):
        current, baseline = (
            1 - df.succeeded for df in _get_slot_and_baseline_orders(orders, slot)
        )
        if len(baseline):
            std_error = pd.concat([current, baseline]).std(ddof=0) * np.sqrt(
                1 / len(current) + 1 / len(baseline)
            )
            if (
                current.mean() >= 1.5 * baseline.mean()
                and current.mean() - baseline.mean() > 4 * std_error
            ):
                spikes.add(slot)
    return spikes


def _get_slot_and_baseline_orders(
    orders: pd.DataFrame, start: datetime
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the orders in a 15-minute slot and those in the same hour on the previous seven days."""
    in_slot = orders.request_time.between(
        start, start + timedelta(minutes=15), inclusive="left"
    )
    return (
        orders[in_slot],
        orders[
            orders.hour.isin(
                [f"{start - timedelta(days):%Y%m%d%H}" for days in range(1, 8)]
            )
        ],
    )


def _parse_date(day: str) -> datetime:
    return datetime(int(day[:4]), int(day[4:6]), int(day[6:]))
