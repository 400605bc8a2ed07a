"""Tests for the column functions against Python's datetime and Decimal. Edge-case inputs are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, SparkSession

from airtally.functions import numbers, times
from tests.builders import make_df

EPOCH = datetime(1970, 1, 1)


def applied(spark: SparkSession, data_type: str, values: list, *exprs: Column) -> list:
    """Apply each expression to column ``x`` in order and return the resulting values."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    for expr in exprs:
        df = df.withColumn("x", expr)
    return df.toArrow()["x"].to_pylist()


def parse_timestamps(
    spark: SparkSession, texts: list[str | None]
) -> list[datetime | None]:
    exprs = (
        times.parse_time_digits("x"),
        times.millis_from_digits("x"),
        times.timestamp_from_millis("x"),
    )
    return applied(spark, "string", texts, *exprs)


def test_timestamp_validation_matches_python_datetime(spark):
    rng = random.Random(1)
    expected = {}
    for year in 0, 1, 1582, 1900, 1969, 2000, 2023, 2024, 9999:
        for month in range(14):
            for day in [*range(33), 39, 40]:
                random_time = [
                    rng.choice([0, 2, limit - 1, limit - 1, limit, 99])
                    for limit in (24, 60, 60)
                ]
                for hour, minute, second in random_time, (2, 30, 59):
                    text = f"{year:04d}{month:02d}{day:02d}{hour:02d}{minute:02d}{second:02d}999"
                    try:
                        expected[text] = datetime(
                            year, month, day, hour, minute, second, 999_000
                        )
                    except ValueError:
                        expected[text] = None
    assert parse_timestamps(spark, list(expected)) == list(expected.values())


def test_timestamp_requires_seventeen_ascii_digits_and_ignores_suffix(spark):
    valid = "20240311120000001"
    assert (
        parse_timestamps(spark, [valid, valid + "9" * 5000, valid + "\n充"])
        == [datetime(2024, 3, 11, 12, 0, 0, 1000)] * 3
    )
    invalid = [
        None,
        "",
        valid[:-1],
        f" {valid}",
        f"+{valid}",
        f"x\n{valid}",
        valid[:-1] + "１",
        valid[:-1] + " ",
    ]
    assert parse_timestamps(spark, invalid) == [None] * len(invalid)


def test_time_bucketing_ignores_time_zone_and_handles_pre_epoch_timestamps(spark):
    # The second timestamp does not exist in the session time zone (DST gap).
    timestamps = [
        EPOCH - timedelta(microseconds=1),
        datetime(2024, 3, 10, 2, 30, 19),
        datetime(1, 1, 1, 0, 0, 10),
    ]
    floored = [
        EPOCH - timedelta(seconds=10),
        datetime(2024, 3, 10, 2, 30, 10),
        timestamps[2],
    ]
    minute_buckets = ["196912312359", "202403100230", "000101010000"]
    assert (
        applied(spark, "timestamp_ntz", timestamps, times.floor_to_interval("x", 10))
        == floored
    )
    assert (
        applied(
            spark, "timestamp_ntz", timestamps, times.to_time_bucket("x", times.MINUTE)
        )
        == minute_buckets
    )
    assert applied(spark, "string", minute_buckets, times.bucket_start("x")) == [
        ts.replace(second=0) for ts in floored
    ]


def test_parse_amount_rounds_half_away_from_zero(spark):
    texts = [
        "5000",
        " 5000 ",
        "5e3",
        "+7.",
        ".125",
        "-0.005",
        "0.004",
        "2.675",
        "1E-2",
        "0" * 60 + "5",
        "1e+000001",
    ]
    texts += ["9999999999999999.994", "-9999999999999999.99", "0." + "9" * 500]
    expected = [
        Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) for text in texts
    ]
    assert applied(spark, "string", texts, numbers.parse_amount("x")) == expected


def test_parse_amount_underflows_to_zero_and_overflows_to_null(spark):
    texts = [
        "0e99",
        "0.0e999999999999",
        "1e-999999999999",
        "1e999999999999",
        "1e16",
        "9999999999999999.995",
    ]
    assert applied(spark, "string", texts, numbers.parse_amount("x")) == [
        0,
        0,
        0,
        None,
        None,
        None,
    ]


def test_parse_amount_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1,000",
        "1 0",
        "NaN",
        "Infinity",
        "0x10",
        "5d",
        "５",
        "5\t",
        "5\n",
    ]
    assert applied(spark, "string", texts, numbers.parse_amount("x")) == [None] * len(
        texts
    )


def test_percent_rounds_half_up_from_exact_fraction(spark):
    assert applied(spark, "bigint", [0, 1, 3, 16], numbers.percent("x", "16")) == [
        0,
        6.3,
        18.8,
        100,
    ]


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    assert applied(spark, "bigint", [0, 4, None], numbers.ratio("1", "x")) == [
        None,
        0.25,
        None,
    ]


def test_fee_band_truncates_to_leading_digit(spark):
    assert applied(
        spark, "double", [-5, 0.5, 9.99, 10, 34_700], numbers.fee_band("x")
    ) == [0, 0, 9, 10, 30_000]
