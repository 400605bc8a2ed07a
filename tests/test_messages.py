"""Tests for message parsing and validation. All payloads, valid or corrupted, are synthetic."""

import json
import random
from collections import Counter
from decimal import Decimal

from airtally.operators import messages, totals
from airtally.operators.json_objects import profile_fields
from airtally.sources.tables import read_table
from tests.builders import make_df, order, make_payment_payload, make_records_df
from tests.compare import get_physical_plan, collect_sorted_rows


def column(spark, payloads: list[str | None], column_name: str) -> list:
    validated_df = messages.validate_messages(
        messages.parse_messages(make_records_df(spark, payloads))
    )
    return [
        value
        for _, value in collect_sorted_rows(
            validated_df.select("record_offset", column_name)
        )
    ]


def is_single_json_object(payload: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(payload, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def generate_corrupted_payloads() -> list[str]:
    rng = random.Random(2)
    seed_payloads = [
        '{"orderId":"1","a":{"b":[1,-2.5e3,null,true]},"c":"x\\"}\\u0041"}',
        " { } ",
        '{"orderId":"x","b":"c"}',
    ]
    tokens = [
        "",
        "",
        " ",
        "\n",
        "\t",
        "\x00",
        "\x0b",
        "\xa0",
        "NaN",
        "{}",
        *"{}[]\",:\\'0/#",
    ]
    payloads = []
    for _ in range(6000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.randrange(3) :]
            )
        payloads.append(payload)
    return payloads


def test_is_object_matches_strict_parser_on_corrupted_payloads(spark):
    payloads = generate_corrupted_payloads()
    actual = column(spark, payloads, "is_object")
    assert [
        payload
        for payload, is_object in zip(payloads, actual, strict=True)
        if is_object != is_single_json_object(payload)
    ] == []


def test_field_profile_matches_strict_parser_on_corrupted_payloads(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    payloads = generate_corrupted_payloads()
    objects = [
        json.loads(payload) for payload in payloads if is_single_json_object(payload)
    ]
    expected = Counter(
        (key, json_types.get(type(value), "null"))
        for obj in objects
        for key, value in obj.items()
    )
    profile_df = profile_fields(
        make_df(
            spark,
            "file_name string, line_text string",
            [("a.json", payload) for payload in payloads],
        )
    )
    assert collect_sorted_rows(
        profile_df.select("field", "json_type", "lines", "share")
    ) == sorted(
        (*field, line_count, line_count / len(objects))
        for field, line_count in expected.items()
    )


def test_json_values_of_any_type_are_parsed_as_strings(spark):
    cases = {
        '"  a\\u0041\\n"': "  aA\n",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "9" * 2000: "9" * 2000,
        "30.5": "30.5",
        "true": "true",
        "null": None,
        '{ "a" : [1, 2] }': '{"a":[1,2]}',
    }
    assert column(
        spark, [f'{{"orderId": {value}}}' for value in cases], "order_id"
    ) == list(cases.values())


def test_unquoted_decimals_keep_full_precision(spark):
    fees = {
        "1234567890123456.78": Decimal("1234567890123456.78"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "0.00499999999999999999": Decimal("0.00"),
        "1e400": None,
    }
    payloads = [order(chargefee="?").replace('"?"', literal) for literal in fees]
    assert column(spark, payloads, "chargefee") == list(fees)
    assert column(spark, payloads, "fee") == list(fees.values())
    assert column(spark, [r'{"\u0063harge\u0066ee": 1e400}'], "chargefee") == ["1e400"]
    assert (
        column(
            spark, [r'{"\u006FrderId": 1e400}', r'{"\u006frderId": 1e400}'], "order_id"
        )
        == ["1e400"] * 2
    )
    malformed = [
        '{"chargefee": 01234567890123456.78}',
        '{"chargefee": 1234567890123456.}',
    ]
    assert column(spark, malformed, "is_object") == [False, False]


def test_parser_uses_last_case_sensitive_top_level_key(spark):
    payloads = [
        '{"orderId":"1","orderId":"2"}',
        '{"OrderId":"1"}',
        '{"a":{"orderId":"1"}}',
        '{"\\u006frderId":"1"}',
    ]
    assert column(spark, payloads, "order_id") == ["2", None, None, "1"]


def test_validation_reports_first_matching_reason(spark):
    cases = {
        None: "bad_json",
        order() + order(): "bad_json",
        "{}": "missing_field",
        order(provinceCode=None, requestId="2024"): "missing_field",
        order(requestId="", chargefee="x"): "bad_time",
        order(receiveNotifyTime="20240230120000000"): "bad_time",
        order(chargefee=""): "bad_amount",
        order(orderId="", serviceName="RECHARGENOTIFYREQ"): "order",
        order(serviceName="reChargeNotifyReq ", chargefee=None): "other_service",
        '{"serviceName": ""}': "other_service",
    }
    assert column(spark, list(cases), "verdict") == list(cases.values())


def test_extracts_orders_with_large_payloads_or_escaped_keys(spark):
    large_payload = '{"note": "' + "x" * 3_000_000 + '", ' + order("long")[1:]
    escaped_payload = order("escaped").replace(
        "receiveNotifyTime", "receive\\u004eotifyTime"
    )
    orders_df = messages.extract_orders_from_json(
        make_records_df(spark, [large_payload, escaped_payload, make_payment_payload()])
    )
    assert collect_sorted_rows(orders_df.select("order_id")) == [
        ("escaped",),
        ("long",),
    ]


def test_payload_is_parsed_once_regardless_of_downstream_filters(spark, sample_data):
    orders_df = messages.extract_orders_from_json(
        read_table(spark, sample_data, "topic_records")
    )
    plan = get_physical_plan(
        orders_df.filter("secs > 1 AND fee > 2 AND province_code = '311'").select(
            "amount", "request_time"
        )
    )
    assert plan.count("from_json(") == 1
    assert plan.count("try_cast(chargefee") == 1


def test_notifications_are_pruned_at_scan_and_shuffled_once(spark, sample_data):
    plan = get_physical_plan(
        totals.daily_totals(
            messages.extract_orders_from_fields(
                read_table(spark, sample_data, "notifications")
            )
        )
    )
    assert "IsNotNull(service_name)" in plan
    assert "ret_msg" not in plan and "arrived_at" not in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
