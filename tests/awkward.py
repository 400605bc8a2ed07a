"""Generate a small synthetic dataset that covers the edge cases of the input formats.

The data is skewed: a third of the messages share an order id and a province. Timestamps fall on and around
minute, slot, deadline, midnight and daylight-saving boundaries. Payloads are deliberately corrupted.
Each table is split across three files, with rows in arbitrary order.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from airtally.operators.messages import MESSAGE_FIELDS
from tests.builders import format_compact_timestamp, write_tables

START_TIMES = [
    datetime(2024, 2, 28, 23, 50),
    datetime(2024, 3, 3, 1, 50),
    datetime(2024, 3, 9, 23, 50),
    datetime(2024, 3, 10, 1, 50),
]
EXTREME_TIMESTAMPS = [
    datetime(1, 1, 2),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59),
    datetime(9999, 12, 29),
]
DURATIONS_MS = [
    -1999,
    -1,
    0,
    1,
    999,
    30_000,
    60_000,
    300_000,
    900_000,
    900_001,
    86_400_000,
    86_400_001,
]
LAGS_MS = [
    0,
    0,
    0,
    1,
    -1,
    60_000,
    60_001,
    300_000,
    600_000,
    600_001,
    3_600_000,
    86_400_000,
    700_000_000,
]

EDGE_CASE_VALUES = {
    "serviceName": [
        None,
        "",
        "RECHARGENOTIFYREQ",
        "reChargeNotifyReq ",
        "PAYREQ",
        "heartbeat",
    ],
    "orderId": [None, "", " 1", "\U0001f600", "～"],
    "bussinessRst": [None, "", "0", "0000 "],
    "chargefee": [
        None,
        "",
        " 50 ",
        "5e1",
        "-10",
        "0",
        ".125",
        "-0.005",
        "1,0",
        "NaN",
        "1e16",
        "５",
        "5\t",
        "+7.",
    ],
    "interFacRst": [None, "", "0502"],
    "provinceCode": [None, "", "0311", " 311", "311 ", "+311", "311.0", "n/a"],
    "requestId": [
        None,
        "",
        "2024",
        "20240230000000000",
        "20240228240000000",
        "00000101000000000",
        "20240228235960000",
    ],
    "receiveNotifyTime": [
        None,
        "",
        "2024022823595",
        "20241301000000000",
        "٢" * 17,
        "00010101000000000",
    ],
}

MALFORMED_PAYLOADS = [
    "",
    " \t",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    "{bad",
    "{'orderId': '1'}",
    '{"a": NaN}',
    '{"a": 1,}',
]
EXTRA_KEYS = [
    {"relay": {"serviceName": "edge", "hops": [1, 2]}},
    {"ChargeFee": 1.5, "cached": True},
    {"zone": 1, "note": 'say "hi" \\ \n系'},
    {"zone": "", "": None, 'a"b.c': [], "é": -1},
]

PROVINCE_LINES = [
    "311 Old",
    "100 Shared",
    "200\tShared",
    "",
    "902",
    "311 Hot third",
    "400  Spaced",
    " NoCode",
    "500 \U0001f600",
    "600 ～",
    "700 O'Quote",
    "800 未知",
    *[f"{code} P{code}" for code in range(10, 20)],
]
PROVINCE_CODES = [
    "100",
    "200",
    "400",
    "500",
    "600",
    "700",
    "800",
    "902",
    *map(str, range(10, 19)),
]
PARTITIONS = [("top-ups", 0)] * 3 + [
    ("top-ups", 1),
    ("top-ups", 10),
    ("top-ups-1", 0),
    ("充值", 2),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    landed = [
        (record_id, arrived_at, *map(fields.get, MESSAGE_FIELDS), None)
        for record_id, (arrived_at, fields) in enumerate(_generate_messages(rng, 1500))
    ]
    streamed = sorted(
        (
            (arrived_at, _serialize_with_noise(rng, fields))
            for arrived_at, fields in _generate_messages(rng, 1200)
        )
    )
    topic_records = _generate_topic_records(rng, [*streamed, (START_TIMES[0], None)])
    archived = [
        payload.replace('"20"', rng.choice(['"20"', '"21"']))
        for _, payload in rng.choices(streamed, k=1200)
    ]
    days = ["20240228", "20240229", "20240310", "20241301", "2024", ""]
    return write_tables(
        folder,
        files=3,
        notifications=landed + rng.choices(landed, k=100),
        topic_records=topic_records,
        archive_lines=_assign_lines_to_files(rng, archived + MALFORMED_PAYLOADS),
        goods_log=_assign_lines_to_files(rng, _generate_sales_lines(rng, 900)),
        province_lines=list(enumerate(PROVINCE_LINES))[::-1],
        province_versions=_generate_dictionary_snapshots(topic_records),
        saved_offsets=_generate_saved_offsets(rng, topic_records),
        stored_counters=[
            (name, day + suffix, float(rng.randrange(4)))
            for day in days
            for name, suffixes in [
                *[
                    (name, [""])
                    for name in (
                        "up_orders",
                        "s_orders",
                        "moneys",
                        "up_times",
                        "retired",
                    )
                ],
                ("up_mint_orders", ["2359", "0000", "0150", "/../x"]),
                ("up_f_h_orders", ["01", "23"]),
            ]
            for suffix in suffixes
            if rng.random() < 0.8
        ],
        goods_counters=[("hot", 0.125), ("", -3.0), ("gone", 1e15)],
        province_deltas=[
            (
                rng.choice(["Hot", "Hot ", "hot", "", "O'Quote", "\U0001f600", "～"]),
                5 * rng.randrange(3),
                rng.randrange(2),
                rng.choice(days),
            )
            for _ in range(150)
        ],
        hourly_deltas=[
            (rng.choice(days) + "23", rng.randrange(3), rng.randrange(-8, 80) / 8)
            for _ in range(40)
        ],
    )


def _generate_messages(rng: random.Random, count: int) -> list[tuple[datetime, dict]]:
    messages = []
    for _ in range(count):
        is_hot_key = rng.random() < 1 / 3
        sent_at = rng.choice(START_TIMES)
        sent_at += timedelta(
            minutes=rng.randrange(25), milliseconds=rng.choice([0, 0, 1, -1])
        )
        request_time = (
            rng.choice(EXTREME_TIMESTAMPS) if rng.random() < 0.03 else sent_at
        )
        duration_ms = (
            rng.choice(DURATIONS_MS) if rng.random() < 0.5 else rng.randrange(200_000)
        )
        fields = {
            "serviceName": "payReq" if rng.random() < 0.3 else "reChargeNotifyReq",
            "orderId": "hot" if is_hot_key else str(rng.randrange(300)),
            "bussinessRst": rng.choice(["0000", "0000", "0001", "9990"]),
            "chargefee": rng.choice(["10", "20", "30", "50", "100.5", "500"]),
            "interFacRst": "0000",
            "provinceCode": "311" if is_hot_key else rng.choice(PROVINCE_CODES),
            "requestId": format_compact_timestamp(request_time)
            + rng.choice(["", "a", "b", "c", "d", "e", "\U0001f600", "～"]),
            "receiveNotifyTime": format_compact_timestamp(
                request_time + timedelta(milliseconds=duration_ms)
            ),
        }
        if messages and rng.random() < 0.15:
            fields = dict(rng.choice(messages)[1])
        if rng.random() < 0.3:
            key = rng.choice(list(EDGE_CASE_VALUES))
            fields[key] = rng.choice(EDGE_CASE_VALUES[key])
        messages.append((sent_at + timedelta(milliseconds=rng.choice(LAGS_MS)), fields))
    return messages


def _serialize_with_noise(rng: random.Random, fields: dict) -> str:
    extra_fields = rng.choice(EXTRA_KEYS) if rng.random() < 0.2 else {}
    payload = json.dumps(fields | extra_fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.8:
        return payload
    return rng.choice(
        [
            rng.choice(MALFORMED_PAYLOADS),
            payload[: rng.randrange(len(payload))],
            payload + payload,
            f"{payload},{payload}",
            f"[{payload}]",
            f" {payload}\t",
            payload.replace('"311"', "311").replace('"100.5"', "100.5"),
            payload.replace("reCharge", "re\\u0043harge").replace(
                "orderId", "\\u006frderId"
            ),
            '{"chargefee": 1, "zone": {"a": 1, "a": 2}, ' + payload[1:],
            payload[:-1] + ', "provinceCode": null}',
        ]
    )


def _generate_topic_records(
    rng: random.Random, arrivals: list[tuple[datetime, str | None]]
) -> list[tuple]:
    offsets = {partition: rng.randrange(2**33) for partition in PARTITIONS}
    rows = []
    for arrived_at, payload in arrivals:
        partition = rng.choice(PARTITIONS)
        offsets[partition] += rng.choice([1] * 30 + [2, 50, 2**18, 2**20])
        rows.append((*partition, offsets[partition], arrived_at, payload))
    rng.shuffle(rows)
    return rows


def _generate_saved_offsets(
    rng: random.Random, topic_records: list[tuple]
) -> list[tuple]:
    malformed_names = [
        "",
        "-0",
        "top-ups-",
        "top-ups-00",
        "top-ups-x",
        "top-ups--1",
        "top-ups-0\n",
        "a-" + "1" * 19,
    ]
    saved_offsets = {("metrics", name): 5 for name in [*malformed_names, "retired-3"]}
    for group in ("metrics", "Metrics", "audit", "billing", "spare"):
        for topic, partition_no, offset, *_ in rng.sample(topic_records, 5):
            saved_offsets[group, f"{topic}-{partition_no}"] = offset + rng.choice(
                [-1, 0, 0, 1]
            )
    saved_offsets |= {
        ("metrics", "top-ups-10"): 2**40,
        ("audit", "top-ups-10"): -1,
        ("idle", "retired-3"): 0,
    }
    return [(*key, offset) for key, offset in saved_offsets.items()]


def _generate_dictionary_snapshots(topic_records: list[tuple]) -> list[tuple]:
    """Generate snapshots, including some at exact record arrival times, an empty one and one after the last record."""
    arrival_times = sorted(arrived_at for *_, arrived_at, _ in topic_records)
    snapshots = {
        arrival_times[len(arrival_times) // 4]: [*PROVINCE_LINES, "311 Renamed"],
        arrival_times[len(arrival_times) // 2]: [""],
        arrival_times[len(arrival_times) // 2]
        + timedelta(hours=3): PROVINCE_LINES[::-1],
        arrival_times[-1] + timedelta(seconds=1): ["311 Never"],
    }
    return [
        (saved_at, *line)
        for saved_at, lines in snapshots.items()
        for line in enumerate(lines)
    ]


def _generate_sales_lines(rng: random.Random, count: int) -> list[str]:
    lines = [
        "",
        "a b c d",
        "a b  1 5",
        "a\tb\tc\t1\t5",
        "a  b c 2 9",
        "a b c 1 5 more tokens",
    ]
    for _ in range(count):
        goods = rng.choice(
            ["hot", rng.choice(["Hot", "\U0001f600", "～"]), f"g{rng.randrange(200)}"]
        )
        amount = rng.choice(
            ["10", "10", "0.1", "2.675", rng.choice(EDGE_CASE_VALUES["chargefee"][1:])]
        )
        lines.append(f"buyer 20240311 {goods} 1 {amount}")
    return lines


def _assign_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    return [
        (rng.choice(["b.log", "b.log", "\U0001f600.log", "～.log"]), *line)
        for line in enumerate(lines)
    ]
