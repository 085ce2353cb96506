"""Small synthetic tables covering edge cases that are rare in or missing from the sample data.

They include timestamps on window boundaries and with fractional seconds, negative and very large ids,
a skewed symbol with a third of the trades, and one record duplicated hundreds of times.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.support import at, append_to_table
from wickwork.schemas import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DAY = 86_400
VENUE_SYMBOLS = ["X:P", "Y:P", "Z:P", "X:Q:1", "Y:Q:1", ":P", "X:"]
SYMBOLS = [
    *VENUE_SYMBOLS,
    "",
    " ",
    "a",
    "A",
    "ZÖ",
    "ZÖ",
    "\U0001f71a",
    "\uffee",
    'Q"\\',
]
EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -0.0,
    -3.5,
    math.nan,
    math.inf,
    -math.inf,
    1e-7,
    1e12,
    999_999_999_999.5,
    0.1234565,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    EPOCH,
    EPOCH - timedelta(microseconds=1),
    EPOCH + timedelta(seconds=1),
    EPOCH - timedelta(days=400),
]
EDGE_CASE_JSON_VALUES = [
    None,
    True,
    "",
    "1.5",
    "-2e3",
    " 1",
    "1,5",
    "NaN",
    "1e999",
    [1],
    {"price": 1},
    0,
    -1,
    1e-7,
    2**70,
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "{",
    "[]",
    "{}",
    "null",
    "7",
    '"x"',
    "true",
    "{} x",
    "{}{}",
    "1,2",
    "{'a':1}",
    "<p>",
    '{"data":[1],',
]


def write_edge_case_tables(data_dir) -> str:
    rng = random.Random(7)
    records = _generate_records(rng)
    tables = {
        "trades": _trades(rng),
        "feed_frames": _generate_frames(rng),
        "feed_subscriptions": _generate_subscriptions(rng),
        "topic_records": records,
        "delivery_reports": _reports(rng, records),
        "consumer_commits": _generate_commits(rng, records),
        "topic_settings": [
            ("trades", 3, 1, 2**62, None),
            ("input", 0, 1, 2 * DAY * 1000, False),
            ("last", 2, 1, 3 * DAY * 1000, True),
            ("a b/c=%+", 5, 1, -1, True),
        ],
        "watchlist": [("X:P",), ("X:P",), (None,), ("",), ("Z\u00d6",), ("never",)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(3):
            append_to_table(data_dir, name, rows[file_index::3])
    return str(data_dir)


def write_empty_tables(data_dir) -> str:
    for name in TABLE_SCHEMAS:
        append_to_table(data_dir, name, [])
    return str(data_dir)


def _random_seconds(rng) -> float:
    """Return a random offset in seconds from the start time, clustered around hour and day boundaries."""
    boundary = rng.choice(
        [
            0,
            DAY,
            2 * DAY,
            3 * DAY,
            3600 * rng.randrange(-10, 70),
            3600 * rng.randrange(-10, 70),
        ]
    )
    step = rng.choice([1, 5, 5, 30, 60, 300, 900])
    return (
        boundary
        + step * rng.randint(-4, 4)
        + rng.choice([0, 0, 0, 0, 0.001, 0.25, -0.000001])
    )


def _maybe_edge_case(rng, default, edge_cases, rate=0.06):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _random_ids(rng, count) -> list[int]:
    return rng.sample(range(-(2**61), 2**61), count)


def _trades(rng) -> list[tuple]:
    rows = []
    for trade_id in _random_ids(rng, 6000):
        seconds = _maybe_edge_case(rng, _random_seconds(rng), [DAY + 5], 0.1)
        symbol = _maybe_edge_case(
            rng, "X:P" if rng.random() < 0.33 else rng.choice(SYMBOLS), [None], 0.02
        )
        trend = 100 * math.exp(
            0.2 * math.sin(seconds // 3600 * (1.7 if len(symbol or "") % 2 else 0.9))
        )
        price = _maybe_edge_case(
            rng,
            round(trend, 1) + rng.choice([0, 0, 0, 0.5, -0.5, 9]),
            EDGE_CASE_NUMBERS[:7],
        )
        volume = _maybe_edge_case(rng, rng.choice([1.0, 2.0, 0.25]), EDGE_CASE_NUMBERS)
        arrival_time = at(
            seconds
            + _maybe_edge_case(
                rng,
                1.5,
                [-60, -60.000001, -3000, 10, 10.000001, 14, 15, 700, DAY],
                0.25,
            )
        )
        rows.append(
            (
                trade_id,
                _maybe_edge_case(rng, at(seconds), EDGE_CASE_TIMESTAMPS, 0.02),
                price,
                symbol,
                volume,
                arrival_time,
            )
        )
    rows += [
        (index, at(index * 7), 5.0, "flat", 0.0, at(index * 7)) for index in range(200)
    ]
    rows += [
        (1000 + index, at(index), 1.0 + index, "rising", 1.0, at(index))
        for index in range(3)
    ]
    return rows


def _random_json_object(rng, fields: dict) -> dict:
    mutated = {
        name: _maybe_edge_case(rng, value, EDGE_CASE_JSON_VALUES, 0.04)
        for name, value in fields.items()
        if rng.random() > 0.03
    }
    return _maybe_edge_case(
        rng,
        mutated,
        [mutated | {"P": 1, "Price": 2, "x.y": {"p": 3}, "": None}, {}],
        0.05,
    )


def _serialize_with_random_format(rng, body: dict) -> str:
    format_options = rng.choice(
        [{}, {"indent": 1}, {"separators": (",", ":")}, {"separators": (",", ":")}]
    )
    return json.dumps(body, ensure_ascii=rng.random() < 0.2, **format_options)


def _generate_frames(rng) -> list[tuple]:
    edge_case_millis = [
        -1,
        -1000.5,
        0,
        253402300799999 * 2,
        -62135596800000,
        -62135596800001,
        1e300,
        "12",
    ]
    rows = []
    for frame_id in _random_ids(rng, 900):
        seconds = _random_seconds(rng)
        elements = []
        for _ in range(_maybe_edge_case(rng, rng.randint(1, 4), [0, 150], 0.02)):
            millis = _maybe_edge_case(
                rng,
                int(at(seconds).timestamp() * 1000) + rng.choice([0, 0, 0, 0, 999.5]),
                edge_case_millis,
                0.04,
            )
            fields = {
                "p": rng.choice([1, 2.5, 131072.01]),
                "s": rng.choice(SYMBOLS),
                "t": millis,
                "v": 3,
            }
            elements.append(
                _maybe_edge_case(
                    rng, _random_json_object(rng, fields), [None, 7, "x", [1]], 0.02
                )
            )
        body = {"data": _maybe_edge_case(rng, elements, [None, {"p": 1}, "[]"])}
        payload = _maybe_edge_case(
            rng, _serialize_with_random_format(rng, body), EDGE_CASE_PAYLOADS, 0.1
        )
        payload = _maybe_edge_case(
            rng, payload, [row[3] for row in rows[:3]] or [payload], 0.15
        )
        rows.append(
            (
                frame_id,
                1 if rng.random() < 0.4 else rng.randint(-2, 40),
                at(seconds),
                payload,
            )
        )
    return rows


def _generate_subscriptions(rng) -> list[tuple]:
    requests = (
        json.dumps(
            _random_json_object(
                rng, {"type": "subscribe", "symbol": rng.choice(SYMBOLS)}
            )
        )
        for _ in range(200)
    )
    return [
        (
            rng.randint(0, 45),
            at(_random_seconds(rng)),
            _maybe_edge_case(rng, request, EDGE_CASE_PAYLOADS),
        )
        for request in requests
    ]


def _generate_records(rng) -> list[tuple]:
    edge_case_times = [
        "2024-02-30T10:00:00",
        "2024-02-28 10:00:00",
        "2024-02-28T10:00:00Z",
        "1969-12-31T23:59:59",
        "1970-01-01T00:00:00",
    ]
    rows = []
    for topic, num_partitions in {
        "trades": 3,
        "input": 3,
        "last": 2,
        "a b/c=%+": 1,
        "unlisted": 1,
    }.items():
        for partition in range(num_partitions):
            offset = rng.choice([-70, 0, 2**40])
            for _ in range(250):
                offset += _maybe_edge_case(rng, 1, [2, 63, 64, 2**33])
                seconds = _random_seconds(rng)
                symbol = rng.choice(SYMBOLS)
                ts = _maybe_edge_case(
                    rng,
                    f"{at(seconds // 3600 * 3600):%Y-%m-%dT%H:%M:%S}",
                    edge_case_times,
                )
                price = rng.choice([1.5, "1.50", 2, "2", 131072.01])
                body = _random_json_object(
                    rng,
                    {
                        "price": price,
                        "currency": symbol,
                        "ts": ts,
                        "volume": rng.choice([1, "3"]),
                    },
                )
                payload = _maybe_edge_case(
                    rng,
                    _serialize_with_random_format(rng, body),
                    EDGE_CASE_PAYLOADS,
                    0.1,
                )
                value = _maybe_edge_case(
                    rng,
                    None if payload is None else payload.encode(),
                    [None, b"\xff{}", b'{"currency":"\xd6"}'],
                )
                key = _maybe_edge_case(
                    rng, symbol.encode(), [None, None, None, b"", b"\xff", b"\x00"], 0.3
                )
                rows.append(
                    (
                        key,
                        value,
                        topic,
                        partition,
                        offset,
                        _maybe_edge_case(rng, at(seconds), [EPOCH], 0.01),
                        0,
                    )
                )
    return rows + rng.sample(rows, 100) + rows[5:6] * 400


def _reports(rng, records) -> list[tuple]:
    rows = []
    reported_records = [record for record in records[:1500] * 2 if rng.random() < 0.45]
    for report_id, (_, _, topic, partition, offset, timestamp, _) in zip(
        _random_ids(rng, len(reported_records)), reported_records
    ):
        reported_at = timestamp + timedelta(
            seconds=rng.choice([0, 0.0159, 60, 60.000001, -0.000001, 400])
        )
        partition_offset = _maybe_edge_case(
            rng,
            (partition, offset),
            [(None, offset), (partition, None), (-1, 5), (partition, offset + 1)],
            0.1,
        )
        rows.append(
            (
                report_id,
                reported_at,
                topic,
                *partition_offset,
                _maybe_edge_case(
                    rng, None, ["", "late", "Late", "\U0001f71a", "\uffee"], 0.2
                ),
            )
        )
    return rows + rng.sample(rows, 50)


def _generate_commits(rng, records) -> list[tuple]:
    rows = [("idle", "input", 9, None, at(0)), ("idle", "gone", 0, 1, at(0))]
    for _, _, topic, partition, offset, _, _ in rng.sample(records, 60):
        if (topic, partition) != ("input", 2):
            committed_offset = _maybe_edge_case(rng, offset, [None, 2**50], 0.2)
            rows.append(
                (
                    rng.choice(["printer", "printer", "auditor"]),
                    topic,
                    partition,
                    committed_offset,
                    at(rng.randint(0, 2)),
                )
            )
    return rows + rows[:5]
