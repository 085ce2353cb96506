"""Compare message decoding with Python's JSON parser on synthetic, deliberately corrupted messages."""

import json
import math
import random
import re
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import at, make_record, rows, table, trade
from wickwork.operators import messages
from wickwork.schemas import TRADE_JSON_FIELDS

NUMBERS = [
    "1",
    "-0.5",
    "1.50",
    "1e-05",
    "2E+3",
    "0",
    "123456789012345678901234567890.5",
    "01",
    "1.",
    "-",
    "NaN",
]
STRINGS = [
    '""',
    '" "',
    '"A"',
    '"null"',
    '"a, b}"',
    '"Q\\"L\\\\"',
    '"\\u00d6"',
    '"Ö株"',
    '"\\"ts\\":"',
    '"ts"',
]
QUOTED_NUMBERS = ['"1.5"', '"-2e3"', '"1,5"', '"1\\n"']
TIMES = [
    '"2024-02-28T00:00:01"',
    '"2024-02-30T00:00:01"',
    '"2024-02-28T00:00:0\\u0031"',
]
VALUES = [
    *NUMBERS,
    *STRINGS,
    *QUOTED_NUMBERS,
    *TIMES,
    "null",
    "true",
    "[1]",
    '{"price":2}',
]
DEFAULT_FIELDS = {
    "price": "12.5",
    "currency": '"A"',
    "ts": '"2024-02-28T00:00:01"',
    "volume": "3",
}
INVALID_JSON = object()


@pytest.fixture(scope="module")
def values() -> list[bytes | None]:
    rng = random.Random(3)
    payloads = [
        None,
        b"",
        b" ",
        b"\xff",
        b"\xed\xa0\x80",
        b'"\xc0\xaf"',
        b"\xef\xbb\xbf{}",
        b" 7 ",
        b"\n\t[1,\r\n2]",
        b"false",
    ]
    for _ in range(4000):
        fields = [
            (name, rng.choice(VALUES) if rng.random() < 0.3 else default)
            for name, default in DEFAULT_FIELDS.items()
        ]
        if rng.random() < 0.3:
            fields = rng.choices(
                [*fields, ("Price", "9"), ("price", "8")], k=rng.randint(0, 6)
            )
        whitespace = rng.choice(["", " ", " ", "\n "])
        text = (
            "{"
            + f",{whitespace}".join(
                f'"{name}":{whitespace}{value}' for name, value in fields
            )
            + "}"
        )
        if rng.random() < 0.2:
            pos = rng.randint(0, len(text))
            noise = rng.choice(["", '"', "}", "]", ",", "\n", " ", "0", "\\"])
            text = text[:pos] + noise + text[pos + rng.randint(0, 1) :]
        payloads.append(text.encode())
    return payloads


@pytest.fixture(scope="module")
def records(spark, values):
    return table(
        spark,
        "topic_records",
        [make_record(offset, value) for offset, value in enumerate(values)],
    )


def parse(value: bytes | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            value.decode(), parse_constant=reject_constant, parse_int=float
        )
    except (AttributeError, ValueError):
        return INVALID_JSON


def expected_field_value(name: str, value, coerce: bool):
    if name == "currency":
        return value if isinstance(value, str) else None
    if name == "ts":
        try:
            timestamp = datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
        except (TypeError, ValueError):
            return None
        return (
            timestamp.replace(tzinfo=timezone.utc)
            if timestamp.isoformat() == value
            else None
        )
    if (
        coerce
        and isinstance(value, str)
        and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value)
    ):
        value = float(value)
    return value if isinstance(value, float) and math.isfinite(value) else None


def decoded(value: bytes | None, coerce: bool) -> tuple:
    document = parse(value)
    if not isinstance(document, dict):
        is_utf8 = value is not None and value.decode(errors="ignore").encode() == value
        return (
            "no_value" if value is None else "malformed" if is_utf8 else "bad_utf8",
            None,
            None,
            None,
            None,
        )
    fields = [
        expected_field_value(name, document.get(name), coerce)
        for name in TRADE_JSON_FIELDS
    ]
    has_bad_field = any(
        field is None and document.get(name) is not None
        for name, field in zip(TRADE_JSON_FIELDS, fields)
    )
    return "bad_field" if has_bad_field else "ok", *fields


def collect_ordered_by_offset(df, *columns) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(rows(df, "record_offset", *columns), key=lambda row: row[0])
    ]


def test_generated_messages_cover_both_decoder_paths(records):
    plain_count = records.filter(
        col("record_value").cast("string").rlike(messages.PLAIN_MESSAGE_PATTERN)
    ).count()
    assert 1000 < plain_count < 3000


@pytest.mark.parametrize("coerce", [False, True])
def test_typed_decoding(records, values, coerce):
    results = collect_ordered_by_offset(
        messages.decode_trades(records, coerce=coerce), "status", *TRADE_JSON_FIELDS
    )
    for value, actual in zip(values, results, strict=True):
        assert actual == decoded(value, coerce), value


def test_string_decoding(records, values):
    for value, texts in zip(
        values,
        collect_ordered_by_offset(messages.decode_texts(records), *TRADE_JSON_FIELDS),
        strict=True,
    ):
        document = parse(value)
        for name, text in zip(TRADE_JSON_FIELDS, texts):
            expected = document.get(name) if isinstance(document, dict) else None
            assert (
                text
                if expected is None or isinstance(expected, str)
                else parse(text.encode())
            ) == expected, value


def test_schemaless_decoding(records, values):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }
    results = collect_ordered_by_offset(
        messages.decode_any(records), "json_type", "json"
    )
    for value, (json_type, line) in zip(values, results, strict=True):
        document = parse(value)
        assert json_type == type_names.get(type(document)), value
        if document is INVALID_JSON:
            assert line is None
        else:
            assert parse(line.encode()) == document and not re.search("[\r\n]", line)


def test_encoding_preserves_field_order_and_writes_nulls(spark):
    trades = table(
        spark,
        "trades",
        [trade(1, 1.999, 2.5, 'Q"', 3.0), (2, None, math.nan, None, math.inf, at(0))],
    )
    encoded = messages.encode_trades(trades).withColumnRenamed(
        "trade_id", "record_offset"
    )
    assert collect_ordered_by_offset(encoded, "record_key", "record_value") == [
        (
            b'Q"',
            b'{"price":2.5,"currency":"Q\\"","ts":"2024-02-28T00:00:01","volume":3.0}',
        ),
        (None, b'{"price":null,"currency":null,"ts":null,"volume":null}'),
    ]
    assert rows(messages.encode_trades(trades, keyed=False), "record_key") == [
        (None,),
        (None,),
    ]


numbers = st.none() | st.floats(allow_nan=False, allow_infinity=False)
trade_fields = st.tuples(
    st.integers(-(10**9), 10**9), numbers, st.none() | st.text(), numbers
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(trade_fields, min_size=40, max_size=60))
def test_encoded_and_relayed_trades_round_trip(spark, fields):
    trades = table(
        spark,
        "trades",
        [
            (index, at(seconds), *rest, at(0))
            for index, (seconds, *rest) in enumerate(fields)
        ],
    )
    encoded = messages.encode_trades(trades)
    relayed = messages.encode_texts(
        messages.decode_texts(encoded).drop("record_key", "record_value")
    )
    expected = rows(trades, "trade_id", *TRADE_JSON_FIELDS)
    assert (
        rows(messages.decode_trades(encoded), "trade_id", *TRADE_JSON_FIELDS)
        == expected
    )
    assert (
        rows(
            messages.decode_trades(relayed, coerce=True), "trade_id", *TRADE_JSON_FIELDS
        )
        == expected
    )
