"""Tests for feed parsing on synthetic frames, many of which are deliberately malformed."""

import json
from datetime import datetime, timezone

import pytest

from tests.support import at, element, frame, rows, table
from wickwork.functions.times import EPOCH
from wickwork.operators import feed
from wickwork.sources.frames import read_frames

T = int(at(0).timestamp() * 1000)
VALID_TRADE_JSON = f'{{"p":1,"s":"A","t":{T},"v":2}}'
EXPECTED_TRADE = (1.0, "A", at(0), 2.0)

# Each case is (frame, lenient trades, lenient rejects), followed by the strict trades and rejects if they differ.
CASES = {
    "fraction is cut": (
        f'{{"data":[{{"p":1,"s":"A","t":{T + 999.9},"v":2,"x":[]}}]}}',
        [EXPECTED_TRADE],
        [],
    ),
    "before the epoch": (
        '{"data":[{"p":1,"s":"A","t":-1,"v":2}]}',
        [(1.0, "A", datetime(1969, 12, 31, 23, 59, 59, 0, timezone.utc), 2.0)],
        [],
    ),
    "last instant": (
        '{"data":[{"p":1,"s":"A","t":253402300799999,"v":2}]}',
        [(1.0, "A", datetime(9999, 12, 31, 23, 59, 59, 0, timezone.utc), 2.0)],
        [],
    ),
    "ping": ('{"type":"ping"}', [], []),
    "empty array": ('{"data":[]}', [], []),
    "bare array": (f"[{VALID_TRADE_JSON}]", [], []),
    "names are case-sensitive": (f'{{"Data":[{VALID_TRADE_JSON}]}}', [], []),
    "null data": ('{"data":null}', [], [], [], ["data_not_array"]),
    "object data": (f'{{"data":{VALID_TRADE_JSON}}}', [], [], [], ["data_not_array"]),
    "absent members": (
        '{"data":[{"P":5}]}',
        [(0.0, "", EPOCH, 0.0)],
        [],
        [],
        ["missing_member"],
    ),
    "null members": (
        f'{{"data":[{{"p":null,"s":null,"t":{T},"v":null}}]}}',
        [(None, None, at(0), None)],
        [],
    ),
    "wrong types": (
        f'{{"data":[{{"p":"1","s":7,"t":{T},"v":true}}]}}',
        [(None, None, at(0), None)],
        [],
    ),
    "last of a repeated name": (
        f'{{"data":[7],"data":[{{"p":9,"p":1,"s":"A","t":null,"t":{T},"v":2}}]}}',
        [EXPECTED_TRADE],
        [],
    ),
    "escapes": (
        f'{{"d\\u0061ta":[{{"p":1e0,"s":"\\u0041","t":{T},"v":2}}]}}',
        [EXPECTED_TRADE],
        [],
    ),
    "bad trade ends the frame": (
        f'{{"data":[{VALID_TRADE_JSON},null,{VALID_TRADE_JSON},7]}}',
        [EXPECTED_TRADE],
        ["not_object", "after_bad_trade", "after_bad_trade"],
    ),
    "quoted time": ('{"data":[{"p":1,"s":"A","t":"12","v":2}]}', [], ["t_not_number"]),
    "null time": ('{"data":[{"p":1,"s":"A","t":null,"v":2}]}', [], ["t_not_number"]),
    "year 10000": (
        '{"data":[{"p":1,"s":"A","t":253402300800000,"v":2}]}',
        [],
        ["t_out_of_range"],
    ),
    "time beyond a double": (
        '{"data":[{"p":1,"s":"A","t":1e999,"v":2}]}',
        [],
        ["t_out_of_range"],
    ),
    "null frame": (None, [], ["malformed_frame"]),
    "empty frame": ("", [], ["malformed_frame"]),
    "cut off": ('{"data":[', [], ["malformed_frame"]),
    "trailing text": (f'{{"data":[{VALID_TRADE_JSON}]}}]', [], ["malformed_frame"]),
    "two frames in one": (
        f'{{"data":[{VALID_TRADE_JSON}]}},{{"data":[{VALID_TRADE_JSON}]}}',
        [],
        ["malformed_frame"],
    ),
    "not a number": ('{"data":[{"p":NaN}]}', [], ["malformed_frame"]),
}


@pytest.fixture(scope="module")
def frames(spark):
    return table(
        spark,
        "feed_frames",
        [(index, 1, at(0), case[0]) for index, case in enumerate(CASES.values())],
    )


@pytest.mark.parametrize("strict", [False, True])
def test_frames_produce_expected_trades_and_rejects(frames, strict):
    classified = feed.classify_elements(frames, strict)
    trades = rows(
        feed.accepted(classified), "frame_id", "price", "currency", "ts", "volume"
    )
    rejects = rows(feed.rejected(classified), "frame_id", "pos", "reason")
    for index, (name, case) in enumerate(CASES.items()):
        actual = [row[1:] for row in trades if row[0] == index], [
            row[2] for row in rejects if row[0] == index
        ]
        assert actual == (case[-2:] if strict else case[1:3]), name


def test_rejects_preserve_raw_json(spark):
    frames = table(
        spark,
        "feed_frames",
        [(1, 1, at(0), "<p>\n"), frame(2, {"t": "x", "more": [1.5]}, None)],
    )
    first, second, third = rows(
        feed.rejected(feed.classify_elements(frames)), "frame_id", "pos", "raw"
    )
    assert first == (1, -1, "<p>\n")
    assert (second[:2], json.loads(second[2])) == ((2, 0), {"t": "x", "more": [1.5]})
    assert third == (2, 1, "null")


@pytest.mark.parametrize("salvage, kept", [(False, [0]), (True, [0, 2, 4])])
def test_every_element_is_either_accepted_or_rejected(spark, salvage, kept):
    valid = element(1, 0)
    classified = feed.classify_elements(
        table(spark, "feed_frames", [frame(1, valid, 7, valid, {"t": None}, valid)])
    )
    assert rows(feed.accepted(classified, salvage), "pos") == [(pos,) for pos in kept]
    assert rows(feed.rejected(classified, salvage), "pos") == [
        (pos,) for pos in range(5) if pos not in kept
    ]
    assert rows(feed.salvageable_trades(classified), "pos", "first_bad_pos") == [
        (2, 1),
        (4, 1),
    ]


def test_large_frame_is_not_truncated(spark):
    elements = [element(index, 0) for index in range(20_000)]
    classified = feed.classify_elements(
        table(spark, "feed_frames", [frame(1, *elements, None, *elements)])
    )
    assert (feed.accepted(classified).count(), feed.rejected(classified).count()) == (
        20_000,
        20_001,
    )


def test_watchlist_requires_exact_symbol_match(spark):
    trades = feed.normalize_frames(
        table(
            spark,
            "feed_frames",
            [frame(1, *(element(1, 0, s) for s in ("A", "a", "A ", None)))],
        )
    )
    watchlist = table(spark, "watchlist", [("A",), ("A",), (None,)])
    assert (
        rows(feed.watched(trades, watchlist), "pos")
        == rows(feed.watched(trades, ["A"]), "pos")
        == [(0,)]
    )


def test_read_frames_supports_text_and_json_lines(spark, tmp_path):
    text = frame(1, element(3, 0))[3]
    (tmp_path / "a.txt").write_text(f"{text}\nnot json\n")
    (tmp_path / "a.json").write_text(
        json.dumps(
            {
                "frame_id": 4,
                "conn_id": 1,
                "received_at": at(0).isoformat(),
                "frame": text,
            }
        )
    )
    assert rows(
        feed.normalize_frames(read_frames(spark, str(tmp_path / "a.txt"), "text")),
        "price",
    ) == [(3.0,)]
    assert rows(
        feed.normalize_frames(read_frames(spark, str(tmp_path / "a.json"), "json")),
        "frame_id",
        "price",
    ) == [(4, 3.0)]
    with pytest.raises(ValueError, match="captured as"):
        read_frames(spark, str(tmp_path), "csv")
