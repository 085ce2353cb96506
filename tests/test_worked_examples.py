"""Tests that run each job on a small synthetic dataset and compare its output with hand-computed results."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.support import at, append_to_table, element, frame, make_record, rows, trade
from wickwork import plans
from wickwork.functions.times import EPOCH

DATE = date(2024, 2, 28)
TS = "2024-02-28T00:00:00"
TYPED, ECHO = (
    f'{{"price":{price},"currency":"A","ts":"{TS}"}}' for price in ("5", '"5.0"')
)
INCOMPLETE_MESSAGE = '{"price":9,"currency":"Z"}'

PRICE_PATH = [
    trade(1, 0, 10),
    trade(2, 0, 20),
    trade(3, 4, 10, volume=2.0),
    trade(4, 600, 10, volume=4.0),
]
TABLES = {
    "early path": {"trades": PRICE_PATH},
    "path": {"trades": [*PRICE_PATH, trade(5, 3500, 40, volume=2.0)]},
    "two days": {"trades": [*PRICE_PATH, trade(5, 3 * 86_400, 5)]},
    "late": {
        "trades": [
            trade(1, 100, 1),
            trade(2, 84, 5, arrived=101),
            trade(3, 103, 1),
            trade(4, 92, 7, arrived=104),
        ],
    },
    "zigzag": {"trades": [trade(n, 120 * n, 10 + 10 * (n % 2)) for n in range(20)]},
    "venues": {
        "trades": [
            trade(1, 0, 10, "X:P"),
            trade(2, 60, 20, "Y:P"),
            trade(3, 61, 30, "Y:P"),
        ]
    },
    "mirror": {
        "trades": [
            trade(2 * hour + (symbol == "B"), 3600 * hour, base**power, symbol)
            for hour, power in enumerate([0, 1, 3, 2, 2, 5])
            for symbol, base in (("A", 2), ("B", 0.25))
        ],
        "watchlist": [("A",), ("A",), (None,)],
    },
    "spellings": {
        "trades": [
            *(
                trade(n, 0, price, "Ö")
                for n, price in enumerate([2**24, 2**24 + 1, 2**24 + 1])
            ),
            *(
                trade(n, 0, 0.5, symbol)
                for n, symbol in enumerate(["ö ", "O\u0308", "O"], 3)
            ),
        ],
    },
    "shapes": {
        "trades": [
            trade(4 * minute + n, 60 * minute, price)
            for minute, prices in enumerate(
                [
                    (10, 12, 8, 10),
                    (10, 6, 9),
                    (8, 11),
                    (12, 7),
                    (7, 11, 8),
                    (20,),
                    (18,),
                ]
            )
            for n, price in enumerate(prices)
        ],
    },
    "waits": {
        "topic_records": [
            *[make_record(1, "x")] * 2,
            make_record(5, "x", seconds=10),
            make_record(9, "y", seconds=20),
        ],
        "consumer_commits": [
            ("g", "trades", 0, position, at(seconds))
            for position, seconds in [(99, 0), (5, 11), (None, 12), (6, 14.0009)]
        ],
        "topic_settings": [("trades", 1, 1, 4000, None)],
    },
    "feed": {
        "feed_frames": [
            frame(1, element(5, 0), 7, element(6, 1, "B")),
            (2, 1, at(1), '{"type":"ping"}'),
            (3, 1, at(100), '{"data":'),
            frame(4, {"s": "B"}, seconds=130),
            frame(5, {"s": "B"}, seconds=170),
        ],
        "feed_subscriptions": [
            (1, at(0), f'{{"type":"subscribe","symbol":"{symbol}"}}')
            for symbol in "AAC"
        ],
        "watchlist": [("A",), ("b",)],
    },
    "topic": {
        "topic_records": [
            *[make_record(1, TYPED)] * 2,
            make_record(2, ECHO, key=None, seconds=1),
            make_record(3, b"\xff", key=b"B", seconds=1),
            make_record(7, INCOMPLETE_MESSAGE, partition=1, seconds=2),
        ],
        "consumer_commits": [
            ("g", "trades", 0, 9, at(0)),
            ("g", "trades", 0, 2, at(5)),
        ],
        "delivery_reports": [
            *[(1, at(0), "trades", 0, 1, None)] * 2,
            (2, at(3), "trades", 0, 5, None),
            (3, at(4), "trades", None, None, "b"),
            (4, at(4), "trades", None, None, "a"),
        ],
    },
    "input": {
        "topic_records": [
            make_record(4, "abc", key=b"", topic="input"),
            make_record(5, "other topic"),
        ]
    },
}
ZERO_COUNT_RULES = (
    "no_ts",
    "epoch_ts",
    "future_ts",
    "no_price",
    "nonpositive_price",
    "no_symbol",
    "bad_volume",
)

# Maps each job name to its input dataset (a key of TABLES) and its complete expected output.
EXAMPLES = {
    "candles_backfill": (
        "early path",
        [
            (at(0), at(5), 10, 10, 20, 10, at(0)),
            (at(600), at(605), 10, 10, 10, 10, at(600)),
        ],
    ),
    "candles_rollup": (
        "early path",
        [
            ("1m", "A", at(0), at(60), 10, 10, 20, 10, 3, 4),
            ("1m", "A", at(600), at(660), 10, 10, 10, 10, 1, 4),
            ("1h", "A", at(0), at(3600), 10, 10, 20, 10, 4, 8),
            ("1d", "A", at(0), at(86_400), 10, 10, 20, 10, 4, 8),
        ],
    ),
    "candles_gap_fill": (
        "early path",
        [
            ("A", at(0), 10, 10, 20, 10, 3, False),
            ("A", at(300), 10, 10, 10, 10, 0, True),
            ("A", at(600), 10, 10, 10, 10, 1, False),
        ],
    ),
    "candles_vwap": (
        "early path",
        [("A", at(0), 3, 4, 50, 12.5, 12.5), ("A", at(600), 1, 4, 40, 10, 90 / 8)],
    ),
    "candles_equal_volume": (
        "early path",
        [
            (
                "A",
                DATE,
                bar,
                at(second),
                at(second),
                price,
                price,
                price,
                price,
                1,
                volume,
            )
            for bar, second, price, volume in [
                (0, 0, 10, 1),
                (6, 0, 20, 1),
                (12, 4, 10, 2),
                (25, 600, 10, 4),
            ]
        ],
    ),
    "candles_sliding_stream": (
        "early path",
        [
            ("A", at(start), at(start + 60), 10, 10, 20, 10, 3)
            for start in (-45, -30, -15, 0)
        ],
    ),
    "daily_symbol_summary": (
        "two days",
        [
            ("A", DATE, 10, 10, 20, 10, at(0), at(0), 4, 8, None, None),
            (
                "A",
                date(2024, 3, 2),
                5,
                5,
                5,
                5,
                at(3 * 86_400),
                at(3 * 86_400),
                1,
                1,
                10,
                0.5,
            ),
        ],
    ),
    "top_movers_hourly": ("path", [(at(0), "up", 1, "A", 10, 40, 4)]),
    "realized_volatility": (
        "path",
        [("A", DATE, 3, math.log(4), math.sqrt(math.log(2)) / 2)],
    ),
    "max_drawdown": ("path", [("A", at(0), 20, at(4), 10, 0.5, at(3500))]),
    "time_weighted_price": (
        "path",
        [
            ("A", at(0), 704, (4 * 20 + 600 * 10 + 100 * 40) / 704),
            ("A", at(3600), 200, 40),
        ],
    ),
    "order_flow_by_tick": ("path", [("A", at(0), 2, 2, 1, 3, 6)]),
    "price_spike_trades": (
        "path",
        [
            *(
                (trade_id, "A", at(second), 10, 15, 2 / 3)
                for trade_id, second in [(1, 0), (3, 4), (4, 600)]
            ),
            (2, "A", at(0), 20, 10, 2),
            (5, "A", at(3500), 40, 10, 4),
        ],
    ),
    "candle_moving_bands": (
        "zigzag",
        [
            *(("A", at(120 * n), 10 + 10 * (n % 2), *[None] * 5) for n in range(19)),
            ("A", at(120 * 19), 20, 15, 25, 5, 20, 10),
        ],
    ),
    "cross_venue_spread": ("venues", [("P", "Y", "X", at(0), 1, 2, 2, 2)]),
    "watchlist_return_correlation": ("mirror", [("A", "B", 5, -1, -2)]),
    "late_trades_audit": (
        "late",
        [
            (2, "A", at(84), at(90), at(85), 6000, "dropped"),
            (4, "A", at(92), at(93), at(95), 1000, "kept"),
        ],
    ),
    "watermark_delay_tradeoff": (
        "late",
        [
            (delay, 4, n, n, n)
            for delay, n in [
                (0, 2),
                (5, 2),
                (10, 1),
                (30, 0),
                (60, 0),
                (600, 0),
                (3600, 0),
            ]
        ],
    ),
    "candles_late_revisions": (
        "late",
        [("A", at(80), 5, 5, 5, 5, None, None, None, None, 1)],
    ),
    "trades_quality_report": (
        "late",
        [
            (DATE, "late", 2, 4, 2),
            *((DATE, rule, 0, 4, None) for rule in ZERO_COUNT_RULES),
        ],
    ),
    "feed_ingest_to_topic": (
        "feed",
        [
            (1, 0, "A", 5, "A", TS, 1),
            *(
                (frame_id, 0, "B", 0, "B", "1970-01-01T00:00:00", 0)
                for frame_id in (4, 5)
            ),
        ],
    ),
    "normalize_lenient": (
        "feed",
        [(1, 0, at(0), 5, "A", 1), (4, 0, EPOCH, 0, "B", 0), (5, 0, EPOCH, 0, "B", 0)],
    ),
    "feed_watchlist_trades": ("feed", [(1, 0, at(0), 5, "A", 1)]),
    "feed_salvage_trades": ("feed", [(1, 2, 1, at(1), 6, "B", 1)]),
    "feed_connection_health": ("feed", [(1, 3, 1, 1, 5, 1, at(0), at(170), 99_000)]),
    "feed_outages": ("feed", [(at(1), at(100), 99_000, 2)]),
    "feed_subscription_coverage": (
        "feed",
        [
            (1, "A", at(0), 1, "active"),
            (1, "B", None, 3, "unrequested"),
            (1, "C", at(0), 0, "silent"),
        ],
    ),
    "topic_relay_stream": (
        "topic",
        [
            *((0, offset, None, 5, "A", TS, None) for offset in (1, 2)),
            (0, 3, None, None, None, None, None),
            (1, 7, None, 9, "Z", None, None),
        ],
    ),
    "topic_decode_typed": (
        "topic",
        [
            ("trades", 0, 1, "ok", at(0), 5, "A", None),
            ("trades", 0, 2, "bad_field", at(0), None, "A", None),
            ("trades", 0, 3, "bad_utf8", None, None, None, None),
            ("trades", 1, 7, "ok", None, 9, "Z", None),
        ],
    ),
    "topic_decode_coerced": (
        "topic",
        [(0, 1, at(0), 5, "A", None, False), (0, 2, at(0), 5, "A", None, True)],
    ),
    "topic_field_census": (
        "topic",
        [
            ("trades", "currency", "string", 3, 1, at(0), at(2)),
            ("trades", "price", "number", 2, 2 / 3, at(0), at(2)),
            ("trades", "price", "string", 1, 1 / 3, at(1), at(1)),
            ("trades", "ts", "string", 2, 2 / 3, at(0), at(1)),
        ],
    ),
    "relay_echo_audit": ("topic", [("A", TS, 5, 1, 1, at(1), at(1))]),
    "topic_key_audit": (
        "topic",
        [("trades", "41", 2, 2, 0, 1, False), ("trades", "42", 1, 1, 0, 0, True)],
    ),
    "topic_partition_load": (
        "topic",
        [
            ("trades", 0, at(0), 3, len(TYPED) + len(ECHO) + 3, 0.75, "41", 1, 2),
            ("trades", 1, at(0), 1, len(INCOMPLETE_MESSAGE) + 1, 0.25, "41", 1, 1),
        ],
    ),
    "consumer_group_lag": (
        "topic",
        [
            ("g", "trades", 0, 2, 4, 2, at(1), "behind"),
            ("g", "trades", 1, None, 8, 1, at(2), "never_committed"),
        ],
    ),
    "candles_broker_time": ("topic", [(at(0), at(5), 5, 9, 9, 5, at(0))]),
    "delivery_summary": (
        "topic",
        [
            ("trades", -1, at(0), 0, 2, None, None, "a"),
            ("trades", 0, at(0), 2, 0, 1, 5, None),
        ],
    ),
    "delivery_reconcile": (
        "topic",
        [
            *(("trades", 0, offset, "not_acknowledged", at(1)) for offset in (2, 3)),
            ("trades", 0, 5, "not_archived", at(3)),
            ("trades", 1, 7, "not_acknowledged", at(2)),
        ],
    ),
    "topic_callback_sink": ("input", [(0, 4, "", 3, at(0))]),
    "consumer_rewinds": ("topic", [("g", "trades", 0, at(5), 9, 2, 7)]),
    "topic_repeated_messages": ("waits", [("trades", 0, 1, 5, "41", 2)]),
    "consumer_commit_latency": (
        "waits",
        [("g", "trades", 0, at(0), 2, 1, 2000.0, 4000, 1)],
    ),
    "symbol_spelling_variants": (
        "spellings",
        [("ö ", 1, "Ö", 3), ("O\u0308", 1, "Ö", 3)],
    ),
    "float_precision_loss": (
        "spellings",
        [("Ö", 2, 1, 1.0), *((name, 1, 0, 0.0) for name in ("ö ", "O\u0308", "O"))],
    ),
    "filter_trade_frames": (
        "feed",
        [
            (*TABLES["feed"]["feed_frames"][index], elements)
            for index, elements in [(0, 3), (3, 1), (4, 1)]
        ],
    ),
    "candle_pattern_outcomes": (
        "shapes",
        [
            ("A", at(0), "doji", 10.0, 2.0),
            ("A", at(60), "hammer", 9.0, 2.0),
            ("A", at(120), "bullish_engulfing", 11.0, None),
            ("A", at(180), "bearish_engulfing", 7.0, None),
            ("A", at(240), "shooting_star", 8.0, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs in a thread pool and yield futures of their rows, keyed by job name."""
    data_dirs = {name: tmp_path_factory.mktemp("example") for name in TABLES}
    for name, tables in TABLES.items():
        for table, table_rows in tables.items():
            append_to_table(data_dirs[name], table, table_rows)

    def run_job(name):
        return rows(plans.get_jobs()[name](spark, str(data_dirs[EXAMPLES[name][0]])))

    ensure_callback_server_started(spark.sparkContext._gateway)
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def count_rounded_rows(records):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in records
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert count_rounded_rows(results[name].result()) == count_rounded_rows(
        EXAMPLES[name][1]
    )
