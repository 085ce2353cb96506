"""Tests for streaming candle jobs. Each step appends one input file and reruns the job from the same checkpoint."""

import math
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    at,
    append_to_table,
    element,
    frame,
    drop_last_checkpoint_commit,
    message,
    make_record,
    rows,
    trade,
)
from wickwork import workspace
from wickwork.functions.times import MINUTE
from wickwork.operators.candles import PRICE_COLUMNS
from wickwork.plans import feed, live, topics
from wickwork.sources.tables import stream_table
from wickwork.sources.topics import ArchiveTopic
from wickwork.streaming.candles import (
    build_final_candles,
    start_symbol_candles,
    start_topic_candles,
)

DAY = 86_400

# Per micro-batch: input trades as (offset, second, price) and newly emitted candles as (start, open, close, max, min).
MICRO_BATCHES = [
    ([(1, 0, 10), (2, 0, 12), (3, 1, 100), (4, 4, 9), (5, 4, 11), (6, 5, 20)], []),
    ([(7, 2, 15), (8, 14, 101), (9, 15, 30)], [(0, 10, 11, 100, 9)]),
    ([(10, 3, 999), (11, 7, 21), (12, 23, 102)], [(5, 20, 21, 21, 20)]),
    (
        [(13, 11, 98), (14, 60, 40)],
        [(10, 98, 101, 101, 98), (15, 30, 30, 30, 30), (20, 102, 102, 102, 102)],
    ),
]


def test_topic_candles_across_restarts(spark, tmp_path, capsys):
    """Trades 7 (out of order) and 13 (late, window still open) are included; 10 (window closed) is dropped."""
    out, expected = str(tmp_path / "out"), []
    for trades, new_candles in MICRO_BATCHES:
        append_to_table(
            tmp_path,
            "topic_records",
            [
                make_record(offset, message(price, second))
                for offset, second, price in trades
            ],
        )
        expected += [(at(start), *map(float, prices)) for start, *prices in new_candles]
        assert (
            rows(
                topics.topic_candles_stream(spark, str(tmp_path), out),
                "window_start",
                *PRICE_COLUMNS,
            )
            == expected
        )
    drop_last_checkpoint_commit(out, "candles")
    assert (
        rows(
            topics.topic_candles_stream(spark, str(tmp_path), out),
            "window_start",
            *PRICE_COLUMNS,
        )
        == expected
    )
    assert "|100.0|9.0|" in capsys.readouterr().out


def test_topic_candles_by_symbol_quarantine_invalid_messages(tmp_path, work):
    values = [
        message(131072.01, 0),
        message(2, 1, "B"),
        message(3, 30),
        message(4, 10**7),
        message("5", 0),
        b"\xff",
        message(6, 0, None),
    ]
    source = ArchiveTopic(
        append_to_table(
            tmp_path,
            "topic_records",
            [make_record(offset, value) for offset, value in enumerate(values)],
        ),
        "trades",
    )
    candles_df = start_topic_candles(
        source, work, by_symbol=True, price_type="double", max_lead=timedelta(minutes=1)
    ).result()
    assert rows(candles_df, "currency", "open") == [("A", 131072.01), ("B", 2.0)]
    assert rows(
        work.spark.read.parquet(work.path("rejects")),
        "record_offset",
        "status",
        "reason",
    ) == [
        (3, "ok", "future_ts"),
        (4, "bad_field", "no_price"),
        (5, "bad_utf8", "no_price"),
        (6, "ok", "no_symbol"),
    ]


def test_feed_to_candles_across_restarts(spark, tmp_path):
    out = str(tmp_path / "out")
    append_to_table(
        tmp_path,
        "feed_frames",
        [
            frame(2, element(3, 0, "B"), element(4, 0), None),
            frame(1, element(5, 0, "C")),
        ],
    )
    assert feed.feed_to_candles_stream(spark, str(tmp_path), out).isEmpty()
    drop_last_checkpoint_commit(out, "ingest")
    append_to_table(tmp_path, "feed_frames", [frame(3, element(1, 0), element(9, 15))])
    assert rows(
        feed.feed_to_candles_stream(spark, str(tmp_path), out), *PRICE_COLUMNS
    ) == [(5.0, 1.0, 5.0, 1.0)]
    assert ArchiveTopic(f"{out}/topics", "trades").read(spark).count() == 5
    assert rows(spark.read.parquet(f"{out}/rejects"), "frame_id", "pos", "reason") == [
        (2, 2, "not_object")
    ]


def test_future_dated_trade_does_not_advance_watermark(spark, tmp_path):
    out = str(tmp_path / "out")
    append_to_table(tmp_path, "trades", [trade(1, 0, 10), trade(2, DAY, 99, arrived=0)])
    assert live.candles_by_symbol_stream(spark, str(tmp_path), out).isEmpty()
    append_to_table(tmp_path, "trades", [trade(3, 1, 11), trade(4, 15, 5, "B")])
    candles_df = live.candles_by_symbol_stream(spark, str(tmp_path), out)
    assert rows(candles_df, "currency", "open", "close") == [("A", 10.0, 11.0)]
    assert rows(spark.read.parquet(f"{out}/rejects"), "trade_id", "reason") == [
        (2, "future_ts")
    ]


@pytest.mark.parametrize("slide", [None, live.SLIDE_DURATION])
def test_candle_stream_uses_hash_aggregate_without_sort(
    spark, tmp_path, work, capsys, slide
):
    append_to_table(tmp_path, "trades", [trade(1, 0, 1), trade(2, 70, 2)])
    job = start_symbol_candles(
        stream_table(spark, str(tmp_path), "trades"), work, MINUTE, slide=slide
    )
    job.wait()
    job.queries[0].explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "HashAggregate" in plan and "Sort" not in plan


def test_late_trade_updates_open_sliding_windows_after_restart(spark, tmp_path):
    out = str(tmp_path / "out")
    append_to_table(tmp_path, "trades", [trade(5, 1, 10), trade(6, 40, 7, "B")])
    assert rows(
        live.candles_sliding_stream(spark, str(tmp_path), out), "window_end"
    ) == [(at(15),), (at(30),)]
    drop_last_checkpoint_commit(out, "candles")
    append_to_table(
        tmp_path, "trades", [trade(4, 1, 20, arrived=50), trade(7, 70, 8, "B")]
    )
    candles_df = live.candles_sliding_stream(spark, str(tmp_path), out).filter(
        "currency = 'A'"
    )
    assert rows(candles_df, "window_end", "open", "close", "trades") == [
        (at(15), 10.0, 10.0, 1),
        (at(30), 10.0, 10.0, 1),
        (at(45), 20.0, 10.0, 2),
        (at(60), 20.0, 10.0, 2),
    ]


@pytest.mark.parametrize(
    "job, query, trades_counted",
    [
        (live.candles_sliding_stream, "candles", [2, 2, 2, 2]),
        (live.candles_cascade_stream, "cascade", [2]),
        (live.trade_bursts_stream, "bursts", [2]),
    ],
)
def test_state_store_count_scales_with_backlog_size(
    spark, tmp_path, monkeypatch, job, query, trades_counted
):
    out = tmp_path / "out"
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    (backlog_file,) = Path(
        append_to_table(tmp_path, "trades", [trade(1, 0, 1)])
    ).iterdir()
    monkeypatch.setattr(
        workspace, "BACKLOG_BYTES_PER_STORE", math.ceil(backlog_file.stat().st_size / 6)
    )
    assert job(spark, str(tmp_path), str(out)).isEmpty()
    append_to_table(tmp_path, "trades", [trade(2, 1, 2), trade(3, 70, 3)])
    assert rows(job(spark, str(tmp_path), str(out)), "trades") == [
        (count,) for count in trades_counted
    ]
    assert len(list((out / "checkpoints" / query / "state" / "0").glob("[0-9]*"))) == 6
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_both_cascade_levels_drop_same_late_trade(spark, tmp_path):
    out = str(tmp_path / "out")
    append_to_table(tmp_path, "trades", [trade(1, 0, 10), trade(2, 30, 12)])
    assert live.candles_cascade_stream(spark, str(tmp_path), out).isEmpty()
    drop_last_checkpoint_commit(out, "cascade")
    append_to_table(
        tmp_path, "trades", [trade(3, 1, 999), trade(4, 31, 8), trade(5, 70, 1)]
    )
    minute_candles_df = live.candles_cascade_stream(spark, str(tmp_path), out)
    assert rows(minute_candles_df, *PRICE_COLUMNS, "trades", "base_candles") == [
        (10.0, 8.0, 12.0, 8.0, 3, 2)
    ]
    assert rows(spark.read.parquet(f"{out}/fine"), "window_start", "trades") == [
        (at(0), 1),
        (at(30), 2),
    ]


def test_daily_replay_reports_dropped_late_trades_and_is_idempotent(spark, tmp_path):
    out = str(tmp_path / "out")
    late_trades = [
        trade(3, 1, 999, arrived=DAY),
        trade(4, 2, 999, arrived=DAY),
        trade(5, 21, 7, arrived=DAY),
    ]
    append_to_table(
        tmp_path,
        "trades",
        [trade(1, 0, 10), trade(2, 30, 12), *late_trades, trade(6, DAY, 1)],
    )
    first_day = at(0).date()
    second_day = at(DAY).date()
    for _ in range(2):
        candles = rows(
            live.candles_late_drop_stream(spark, str(tmp_path), out),
            "window_start",
            "max",
            "emitted_on",
        )
        assert candles == [
            (at(0), 10.0, first_day),
            (at(20), 7.0, second_day),
            (at(30), 12.0, second_day),
        ]
    assert rows(
        spark.read.parquet(f"{out}/late_drops"), "delivered_on", "trades", "dropped"
    ) == [(first_day, 2, 0), (second_day, 4, 2)]


def test_live_upsert_returns_partial_and_final_candles(spark, tmp_path):
    out = str(tmp_path / "out")
    append_to_table(
        tmp_path,
        "trades",
        [
            trade(1, DAY - 5, 10),
            trade(2, DAY - 4, 11, arrived=DAY),
            trade(3, DAY + 10, 5),
        ],
    )
    expected = [(at(DAY - 60), 11.0, 2, True), (at(DAY), 5.0, 1, False)]
    for _ in range(2):
        candles_df = live.candles_live_upsert_stream(spark, str(tmp_path), out)
        assert (
            rows(candles_df, "window_start", "close", "trades", "is_final") == expected
        )
        drop_last_checkpoint_commit(out, "candles")


def test_burst_session_stays_open_across_restart(spark, tmp_path):
    out = str(tmp_path / "out")
    append_to_table(tmp_path, "trades", [trade(1, 0, 1), trade(2, 30, 2)])
    assert live.trade_bursts_stream(spark, str(tmp_path), out).isEmpty()
    append_to_table(
        tmp_path, "trades", [trade(3, 60, 3), trade(4, 91, 4), trade(5, 100, 5, "B")]
    )
    bursts_df = live.trade_bursts_stream(spark, str(tmp_path), out)
    assert rows(bursts_df, "first_ts", "last_ts", "trades") == [(at(0), at(60), 3)]


def test_candle_stream_writes_to_console_sink(spark, tmp_path, work):
    append_to_table(tmp_path, "trades", [trade(1, 0, 1), trade(2, 15, 2)])
    job = work.console(
        build_final_candles(stream_table(spark, str(tmp_path), "trades")), "console"
    )
    job.wait()
    assert (
        sum(progress.sink.numOutputRows for progress in job.queries[0].recentProgress)
        == 1
    )
