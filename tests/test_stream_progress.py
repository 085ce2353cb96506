"""Tests for candle stream progress reporting, checked against hand-computed results and Spark's own metrics."""

import os
from dataclasses import replace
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
from tests.test_candle_streams import MICRO_BATCHES
from wickwork.functions.times import EPOCH
from wickwork.plans import feed, live, topics
from wickwork.sources.topics import ArchiveTopic
from wickwork.streaming import candles
from wickwork.streaming.progress import PROGRESS_SCHEMA

COUNT_COLUMNS = ("late_dropped", "accepted", "candles_emitted")
SPAN = 6 * 3600


def make_trade_records(trades):
    return [
        make_record(offset, message(price, second)) for offset, second, price in trades
    ]


def test_each_batch_writes_one_progress_row_across_restarts(spark, tmp_path, work):
    for i, (trades, _) in enumerate(MICRO_BATCHES[:3]):
        append_to_table(tmp_path, "topic_records", make_trade_records(trades))
        topics.topic_candles_stream(spark, str(tmp_path), work.root)
        if i == 1:
            drop_last_checkpoint_commit(work.root, "candles")
    progress = work.read("progress", PROGRESS_SCHEMA)
    assert rows(progress, "batch", "watermark_ts", *COUNT_COLUMNS) == [
        (0, at(-5), 0, 6, 0),
        (1, at(-5), 0, 0, 0),
        (2, at(5), 0, 3, 0),
        (3, at(5), 0, 0, 1),
        (4, at(13), 1, 2, 0),
        (5, at(13), 0, 0, 1),
    ]
    assert rows(progress.filter("batch = 5"), "open_window_ends") == [
        ([at(15), at(20), at(25)],)
    ]
    late = spark.read.parquet(work.path("late"))
    assert rows(late, "record_offset", "price", "closed_through", "reason") == [
        (10, 999.0, at(5), "window_closed")
    ]


def test_late_drops_match_spark_metrics_for_back_to_back_batches(spark, tmp_path, work):
    """Trade 3 is behind the watermark but accepted, as its batch emits its window. Trades 4 and 5 are dropped."""
    batches = [
        [(1, 0, 1), (2, 100, 2)],
        [(3, 1, 3)],
        [(4, 2, 4), (5, 3, 5)],
        [(6, 200, 6)],
        [(7, 300, 7)],
    ]
    for i, trades in enumerate(batches):
        archive_path = append_to_table(
            tmp_path / "in" / str(i), "topic_records", make_trade_records(trades)
        )
        os.utime(next(Path(archive_path).iterdir()), (i, i))
    source = ArchiveTopic(str(tmp_path / "in"), "trades", files_per_batch=1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("wickwork.workspace.stream_files", one_file_at_a_time)
        stream = candles.start_topic_candles(
            source, replace(work, merge_every=3), preview=False
        )
    assert rows(stream.result(), "open", "close") == [
        (1.0, 3.0),
        (2.0, 2.0),
        (6.0, 6.0),
    ]
    assert rows(work.read("late", "record_offset long")) == [(4,), (5,)]

    progress = sorted(
        rows(
            work.read("progress", PROGRESS_SCHEMA),
            "batch",
            "closed_through",
            "late_dropped",
        )
    )
    metrics = rows(
        work.metrics("candles"), "batch", "watermark_ts", "dropped_by_watermark"
    )
    assert [
        (batch, closed, min(late, 1)) for batch, closed, late in progress[1:]
    ] == metrics[1:] and len(progress) == 6
    assert [path.name for path in Path(work.path("decoded")).glob("batch_id=*")] == [
        "batch_id=4"
    ]


def one_file_at_a_time(spark, path, schema):
    return spark.readStream.load(
        path, "parquet", schema, recursiveFileLookup=True, maxFilesPerTrigger=1
    )


def test_redelivered_records_are_counted_once(tmp_path, work):
    first_batch = [
        *make_trade_records([(1, 0, 1), (2, 30, 2), (2, 30, 2)]),
        make_record(3, "no message"),
    ]
    for batch in (
        first_batch,
        [*first_batch, *make_trade_records([(4, 1, 9), (5, 31, 3)])],
    ):
        source = ArchiveTopic(
            append_to_table(tmp_path, "topic_records", batch), "trades"
        )
        candles.start_topic_candles(
            source, work, preview=False, drop_copies=True
        ).wait()
        drop_last_checkpoint_commit(work.root, "decode")
    assert [
        sum(counts)
        for counts in zip(*rows(work.read("progress", PROGRESS_SCHEMA), *COUNT_COLUMNS))
    ] == [1, 3, 1]
    assert [
        rows(work.read(name, "record_offset long")) for name in ("late", "rejects")
    ] == [[(4,)], [(3,)]]


def test_end_to_end_pipeline_routes_late_trades_to_late_table(spark, tmp_path, work):
    for frame_id, trades in enumerate(
        [(element(1, 0), element(2, 30)), (element(3, 31), element(999, 1))]
    ):
        append_to_table(tmp_path, "feed_frames", [frame(frame_id, *trades)])
        assert rows(
            feed.feed_to_candles_stream(spark, str(tmp_path), work.root), "max"
        ) == [(1.0,)]
    assert rows(spark.read.parquet(work.path("late")), "frame_id", "pos", "price") == [
        (1, 1, 999.0)
    ]
    assert [
        sum(counts)
        for counts in zip(*rows(work.read("progress", PROGRESS_SCHEMA), *COUNT_COLUMNS))
    ] == [1, 3, 1]


def test_stateful_stream_reports_watermark_and_dropped_rows(spark, tmp_path, work):
    for batch in (
        [trade(1, 0, 10), trade(2, 30, 11)],
        [trade(3, 1, 99, arrived=40), trade(4, 40, 12)],
    ):
        append_to_table(tmp_path, "trades", batch)
        live.candles_by_symbol_stream(spark, str(tmp_path), work.root)
    assert rows(
        work.metrics("candles"),
        "batch",
        "input_rows",
        "watermark_ts",
        "dropped_by_watermark",
    ) == [(0, 2, EPOCH, 0), (1, 0, at(20), 0), (2, 2, at(20), 1), (3, 0, at(30), 0)]
    assert work.metrics("rejects").isEmpty()


def test_replay_interrupted_before_windows_close_resumes_without_loss_or_duplicates(
    spark, tmp_path, work, monkeypatch
):
    initial_records = [
        make_record(1, message(1, 0)),
        make_record(1, message(1, 0)),
        make_record(2, message(2, 30)),
        make_record(3, message(3, 61)),
    ]
    later_messages = [message(4, 1), message(5, 21), message("6", 22), message(7, SPAN)]
    later_records = [
        make_record(offset, value, seconds=SPAN)
        for offset, value in enumerate(later_messages, 4)
    ]
    append_to_table(
        tmp_path,
        "topic_records",
        [*initial_records, *later_records, make_record(8, None, seconds=5 * SPAN)],
    )

    def simulate_crash(*_):
        raise OSError("stopped")

    # Disable no-data micro-batches so the stream stops at the worst-case point for a crash.
    failing_session = spark.newSession()
    failing_session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(candles, "_delivery_progress", simulate_crash)
        topics.candle_stream_progress(failing_session, str(tmp_path), work.root)

    for _ in range(2):
        assert rows(topics.candle_stream_progress(spark, str(tmp_path), work.root)) == [
            (at(0), at(20), 1, 0, 2, 1, 1),
            (at(SPAN), at(SPAN - 10), 1, 1, 2, 2, 1),
            (at(5 * SPAN), at(SPAN - 10), 1, 0, 0, 0, 1),
        ]
    assert rows(work.read("candles", "open float")) == [(1.0,), (2.0,), (5.0,)]
