"""Tests for merging late trades into the candles emitted by a streaming query."""

from datetime import timedelta

import pytest

from tests.support import (
    at,
    append_to_table,
    drop_last_checkpoint_commit,
    message,
    make_record,
    rows,
)
from wickwork import cli
from wickwork.operators.candles import WINDOW_COLUMNS, PRICE_COLUMNS
from wickwork.plans import topics
from wickwork.sources.topics import ArchiveTopic
from wickwork.streaming.candles import read_repaired_candles, start_topic_candles

# Trades as (offset, second, price). The first batch closes all windows up to second 30.
ON_TIME_TRADES = [
    (10, 1, 5),
    (11, 3, 6),
    (12, 10, 7),
    (13, 14, 9),
    (14, 15, 4),
    (15, 40, 1),
]
LATE_TRADES = [(3, 1, 2), (3, 1, 2), (20, 3, 8), (21, 7, 3), (22, 12, 8)]


def append_trades(folder, trades):
    records = [
        make_record(offset, message(price, second)) for offset, second, price in trades
    ]
    return ArchiveTopic(append_to_table(folder, "topic_records", records), "trades")


def test_repaired_candles_match_batch_result_and_published_candles_are_unchanged(
    spark, tmp_path, work
):
    published = rows(
        start_topic_candles(
            append_trades(tmp_path, ON_TIME_TRADES), work, repairable=True
        ).result(),
        *PRICE_COLUMNS,
    )
    source = append_trades(tmp_path, LATE_TRADES)
    for _ in range(2):
        assert (
            rows(
                start_topic_candles(source, work, repairable=True).result(),
                *PRICE_COLUMNS,
            )
            == published
        )
        drop_last_checkpoint_commit(work.root, "candles")
    assert rows(
        read_repaired_candles(work),
        "window_start",
        *PRICE_COLUMNS,
        "late_trades",
        "revision",
    ) == [
        (at(0), 2.0, 8.0, 8.0, 2.0, 2, "corrected"),
        (at(5), 3.0, 3.0, 3.0, 3.0, 1, "recovered"),
        (at(10), 7.0, 9.0, 9.0, 7.0, 1, "unchanged"),
        (at(15), 4.0, 4.0, 4.0, 4.0, 0, "unchanged"),
    ]
    assert (
        rows(read_repaired_candles(work), *WINDOW_COLUMNS, *PRICE_COLUMNS)
        == rows(topics.ohlc_candles(spark, str(tmp_path)))[:-1]
    )
    with pytest.raises(Exception, match="another window"):
        read_repaired_candles(work, timedelta(seconds=10)).collect()


def test_repair_rejects_candles_without_first_and_last_trade_metadata(tmp_path, work):
    start_topic_candles(append_trades(tmp_path, ON_TIME_TRADES), work).wait()
    with pytest.raises(Exception, match="not started as repairable"):
        read_repaired_candles(work).collect()


def test_cli_repairs_candles(spark, tmp_path, work, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    common_args = f"--window 15 --by-symbol --prices double --work {work.root}"
    for trades in (ON_TIME_TRADES, LATE_TRADES):
        cli.main(
            f"candles --from {append_trades(tmp_path, trades).path} trades --repairable {common_args}".split()
        )
    cli.main(f"repair {common_args}".split())
    assert rows(
        spark.read.parquet(work.path("repaired")),
        "currency",
        "window_start",
        "open",
        "late_trades",
    ) == [
        ("A", at(0), 2.0, 4),
        ("A", at(15), 4.0, 0),
    ]
