"""Compare recursive indicators with plain Python loops, using small Arrow batches so each series spans many."""

from itertools import groupby, pairwise

import pytest

from tests.support import assert_same_rows, run_duckdb_query, rows
from wickwork.plans import common_sql, market


@pytest.fixture
def short_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return session


def get_minute_candle_series(data_dir):
    candles = rows(
        run_duckdb_query(
            data_dir, common_sql.candles(common_sql.POSITIVE_PRICE_TRADES, 60)
        ),
        "currency",
        "window_start",
        "close",
        "max",
        "min",
    )
    return [
        list(series) for _, series in groupby(candles, key=lambda candle: candle[0])
    ]


def test_ema_trend_matches_reference(short_batches, data_dir):
    expected = []
    for series in get_minute_candle_series(data_dir):
        fast = series[0][2]
        slow = series[0][2]
        signal = 1.0
        for symbol, start, close, _, _ in series:
            fast += 2 / 13 * (close - fast)
            slow += 2 / 27 * (close - slow)
            signal += 2 / 10 * (fast / slow - signal)
            expected.append((symbol, start, close, fast, slow, fast / slow, signal))
    assert_same_rows(rows(market.candle_ema_trend(short_batches, data_dir)), expected)


def test_rsi_and_atr_match_reference(short_batches, data_dir):
    expected = []
    for series in get_minute_candle_series(data_dir):
        moves = [
            (
                max(close - prev_close, 0.0),
                max(prev_close - close, 0.0),
                max(high, prev_close) - min(low, prev_close),
            )
            for (_, _, prev_close, _, _), (_, _, close, high, low) in pairwise(series)
        ]
        means = [sum(column) / 14 for column in zip(*moves[:14])]
        for index in range(14, len(series)):
            if index > 14:
                means = [
                    (13 * mean + move) / 14
                    for mean, move in zip(means, moves[index - 1])
                ]
            gain, loss, true_range = means
            expected.append(
                (
                    *series[index][:3],
                    100 * gain / (gain + loss) if gain + loss else 50.0,
                    true_range,
                )
            )
    assert_same_rows(rows(market.candle_rsi_atr(short_batches, data_dir)), expected)


def test_indicators_are_empty_for_empty_input(spark, empty_dir):
    assert (
        market.candle_ema_trend(spark, empty_dir).isEmpty()
        and market.candle_rsi_atr(spark, empty_dir).isEmpty()
    )
