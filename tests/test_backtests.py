"""Tests for backtests, value at risk and the market index, using inputs small enough to verify by hand."""

import pytest

from tests.support import at, append_to_table, rows, table, trade
from wickwork.functions.times import MINUTE
from wickwork.operators import backtests
from wickwork.operators.candles import symbol_candles
from wickwork.plans import market

DAY = 86_400


def candles(spark, prices):
    """Build a one-minute candle for each (open, close) price pair."""
    trades = [
        trade(2 * n + i, 60 * n + i, pair[i])
        for n, pair in enumerate(prices)
        for i in (0, 1)
    ]
    return symbol_candles(table(spark, "trades", trades), MINUTE)


def test_signals_execute_at_next_open_and_open_position_is_closed_at_end(spark):
    candles_df = candles(
        spark, [(10, 10), (10, 12), (13, 14), (14, 11), (10, 11), (11, 15), (16, 20)]
    )
    trips_df = backtests.round_trips(candles_df, [(1, 2), (1, 9)], cost=0.5)
    assert rows(
        trips_df, "entry_minute", "entry_price", "exit_minute", "exit_price"
    ) == [
        (at(120), 13.0, at(240), 10.0),
        (at(360), 16.0, at(360), 20.0),
    ]
    zero_cost_df = backtests.round_trips(candles_df, [(1, 2), (1, 9)], cost=0)
    assert rows(
        backtests.summarize_backtests(candles_df, zero_cost_df, [(1, 2), (1, 9)])
    ) == [
        ("A", 1, 2, 2, 1, pytest.approx(10 / 13 * 20 / 16), 2.0),
        ("A", 1, 9, 0, 0, 1.0, 2.0),
    ]
    assert [growth for growth, in rows(trips_df, "growth")] == pytest.approx(
        [10 / 13 / 4, 20 / 16 / 4]
    )


def test_value_at_risk_uses_only_prior_losses(spark):
    candles_df = candles(spark, [(price, price) for price in (64, 32, 24, 48, 24, 6)])
    risk_df = backtests.value_at_risk(
        candles_df, lookback=3, min_history=2, tail_percent=50
    )
    assert rows(risk_df.drop("currency")) == [
        (at(180), -1.0, 2, 0.5, 0.5, False),
        (at(240), 0.5, 3, 0.25, 0.375, True),
        (at(300), 0.75, 3, 0.25, 0.375, True),
    ]


def test_market_index_is_rebalanced_daily_and_chain_linked(spark, tmp_path):
    first_day = [
        trade(1, 0, 10, "A", 3.0),
        trade(2, 0, 5, "B", 2.0),
        trade(3, 0, 7, "C", 0.0),
    ]
    second_day = [
        trade(4, DAY, 160, "A", 0.0),
        trade(5, DAY + 60, 80, "B"),
        trade(6, DAY + 120, 1, "C", 0.0),
    ]
    append_to_table(
        tmp_path,
        "trades",
        [
            *first_day,
            *second_day,
            trade(7, 2 * DAY, 1, "A"),
            trade(8, 2 * DAY + 60, 20, "B"),
        ],
    )
    levels_df = market.market_index_levels(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(levels_df) == [
        (at(DAY), 2, pytest.approx(8), pytest.approx(800)),
        (at(DAY + 60), 2, pytest.approx(16), pytest.approx(1600)),
        (at(2 * DAY + 60), 1, pytest.approx(0.25), pytest.approx(400)),
    ]
    members_df = spark.read.parquet(str(tmp_path / "out" / "members")).filter(
        "index_date = '2024-02-29'"
    )
    assert rows(members_df, "currency", "weight", "base") == [
        ("A", 0.75, 10.0),
        ("B", 0.25, 5.0),
    ]
