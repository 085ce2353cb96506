"""Indicators and market statistics over trades with a timestamp, a symbol and a positive price."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.times import MINUTE
from wickwork.operators import (
    backtests,
    indicators,
    market_index,
    patterns,
    price_paths,
    returns,
)
from wickwork.operators.candles import symbol_candles
from wickwork.session import materialize
from wickwork.sinks.tables import replace_table
from wickwork.sources.tables import read_table
from wickwork.workspace import Workspace

VOLATILITY_WINDOW = timedelta(minutes=5)


def candle_moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-period SMA, two-standard-deviation Bollinger Bands and price channel of one-minute candles."""
    return indicators.moving_bands(symbol_candles(_trades(spark, data_dir), MINUTE))


def candle_ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs of one-minute closes, their ratio and its signal line."""
    return indicators.ema_trend(symbol_candles(_trades(spark, data_dir), MINUTE))


def candle_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) and average true range (ATR) of one-minute candles."""
    return indicators.rsi_atr(symbol_candles(_trades(spark, data_dir), MINUTE))


def candle_pattern_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect doji, hammer, shooting star and engulfing patterns in one-minute candles, with forward price ratios."""
    return patterns.pattern_outcomes(symbol_candles(_trades(spark, data_dir), MINUTE))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily close-to-close and range-based volatility per symbol from 5-minute candles."""
    return indicators.realized_volatility(
        symbol_candles(_trades(spark, data_dir), VOLATILITY_WINDOW)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery timestamp."""
    return price_paths.max_drawdown(_trades(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly time-weighted average price (TWAP), carrying prices across hour boundaries."""
    return price_paths.time_weighted_price(_trades(spark, data_dir))


def order_flow_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly buys and sells per symbol, classifying trades by the last price change (tick rule)."""
    return price_paths.order_flow(_trades(spark, data_dir))


def price_spike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier trades whose price differs by more than 5% from the median of neighbouring trades."""
    return price_paths.detect_price_spikes(_trades(spark, data_dir))


def cross_venue_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade with its instrument's latest price on other venues and aggregate by hour."""
    return price_paths.cross_venue_spread(_trades(spark, data_dir))


def watchlist_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol's hourly returns with those of each watchlist symbol."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return returns.watchlist_correlation(
        returns.log_returns(_trades(spark, data_dir)), watchlist
    )


def crossover_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest moving-average crossover strategies, net of costs, against buy-and-hold. Writes ``round_trips``."""
    candles = symbol_candles(_trades(spark, data_dir), MINUTE).select(
        "currency", "window_start", "open", "close"
    )
    candles = materialize(candles, "minute-candles")
    workspace = Workspace.open(spark, out_dir, "crossover")
    return backtests.summarize_backtests(
        candles,
        replace_table(backtests.round_trips(candles), workspace.path("round_trips")),
    )


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 99% value at risk (VaR) and expected shortfall per minute, and flag breaches."""
    return backtests.value_at_risk(symbol_candles(_trades(spark, data_dir), MINUTE))


def market_index_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a turnover-weighted index of the whole market per minute. Writes ``members`` and ``levels``."""
    minute_turnover = materialize(
        market_index.turnover_minutes(_trades(spark, data_dir)), "turnover-minutes"
    )
    workspace = Workspace.open(spark, out_dir, "market-index")
    constituents = replace_table(
        market_index.index_members(minute_turnover),
        workspace.path("members"),
        ["index_date"],
    )
    return replace_table(
        market_index.index_levels(minute_turnover, constituents),
        workspace.path("levels"),
    )


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")
