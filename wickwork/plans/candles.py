"""Batch jobs that build OHLC candles from historical trades."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.functions.times import utc_date
from wickwork.functions.validity import has_price, is_valid_for_candles
from wickwork.operators import candle_views
from wickwork.operators.candles import (
    WINDOW_COLUMNS,
    PRICE_COLUMNS,
    SYMBOL_KEY,
    WINDOW_SIZE,
    ohlc,
)
from wickwork.operators.messages import decode_trades
from wickwork.schemas import RECORD_ORDER_COLUMNS
from wickwork.sinks.tables import replace_partitions, replace_table, upsert_batch
from wickwork.sources.replay import iter_daily_loads
from wickwork.sources.tables import read_table
from wickwork.workspace import Workspace

CANDLE_COLUMNS = (*WINDOW_COLUMNS, *PRICE_COLUMNS, "open_time")
MERGED_SCHEMA = (
    "currency string, window_start timestamp, window_end timestamp, open double, close double, "
    "max double, min double, trades bigint, first_load date, last_load date"
)


def candles_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Write candles (5 seconds by default) aggregated across all symbols, with each opening trade's timestamp."""
    candles = ohlc(_trades(spark, data_dir).filter(has_price()), size).select(
        *CANDLE_COLUMNS
    )
    return replace_table(
        candles, Workspace.open(spark, out_dir, "backfill").path("candles")
    )


def candles_by_symbol(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Write each symbol's candles (5 seconds by default), partitioned by date."""
    workspace = Workspace.open(spark, out_dir, "symbol-candles")
    candles = ohlc(
        _trades(spark, data_dir).filter(is_valid_for_candles()), size, SYMBOL_KEY
    ).select(*SYMBOL_KEY, *CANDLE_COLUMNS)
    with_date = candles.withColumn("window_date", utc_date("window_start"))
    replace_partitions(with_date, workspace.path("candles"), ["window_date"])
    return workspace.read("candles", candles.schema)


def candles_broker_time(
    spark: SparkSession, data_dir: str, size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Build candles from the ``trades`` topic using broker timestamps, for when event times are unreliable."""
    records = read_table(spark, data_dir, "topic_records").filter(
        col("topic") == "trades"
    )
    trades = decode_trades(records, ["price"])
    return ohlc(trades, size, time="record_ts", tiebreak=RECORD_ORDER_COLUMNS).select(
        *CANDLE_COLUMNS
    )


def candles_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one-minute, hourly and daily candles per symbol, rolling up each resolution from the next finer one."""
    rollups = candle_views.multi_resolution_candles(_trades(spark, data_dir))
    return replace_table(
        rollups,
        Workspace.open(spark, out_dir, "rollup").path("candles"),
        ["resolution"],
    )


def candles_late_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one batch per arrival date into the candle table, so that late trades update existing candles.

    Batches that were already applied are skipped, so a day must be complete before it is loaded.
    """
    workspace = Workspace.open(spark, out_dir, "late-merge")
    for arrival_date, batch in iter_daily_loads(_trades(spark, data_dir)):
        candles = candle_views.candles_for_load(batch, arrival_date)
        upsert_batch(
            candles,
            workspace.path("candles"),
            arrival_date.isoformat(),
            "window_date",
            candle_views.merge_loads,
        )
    return workspace.read("candles", MERGED_SCHEMA)


def candles_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled 5-minute candles per symbol and day, for charts and models."""
    return candle_views.gap_filled_candles(_trades(spark, data_dir))


def candles_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's per-minute volume, turnover and VWAP, plus its cumulative intraday VWAP."""
    return candle_views.compute_vwap(_trades(spark, data_dir))


def candles_equal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's daily trades into 50 bars of approximately equal volume."""
    return candle_views.equal_volume_bars(_trades(spark, data_dir))


def daily_symbol_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each symbol's daily candle, with high and low timestamps and the change from the previous close."""
    summary = candle_views.daily_summary(_trades(spark, data_dir))
    return replace_table(
        summary, Workspace.open(spark, out_dir, "daily-summary").path("summary")
    )


def top_movers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five gainers and losers for each hour."""
    return candle_views.top_movers(_trades(spark, data_dir))


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")
