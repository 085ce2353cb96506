"""Streaming jobs over the landed trades.

When rerun with the same ``out_dir``, a stream processes only new files and a replay resumes with the remaining days.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.times import MINUTE
from wickwork.sources.replay import Replay
from wickwork.sources.tables import read_table, stream_table, table_path
from wickwork.streaming import alerts, candles, trades
from wickwork.workspace import Workspace

SLIDE_DURATION = timedelta(seconds=15)


def candles_by_symbol_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit finalized 5-second candles per symbol, preventing future-dated trades from advancing the watermark."""
    workspace = _open_sized_workspace(spark, data_dir, out_dir, "symbol-candles")
    return (
        candles.start_symbol_candles(_stream_trades(spark, data_dir), workspace)
        .result()
        .drop("trades")
    )


def candles_sliding_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit candles per symbol over a one-minute window that slides every 15 seconds."""
    workspace = _open_sized_workspace(spark, data_dir, out_dir, "sliding-candles")
    return candles.start_symbol_candles(
        _stream_trades(spark, data_dir), workspace, MINUTE, slide=SLIDE_DURATION
    ).result()


def candles_cascade_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish finalized 5-second candles and their one-minute rollups per symbol, and return the rollups."""
    workspace = _open_sized_workspace(spark, data_dir, out_dir, "cascade")
    return candles.start_cascade(_stream_trades(spark, data_dir), workspace).result()


def candles_late_drop_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the trades day by day through the candle stream, restarting it each time and dropping late trades."""
    workspace = Workspace.open(spark, out_dir, "late-drop")
    return candles.replay_daily_candles(
        _create_trades_replay(data_dir, workspace), workspace
    )


def candles_live_upsert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the trades day by day and upsert one-minute candles, including open windows, into a serving table."""
    workspace = Workspace.open(spark, out_dir, "serving-candles")
    replay = _create_trades_replay(data_dir, workspace)
    for _ in replay.deliveries():
        candles.start_serving_candles(replay.stream(), workspace).wait()
    return candles.read_serving_candles(workspace)


def trades_dedup_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream so that re-sent trades do not inflate counts and volumes."""
    workspace = Workspace.open(spark, out_dir, "distinct-trades")
    return trades.start_distinct_trades(
        _stream_trades(spark, data_dir), workspace
    ).result()


def trade_bursts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one candle per completed burst: a session window of a symbol's trades at most 30 seconds apart."""
    workspace = _open_sized_workspace(spark, data_dir, out_dir, "bursts")
    return candles.start_bursts(_stream_trades(spark, data_dir), workspace).result()


def price_jump_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on trades whose price differs by more than 2% from the symbol's previous trade."""
    return alerts.start_jump_alerts(
        _stream_trades(spark, data_dir), Workspace.open(spark, out_dir, "jump-alerts")
    ).result()


def stale_symbol_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a previously active symbol has no trades for more than 15 minutes."""
    return alerts.start_stale_alerts(
        _stream_trades(spark, data_dir), Workspace.open(spark, out_dir, "stale-alerts")
    ).result()


def latest_price_board_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest trade per symbol. A late trade never overwrites a newer one."""
    return trades.start_price_board(
        _stream_trades(spark, data_dir), Workspace.open(spark, out_dir, "price-board")
    ).result()


def _stream_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "trades")


def _open_sized_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None, label: str
) -> Workspace:
    return Workspace.open(spark, out_dir, label).sized_for(
        table_path(data_dir, "trades")
    )


def _create_trades_replay(data_dir: str, workspace: Workspace) -> Replay:
    return Replay(
        read_table(workspace.spark, data_dir, "trades"), workspace.path("replay")
    )
