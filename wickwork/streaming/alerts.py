"""Stale-symbol and price-jump alerts on the trade stream. Both use event time, so a replay raises the same alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from wickwork.functions.times import shift_time
from wickwork.operators.candles import WATERMARK_DELAY, SYMBOL_KEY, TRADE_ORDER
from wickwork.operators.ordered import RowOrder, preceding_value
from wickwork.sinks.logs import CompactingLog
from wickwork.sinks.tables import append_batch, get_batch_path, read_previous_batch
from wickwork.streaming.candles import sessions
from wickwork.streaming.trades import filter_valid_rows, build_validation_rules
from wickwork.workspace import Running, Workspace

STALE_THRESHOLD = timedelta(minutes=15)
PRICE_RATIO_BOUNDS = (0.98, 1.02)

ALERT_TRADE_COLUMNS = ("trade_id", "currency", "ts", "price")
ALERT_TRADES_SCHEMA = "trade_id bigint, currency string, ts timestamp, price double"
WATERMARK_SCHEMA = "watermark_ts timestamp"
JUMP_ALERTS_SCHEMA = "trade_id bigint, currency string, ts timestamp, price double, prev_price double, ratio double"


def start_stale_alerts(
    trades: DataFrame,
    workspace: Workspace,
    stale_threshold: timedelta = STALE_THRESHOLD,
    delay: timedelta = WATERMARK_DELAY,
) -> Running:
    """Append one row to ``alerts`` each time a symbol stops trading for longer than ``stale_threshold``."""
    # A trade exactly `stale_threshold` later still extends the session, so the watermark must pass that
    # instant, not just reach it. Watermarks have millisecond resolution.
    trade_sessions = sessions(
        filter_valid_rows(trades, build_validation_rules(positive_price=True)),
        stale_threshold,
        delay + timedelta(milliseconds=1),
    )
    alerts = trade_sessions.select(
        "currency",
        col("close_time").alias("last_ts"),
        shift_time("close_time", stale_threshold).alias("stale_at"),
        col("close").alias("last_price"),
    )
    return workspace.append(alerts, "alerts")


def start_jump_alerts(
    trades: DataFrame,
    workspace: Workspace,
    ratio_bounds: tuple[float, float] = PRICE_RATIO_BOUNDS,
    delay: timedelta = WATERMARK_DELAY,
) -> Running:
    """Append to ``alerts`` each trade whose price ratio to its symbol's previous trade is outside ``ratio_bounds``.

    Trades are compared in event-time order, so each is buffered until the watermark passes it, and those
    that arrive behind the watermark go to ``late``. Keyed state would send all of a hot
    symbol's trades through one task. Instead, each batch persists its watermark, the trades
    that are still ``pending``, and the latest processed trade for each symbol it updated.
    """
    pending_path = workspace.path("pending")
    watermarks_path = workspace.path("watermarks")
    scratch = workspace.own
    alerts_table = workspace.table("alerts")
    late_table = workspace.table("late")
    last_trades_log = CompactingLog(
        workspace.spark, workspace.path("last_trades"), ALERT_TRADES_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scratch.claim(get_batch_path(watermarks_path, batch_id))
        scratch.claim(get_batch_path(pending_path, batch_id))
        prev_watermark = read_previous_batch(
            spark, watermarks_path, batch_id, WATERMARK_SCHEMA
        )
        watermark = (
            batch.select(shift_time("ts", -delay))
            .union(prev_watermark)
            .toDF("ts")
            .select(F.max("ts").alias("watermark_ts"))
        )
        is_ready = (
            col("ts") < append_batch(watermark, watermarks_path, batch_id).scalar()
        )
        if batch_id > 0:
            is_late = coalesce(col("ts") < prev_watermark.scalar(), lit(False))
            late_table.append(batch.filter(is_late), batch_id)
            batch = batch.filter(~is_late)
        buffered_trades = read_previous_batch(
            spark, pending_path, batch_id, ALERT_TRADES_SCHEMA
        ).unionByName(batch)
        ready_trades = buffered_trades.filter(is_ready)

        prev_trades = _get_latest_trades(
            last_trades_log.before(batch_id).join(ready_trades, "currency", "left_semi")
        )
        price_series = ready_trades.withColumn("is_judged", lit(False)).unionByName(
            prev_trades.withColumn("is_judged", lit(True))
        )
        alerts_table.append(_detect_price_jumps(price_series, ratio_bounds), batch_id)
        last_trades_log.append(ready_trades, batch_id, _get_latest_trades)
        append_batch(buffered_trades.filter(~is_ready), pending_path, batch_id)
        # Only the current batch can still be retried, and it needs only the previous batch's snapshot.
        scratch.retire(get_batch_path(watermarks_path, batch_id - 2))
        scratch.retire(get_batch_path(pending_path, batch_id - 2))

    valid_trades = filter_valid_rows(
        trades, build_validation_rules(positive_price=True)
    ).select(*ALERT_TRADE_COLUMNS)
    return workspace.each_batch(valid_trades, "alerts", process_batch).reading(
        lambda: alerts_table.read(JUMP_ALERTS_SCHEMA)
    )


def _get_latest_trades(trades: DataFrame) -> DataFrame:
    latest = trades.groupBy("currency").agg(
        F.max(struct(*TRADE_ORDER, "price")).alias("last")
    )
    return latest.select("currency", "last.*").select(*ALERT_TRADE_COLUMNS)


def _detect_price_jumps(
    trades: DataFrame, ratio_bounds: tuple[float, float]
) -> DataFrame:
    order = RowOrder.fit(trades, SYMBOL_KEY, TRADE_ORDER)
    price_changes = order.scan(trades, prev_price=preceding_value(col("price")))
    price_changes = price_changes.withColumn("ratio", col("price") / col("prev_price"))
    return price_changes.filter(
        ~col("is_judged") & ~col("ratio").between(*ratio_bounds)
    ).select(*ALERT_TRADE_COLUMNS, "prev_price", "ratio")
