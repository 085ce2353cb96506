"""DuckDB reference queries for the streaming jobs' output after all trades have been processed."""

from wickwork.plans.common_sql import (
    LIVE_TRADES,
    LIVE_POSITIVE_PRICE_TRADES,
    VALID_TIME_PREDICATE,
    candles,
    floor_time,
    prices,
    watermark,
)

_TRADE_COUNT_COLUMN = ", count(*) AS trades"
_FINITE_VOLUME = "CASE WHEN isfinite(volume) THEN volume END AS volume"

CANDLES_BY_SYMBOL_STREAM = f"SELECT * FROM ({candles(LIVE_TRADES, 5)}) WHERE window_end <= {watermark(LIVE_TRADES)}"

CANDLES_SLIDING_STREAM = f"""
    SELECT currency, window_start, window_start + INTERVAL 60 SECOND AS window_end, {prices()} {_TRADE_COUNT_COLUMN}
    FROM (SELECT *, {floor_time("ts", 15)} - to_seconds(unnest([0, 15, 30, 45])) AS window_start FROM ({LIVE_TRADES}))
    WHERE window_start + INTERVAL 60 SECOND <= {watermark(LIVE_TRADES)} GROUP BY ALL
"""

CANDLES_CASCADE_STREAM = f"""
    SELECT * FROM ({candles(LIVE_TRADES, 60, more=f"{_TRADE_COUNT_COLUMN}, count(DISTINCT {floor_time('ts', 5)})::INT AS base_candles")})
    WHERE window_end <= {watermark(LIVE_TRADES)}
"""


def _daily_watermarks_sql(trades_sql: str) -> str:
    return f"""
        SELECT *, lag(mark) OVER (ORDER BY day) AS previous_mark
        FROM (SELECT day, max(latest) OVER (ORDER BY day) - INTERVAL 10 SECOND AS mark
              FROM (SELECT arrived_at::DATE AS day, max(ts) AS latest FROM ({trades_sql}) GROUP BY 1))
    """


def _on_time_trades_sql(trades_sql: str, window_seconds: int) -> str:
    return f"""
        SELECT * FROM ({trades_sql}) JOIN ({_daily_watermarks_sql(trades_sql)}) ON day = arrived_at::DATE
        WHERE previous_mark IS NULL OR {floor_time("ts", window_seconds)} + to_seconds({window_seconds}) > previous_mark
    """


_ALL_SYMBOL_TRADES = (
    f"SELECT * FROM trades WHERE isfinite(price) AND {VALID_TIME_PREDICATE}"
)

CANDLES_LATE_DROP_STREAM = f"""
    SELECT candle.*, min(day) AS emitted_on
    FROM ({candles(_on_time_trades_sql(_ALL_SYMBOL_TRADES, 5), 5, by="", more=_TRADE_COUNT_COLUMN)}) AS candle
    JOIN ({_daily_watermarks_sql(_ALL_SYMBOL_TRADES)}) ON mark >= window_end GROUP BY ALL
"""

CANDLES_LIVE_UPSERT_STREAM = f"""
    SELECT *, window_end <= {watermark(LIVE_TRADES)} AS is_final FROM ({candles(_on_time_trades_sql(LIVE_TRADES, 60), 60, more=_TRADE_COUNT_COLUMN)})
"""

TRADES_DEDUP_STREAM = f"SELECT DISTINCT currency, ts, price, {_FINITE_VOLUME} FROM ({LIVE_POSITIVE_PRICE_TRADES})"

TRADE_BURSTS_STREAM = f"""
    SELECT currency, min(ts) AS first_ts, max(ts) AS last_ts, {prices()} {_TRADE_COUNT_COLUMN}
    FROM (SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY currency ORDER BY ts, trade_id) AS burst
          FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY currency ORDER BY ts, trade_id) + INTERVAL 30 SECOND
                            AS is_first
                FROM ({LIVE_TRADES})))
    GROUP BY currency, burst HAVING max(ts) + INTERVAL 30 SECOND <= {watermark(LIVE_TRADES)}
"""

PRICE_JUMP_ALERTS_STREAM = f"""
    SELECT *, price / prev_price AS ratio
    FROM (SELECT trade_id, currency, ts, price,
                 lag(price) OVER (PARTITION BY currency ORDER BY ts, trade_id) AS prev_price
          FROM ({LIVE_POSITIVE_PRICE_TRADES}))
    WHERE (ratio > 1.02::DOUBLE OR ratio < 0.98::DOUBLE) AND ts < {watermark(LIVE_POSITIVE_PRICE_TRADES)}
"""

STALE_SYMBOL_ALERTS_STREAM = f"""
    SELECT currency, ts AS last_ts, ts + INTERVAL 15 MINUTE AS stale_at, price AS last_price
    FROM (SELECT *, lead(ts) OVER (PARTITION BY currency ORDER BY ts, trade_id) AS next_ts FROM ({LIVE_POSITIVE_PRICE_TRADES}))
    WHERE (next_ts IS NULL OR next_ts > stale_at) AND stale_at < {watermark(LIVE_POSITIVE_PRICE_TRADES)}
"""

LATEST_PRICE_BOARD_STREAM = f"""
    SELECT currency, trade_id, ts, price, {_FINITE_VOLUME}, count(*) OVER (PARTITION BY currency) AS trades_seen
    FROM ({LIVE_POSITIVE_PRICE_TRADES}) QUALIFY row_number() OVER (PARTITION BY currency ORDER BY ts DESC, trade_id DESC) = 1
"""
