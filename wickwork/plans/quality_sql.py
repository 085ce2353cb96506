"""DuckDB reference queries for the data quality jobs."""

from wickwork.plans.common_sql import (
    LIVE_TRADES,
    POSITIVE_PRICE_TRADES,
    VALID_TIME_PREDICATE,
    floor_time,
    millis_between,
    prices,
)

_QUALITY_RULES = {
    "no_ts": "ts IS NULL",
    "epoch_ts": "epoch_us(ts) <= 0",
    "future_ts": "ts > arrived_at + INTERVAL 60 SECOND",
    "late": "epoch_us(ts) > 0 AND ts < arrived_at - INTERVAL 10 SECOND",
    "no_price": "price IS NULL OR NOT isfinite(price)",
    "nonpositive_price": "isfinite(price) AND price <= 0",
    "no_symbol": "currency IS NULL OR currency = ''",
    "bad_volume": "volume IS NULL OR NOT isfinite(volume) OR volume < 0",
}

TRADES_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT arrived_at::DATE AS arrival_date, '{rule}' AS rule, count(*) FILTER ({violation_predicate}) AS violations,
               count(*) AS trades, min(trade_id) FILTER ({violation_predicate}) AS first_trade_id
        FROM trades GROUP BY 1"""
    for rule, violation_predicate in _QUALITY_RULES.items()
)

TRADES_CLEAN_TABLE = f"""
    SELECT min(trade_id) AS trade_id, ts::DATE AS trade_date, ts, price, currency, volume, count(*) AS copies
    FROM ({LIVE_TRADES}) WHERE currency <> '' AND price > 0 AND isfinite(volume) AND volume >= 0 GROUP BY ALL
"""

SYMBOL_SPELLING_VARIANTS = """
    SELECT currency, trades, first(currency) OVER w AS usual_spelling, first(trades) OVER w AS usual_trades
    FROM (SELECT currency, count(*) AS trades FROM trades WHERE currency IS NOT NULL GROUP BY 1)
    WINDOW w AS (PARTITION BY nfc_normalize(lower(trim(currency, ' '))) ORDER BY trades DESC, currency)
    QUALIFY currency <> usual_spelling
"""

FLOAT_PRECISION_LOSS = f"""
    SELECT currency, count(DISTINCT price) AS prices,
           count(DISTINCT price) - count(DISTINCT price::FLOAT) AS prices_lost,
           max(abs(price::FLOAT::DOUBLE - price)) AS max_error
    FROM ({POSITIVE_PRICE_TRADES}) GROUP BY currency
"""


def _with_arrival_watermark(trades_sql: str) -> str:
    return f"""
        SELECT *, {floor_time("ts", 5)} + INTERVAL 5 SECOND AS window_end,
               max(ts) OVER (ORDER BY arrived_at, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM ({trades_sql})
    """


_WATERMARKED_TRADES = _with_arrival_watermark(
    f"SELECT * FROM trades WHERE {VALID_TIME_PREDICATE}"
)

LATE_TRADES_AUDIT = f"""
    SELECT trade_id, currency, ts, watermark_ts, window_end, {millis_between("ts", "watermark_ts")} AS behind_ms,
           CASE WHEN window_end <= watermark_ts THEN 'dropped' ELSE 'kept' END AS verdict
    FROM (SELECT *, seen - INTERVAL 10 SECOND AS watermark_ts FROM ({_WATERMARKED_TRADES})) WHERE ts < watermark_ts
"""

WATERMARK_DELAY_TRADEOFF = " UNION ALL ".join(
    f"""SELECT {delay} AS delay_seconds, coalesce(sum(n), 0)::BIGINT AS trades,
               coalesce(sum(lost), 0)::BIGINT AS dropped,
               count(*) FILTER (lost > 0) AS windows_hit, count(*) FILTER (lost = n) AS windows_lost
        FROM (SELECT count(*) AS n, count(*) FILTER (window_end <= seen - to_seconds({delay})) AS lost
              FROM ({_WATERMARKED_TRADES}) GROUP BY window_end)"""
    for delay in (0, 5, 10, 30, 60, 600, 3600)
)

CANDLES_LATE_REVISIONS = f"""
    SELECT * FROM (
        SELECT currency, window_end - INTERVAL 5 SECOND AS window_start, {prices()},
               {prices(prefix="live_", only="NOT is_late")}, count(*) FILTER (is_late) AS late_trades
        FROM (SELECT *, coalesce(window_end <= seen - INTERVAL 10 SECOND, false) AS is_late
              FROM ({_with_arrival_watermark(LIVE_TRADES)}))
        GROUP BY currency, window_end)
    WHERE live_open IS NULL OR "open" <> live_open OR "close" <> live_close OR "max" <> live_max OR "min" <> live_min
"""
