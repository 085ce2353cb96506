"""DuckDB reference queries for the batch candle jobs."""

from wickwork.plans.common_sql import (
    CANDLE_INPUT_TRADES,
    VALID_VOLUME_OR_ZERO,
    POSITIVE_PRICE_TRADES,
    PARSED_MESSAGES,
    candles,
    floor_time,
    json_number,
    prices,
)

_OPEN_TIME = ", min(ts) AS open_time"
_TOTALS_COLUMNS = f", count(*) AS trades, sum({VALID_VOLUME_OR_ZERO}) AS volume"

CANDLES_BACKFILL = candles(
    "SELECT * FROM trades WHERE ts IS NOT NULL AND isfinite(price)",
    5,
    by="",
    more=_OPEN_TIME,
)

CANDLES_BY_SYMBOL = candles(CANDLE_INPUT_TRADES, 5, more=_OPEN_TIME)

CANDLES_BROKER_TIME = candles(
    f"""SELECT partition_id, record_offset, record_ts AS ts, {json_number("message", "price")} AS price
        FROM ({PARSED_MESSAGES}) WHERE topic = 'trades' AND price IS NOT NULL""",
    5,
    by="",
    order="ts, partition_id, record_offset",
    more=_OPEN_TIME,
)

CANDLES_ROLLUP = " UNION ALL ".join(
    f"SELECT '{resolution}' AS resolution, * FROM ({candles(CANDLE_INPUT_TRADES, seconds, more=_TOTALS_COLUMNS)})"
    for resolution, seconds in {"1m": 60, "1h": 3600, "1d": 86400}.items()
)

CANDLES_LATE_MERGE = candles(
    CANDLE_INPUT_TRADES,
    5,
    more=", count(*) AS trades, min(arrived_at)::DATE AS first_load, max(arrived_at)::DATE AS last_load",
)

CANDLES_GAP_FILL = f"""
    WITH traded AS ({candles(POSITIVE_PRICE_TRADES, 300, more=", count(*) AS trades")}),
    grid AS (SELECT currency, unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTE)) AS slot
             FROM traded GROUP BY currency, window_start::DATE)
    SELECT grid.currency, slot AS window_start,
           CASE WHEN slot = traded.window_start THEN "open" ELSE "close" END AS "open", "close",
           CASE WHEN slot = traded.window_start THEN "max" ELSE "close" END AS "max",
           CASE WHEN slot = traded.window_start THEN "min" ELSE "close" END AS "min",
           CASE WHEN slot = traded.window_start THEN trades ELSE 0 END AS trades,
           slot <> traded.window_start AS is_filled
    FROM grid ASOF JOIN traded ON grid.currency = traded.currency AND slot >= traded.window_start
"""

CANDLES_VWAP = f"""
    SELECT *, turnover / nullif(volume, 0) AS vwap, sum(turnover) OVER w / nullif(sum(volume) OVER w, 0) AS day_vwap
    FROM (SELECT currency, {floor_time("ts", 60)} AS window_start {_TOTALS_COLUMNS}, sum(price * {VALID_VOLUME_OR_ZERO}) AS turnover
          FROM ({POSITIVE_PRICE_TRADES}) GROUP BY ALL)
    WINDOW w AS (PARTITION BY currency, window_start::DATE ORDER BY window_start)
"""

CANDLES_EQUAL_VOLUME = f"""
    SELECT currency, trade_date, bar, min(ts) AS open_time, max(ts) AS close_time, {prices()},
           count(*) AS trades, sum(units) / 1e6 AS volume
    FROM (SELECT *, (50 * (sum(units) OVER (day ORDER BY ts, trade_id) - units) // sum(units) OVER day)::INT AS bar
          FROM (SELECT *, ts::DATE AS trade_date,
                       (try_cast(volume::VARCHAR AS DECIMAL(18, 6))::DECIMAL(30, 6) * 1000000)::HUGEINT AS units
                FROM ({POSITIVE_PRICE_TRADES}))
          WHERE units > 0 WINDOW day AS (PARTITION BY currency, trade_date))
    GROUP BY ALL
"""

DAILY_SYMBOL_SUMMARY = f"""
    SELECT *, lag("close") OVER w AS prev_close, "close" / lag("close") OVER w AS change_ratio
    FROM (SELECT currency, ts::DATE AS trade_date, {prices()},
                 first(ts ORDER BY price DESC, ts) AS max_at, first(ts ORDER BY price, ts) AS min_at {_TOTALS_COLUMNS}
          FROM ({POSITIVE_PRICE_TRADES}) GROUP BY ALL)
    WINDOW w AS (PARTITION BY currency ORDER BY trade_date)
"""

TOP_MOVERS_HOURLY = " UNION ALL ".join(
    f"""SELECT window_start AS hour_start, '{side}' AS side,
               row_number() OVER (PARTITION BY window_start ORDER BY "close" / "open" {direction}, currency)::INT
                   AS place,
               currency, "open", "close", "close" / "open" AS change_ratio
        FROM ({candles(POSITIVE_PRICE_TRADES, 3600)}) WHERE "close" / "open" {comparison} 1 QUALIFY place <= 5"""
    for side, comparison, direction in (("up", ">", "DESC"), ("down", "<", "ASC"))
)
