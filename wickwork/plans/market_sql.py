"""DuckDB reference queries for the market statistics. EMAs are tested against loop-based implementations instead."""

from wickwork.plans.common_sql import (
    VALID_VOLUME_OR_ZERO,
    HOURLY_RETURNS,
    LIVE_POSITIVE_PRICE_TRADES,
    POSITIVE_PRICE_TRADES,
    candles,
    floor_time,
)

_TRADE_WINDOW_SPEC = "PARTITION BY currency ORDER BY ts, trade_id"
_CANDLE_WINDOW_SPEC = "PARTITION BY currency ORDER BY window_start"

CANDLE_MOVING_BANDS = f"""
    SELECT currency, window_start, "close",
           CASE WHEN n = 20 THEN mean END AS sma,
           CASE WHEN n = 20 THEN mean + 2 * deviation END AS upper_band,
           CASE WHEN n = 20 THEN mean - 2 * deviation END AS lower_band,
           CASE WHEN n = 20 THEN highest END AS channel_max, CASE WHEN n = 20 THEN lowest END AS channel_min
    FROM (SELECT *, count(*) OVER w AS n, avg("close") OVER w AS mean, stddev_pop("close") OVER w AS deviation,
                 max("max") OVER w AS highest, min("min") OVER w AS lowest
          FROM ({candles(POSITIVE_PRICE_TRADES, 60)}) WINDOW w AS ({_CANDLE_WINDOW_SPEC} ROWS 19 PRECEDING))
"""

REALIZED_VOLATILITY = f"""
    SELECT currency, window_start::DATE AS trade_date, count(*) AS candles,
           sqrt(sum(ln("close" / previous) ^ 2)) AS close_volatility,
           sqrt(sum(ln("max" / "min") ^ 2) / (4 * ln(2))) AS range_volatility
    FROM (SELECT *, lag("close") OVER (PARTITION BY currency, window_start::DATE ORDER BY window_start) AS previous
          FROM ({candles(POSITIVE_PRICE_TRADES, 300)}))
    GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
    WITH path AS (SELECT *, max(price) OVER ({_TRADE_WINDOW_SPEC}) AS peak, row_number() OVER ({_TRADE_WINDOW_SPEC}) AS n
                  FROM ({POSITIVE_PRICE_TRADES})),
    trough AS (SELECT * FROM path QUALIFY row_number() OVER (PARTITION BY currency ORDER BY price / peak, n) = 1)
    SELECT currency, min(path.ts) FILTER (path.price = trough.peak) AS peak_at, trough.peak AS peak_price,
           trough.ts AS trough_at, trough.price AS trough_price, trough.price / trough.peak AS trough_ratio,
           min(path.ts) FILTER (path.n > trough.n AND path.price >= trough.peak) AS recovered_at
    FROM trough JOIN path USING (currency) GROUP BY ALL
"""

TIME_WEIGHTED_PRICE = f"""
    SELECT currency, hour_start, sum(held) / 1e6 AS covered_seconds, sum(price * held) / sum(held) AS twap
    FROM (SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start)) AS held
          FROM (SELECT *, {floor_time("ts", 3600)} + to_hours(unnest([0, 1])) AS hour_start
                FROM (SELECT *, least(lead(ts) OVER ({_TRADE_WINDOW_SPEC}), ts + INTERVAL 300 SECOND) AS until FROM ({POSITIVE_PRICE_TRADES}))))
    WHERE held > 0 GROUP BY ALL
"""

ORDER_FLOW_BY_TICK = f"""
    SELECT currency, {floor_time("ts", 3600)} AS hour_start, count(*) FILTER (side > 0) AS buys,
           count(*) FILTER (side < 0) AS sells, count(*) - count(side) AS unclassified,
           coalesce(sum({VALID_VOLUME_OR_ZERO}) FILTER (side > 0), 0) AS buy_volume,
           coalesce(sum({VALID_VOLUME_OR_ZERO}) FILTER (side < 0), 0) AS sell_volume
    FROM (SELECT *, last_value(tick IGNORE NULLS) OVER ({_TRADE_WINDOW_SPEC}) AS side
          FROM (SELECT *, nullif(price - lag(price) OVER ({_TRADE_WINDOW_SPEC}), 0) AS tick FROM ({POSITIVE_PRICE_TRADES})))
    GROUP BY ALL
"""

PRICE_SPIKE_TRADES = f"""
    SELECT trade_id, currency, ts, price, median_price, price / median_price AS ratio
    FROM (SELECT *, (around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) / 2 AS median_price
          FROM (SELECT *, list_sort(list(price) OVER ({_TRADE_WINDOW_SPEC} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
                                                      EXCLUDE CURRENT ROW)) AS around
                FROM ({POSITIVE_PRICE_TRADES})))
    WHERE len(around) >= 4 AND (ratio > 1.05::DOUBLE OR ratio < 0.95::DOUBLE)
"""

CROSS_VENUE_SPREAD = f"""
    WITH listed AS (SELECT *, split_part(currency, ':', 1) AS venue, currency[strpos(currency, ':') + 1:] AS instrument
                    FROM ({POSITIVE_PRICE_TRADES}) WHERE contains(currency, ':'))
    SELECT instrument, venue, other_venue, {floor_time("ts", 3600)} AS hour_start, count(*) AS matches,
           avg(ratio) AS mean_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio
    FROM (SELECT own.instrument, own.venue, other.venue AS other_venue, own.ts,
                 own.price / last(other.price ORDER BY other.ts, other.trade_id) AS ratio
          FROM listed AS own JOIN listed AS other
            ON own.instrument = other.instrument AND own.venue <> other.venue
           AND other.ts BETWEEN own.ts - INTERVAL 60 SECOND AND own.ts
          GROUP BY own.trade_id, own.instrument, own.venue, other.venue, own.ts, own.price)
    GROUP BY ALL
"""

WATCHLIST_RETURN_CORRELATION = f"""
    WITH returns AS ({HOURLY_RETURNS})
    SELECT x.currency AS watched, y.currency, count(*) AS hours, corr(y.log_return, x.log_return) AS correlation,
           regr_slope(y.log_return, x.log_return) AS beta
    FROM returns AS x JOIN returns AS y ON x.window_start = y.window_start AND x.currency <> y.currency
    WHERE x.currency IN (SELECT symbol FROM watchlist) GROUP BY ALL
    HAVING count(*) >= 5 AND count(DISTINCT x.log_return) > 1 AND count(DISTINCT y.log_return) > 1
"""

CROSSOVER_BACKTEST = f"""
    WITH rules(fast, slow) AS (VALUES (5, 20), (10, 50), (50, 200)),
    signals AS (
        SELECT *, row_number() OVER w AS n,
               n >= slow AND avg("close") OVER (w ROWS fast - 1 PRECEDING)
                             > 1.000000001::DOUBLE * avg("close") OVER (w ROWS slow - 1 PRECEDING) AS is_long
        FROM ({candles(POSITIVE_PRICE_TRADES, 60)}), rules WINDOW w AS (PARTITION BY currency, fast ORDER BY window_start)),
    held AS (
        SELECT *, lag(is_long, 1, false) OVER w AS is_held, coalesce(lead("open") OVER w, "close") AS until_price,
               count(*) FILTER (NOT is_long) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS trip
        FROM signals WINDOW w AS (PARTITION BY currency, fast ORDER BY n)),
    trips AS (
        SELECT currency, fast, arg_max(until_price, n) / arg_min("open", n) * 0.9995::DOUBLE ^ 2 AS growth
        FROM held WHERE is_held GROUP BY currency, fast, trip)
    SELECT currency, fast, slow, count(growth) AS round_trips, count(*) FILTER (growth > 1) AS winners,
           coalesce(product(growth), 1) AS final_equity, hold_equity
    FROM (SELECT currency, fast, slow, arg_max("close", n) / arg_min("open", n) AS hold_equity
          FROM signals GROUP BY ALL)
    LEFT JOIN trips USING (currency, fast) GROUP BY ALL
"""

VALUE_AT_RISK_BACKTEST = f"""
    SELECT currency, window_start, loss, len(earlier)::INT AS history, earlier[k] AS value_at_risk,
           list_avg(earlier[:k]) AS expected_shortfall, loss > earlier[k] AS breached
    FROM (SELECT *, list_reverse_sort(list(loss) OVER ({_CANDLE_WINDOW_SPEC} ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))
                    AS earlier, (len(earlier) + 99) // 100 AS k
          FROM (SELECT *, 1 - "close" / lag("close") OVER ({_CANDLE_WINDOW_SPEC}) AS loss FROM ({candles(POSITIVE_PRICE_TRADES, 60)}))
          WHERE loss IS NOT NULL)
    WHERE len(earlier) >= 20
"""

MARKET_INDEX_LEVELS = f"""
    WITH usable AS ({LIVE_POSITIVE_PRICE_TRADES} AND currency <> ''), minutes AS ({candles("FROM usable", 60)}),
    members AS (
        SELECT *, turnover / sum(turnover) OVER (PARTITION BY day) AS weight
        FROM (SELECT currency, ts::DATE + 1 AS day, sum(price * {VALID_VOLUME_OR_ZERO}) AS turnover,
                     last(price ORDER BY ts, trade_id) AS base FROM usable GROUP BY ALL HAVING turnover > 0)),
    moments AS (
        SELECT DISTINCT day, window_start FROM minutes JOIN members USING (currency) WHERE window_start::DATE = day),
    ratios AS (
        SELECT day, wanted.window_start, count(*) AS members, product(("close" / base) ^ weight) AS day_ratio
        FROM (FROM moments JOIN members USING (day)) AS wanted
        ASOF JOIN minutes ON wanted.currency = minutes.currency AND wanted.window_start >= minutes.window_start
        GROUP BY ALL),
    openings AS (
        SELECT day, 100 * coalesce(product(arg_max(day_ratio, window_start))
                                   OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS opening
        FROM ratios GROUP BY day)
    SELECT window_start, members, day_ratio, day_ratio * opening AS level FROM ratios JOIN openings USING (day)
"""

CANDLE_PATTERN_OUTCOMES = f"""
    WITH shaped AS (
        SELECT *, abs("close" - "open") AS body, "max" - greatest("open", "close") AS above,
               least("open", "close") - "min" AS below, lag("open") OVER w AS last_open,
               lag("close") OVER w AS last_close, lead("close", 5) OVER w / "close" AS forward_ratio
        FROM ({candles(POSITIVE_PRICE_TRADES, 60)}) WINDOW w AS ({_CANDLE_WINDOW_SPEC}))
    SELECT currency, window_start, pattern, "close", forward_ratio
    FROM shaped, LATERAL (VALUES
        ('doji', "max" > "min" AND 10 * body <= "max" - "min"),
        ('hammer', body > 0 AND below >= 2 * body AND above <= body),
        ('shooting_star', body > 0 AND above >= 2 * body AND below <= body),
        ('bullish_engulfing', "open" < last_close AND last_close < last_open AND last_open < "close"),
        ('bearish_engulfing', "open" > last_close AND last_close > last_open AND last_open > "close")
    ) AS rules(pattern, is_met) WHERE is_met
"""
