"""Shared SQL fragments for the DuckDB reference queries. They require tables registered as views and a UTC session."""

VALID_TIME_PREDICATE = "ts > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND ts <= arrived_at + INTERVAL 60 SECOND"

CANDLE_INPUT_TRADES = "SELECT * FROM trades WHERE ts IS NOT NULL AND currency IS NOT NULL AND isfinite(price)"
POSITIVE_PRICE_TRADES = f"{CANDLE_INPUT_TRADES} AND price > 0"
LIVE_TRADES = f"{CANDLE_INPUT_TRADES} AND {VALID_TIME_PREDICATE}"
LIVE_POSITIVE_PRICE_TRADES = f"{LIVE_TRADES} AND price > 0"

VALID_VOLUME_OR_ZERO = (
    "CASE WHEN isfinite(volume) AND volume >= 0 THEN volume ELSE 0 END"
)

DISTINCT_RECORDS = "SELECT DISTINCT * FROM topic_records"

# `body` holds the decoded record value if it is valid JSON; `message` holds it only if it is a JSON object.
PARSED_MESSAGES = f"""
    SELECT *, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS message
    FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS body
          FROM (SELECT *, try(decode(record_value)) AS text FROM ({DISTINCT_RECORDS})))
"""


def floor_time(ts: str, seconds: int) -> str:
    interval_us = seconds * 1_000_000
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {interval_us} + {interval_us}) % {interval_us})::TIMESTAMPTZ"


def millis_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000)::BIGINT"


def prices(order: str = "ts, trade_id", prefix: str = "", only: str = "true") -> str:
    return f"""first(price ORDER BY {order}) FILTER ({only}) AS "{prefix}open",
               last(price ORDER BY {order}) FILTER ({only}) AS "{prefix}close",
               max(price) FILTER ({only}) AS "{prefix}max", min(price) FILTER ({only}) AS "{prefix}min" """


def candles(
    trades: str,
    seconds: int,
    by: str = "currency,",
    order: str = "ts, trade_id",
    more: str = "",
) -> str:
    """Build an OHLC query. If non-empty, ``by`` needs a trailing comma, ``more`` (extra aggregates) a leading one."""
    return f"""
        SELECT {by} window_start, window_start + to_seconds({seconds}) AS window_end, {prices(order)} {more}
        FROM (SELECT *, {floor_time("ts", seconds)} AS window_start FROM ({trades}))
        GROUP BY {by} window_start
    """


def watermark(trades: str) -> str:
    return f"(SELECT max(ts) - INTERVAL 10 SECOND FROM ({trades}))"


def json_number(document: str, field: str) -> str:
    is_number = f"json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(json_extract_string({document}, '$.{field}') AS DOUBLE) END"


def json_string(document: str, field: str) -> str:
    is_string = f"json_type({document}, '$.{field}') = 'VARCHAR'"
    return (
        f"CASE WHEN {is_string} THEN json_extract_string({document}, '$.{field}') END"
    )


def json_type_name(duckdb_type: str) -> str:
    return f"""CASE WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN {duckdb_type} = 'VARCHAR' THEN 'string' ELSE lower({duckdb_type}) END"""


def parse_number(text: str) -> str:
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{number_pattern}') THEN try_cast({text} AS DOUBLE) END"


def format_iso_timestamp(ts: str) -> str:
    return f"strftime(({ts})::TIMESTAMP, '%Y-%m-%dT%H:%M:%S')"


def parse_iso_timestamp(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%dT%H:%M:%S')"
    return f"CASE WHEN {format_iso_timestamp(parsed)} = {text} AND year({parsed}) >= 1 THEN {parsed}::TIMESTAMPTZ END"


HOURLY_RETURNS = f"""
    SELECT currency, window_start, ln("close" / lag("close") OVER w) AS log_return
    FROM ({candles(POSITIVE_PRICE_TRADES, 3600)}) WINDOW w AS (PARTITION BY currency ORDER BY window_start)
    QUALIFY lag(window_end) OVER w = window_start
"""
