"""DuckDB reference queries for the feed jobs."""

from wickwork.plans.common_sql import (
    candles,
    format_iso_timestamp,
    json_number,
    json_string,
    millis_between,
    watermark,
)

_FRAMES = """
    SELECT *, CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS elements
    FROM (SELECT *, CASE WHEN json_valid(frame) THEN frame END AS body FROM feed_frames)
"""

_ELEMENTS = f"""
    SELECT frame_id, conn_id, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS element
    FROM ({_FRAMES})
"""


def _validated_elements_sql(strict: bool = False) -> str:
    def field_or_default(field: str, value_expr: str, default: str) -> str:
        return f"CASE WHEN json_exists(element, '$.{field}') THEN {value_expr} ELSE {default} END"

    has_required_fields = (
        " AND ".join(f"json_exists(element, '$.{field}')" for field in "pstv")
        if strict
        else "true"
    )
    return f"""
        SELECT *, min(pos) FILTER (fault IS NOT NULL) OVER (PARTITION BY frame_id) AS first_bad_pos,
               CASE WHEN fault IS NULL THEN make_timestamp(floor(t / 1000)::BIGINT * 1000000)::TIMESTAMPTZ END AS ts
        FROM (SELECT *, CASE WHEN element IS NULL OR json_type(element) <> 'OBJECT' THEN 'not_object'
                             WHEN NOT ({has_required_fields}) THEN 'missing_member'
                             WHEN t IS NULL THEN 't_not_number'
                             WHEN t < epoch_ms(TIMESTAMP '0001-01-01') OR t >= epoch_ms(TIMESTAMP '10000-01-01')
                             THEN 't_out_of_range' END AS fault
              FROM (SELECT *, {field_or_default("p", json_number("element", "p"), "0")} AS price,
                           {field_or_default("s", json_string("element", "s"), "''")} AS currency,
                           {field_or_default("t", json_number("element", "t"), "0")} AS t,
                           {field_or_default("v", json_number("element", "v"), "0")} AS volume
                    FROM ({_ELEMENTS})))
    """


def _trades(strict: bool = False) -> str:
    return f"SELECT * FROM ({_validated_elements_sql(strict)}) WHERE first_bad_pos IS NULL OR pos < first_bad_pos"


FEED_INGEST_TO_TOPIC = f"""
    SELECT frame_id, pos, currency AS message_key, price, currency, {format_iso_timestamp("ts")} AS ts, volume FROM ({_trades()})
"""

FEED_STRICT_JSON_LINES = f"""SELECT price, currency, {format_iso_timestamp("ts")} AS ts, volume FROM ({_trades(strict=True)})"""

_PRICED_TRADES = f"""
    SELECT frame_id, pos, ts, price::FLOAT AS price FROM ({_trades()}) WHERE price IS NOT NULL AND epoch_us(ts) >= 0
"""

FEED_TO_CANDLES_STREAM = f"""
    SELECT * FROM ({candles(_PRICED_TRADES, 5, by="", order="ts, frame_id, pos")}) WHERE window_end <= {watermark(_PRICED_TRADES)}
"""

NORMALIZE_LENIENT = (
    f"SELECT frame_id, pos, ts, price, currency, volume FROM ({_trades()})"
)

NORMALIZE_STRICT = (
    f"SELECT frame_id, pos, ts, price, currency, volume FROM ({_trades(strict=True)})"
)

FILTER_TRADE_FRAMES = f"""
    SELECT frame_id, conn_id, received_at, frame, len(elements)::INT AS elements
    FROM ({_FRAMES}) WHERE elements IS NOT NULL
"""


def _rejects(strict: bool = False) -> str:
    """Build the rejects query. Elements in ``raw`` use DuckDB's JSON formatting but match the job's semantically."""
    return f"""
        SELECT frame_id, -1 AS pos, CASE WHEN body IS NULL THEN 'malformed_frame' ELSE 'data_not_array' END AS reason,
               frame AS raw
        FROM ({_FRAMES}) WHERE body IS NULL OR ({strict} AND json_exists(body, '$.data') AND elements IS NULL)
        UNION ALL
        SELECT frame_id, pos, CASE WHEN pos = first_bad_pos THEN fault ELSE 'after_bad_trade' END,
               coalesce(element::VARCHAR, 'null')
        FROM ({_validated_elements_sql(strict)}) WHERE pos >= first_bad_pos
    """


FEED_REJECTS = _rejects()

REJECT_BAD_INPUT = _rejects(strict=True)

FEED_WATCHLIST_TRADES = f"""
    SELECT frame_id, pos, ts, price, currency, volume FROM ({_trades()})
    WHERE currency IN (SELECT symbol FROM watchlist)
"""

FEED_SALVAGE_TRADES = f"""
    SELECT frame_id, pos, first_bad_pos, ts, price, currency, volume
    FROM ({_validated_elements_sql()}) WHERE fault IS NULL AND pos > first_bad_pos
"""

FEED_CONNECTION_HEALTH = f"""
    SELECT conn_id, count(elements) AS trade_frames,
           count(*) FILTER (body IS NOT NULL AND elements IS NULL) AS skipped_frames,
           count(*) FILTER (body IS NULL) AS malformed_frames,
           coalesce(sum(len(elements)), 0)::BIGINT AS elements,
           count(*) FILTER (len(elements) > 0 AND frame_id > first_id) AS resent_frames,
           min(received_at) AS first_at, max(received_at) AS last_at,
           max({millis_between("previous_at", "received_at")}) AS longest_silence_ms
    FROM (SELECT *, min(frame_id) OVER (PARTITION BY frame) AS first_id,
                 lag(received_at) OVER (PARTITION BY conn_id ORDER BY received_at) AS previous_at
          FROM ({_FRAMES}))
    GROUP BY conn_id
"""

FEED_OUTAGES = f"""
    SELECT silent_from, silent_until, {millis_between("silent_from", "silent_until")} AS silent_ms,
           count(*) AS frames_after
    FROM (SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until
          FROM (SELECT DISTINCT received_at FROM feed_frames)
          QUALIFY silent_until > silent_from + INTERVAL 60 SECOND)
    JOIN feed_frames ON received_at >= silent_until AND received_at < silent_until + INTERVAL 60 SECOND
    GROUP BY ALL
"""

FEED_SUBSCRIPTION_COVERAGE = f"""
    WITH asked AS (
        SELECT conn_id, {json_string("body", "symbol")} AS symbol, min(sent_at) AS subscribed_at
        FROM (SELECT *, CASE WHEN json_valid(request) THEN request END AS body FROM feed_subscriptions)
        WHERE {json_string("body", "type")} = 'subscribe' AND symbol IS NOT NULL GROUP BY ALL),
    seen AS (
        SELECT conn_id, {json_string("element", "s")} AS symbol, count(*) AS seen
        FROM ({_ELEMENTS}) WHERE symbol IS NOT NULL GROUP BY ALL)
    SELECT conn_id, symbol, subscribed_at, coalesce(seen, 0) AS sightings,
           CASE WHEN seen IS NULL THEN 'silent' WHEN subscribed_at IS NULL THEN 'unrequested'
                ELSE 'active' END AS status
    FROM asked FULL JOIN seen USING (conn_id, symbol)
"""
