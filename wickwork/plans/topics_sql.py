"""DuckDB reference queries for the expected results of the topic jobs."""

from wickwork.plans.common_sql import (
    PARSED_MESSAGES,
    DISTINCT_RECORDS,
    candles,
    floor_time,
    format_iso_timestamp,
    parse_iso_timestamp,
    json_number,
    json_string,
    json_type_name,
    prices,
    parse_number,
    watermark,
)

_KEY_HEX = "hex(record_key) AS key_hex"
_VALUE_BYTES = "octet_length(record_value) AS value_bytes"
_IS_LATEST_FOR_KEY = "record_offset = max(record_offset) OVER (PARTITION BY topic, partition_id, record_key)"

_DECODED_MESSAGES = f"""
    SELECT *, {parse_iso_timestamp(json_string("message", "ts"))} AS ts, {json_number("message", "price")} AS price,
           {json_string("message", "currency")} AS currency, {json_number("message", "volume")} AS volume
    FROM ({PARSED_MESSAGES})
"""

_PRICED_TRADES = f"""
    SELECT partition_id, record_offset, ts, price::FLOAT AS price
    FROM ({_DECODED_MESSAGES}) WHERE topic = 'trades' AND price IS NOT NULL AND epoch_us(ts) >= 0
"""

OHLC_CANDLES = candles(
    _PRICED_TRADES, 5, by="", order="ts, partition_id, record_offset"
)

TOPIC_CANDLES_STREAM = (
    f"SELECT * FROM ({OHLC_CANDLES}) WHERE window_end <= {watermark(_PRICED_TRADES)}"
)

# `line` uses DuckDB's JSON formatting; it is semantically equivalent to the job's output.
TOPIC_CONSUME_RESUME = f"""
    SELECT partition_id, record_offset, CASE WHEN body IS NULL THEN 'rejected' ELSE 'received' END AS status,
           {json_type_name("json_type(body)")} AS json_type, 'Received message: ' || json(body) AS line
    FROM ({PARSED_MESSAGES})
    LEFT JOIN (SELECT partition_id, last(next_offset ORDER BY committed_at, next_offset) AS start
               FROM consumer_commits WHERE group_id = 'printer' AND topic = 'input' AND next_offset IS NOT NULL
               GROUP BY ALL) USING (partition_id)
    WHERE topic = 'input' AND (start IS NULL OR record_offset >= start)
"""

TOPIC_RELAY_STREAM = f"""
    SELECT partition_id, record_offset, NULL::VARCHAR AS message_key,
           {parse_number("json_extract_string(message, '$.price')")} AS price,
           json_extract_string(message, '$.currency') AS currency, json_extract_string(message, '$.ts') AS ts,
           {parse_number("json_extract_string(message, '$.volume')")} AS volume
    FROM ({PARSED_MESSAGES}) WHERE topic = 'trades'
    QUALIFY record_offset >= min(record_offset) FILTER (record_ts >= TIMESTAMPTZ '2024-02-28 00:00:00+00')
                             OVER (PARTITION BY partition_id)
"""

TOPIC_CALLBACK_SINK = f"""
    SELECT partition_id, record_offset, {_KEY_HEX}, {_VALUE_BYTES}, record_ts FROM ({DISTINCT_RECORDS}) WHERE topic = 'input'
"""

TOPIC_LATEST_BY_KEY_UPSERT = f"""
    SELECT topic, partition_id, {_KEY_HEX}, record_offset, record_ts, {_VALUE_BYTES}
    FROM ({DISTINCT_RECORDS}) WHERE record_key IS NOT NULL QUALIFY {_IS_LATEST_FOR_KEY} AND record_value IS NOT NULL
"""

TOPIC_EXPIRING_TABLE_STREAM = f"""
    SELECT latest.* FROM ({TOPIC_LATEST_BY_KEY_UPSERT}) latest LEFT JOIN topic_settings USING (topic)
    WHERE coalesce(retention_ms, 0) <= 0
       OR (SELECT epoch_us((max(record_ts)::DATE + 1)::TIMESTAMP) FROM topic_records)
          - epoch_us(record_ts) <= retention_ms::HUGEINT * 1000
"""

TOPIC_ARCHIVE_BY_DATE = f"""
    SELECT topic, record_ts::DATE AS record_date, partition_id, count(*) AS records,
           min(record_offset) AS first_offset, max(record_offset) AS last_offset,
           count(*) - count(record_value) AS null_values,
           sum(coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0))::BIGINT AS payload_bytes
    FROM ({DISTINCT_RECORDS}) GROUP BY ALL
"""

TOPIC_POLICY_CLEANUP = f"""
    SELECT topic, partition_id, record_offset, record_ts, {_KEY_HEX}, {_VALUE_BYTES}
    FROM ({DISTINCT_RECORDS}) LEFT JOIN topic_settings USING (topic)
    QUALIFY (compaction IS NOT TRUE OR (record_key IS NOT NULL AND {_IS_LATEST_FOR_KEY} AND record_value IS NOT NULL))
        AND (coalesce(retention_ms, 0) <= 0
             OR epoch_us(TIMESTAMP '2024-03-02') - epoch_us(record_ts) <= retention_ms::HUGEINT * 1000)
"""

_HAS_INVALID_FIELD = " OR ".join(
    f"(json_type(message, '$.{field}') <> 'NULL' AND {field} IS NULL)"
    for field in ("price", "currency", "ts", "volume")
)

TOPIC_DECODE_TYPED = f"""
    SELECT topic, partition_id, record_offset,
           CASE WHEN record_value IS NULL THEN 'no_value' WHEN text IS NULL THEN 'bad_utf8'
                WHEN message IS NULL THEN 'malformed' WHEN {_HAS_INVALID_FIELD} THEN 'bad_field' ELSE 'ok' END AS status,
           ts, price, currency, volume
    FROM ({_DECODED_MESSAGES})
"""

TOPIC_DECODE_COERCED = f"""
    SELECT partition_id, record_offset, ts, coalesce(price, quoted_price) AS price, currency,
           coalesce(volume, quoted_volume) AS volume, quoted_price IS NOT NULL OR quoted_volume IS NOT NULL AS coerced
    FROM (SELECT *, CASE WHEN isfinite(p) THEN p END AS quoted_price, CASE WHEN isfinite(v) THEN v END AS quoted_volume
          FROM (SELECT *, {parse_number(json_string("message", "price"))} AS p,
                       {parse_number(json_string("message", "volume"))} AS v
                FROM ({_DECODED_MESSAGES}) WHERE topic = 'trades'))
    WHERE ts IS NOT NULL AND (price IS NOT NULL OR quoted_price IS NOT NULL)
"""

COMPACT_LATEST_BY_KEY = f"""
    SELECT * FROM ({DISTINCT_RECORDS}) WHERE record_key IS NOT NULL QUALIFY {_IS_LATEST_FOR_KEY} AND record_value IS NOT NULL
"""

RETAIN_RECENT = (
    f"{DISTINCT_RECORDS} WHERE record_ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00'"
)

DECODE_TRADE_STRINGS = f"""
    SELECT topic, partition_id, record_offset, message ->> '$.price' AS price, message ->> '$.currency' AS currency,
           message ->> '$.ts' AS ts, message ->> '$.volume' AS volume
    FROM ({PARSED_MESSAGES})
"""

DECODE_JSON_SCHEMALESS = f"""
    SELECT topic, partition_id, record_offset, {json_type_name("json_type(body)")} AS json_type,
           json(body)::VARCHAR AS json
    FROM ({PARSED_MESSAGES})
"""

ENCODE_TRADE_JSON = f"""
    SELECT trade_id, currency AS message_key,
           json_object('price', CASE WHEN isfinite(price) THEN price END, 'currency', currency,
                       'ts', {format_iso_timestamp("ts")}, 'volume', CASE WHEN isfinite(volume) THEN volume END)::VARCHAR AS message
    FROM trades
"""

CANDLE_STREAM_PROGRESS = f"""
    WITH delivered AS (
        SELECT {floor_time("record_ts", 21_600)} AS delivery_start,
               CASE WHEN price IS NOT NULL AND epoch_us(ts) > 0 AND ts <= record_ts + INTERVAL 60 SECOND
                    THEN ts END AS ts
        FROM ({_DECODED_MESSAGES}) WHERE topic = 'trades'),
    marks AS (
        SELECT *, lag(watermark_ts) OVER (ORDER BY delivery_start) AS before
        FROM (SELECT delivery_start, max(max(ts)) OVER (ORDER BY delivery_start) - INTERVAL 10 SECOND AS watermark_ts
              FROM delivered GROUP BY delivery_start)),
    judged AS (
        SELECT delivery_start, watermark_ts, before, {floor_time("ts", 5)} + INTERVAL 5 SECOND AS window_end,
               CASE WHEN ts IS NULL THEN 'unusable' WHEN window_end <= before THEN 'late' ELSE 'accepted' END AS fate
        FROM delivered JOIN marks USING (delivery_start)),
    windows AS (SELECT window_end, min(delivery_start) AS opened FROM judged WHERE fate = 'accepted' GROUP BY ALL)
    SELECT delivery_start, watermark_ts, unusable, late_dropped, accepted,
           (SELECT count(*) FROM windows
            WHERE window_end <= watermark_ts AND (before IS NULL OR window_end > before)) AS candles_emitted,
           (SELECT count(*) FROM windows WHERE window_end > watermark_ts AND opened <= delivery_start) AS open_windows
    FROM (SELECT delivery_start, watermark_ts, before, count(*) FILTER (fate = 'unusable') AS unusable,
                 count(*) FILTER (fate = 'late') AS late_dropped, count(*) FILTER (fate = 'accepted') AS accepted
          FROM judged GROUP BY ALL)
"""

TOPIC_HANDLER_BACKFILL = f"""
    SELECT topic, partition_id, record_offset, CASE WHEN body IS NULL THEN 'dead_letter' ELSE 'handled' END AS status,
           {_VALUE_BYTES}, CASE WHEN body IS NOT NULL THEN lag(record_offset) OVER w END AS prev_offset
    FROM ({PARSED_MESSAGES}) WINDOW w AS (PARTITION BY topic, partition_id, body IS NULL ORDER BY record_offset)
"""

# Assign each record the first run in which either policy would remove it; compaction takes precedence on a tie.
TOPIC_ROLLING_CLEANUP = f"""
    WITH runs AS (SELECT DISTINCT record_ts::DATE AS run_date FROM topic_records),
    due AS (
        SELECT topic, partition_id, record_key, record_ts::DATE AS loaded_on,
               coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0) AS bytes,
               min(record_ts::DATE) OVER (PARTITION BY topic, partition_id, record_key ORDER BY record_offset
                                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS beaten_on,
               CASE WHEN compaction AND (record_key IS NULL OR record_value IS NULL) THEN loaded_on
                    WHEN compaction AND beaten_on IS NOT NULL THEN greatest(loaded_on, beaten_on) END AS compacted_on,
               (SELECT min(run_date) FROM runs WHERE retention_ms > 0
                AND epoch_us((run_date + 1)::TIMESTAMP) - epoch_us(record_ts) > retention_ms::HUGEINT * 1000) AS aged_on
        FROM ({DISTINCT_RECORDS}) LEFT JOIN topic_settings USING (topic)),
    fates AS (
        SELECT *, least(compacted_on, aged_on) AS gone_on,
               CASE WHEN gone_on IS DISTINCT FROM compacted_on THEN 'expired' WHEN record_key IS NULL THEN 'rejected'
                    ELSE 'compacted' END AS fate
        FROM due)
    SELECT run_date, topic, partition_id, count(*) FILTER (loaded_on = run_date) AS loaded,
           count(*) FILTER (gone_on = run_date AND fate = 'rejected') AS rejected,
           count(*) FILTER (gone_on = run_date AND fate = 'compacted') AS compacted,
           count(*) FILTER (gone_on = run_date AND fate = 'expired') AS expired,
           count(*) FILTER (gone_on IS NULL OR gone_on > run_date) AS kept,
           coalesce(sum(bytes) FILTER (gone_on IS NULL OR gone_on > run_date), 0)::BIGINT AS kept_bytes
    FROM fates JOIN runs ON loaded_on <= run_date GROUP BY ALL
"""

_KEY_WINDOW_SPEC = "PARTITION BY topic, partition_id, record_key"

# A record is applied unless one with the same key and a higher offset arrived on the same day or earlier.
TOPIC_CHANGE_FEED_STREAM = f"""
    WITH applied AS (
        SELECT *, record_ts::DATE AS changed_on FROM ({DISTINCT_RECORDS}) WHERE record_key IS NOT NULL
        QUALIFY record_offset = max(record_offset) OVER ({_KEY_WINDOW_SPEC} ORDER BY record_ts::DATE)),
    paired AS (
        SELECT *, lag(record_value) OVER w AS old_value, lag(record_offset) OVER w AS previous
        FROM applied WINDOW w AS ({_KEY_WINDOW_SPEC} ORDER BY changed_on))
    SELECT changed_on, topic, partition_id, record_offset, {_KEY_HEX},
           CASE WHEN old_value IS NULL THEN 'insert' WHEN record_value IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           {_VALUE_BYTES}, CASE WHEN old_value IS NOT NULL THEN previous END AS old_offset,
           octet_length(old_value) AS old_bytes
    FROM paired WHERE record_value IS DISTINCT FROM old_value
"""

TOPIC_KEY_HISTORY = f"""
    WITH changes AS (
        SELECT * FROM ({DISTINCT_RECORDS}) WHERE record_key IS NOT NULL
        QUALIFY record_value IS DISTINCT FROM lag(record_value) OVER ({_KEY_WINDOW_SPEC} ORDER BY record_offset))
    SELECT topic, partition_id, {_KEY_HEX}, record_offset AS from_offset, lead(record_offset) OVER w AS to_offset,
           record_ts AS from_ts, lead(record_ts) OVER w AS to_ts,
           lead(CASE WHEN record_value IS NULL THEN 'delete' ELSE 'update' END) OVER w AS ended_by, {_VALUE_BYTES}
    FROM changes WINDOW w AS ({_KEY_WINDOW_SPEC} ORDER BY record_offset) QUALIFY record_value IS NOT NULL
"""

_TRADE_ORDER = "ts, partition_id, record_offset"

CANDLES_LATE_REPAIR_STREAM = f"""
    WITH usable AS (
        SELECT *, record_ts::DATE AS day, {floor_time("ts", 5)} + INTERVAL 5 SECOND AS window_end
        FROM ({_DECODED_MESSAGES}) WHERE topic = 'trades' AND price IS NOT NULL AND currency IS NOT NULL
            AND epoch_us(ts) > 0 AND ts <= record_ts + INTERVAL 60 SECOND),
    marks AS (
        SELECT day, max(max(ts)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 10 SECOND AS before
        FROM usable GROUP BY day),
    whole AS (
        SELECT currency, window_end, {prices(_TRADE_ORDER)}, count(*) FILTER (window_end <= before) AS late_trades,
               {prices(_TRADE_ORDER, "live_", "before IS NULL OR window_end > before")}
        FROM usable JOIN marks USING (day) GROUP BY currency, window_end)
    SELECT currency, window_end - INTERVAL 5 SECOND AS window_start, window_end, "open", "close", "max", "min",
           late_trades,
           CASE WHEN live_open IS NULL THEN 'recovered'
                WHEN ["open", "close", "max", "min"] = [live_open, live_close, live_max, live_min] THEN 'unchanged'
                ELSE 'corrected' END AS revision
    FROM whole WHERE window_end <= {watermark("SELECT * FROM usable")}
"""
