"""DuckDB reference queries for the audit jobs."""

from wickwork.plans.common_sql import (
    PARSED_MESSAGES,
    DISTINCT_RECORDS,
    floor_time,
    json_number,
    json_string,
    json_type_name,
    millis_between,
    parse_number,
)

TOPIC_FIELD_CENSUS = f"""
    WITH objects AS (SELECT *, count(*) OVER (PARTITION BY topic) AS objects
                     FROM ({PARSED_MESSAGES}) WHERE message IS NOT NULL)
    SELECT topic, member.key AS member_name, {json_type_name("member.type")} AS json_type, count(*) AS records,
           count(*) / any_value(objects.objects) AS share, min(record_ts) AS first_seen, max(record_ts) AS last_seen
    FROM objects, json_each(message) AS member GROUP BY 1, 2, 3
"""

RELAY_ECHO_AUDIT = f"""
    SELECT currency, ts, coalesce(original, echo) AS price, count(original) AS originals, count(echo) AS echoes,
           min(record_ts) FILTER (echo IS NOT NULL) AS first_echo_at,
           max(record_ts) FILTER (echo IS NOT NULL) AS last_echo_at
    FROM (SELECT record_ts, {json_string("message", "currency")} AS currency, {json_string("message", "ts")} AS ts,
                 {json_number("message", "price")} AS original,
                 CASE WHEN record_key IS NULL THEN {parse_number(json_string("message", "price"))} END AS echo
          FROM ({PARSED_MESSAGES}) WHERE topic = 'trades')
    WHERE currency IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING echoes > 0
"""

TOPIC_OFFSET_GAPS = f"""
    SELECT topic, partition_id, lag(record_offset) OVER w + 1 AS gap_start, record_offset - 1 AS gap_end,
           record_offset - lag(record_offset) OVER w - 1 AS missing,
           lag(record_ts) OVER w AS before_ts, record_ts AS after_ts
    FROM ({DISTINCT_RECORDS}) WINDOW w AS (PARTITION BY topic, partition_id ORDER BY record_offset) QUALIFY missing > 0
"""

TOPIC_KEY_AUDIT = f"""
    SELECT topic, hex(record_key) AS key_hex, count(*) AS records, count(DISTINCT partition_id) AS partitions,
           first(partition_id ORDER BY in_partition DESC, partition_id) AS main_partition,
           count(*) FILTER (differs) AS mismatched,
           count(DISTINCT partition_id) = 1 AND count(*) FILTER (differs) = 0 AS consistent
    FROM (SELECT *, encode({json_string("message", "currency")}) <> record_key AS differs,
                 count(*) OVER (PARTITION BY topic, record_key, partition_id) AS in_partition
          FROM ({PARSED_MESSAGES}) WHERE record_key IS NOT NULL)
    GROUP BY topic, record_key
"""

TOPIC_PARTITION_LOAD = f"""
    SELECT topic, partition_id, hour_start, count(*) AS records,
           sum(coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0))::BIGINT
               AS payload_bytes,
           count(*) / any_value(in_topic) AS topic_share,
           hex(first(record_key ORDER BY of_key DESC, record_key)) AS top_key_hex, max(of_key) AS top_key_records,
           max(in_second) AS peak_per_second
    FROM (SELECT *, count(*) OVER (PARTITION BY topic, hour_start) AS in_topic,
                 count(record_key) OVER (PARTITION BY topic, partition_id, hour_start, record_key) AS of_key,
                 count(*) OVER (PARTITION BY topic, partition_id, {floor_time("record_ts", 1)}) AS in_second
          FROM (SELECT *, {floor_time("record_ts", 3600)} AS hour_start FROM ({DISTINCT_RECORDS})))
    GROUP BY topic, partition_id, hour_start
"""

CONSUMER_GROUP_LAG = f"""
    SELECT *, CASE WHEN committed_offset IS NULL THEN 'never_committed'
                   WHEN committed_offset > end_offset THEN 'beyond_end'
                   WHEN pending = 0 THEN 'caught_up' ELSE 'behind' END AS status
    FROM (SELECT group_id, topic, partition_id, committed_offset, max(record_offset) + 1 AS end_offset,
                 count(*) FILTER (coalesce(record_offset >= committed_offset, true)) AS pending,
                 min(record_ts) FILTER (coalesce(record_offset >= committed_offset, true)) AS oldest_pending_ts
          FROM (SELECT DISTINCT group_id, topic FROM consumer_commits)
          JOIN ({DISTINCT_RECORDS}) USING (topic)
          LEFT JOIN (SELECT group_id, topic, partition_id,
                            last(next_offset ORDER BY committed_at, next_offset) AS committed_offset
                     FROM consumer_commits WHERE next_offset IS NOT NULL GROUP BY ALL)
            USING (group_id, topic, partition_id)
          GROUP BY ALL)
"""

CONSUMER_REWINDS = """
    SELECT group_id, topic, partition_id, committed_at AS rewound_at, lag(next_offset) OVER w AS from_offset,
           next_offset AS to_offset, lag(next_offset) OVER w - next_offset AS offsets_back
    FROM consumer_commits WHERE next_offset IS NOT NULL
    WINDOW w AS (PARTITION BY group_id, topic, partition_id ORDER BY committed_at, next_offset) QUALIFY offsets_back > 0
"""

TOPIC_REPEATED_MESSAGES = f"""
    SELECT topic, partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
           hex(record_key) AS key_hex, count(*) AS copies
    FROM ({DISTINCT_RECORDS}) WHERE record_value IS NOT NULL
    GROUP BY topic, partition_id, record_key, record_value HAVING copies > 1
"""

DELIVERY_SUMMARY = f"""
    SELECT topic, partition_id, hour_start, count(*) - count(error_text) AS delivered, count(error_text) AS failed,
           min(record_offset) FILTER (error_text IS NULL) AS first_offset,
           max(record_offset) FILTER (error_text IS NULL) AS last_offset,
           first(error_text ORDER BY alike DESC, error_text) AS top_error
    FROM (SELECT *, count(error_text) OVER (PARTITION BY topic, partition_id, hour_start, error_text) AS alike
          FROM (SELECT DISTINCT report_id, topic, coalesce(partition_id, -1) AS partition_id, record_offset, error_text,
                       {floor_time("reported_at", 3600)} AS hour_start
                FROM delivery_reports))
    GROUP BY ALL
"""

DELIVERY_RECONCILE = f"""
    SELECT topic, partition_id, record_offset,
           CASE WHEN record_ts IS NULL THEN 'not_archived' ELSE 'not_acknowledged' END AS status,
           coalesce(acknowledged_at, record_ts) AS seen_at
    FROM (SELECT topic, partition_id, record_offset, min(reported_at) AS acknowledged_at FROM delivery_reports
          WHERE error_text IS NULL AND partition_id IS NOT NULL AND record_offset IS NOT NULL GROUP BY ALL)
    FULL JOIN ({DISTINCT_RECORDS} WHERE topic IN (SELECT topic FROM delivery_reports)) USING (topic, partition_id, record_offset)
    WHERE record_ts IS NULL OR acknowledged_at IS NULL
"""

DELIVERY_MATCH_STREAM = f"""
    SELECT report_id, topic, partition_id, record_offset, hex(record_key) AS key_hex,
           {millis_between("record_ts", "reported_at")} AS ack_ms
    FROM (SELECT DISTINCT * FROM delivery_reports WHERE error_text IS NULL)
    JOIN ({DISTINCT_RECORDS}) USING (topic, partition_id, record_offset)
    WHERE reported_at BETWEEN record_ts AND record_ts + INTERVAL 60 SECOND
"""

_WAIT_MILLIS = millis_between(
    "record_ts", "coalesce(consumed_at, TIMESTAMPTZ '2024-03-02 00:00:00+00')"
)

CONSUMER_COMMIT_LATENCY = f"""
    WITH times AS (
        SELECT g.group_id, r.topic, r.partition_id, r.record_offset, r.record_ts, min(c.committed_at) AS consumed_at
        FROM topic_records r JOIN (SELECT DISTINCT group_id, topic FROM consumer_commits) g USING (topic)
        LEFT JOIN consumer_commits c
               ON c.group_id = g.group_id AND c.topic = r.topic AND c.partition_id = r.partition_id
              AND c.committed_at >= r.record_ts AND c.next_offset > r.record_offset
        GROUP BY ALL)
    SELECT group_id, topic, partition_id, {floor_time("record_ts", 3600)} AS hour_start, count(consumed_at) AS consumed,
           count(*) - count(consumed_at) AS unconsumed, avg(wait) FILTER (consumed_at IS NOT NULL) AS mean_wait_ms,
           max(wait) FILTER (consumed_at IS NOT NULL) AS max_wait_ms,
           count(*) FILTER (retention_ms > 0 AND wait > retention_ms) AS past_retention
    FROM (SELECT *, {_WAIT_MILLIS} AS wait FROM times) LEFT JOIN topic_settings USING (topic) GROUP BY ALL
"""
