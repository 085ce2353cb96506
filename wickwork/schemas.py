"""Explicit schemas for the input tables. Schema inference is never used."""

TRADES_SCHEMA = "trade_id bigint, ts timestamp, price double, currency string, volume double, arrived_at timestamp"
FRAMES_SCHEMA = "frame_id bigint, conn_id bigint, received_at timestamp, frame string"
SUBSCRIPTIONS_SCHEMA = "conn_id bigint, sent_at timestamp, request string"
RECORDS_SCHEMA = (
    "record_key binary, record_value binary, topic string, partition_id bigint, "
    "record_offset bigint, record_ts timestamp, ts_type int"
)
DELIVERY_REPORTS_SCHEMA = (
    "report_id bigint, reported_at timestamp, topic string, partition_id bigint, "
    "record_offset bigint, error_text string"
)
COMMITS_SCHEMA = "group_id string, topic string, partition_id bigint, next_offset bigint, committed_at timestamp"
TOPIC_SETTINGS_SCHEMA = "topic string, num_partitions int, replication_factor int, retention_ms bigint, compaction boolean"
WATCHLIST_SCHEMA = "symbol string"

TABLE_SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "feed_frames": FRAMES_SCHEMA,
    "feed_subscriptions": SUBSCRIPTIONS_SCHEMA,
    "topic_records": RECORDS_SCHEMA,
    "delivery_reports": DELIVERY_REPORTS_SCHEMA,
    "consumer_commits": COMMITS_SCHEMA,
    "topic_settings": TOPIC_SETTINGS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}

# Trade message fields, in serialization order. `currency` is the instrument's symbol.
TRADE_JSON_FIELDS = ("price", "currency", "ts", "volume")
TYPED_TRADE_COLUMNS = ("ts", "price", "currency", "volume")

# These columns identify a record. An archive may contain duplicates.
RECORD_ORDER_COLUMNS = ("partition_id", "record_offset")
RECORD_ID_COLUMNS = ("topic", *RECORD_ORDER_COLUMNS)
RECORD_COLUMNS = (
    "record_key",
    "record_value",
    *RECORD_ID_COLUMNS,
    "record_ts",
    "ts_type",
)

# The original partition and offset of a repartitioned or relayed record.
SOURCE_ORDER_COLUMNS = ("source_partition", "source_offset")
SOURCE_COLUMN_ALIASES = dict(zip(RECORD_ORDER_COLUMNS, SOURCE_ORDER_COLUMNS))
