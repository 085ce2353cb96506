"""Jobs that read, write and maintain topics."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from wickwork import files
from wickwork.archive import RollingArchive
from wickwork.functions.json_values import parse_number
from wickwork.functions.times import DAY, EPOCH, utc_date
from wickwork.operators import changelog, topic_log
from wickwork.operators.candles import WINDOW_COLUMNS, PRICE_COLUMNS, WINDOW_SIZE, ohlc
from wickwork.operators.expiry import retention_by_topic
from wickwork.operators.messages import (
    decode_any,
    decode_texts,
    decode_trades,
    encode_trades,
    parse_trusted_message,
)
from wickwork.operators.topic_audit import summarize_archive
from wickwork.operators.topic_log import key_hex, value_bytes
from wickwork.schemas import (
    RECORD_COLUMNS,
    RECORD_ID_COLUMNS,
    RECORD_ORDER_COLUMNS,
    TRADE_JSON_FIELDS,
    TYPED_TRADE_COLUMNS,
)
from wickwork.sinks.handlers import (
    JSON_RECEIPTS_SCHEMA,
    RECEIPTS_SCHEMA,
    JsonReceiptWriter,
    ReceiptWriter,
)
from wickwork.sinks.tables import replace_table
from wickwork.sources.dated import read_dated_archive
from wickwork.sources.replay import Replay, iter_daily_loads
from wickwork.sources.tables import read_output, read_table, table_path
from wickwork.sources.topics import ArchiveTopic
from wickwork.streaming import topics as streams
from wickwork.streaming.candles import (
    replay_and_repair,
    replay_topic_candles,
    start_topic_candles,
)
from wickwork.streaming.publisher import Publisher
from wickwork.workspace import Workspace

RELAY_START = datetime(2024, 2, 28, tzinfo=timezone.utc)
CLEANUP_TIME = datetime(2024, 3, 2, tzinfo=timezone.utc)
REPLAY_PARTITIONS = 8
DELIVERY_INTERVAL = timedelta(hours=6)

RELAYED_SCHEMA = "source_partition bigint, source_offset bigint, record_key binary, record_value binary"
REPLAYED_SCHEMA = "trade_id bigint, partition_id bigint, record_offset bigint, record_key binary, record_value binary"


def topic_candles_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream topic ``trades`` into 5-second candles, each emitted once with a 10-second watermark."""
    return start_topic_candles(
        _open_archive_topic(data_dir, "trades"),
        Workspace.open(spark, out_dir, "topic-candles"),
    ).result()


def candle_stream_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: timedelta = DELIVERY_INTERVAL,
) -> DataFrame:
    """Replay topic ``trades`` through the candle stream and return each delivery's watermark, drop and candle counts.

    Writes the ``candles``, ``late`` trades, ``rejects`` and ``progress`` of every batch.
    """
    workspace = Workspace.open(spark, out_dir, "candle-progress")
    replay = Replay(
        _open_archive_topic(data_dir, "trades").read(spark).distinct(),
        workspace.path("replay"),
        "record_ts",
        interval,
    )
    return replay_topic_candles(replay, "trades", workspace)


def candles_late_repair_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: timedelta = DAY,
) -> DataFrame:
    """Replay topic ``trades`` through the per-symbol candle stream and merge dropped late trades back in."""
    workspace = Workspace.open(spark, out_dir, "candle-repair")
    replay = Replay(
        _open_archive_topic(data_dir, "trades").read(spark),
        workspace.path("replay"),
        "record_ts",
        interval,
    )
    return replay_and_repair(replay, "trades", workspace)


def ohlc_candles(
    spark: SparkSession, data_dir: str, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Recompute the candles of ``topic_candles_stream`` in batch, including late trades and open windows."""
    trades = decode_trades(
        _open_archive_topic(data_dir, "trades").read(spark), ["price", "ts"]
    ).filter(col("ts") >= lit(EPOCH))
    candles = ohlc(
        trades.withColumn("price", col("price").cast("float")),
        window_size,
        tiebreak=RECORD_ORDER_COLUMNS,
    )
    return candles.select(*WINDOW_COLUMNS, *PRICE_COLUMNS)


def topic_consume_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = "printer",
) -> DataFrame:
    """Consume topic ``input`` from the consumer group's committed offsets, logging each JSON message once."""
    commits = read_table(spark, data_dir, "consumer_commits")
    workspace = Workspace.open(spark, out_dir, "consumer")
    return streams.start_consumer(
        _open_archive_topic(data_dir, "input"), group, workspace, commits
    ).result()


def topic_relay_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = RELAY_START,
) -> DataFrame:
    """Relay topic ``trades`` to topic ``relayed`` as unkeyed text messages and return the stored messages."""
    workspace = Workspace.open(spark, out_dir, "relay")
    destination = ArchiveTopic(workspace.path("topics"), "relayed")
    streams.start_relay(
        _open_archive_topic(data_dir, "trades"), destination, workspace, since
    ).wait()
    messages = read_output(spark, destination.folder, RELAYED_SCHEMA)
    return messages.withColumn(
        "texts", parse_trusted_message(col("record_value"), "string")
    ).select(
        col("source_partition").alias("partition_id"),
        col("source_offset").alias("record_offset"),
        col("record_key").cast("string").alias("message_key"),
        parse_number(col("texts.price")).alias("price"),
        "texts.currency",
        "texts.ts",
        parse_number(col("texts.volume")).alias("volume"),
    )


def topic_callback_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pass every record of topic ``input`` to a receipt-writing handler and return the receipts."""
    workspace = Workspace.open(spark, out_dir, "handler")
    handler = ReceiptWriter(files.qualify_path(spark, workspace.path("receipts")))
    streams.run_handler(_open_archive_topic(data_dir, "input"), handler, workspace)
    return workspace.read("receipts", RECEIPTS_SCHEMA).distinct()


def topic_handler_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all records through a handler that requires JSON and return its receipts and dead-letter records."""
    workspace = Workspace.open(spark, out_dir, "backfill")
    handler = JsonReceiptWriter(files.qualify_path(spark, workspace.path("receipts")))
    failed = streams.backfill_handler(
        _read_topic_records(spark, data_dir), handler, workspace
    )
    receipts = workspace.read("receipts", JSON_RECEIPTS_SCHEMA)
    handled = receipts.select(
        *RECORD_ID_COLUMNS, lit("handled").alias("status"), "value_bytes", "prev_offset"
    ).distinct()
    return handled.union(
        failed.select(*RECORD_ID_COLUMNS, lit("dead_letter"), value_bytes(), lit(None))
    )


def topic_latest_by_key_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each key into a table, treating null values as tombstones."""
    current_records = streams.start_compacted_table(
        _open_archive_topic(data_dir), Workspace.open(spark, out_dir, "latest-by-key")
    ).result()
    return current_records.select(
        "topic", "partition_id", key_hex(), "record_offset", "record_ts", value_bytes()
    )


def topic_expiring_table_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, merge_days: int = 3
) -> DataFrame:
    """Replay all records day by day into a compacted table whose keys expire after their topic's retention period.

    Returns the unexpired records as of the end of the last day.
    """
    workspace = replace(
        Workspace.open(spark, out_dir, "expiring-table"), merge_every=merge_days
    )
    replay = Replay(
        _read_topic_records(spark, data_dir), workspace.path("replay"), "record_ts"
    )
    retention_ms = retention_by_topic(read_table(spark, data_dir, "topic_settings"))
    current_records = streams.replay_expiring_table(replay, workspace, retention_ms)
    return current_records.select(
        "topic", "partition_id", key_hex(), "record_offset", "record_ts", value_bytes()
    )


def topic_change_feed_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all records into the compacted table day by day and return each day's inserts, updates and deletes."""
    workspace = Workspace.open(spark, out_dir, "change-feed")
    replay = Replay(
        _read_topic_records(spark, data_dir), workspace.path("replay"), "record_ts"
    )
    for _ in replay.deliveries():
        streams.start_compacted_table(
            ArchiveTopic(replay.arrived), workspace, log_changes=True
        ).wait()
    return streams.change_feed(workspace).select(
        utc_date("record_ts").alias("changed_on"),
        *RECORD_ID_COLUMNS,
        key_hex(),
        "change",
        value_bytes(),
        "old_offset",
        length("old_value").cast("bigint").alias("old_bytes"),
    )


def topic_key_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each key's value history (SCD Type 2), with validity ranges by offset and timestamp."""
    workspace = Workspace.open(spark, out_dir, "key-history")
    history = replace_table(
        changelog.key_history(_read_topic_records(spark, data_dir)),
        workspace.path("history"),
    )
    validity_columns = "from_offset", "to_offset", "from_ts", "to_ts", "ended_by"
    return history.select(
        "topic", "partition_id", key_hex(), *validity_columns, value_bytes()
    )


def topic_archive_by_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each record once to an archive partitioned by topic and date, and return a summary of the archive."""
    workspace = Workspace.open(spark, out_dir, "archiver")
    return summarize_archive(
        streams.start_archiver(_open_archive_topic(data_dir), workspace).result()
    )


def topic_policy_cleanup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = CLEANUP_TIME,
) -> DataFrame:
    """Apply each topic's compaction and retention policies, then write and return the remaining records."""
    records = _read_topic_records(spark, data_dir)
    settings = read_table(spark, data_dir, "topic_settings")
    workspace = Workspace.open(spark, out_dir, "cleanup")
    replace_table(
        topic_log.unkeyed_in_compacted(records, settings), workspace.path("rejects")
    )
    cleaned = replace_table(
        topic_log.apply_policies(records, settings, as_of), workspace.path("cleaned")
    )
    return cleaned.select(*RECORD_ID_COLUMNS, "record_ts", key_hex(), value_bytes())


def topic_rolling_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load records into an archive day by day, applying cleanup policies on each run, and return per-run metrics."""
    archive = RollingArchive(Workspace.open(spark, out_dir, "rolling-cleanup"))
    settings = read_table(spark, data_dir, "topic_settings")
    for day, daily_records in iter_daily_loads(
        _read_topic_records(spark, data_dir), "record_ts"
    ):
        archive.run(daily_records, settings, day)
    return archive.runs()


def compact_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview log compaction for every topic: return the latest record per key, unless it is a tombstone."""
    return topic_log.compact(_read_topic_records(spark, data_dir))


def retain_recent(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = DAY,
    as_of: datetime = CLEANUP_TIME,
) -> DataFrame:
    """Return the records within the given retention period, ignoring per-topic settings."""
    dated_records = read_dated_archive(spark, table_path(data_dir, "topic_records"))
    records = (
        _read_topic_records(spark, data_dir) if dated_records is None else dated_records
    )
    return (
        topic_log.apply_retention(records, retention, as_of)
        .select(*RECORD_COLUMNS)
        .distinct()
    )


def topic_repartition_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite each topic with its configured partition count and return the old and new partitions and offsets."""
    repartitioned = topic_log.repartition_by_key(
        _read_topic_records(spark, data_dir),
        read_table(spark, data_dir, "topic_settings"),
    )
    return replace_table(
        repartitioned,
        Workspace.open(spark, out_dir, "repartition").path("repartitioned"),
    ).select(
        "topic",
        col("source_partition").alias("partition_id"),
        col("source_offset").alias("record_offset"),
        key_hex(),
        value_bytes(),
        col("partition_id").alias("new_partition"),
        col("record_offset").alias("new_offset"),
    )


def topic_decode_typed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode every record into a typed table with a parse status, and quarantine invalid records.

    Only invalid records keep their raw bytes, so the quarantine is filtered from the typed table without reparsing.
    """
    workspace = Workspace.open(spark, out_dir, "decode")
    is_invalid = col("status") != "ok"
    payloads = {
        name: when(is_invalid, col(name)) for name in ("record_key", "record_value")
    }
    decoded = (
        decode_trades(_read_topic_records(spark, data_dir))
        .withColumns(payloads)
        .distinct()
    )
    stored = replace_table(decoded, workspace.path("decoded"), ["status"])
    replace_table(
        stored.filter(is_invalid).select(*RECORD_COLUMNS, "status"),
        workspace.path("quarantine"),
    )
    return stored.select(*RECORD_ID_COLUMNS, "status", *TYPED_TRADE_COLUMNS)


def topic_decode_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic ``trades`` into typed trades, coercing numbers that a relay serialized as strings."""
    decoded = decode_trades(
        _read_topic_records(spark, data_dir).filter(col("topic") == "trades"),
        coerce=True,
    )
    return (
        decoded.dropna(subset=["price", "ts"])
        .select(*RECORD_ORDER_COLUMNS, *TYPED_TRADE_COLUMNS, "coerced")
        .distinct()
    )


def decode_trade_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's four trade fields as strings, to inspect values that typed decoding turns into null."""
    return (
        decode_texts(_read_topic_records(spark, data_dir))
        .select(*RECORD_ID_COLUMNS, *TRADE_JSON_FIELDS)
        .distinct()
    )


def decode_json_schemaless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record into single-line JSON without a schema, or null if it is not valid JSON."""
    return (
        decode_any(_read_topic_records(spark, data_dir))
        .select(*RECORD_ID_COLUMNS, "json_type", "json")
        .distinct()
    )


def encode_trade_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and JSON message that would be published for each stored trade."""
    key, value = (col(name).cast("string") for name in ("record_key", "record_value"))
    messages = encode_trades(read_table(spark, data_dir, "trades"))
    return messages.select("trade_id", key.alias("message_key"), value.alias("message"))


def trades_publish_keyed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all stored trades to a new topic partitioned by symbol, in order per symbol, and read them back."""
    workspace = Workspace.open(spark, out_dir, "publish")
    topic = ArchiveTopic(workspace.path("topics"), "trades", REPLAY_PARTITIONS)
    trades = read_table(spark, data_dir, "trades").withColumnRenamed(
        "arrived_at", "record_ts"
    )
    Publisher(topic, ["trade_id"], workspace).send(encode_trades(trades), batch_id=0)

    records = read_output(spark, topic.folder, REPLAYED_SCHEMA)
    ranked = topic_log.with_row_numbers(
        records, ["record_key"], ["record_offset"], "earlier"
    )
    return ranked.withColumn(
        "trade", parse_trusted_message(col("record_value"))
    ).select(
        "trade_id",
        "partition_id",
        "record_offset",
        col("record_key").cast("string").alias("message_key"),
        when(col("record_key").isNotNull(), col("earlier") + 1).alias("key_rank"),
        "trade.*",
    )


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _open_archive_topic(data_dir: str, topic: str | None = None) -> ArchiveTopic:
    return ArchiveTopic(table_path(data_dir, "topic_records"), topic)
