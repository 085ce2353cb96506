"""Jobs that process captured feed frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.operators import feed, feed_health
from wickwork.operators.messages import parse_trusted_message
from wickwork.schemas import TYPED_TRADE_COLUMNS
from wickwork.session import get_shuffle_partitions
from wickwork.sinks.tables import replace_table
from wickwork.sources.frames import read_frames, stream_frames
from wickwork.sources.tables import read_output, read_table, table_path
from wickwork.sources.topics import ArchiveTopic
from wickwork.streaming.candles import start_feed_to_candles
from wickwork.streaming.ingest import start_ingest, start_json_lines
from wickwork.workspace import Workspace

# Config key for the number of frame-parsing tasks. Set to 0 to skip the shuffle when the capture has enough files.
PARSE_TASKS_KEY = "spark.wickwork.parseTasks"

INPUT_PARTITIONS = 8
INGESTED_SCHEMA = "frame_id bigint, pos int, record_key binary, record_value binary"


def feed_ingest_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream frames into the ``input`` topic as keyed trade messages and return the stored messages."""
    workspace = Workspace.open(spark, out_dir, "ingest")
    topic = ArchiveTopic(workspace.path("topics"), "input", INPUT_PARTITIONS)
    start_ingest(_stream_feed_frames(spark, data_dir), topic, workspace).wait()
    messages = read_output(spark, topic.folder, INGESTED_SCHEMA).withColumn(
        "trade", parse_trusted_message(col("record_value"))
    )
    return messages.select(
        *feed.FEED_ORDER,
        col("record_key").cast("string").alias("message_key"),
        "trade.*"
    )


def feed_strict_json_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream trades with no missing fields to JSON Lines files and return the stored records."""
    workspace = Workspace.open(spark, out_dir, "json-lines")
    lines = start_json_lines(_stream_feed_frames(spark, data_dir), workspace).result()
    return lines.select(parse_trusted_message(col("value")).alias("trade")).select(
        "trade.*"
    )


def feed_to_candles_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw frames and aggregate them into finalized 5-second candles across all symbols combined."""
    workspace = Workspace.open(spark, out_dir, "feed-to-candles")
    topic = ArchiveTopic(workspace.path("topics"), "trades", INPUT_PARTITIONS)
    return start_feed_to_candles(
        _stream_feed_frames(spark, data_dir), topic, workspace
    ).result()


def normalize_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the typed trades of all frames, with 0, '' and the epoch for absent members."""
    return feed.normalize_frames(_read_feed_frames(spark, data_dir)).select(
        *feed.FEED_ORDER, *TYPED_TRADE_COLUMNS
    )


def normalize_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only trades with no missing fields, so a default price of 0 cannot become a candle's minimum."""
    return feed.normalize_frames(
        _read_feed_frames(spark, data_dir), strict=True
    ).select(*feed.FEED_ORDER, *TYPED_TRADE_COLUMNS)


def reject_bad_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strict-mode rejects: all lenient-mode rejects, plus incomplete trades and non-array ``data``."""
    return feed.rejected(
        feed.classify_elements(_read_feed_frames(spark, data_dir), strict=True)
    )


def filter_trade_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep frames that contain a trade array, dropping pings, notices and malformed frames."""
    return (
        feed.profile(_read_feed_frames(spark, data_dir))
        .dropna(subset="elements")
        .drop("is_json")
    )


def feed_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine unparsable frames, invalid trades and any trades that follow an invalid one in the same frame."""
    rejects = feed.rejected(feed.classify_elements(_read_feed_frames(spark, data_dir)))
    return replace_table(
        rejects, Workspace.open(spark, out_dir, "feed-rejects").path("rejects")
    )


def feed_watchlist_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill a table of typed trades for the watchlist symbols."""
    trades = feed.watched(
        feed.normalize_frames(_read_feed_frames(spark, data_dir)),
        read_table(spark, data_dir, "watchlist"),
    )
    workspace = Workspace.open(spark, out_dir, "watchlist-trades")
    return replace_table(
        trades.select(*feed.FEED_ORDER, *TYPED_TRADE_COLUMNS),
        workspace.path("watched_trades"),
    )


def feed_salvage_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid trades that ingestion dropped because they followed an invalid trade in the same frame."""
    recovered_trades = feed.salvageable_trades(
        feed.classify_elements(_read_feed_frames(spark, data_dir))
    )
    return recovered_trades.select(
        *feed.FEED_ORDER, "first_bad_pos", *TYPED_TRADE_COLUMNS
    )


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each connection's delivered, malformed and re-sent frame counts and its longest gap between frames."""
    return feed_health.connection_health(read_table(spark, data_dir, "feed_frames"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed-wide gaps longer than one minute, to distinguish missing candles from an inactive market."""
    return feed_health.find_outages(read_table(spark, data_dir, "feed_frames"))


def feed_subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the symbols that each connection subscribed to with those it delivered."""
    requests = read_table(spark, data_dir, "feed_subscriptions")
    return feed_health.subscription_coverage(
        requests, _read_feed_frames(spark, data_dir)
    )


def _read_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_frames(
        spark,
        table_path(data_dir, "feed_frames"),
        parse_tasks=_get_parse_task_count(spark),
    )


def _stream_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_frames(
        spark,
        table_path(data_dir, "feed_frames"),
        parse_tasks=_get_parse_task_count(spark),
    )


def _get_parse_task_count(spark: SparkSession) -> int:
    return int(spark.conf.get(PARSE_TASKS_KEY, None) or get_shuffle_partitions(spark))
