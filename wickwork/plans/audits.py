"""Health reports for topics, consumers and producers."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.operators import commit_latency, delivery, sketches, topic_audit
from wickwork.sinks.tables import replace_table
from wickwork.sources.tables import read_table, stream_table
from wickwork.streaming.acknowledgements import start_delivery_match
from wickwork.workspace import Workspace

AUDIT_TIME = datetime(2024, 3, 2, tzinfo=timezone.utc)


def topic_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic to detect schema drift."""
    return topic_audit.profile_fields(_read_topic_records(spark, data_dir))


def relay_echo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that a relay republished to the ``trades`` topic, with their duplicate counts."""
    return topic_audit.find_relay_duplicates(
        _read_topic_records(spark, data_dir).filter(col("topic") == "trades")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the archive so that they can be backfilled."""
    return topic_audit.find_offset_gaps(_read_topic_records(spark, data_dir))


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each key maps to a single partition and matches the symbol in its messages."""
    return topic_audit.audit_keys(_read_topic_records(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly traffic and skew per partition, and identify the hottest key."""
    return topic_audit.partition_load(_read_topic_records(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and committed offset per partition."""
    return topic_audit.consumer_lag(
        read_table(spark, data_dir, "consumer_commits"),
        _read_topic_records(spark, data_dir),
    )


def consumer_commit_latency(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Measure each group's commit latency and count records not consumed within their topic's retention period."""
    consumption_times = commit_latency.consumption_times(
        read_table(spark, data_dir, "consumer_commits"),
        _read_topic_records(spark, data_dir),
    )
    return commit_latency.hourly_latency(
        consumption_times, read_table(spark, data_dir, "topic_settings"), as_of
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each consumer group's offset rewinds, which explain duplicate lines in its logs."""
    return topic_audit.find_offset_rewinds(
        read_table(spark, data_dir, "consumer_commits")
    )


def topic_repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages at different offsets, such as those caused by producer retries."""
    return topic_audit.find_duplicate_messages(_read_topic_records(spark, data_dir))


def distinct_messages_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches per topic and estimate distinct key and message counts by hour, by day and overall."""
    workspace = Workspace.open(spark, out_dir, "distinct")
    hourly_sketches = replace_table(
        sketches.hourly_sketches(_read_topic_records(spark, data_dir)),
        workspace.path("sketches"),
    )
    return sketches.distinct_by_period(hourly_sketches)


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and failures per topic, partition and hour."""
    return delivery.delivery_summary(read_table(spark, data_dir, "delivery_reports"))


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records that were acknowledged but not archived, or archived but not acknowledged."""
    return delivery.reconcile_deliveries(
        read_table(spark, data_dir, "delivery_reports"),
        _read_topic_records(spark, data_dir),
    )


def delivery_match_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the record and acknowledgement streams to measure acknowledgement latency."""
    records, reports = (
        stream_table(spark, data_dir, name)
        for name in ("topic_records", "delivery_reports")
    )
    return start_delivery_match(
        records, reports, Workspace.open(spark, out_dir, "delivery-match")
    ).result()


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")
