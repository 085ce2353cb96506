"""Publish messages to a topic, partitioning by key and preserving per-key order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from wickwork.files import ScratchFolders
from wickwork.operators.topic_log import with_row_numbers, partition_for
from wickwork.sinks.tables import append_batch, publish_batch
from wickwork.sources.topics import ArchiveTopic, BrokerTopic, Topic

# `next_offset` is the end offset of an archive partition. It is null for brokers, which don't report it.
DELIVERIES_SCHEMA = (
    "topic string, partition_id bigint, delivered bigint, next_offset bigint"
)

CREATE_TIME_TS_TYPE = 0

# Lists the sources that Spark writes through the DataSource V1 API, which doesn't report observed metrics.
V1_SOURCE_LIST_KEY = "spark.sql.sources.useV1SourceList"


def publish(
    messages: DataFrame,
    topic: Topic,
    order_by: Sequence[str],
    batch_id: int,
    prev_deliveries: DataFrame,
) -> DataFrame:
    """Publish a batch of messages and return one ``DELIVERIES_SCHEMA`` row per partition.

    ``messages`` must have ``record_key``, ``record_value``, ``record_ts`` and the ``order_by`` columns, which
    are written as extra archive columns or as Kafka headers. ``prev_deliveries`` is the previous batch's result.
    Archive writes are exactly-once and scan the batch several times to assign offsets. Broker writes are
    at-least-once, and their counts are collected in the same pass that sends the batch.
    """
    partitioned = messages.withColumn(
        "partition_id", partition_for(lit(topic.partitions), order_by)
    )
    if isinstance(topic, BrokerTopic):
        counts = _send_to_broker(partitioned, topic, order_by).withColumn(
            "next_offset", lit(None).cast("bigint")
        )
    else:
        stored = _append_to_archive(
            partitioned, topic, order_by, batch_id, prev_deliveries
        )
        next_offset = col("record_offset") + 1
        counts = stored.select(
            "partition_id", lit(1).alias("delivered"), next_offset.alias("next_offset")
        )
    prev_offsets = prev_deliveries.select(
        "partition_id", lit(0).alias("delivered"), "next_offset"
    )
    return (
        counts.unionByName(prev_offsets)
        .groupBy(lit(topic.name).alias("topic"), "partition_id")
        .agg(
            F.sum("delivered").alias("delivered"),
            F.max("next_offset").alias("next_offset"),
        )
    )


def to_kafka_columns(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Convert messages to the Kafka connector's schema, sorted so that each key's offsets follow ``order_by``.

    The broker assigns offsets in arrival order, so a single task must send all of a key's messages in
    the batch. Messages with a null key need no ordering and are distributed evenly.
    """
    shuffle_key = when(col("record_key").isNull(), xxhash64(*order_by)).otherwise(
        xxhash64("record_key")
    )
    return (
        messages.repartition(shuffle_key)
        .sortWithinPartitions(*order_by)
        .select(
            col("record_key").alias("key"),
            col("record_value").alias("value"),
            col("partition_id").cast("int").alias("partition"),
            array(*map(_build_header, order_by)).alias("headers"),
        )
    )


def _build_header(name: str) -> Column:
    return struct(
        lit(name).alias("key"), col(name).cast("string").cast("binary").alias("value")
    )


def _send_to_broker(
    messages: DataFrame, topic: BrokerTopic, order_by: Sequence[str]
) -> DataFrame:
    """Send the messages and return the ``delivered`` count per ``partition_id``, as observed by the write tasks."""
    spark = messages.sparkSession
    observation = Observation()
    v1_sources = [
        name
        for name in spark.conf.get(V1_SOURCE_LIST_KEY).split(",")
        if name.strip() != topic.connector
    ]
    spark.conf.set(V1_SOURCE_LIST_KEY, ",".join(v1_sources))
    counts = array(
        *(
            count_if(col("partition") == partition_id)
            for partition_id in range(topic.partitions)
        )
    )
    observed = to_kafka_columns(messages, order_by).observe(
        observation, counts.alias("counts")
    )
    observed.write.save(
        None, topic.connector, "append", topic=topic.name, **topic.connection()
    )
    partition_counts = (
        spark.range(0, 1, 1, 1)
        .select(posexplode(lit(list(observation.get["counts"]))))
        .filter(col("col") > 0)
    )
    return partition_counts.select(
        col("pos").cast("bigint").alias("partition_id"), col("col").alias("delivered")
    )


def _append_to_archive(
    messages: DataFrame,
    topic: ArchiveTopic,
    order_by: Sequence[str],
    batch_id: int,
    prev_deliveries: DataFrame,
) -> DataFrame:
    # Safe to broadcast: `prev_deliveries` has at most `topic.partitions` rows.
    end_offsets = broadcast(prev_deliveries.select("partition_id", "next_offset"))
    numbered = with_row_numbers(
        messages, ["partition_id"], order_by, "record_offset"
    ).join(end_offsets, "partition_id", "left")
    records = numbered.select(
        "record_key",
        "record_value",
        "partition_id",
        (col("record_offset") + coalesce("next_offset", lit(0))).alias("record_offset"),
        "record_ts",
        lit(CREATE_TIME_TS_TYPE).alias("ts_type"),
        *order_by,
    )
    # Publish atomically: a stream reading a partial batch would advance its watermark past the remaining trades.
    publish_batch(records, topic.folder, batch_id, ScratchFolders(records.sparkSession))
    return append_batch(records, topic.folder, batch_id)
