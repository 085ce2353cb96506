"""Read topics from a Kafka broker or a Parquet archive. Both sources return ``RECORDS_SCHEMA``."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)

from wickwork import files
from wickwork.functions.times import EPOCH, to_micros
from wickwork.manifest import latest_snapshot
from wickwork.operators.topic_log import filter_by_time_range
from wickwork.schemas import RECORD_COLUMNS, RECORDS_SCHEMA
from wickwork.session import configure
from wickwork.sources.dated import read_dated_archive
from wickwork.sources.tables import read_files, stream_files

BROKER_SCHEME = "kafka://"
RECORDS_PER_BATCH = 1_000_000

# The Kafka connector's sentinel value for a partition's earliest offset.
EARLIEST_OFFSET = -2

StartPosition = datetime | str | Mapping[int, int]


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``partitions`` is the partition count. ``options``, such as security settings, are passed to the connector
    unchanged. ``records_per_batch`` caps the size of each micro-batch, so a large backlog is spread over
    several batches.
    """

    servers: str
    name: str
    partitions: int = 1
    options: dict[str, str] = field(default_factory=dict)
    records_per_batch: int = RECORDS_PER_BATCH

    connector = "kafka"
    repeats_records = False

    def identity(self, spark: SparkSession) -> tuple:
        return (
            frozenset(server.strip().lower() for server in self.servers.split(",")),
            self.name,
        )

    def connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read_options(self, start: StartPosition = "earliest") -> dict[str, str]:
        """Build the options to read from ``start``: ``earliest``, ``latest``, a timestamp, or offsets by partition.

        An existing checkpoint takes precedence over ``start``. The connector requires an offset for every
        partition, so unspecified partitions start at their earliest offset.
        """
        if isinstance(start, Mapping):
            offsets = dict.fromkeys(
                range(max(self.partitions, max(start, default=0) + 1)), EARLIEST_OFFSET
            ) | dict(start)
            start_options = {"startingOffsets": json.dumps({self.name: offsets})}
        elif isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(to_micros(start - EPOCH) // 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": start}
        return {"subscribe": self.name, **start_options, **self.connection()}

    def read(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read records with timestamps from ``since`` up to ``until``. Offsets before the first match aren't fetched."""
        kafka_df = configure(spark).read.load(
            format=self.connector, **self.read_options(since or "earliest")
        )
        return filter_by_time_range(from_kafka_columns(kafka_df), since, until)

    def stream(
        self, spark: SparkSession, start: StartPosition = "earliest"
    ) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            **self.read_options(start),
        }
        return from_kafka_columns(
            configure(spark).readStream.load(format=self.connector, **options)
        )


@dataclass(frozen=True)
class ArchiveTopic:
    """A topic in a Parquet archive, or all of the archive's topics if ``name`` is None.

    Files either have a ``topic`` column or are stored under ``topic=<name>`` folders. Unlike a
    broker, an archive may return duplicate records and records out of offset order. Files aren't necessarily
    in event-time order either, so setting ``files_per_batch`` can make trades arrive behind the watermark.
    """

    path: str
    name: str | None = None
    partitions: int = 1
    files_per_batch: int | None = None

    repeats_records = True

    @property
    def folder(self) -> str:
        """The output folder for messages published to this topic."""
        return f"{self.path.rstrip('/')}/topic={self.name}"

    def identity(self, spark: SparkSession) -> tuple:
        return (
            files.qualify_path(spark, self.path).removesuffix(f"/topic={self.name}"),
            self.name,
        )

    def read(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read records with timestamps from ``since`` up to ``until``. Dated archives are pruned by topic and date."""
        records = read_dated_archive(configure(spark), self.path)
        if records is None:
            records = self._select(read_files(spark, self.path, RECORDS_SCHEMA))
        elif self.name is not None:
            records = records.filter(col("topic") == self.name)
        return filter_by_time_range(records, since, until).select(*RECORD_COLUMNS)

    def stream(self, spark: SparkSession) -> DataFrame:
        if latest_snapshot(spark, self.path).folder:
            raise ValueError(
                f"{self.path} is kept clean by rewriting its files, which a stream can't follow"
            )
        return self._select(
            stream_files(
                spark, self.path, RECORDS_SCHEMA, files_per_batch=self.files_per_batch
            )
        )

    def _select(self, records: DataFrame) -> DataFrame:
        file_path = col("_metadata.file_path")
        if self.name is None:
            path_topic = substring_index(
                substring_index(file_path, "/topic=", -1), "/", 1
            )
            # Special characters in a topic name are percent-encoded twice: in the folder name and again in its URI.
            decoded_topic = url_decode(
                url_decode(replace(path_topic, lit("+"), lit("%252B")))
            )
            topic = coalesce(
                "topic", when(path_topic.contains("%"), decoded_topic), path_topic
            )
        else:
            topic = lit(self.name)
            # Keep the filters separate: the first prunes whole files, the second row groups.
            records = records.filter(
                ~file_path.contains("/topic=")
                | file_path.contains(f"/topic={self.name}/")
            )
            records = records.filter(
                col("topic").isNull() | (col("topic") == self.name)
            )
        return records.withColumn("topic", topic).select(*RECORD_COLUMNS)


Topic = BrokerTopic | ArchiveTopic


def open_topic(
    location: str, name: str, partitions: int = 1, per_batch: int | None = None
) -> Topic:
    """Open a broker topic for ``kafka://host:port[,host:port][?option=value&...]``, or an archive for any other path.

    ``per_batch`` caps the micro-batch size, in records for a broker and in files for an archive.
    """
    if not location.startswith(BROKER_SCHEME):
        return ArchiveTopic(location, name, partitions, per_batch)
    servers, _, options = location.removeprefix(BROKER_SCHEME).partition("?")
    return BrokerTopic(
        servers,
        name,
        partitions,
        dict(parse_qsl(options)),
        per_batch or RECORDS_PER_BATCH,
    )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``RECORDS_SCHEMA``."""
    return kafka_df.select(
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_ts"),
        col("timestampType").alias("ts_type"),
    )
