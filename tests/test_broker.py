"""Tests for the options and rows exchanged with the Kafka connector. No broker is required.

End-to-end tests use a fake data source with the connector's schema. It serves synthetic
records and captures the options and rows it receives.
"""

import json
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tests.support import at, element, frame, message, rows, table
from wickwork.schemas import RECORDS_SCHEMA
from wickwork.sinks.topics import (
    DELIVERIES_SCHEMA,
    V1_SOURCE_LIST_KEY,
    publish,
    to_kafka_columns,
)
from wickwork.sources.tables import empty_dataframe
from wickwork.sources.topics import (
    ArchiveTopic,
    BrokerTopic,
    from_kafka_columns,
    open_topic,
)
from wickwork.streaming.ingest import start_ingest
from wickwork.streaming.topics import start_consumer, start_relay

TOPIC = BrokerTopic("b:9092,a:9092", "trades", options={"maxOffsetsPerTrigger": "1000"})
CONNECTOR_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


@pytest.fixture
def notes(spark, tmp_path, monkeypatch):
    """Register the fake Kafka connector and return the directory where it captures options and sent messages."""
    capture_dir = tmp_path / "notes"
    connector_schema = CONNECTOR_SCHEMA
    capture_dir.mkdir()
    payloads = {
        "trades": [message(7, 0).encode(), message(8, 0).encode()],
        "frames": [
            frame(0, element(1, 0), element(2, 0))[-1].encode(),
            b'{"data":[{"s":"\xff"}]}',
        ],
    }

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, topic, timestamp=at(0)):
            self.served = [
                (b"A", value, topic, 0, offset, timestamp, 0)
                for offset, value in enumerate(payloads[topic], 7)
            ]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.served[start["next"] :]), {"next": len(self.served)}

        def readBetweenOffsets(self, start, end):
            return iter(self.served[start["next"] : end["next"]])

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, messages):
            for row in messages:
                header_values = [header.value.decode() for header in row.headers]
                Path(capture_dir, f"sent-{'-'.join(header_values)}").write_bytes(
                    row.value
                )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return connector_schema

        def simpleStreamReader(self, schema):
            Path(capture_dir, "read-options").write_text(json.dumps(dict(self.options)))
            return FakeKafkaReader(self.options["subscribe"])

        def writer(self, schema, overwrite):
            Path(capture_dir, "write-options").write_text(
                json.dumps(dict(self.options))
            )
            return FakeKafkaWriter()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(BrokerTopic, "connector", FakeKafkaDataSource.name())
    return capture_dir


def test_relay_forwards_records_between_broker_topics(work, notes):
    report_df = start_relay(
        BrokerTopic("a:9092", "trades"), BrokerTopic("a:9092", "relayed"), work
    ).result()
    assert rows(report_df, "topic", "partition_id", "delivered") == [("relayed", 0, 2)]
    assert json.loads((notes / "sent-0-8").read_text())["price"] == "8"
    assert (
        json.loads((notes / "read-options").read_text())["startingoffsets"] == "latest"
    )
    assert json.loads((notes / "write-options").read_text()) == {
        "topic": "relayed",
        "kafka.bootstrap.servers": "a:9092",
    }


def test_broker_consumer_starts_from_committed_offsets(spark, work, notes):
    offsets = [("printer", 0, 8), ("printer", 2, 2**33), ("other", 1, 5)]
    commits = [
        (group, "trades", partition, offset, at(0))
        for group, partition, offset in offsets
    ]
    topic = open_topic("kafka://a:9092", "trades", partitions=4, per_batch=500)
    consumed_df = start_consumer(
        topic, "printer", work, table(spark, "consumer_commits", commits)
    ).result()
    assert rows(consumed_df, "record_offset", "status") == [(8, "received")]
    options = json.loads((notes / "read-options").read_text())
    assert json.loads(options["startingoffsets"]) == {
        "trades": {"0": 8, "1": -2, "2": 2**33, "3": -2}
    }
    assert options["maxoffsetspertrigger"] == "500"


def test_ingest_reads_frames_from_broker_topic(spark, work, notes):
    report_df = start_ingest(
        BrokerTopic("a:9092", "frames"), BrokerTopic("a:9092", "input"), work
    ).result()
    assert (
        rows(report_df, "delivered") == [(2,)]
        and json.loads((notes / "sent-0-7-1").read_text())["price"] == 2
    )
    assert (
        json.loads((notes / "read-options").read_text())["startingoffsets"]
        == "earliest"
    )
    assert rows(
        spark.read.parquet(work.path("rejects")), "source_offset", "reason"
    ) == [(8, "malformed_frame")]


def test_publish_sends_batch_and_counts_deliveries_in_single_pass(spark, notes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def publish_and_count(row_count):
        key = (col("id") % 5).cast("string").cast("binary")
        numbers_df = spark.range(row_count).mapInArrow(count_rows, "id long")
        messages_df = numbers_df.withColumns({"record_key": key, "record_value": key})
        report_df = publish(
            messages_df,
            BrokerTopic("a:9092", "input", 4),
            ["id"],
            0,
            empty_dataframe(spark, DELIVERIES_SCHEMA),
        )
        return dict(rows(report_df, "partition_id", "delivered"))

    assert publish_and_count(0) == {}
    assert publish_and_count(50) == Counter(
        zlib.crc32(b"%d" % (number % 5)) % 4 for number in range(50)
    )
    assert rows_read.value == len(list(notes.glob("sent-*"))) == 50


def test_publish_removes_connector_from_v1_source_list_to_report_counts(spark, notes):
    original_v1_sources = spark.conf.get(V1_SOURCE_LIST_KEY)
    spark.conf.set(V1_SOURCE_LIST_KEY, f"{BrokerTopic.connector},{original_v1_sources}")
    messages_df = empty_dataframe(
        spark, "id long, record_key binary, record_value binary"
    )
    assert publish(
        messages_df, TOPIC, ["id"], 0, empty_dataframe(spark, DELIVERIES_SCHEMA)
    ).isEmpty()
    assert spark.conf.get(V1_SOURCE_LIST_KEY) == original_v1_sources


def test_open_topic_resolves_broker_and_archive_uris():
    assert open_topic("kafka://a:9092", "input", 3) == BrokerTopic("a:9092", "input", 3)
    assert (
        open_topic("kafka://b:9092,a:9092?maxOffsetsPerTrigger=1000", "trades") == TOPIC
    )
    assert open_topic("s3a://bucket/topics", "input") == ArchiveTopic(
        "s3a://bucket/topics", "input"
    )


def test_read_options_set_starting_offsets_or_timestamp():
    common_options = {
        "subscribe": "trades",
        "kafka.bootstrap.servers": "b:9092,a:9092",
        "maxOffsetsPerTrigger": "1000",
    }
    assert TOPIC.read_options() == common_options | {"startingOffsets": "earliest"}
    assert TOPIC.read_options("latest") == common_options | {
        "startingOffsets": "latest"
    }
    timestamp_options = {
        "startingTimestamp": "1709078400500",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert TOPIC.read_options(at(0.5)) == common_options | timestamp_options


def test_relay_rejects_same_topic_regardless_of_server_list_format(work):
    with pytest.raises(ValueError, match="circulate"):
        start_relay(TOPIC, BrokerTopic("A:9092, b:9092", "trades"), work)


def test_from_kafka_columns_returns_records_schema(spark):
    assert from_kafka_columns(
        spark.createDataFrame([], CONNECTOR_SCHEMA)
    ).schema == StructType.fromDDL(RECORDS_SCHEMA)


def test_each_key_is_sent_by_one_task_in_order(spark):
    key = when(col("id") % 5 > 0, (col("id") % 5).cast("string").cast("binary"))
    messages_df = spark.range(500, 0, -1, 7).select(
        "id",
        key.alias("record_key"),
        lit(b"x").alias("record_value"),
        lit(0).alias("partition_id"),
    )
    kafka_df = to_kafka_columns(messages_df, ["id"])
    assert kafka_df.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("partition", "int"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]

    position = col("headers")[0]["value"].cast("string").cast("long")
    sent_rows = rows(
        kafka_df.select(
            monotonically_increasing_id(), spark_partition_id(), F.hex("key"), position
        )
    )
    for key_hex in ("31", "32", "33", "34"):
        tasks, positions = zip(
            *((task, pos) for _, task, row_key, pos in sent_rows if row_key == key_hex)
        )
        assert (
            len(set(tasks)) == 1
            and list(positions) == sorted(positions)
            and len(positions) == 100
        )
