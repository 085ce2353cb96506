import math
from collections import defaultdict

from tests.support import at, run_duckdb_query, make_record, rows, table
from wickwork.functions.times import SECOND
from wickwork.operators import topic_log
from wickwork.plans import topics

LOG_RECORDS = [
    make_record(0, "a0", b"A", seconds=30),
    make_record(1, "b0", b"B", seconds=10),
    make_record(2, "a1", b"A", seconds=20),
    make_record(3, None, b"B", seconds=40),
    make_record(4, "c0", b"C", seconds=19.9999),
    make_record(5, "n0", None, seconds=50),
]


def offsets(records) -> list[int]:
    return [offset for (offset,) in rows(records, "record_offset")]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_compaction_keeps_latest_offset_and_retention_cutoff_is_inclusive(spark):
    log = table(spark, "topic_records", LOG_RECORDS)
    assert offsets(topic_log.compact(log)) == [2, 4]
    assert offsets(topic_log.apply_retention(log, 30 * SECOND, at(50))) == [0, 2, 3, 5]
    assert offsets(topic_log.apply_retention(log, None, at(50))) == list(range(6))
    assert offsets(topic_log.apply_retention(log, 0 * SECOND, at(50))) == list(range(6))


def test_compaction_with_retention_is_idempotent(spark):
    log = table(spark, "topic_records", LOG_RECORDS * 2)
    settings = table(spark, "topic_settings", [("trades", 1, 1, 30_000, True)])
    cleaned = topic_log.apply_policies(log, settings, at(50))
    assert (
        rows(cleaned)
        == rows(topic_log.apply_policies(cleaned, settings, at(50)))
        == [LOG_RECORDS[2]]
    )
    assert rows(topic_log.unkeyed_in_compacted(log, settings)) == [LOG_RECORDS[5]]


def test_repartitioning_preserves_records_and_colocates_each_key_in_order(
    spark, data_dir, tmp_path
):
    result = topics.topic_repartition_by_key(spark, data_dir, str(tmp_path))
    repartitioned = result.toArrow().to_pylist()
    partition_counts = {
        topic: max(count, 1)
        for topic, count in rows(
            run_duckdb_query(
                data_dir, "SELECT topic, num_partitions FROM topic_settings"
            )
        )
    }

    partitions = group_by_key(
        ((row["topic"], row["new_partition"]), row["new_offset"])
        for row in repartitioned
    )
    for (topic, partition), new_offsets in partitions.items():
        assert 0 <= partition < partition_counts.get(topic, 1) and sorted(
            new_offsets
        ) == list(range(len(new_offsets)))
    keyed = [row for row in repartitioned if row["key_hex"] is not None]
    for records in group_by_key(
        ((row["topic"], row["key_hex"]), row) for row in keyed
    ).values():
        assert len({row["new_partition"] for row in records}) == 1
        source_positions = [
            (row["partition_id"], row["record_offset"])
            for row in sorted(records, key=lambda row: row["new_offset"])
        ]
        assert source_positions == sorted(source_positions)
    assert (
        len({row["new_partition"] for row in keyed if row["topic"] == "trades"})
        == partition_counts["trades"]
    )

    columns = (
        "record_key",
        "record_value",
        "topic",
        "source_partition",
        "source_offset",
        "record_ts",
        "ts_type",
    )
    stored = spark.read.parquet(str(tmp_path / "repartitioned"))
    assert rows(stored, *columns) == rows(
        run_duckdb_query(data_dir, "SELECT DISTINCT * FROM topic_records")
    )


def test_publishing_preserves_trades_and_colocates_each_symbol_in_order(
    spark, data_dir, tmp_path
):
    topics.trades_publish_keyed(spark, data_dir, str(tmp_path))
    published = (
        topics.trades_publish_keyed(spark, data_dir, str(tmp_path))
        .toArrow()
        .sort_by("trade_id")
        .to_pylist()
    )
    trades = run_duckdb_query(
        data_dir,
        "SELECT *, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS text FROM trades ORDER BY trade_id",
    ).to_pylist()

    def finite_or_none(value):
        return value if value is not None and math.isfinite(value) else None

    for sent, source in zip(published, trades, strict=True):
        assert sent["trade_id"] == source["trade_id"] and sent["ts"] == source["text"]
        assert sent["message_key"] == sent["currency"] == source["currency"]
        assert (sent["price"], sent["volume"]) == (
            finite_or_none(source["price"]),
            finite_or_none(source["volume"]),
        )
    partitions = group_by_key(
        (row["partition_id"], row["record_offset"]) for row in published
    )
    assert set(partitions) == set(range(8))
    assert all(
        sorted(record_offsets) == list(range(len(record_offsets)))
        for record_offsets in partitions.values()
    )
    for key, messages in group_by_key(
        (row["message_key"], row) for row in published
    ).items():
        ranks, record_offsets = (
            [row[name] for row in messages] for name in ("key_rank", "record_offset")
        )
        if key is None:
            assert set(ranks) == {None}
        else:
            assert len({row["partition_id"] for row in messages}) == 1
            assert record_offsets == sorted(record_offsets) and ranks == list(
                range(1, len(messages) + 1)
            )
    report = spark.read.parquet(str(tmp_path / "deliveries"))
    assert dict(rows(report, "partition_id", "delivered")) == {
        partition_id: len(record_offsets)
        for partition_id, record_offsets in partitions.items()
    }
