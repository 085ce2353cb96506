import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import rows, table, trade
from wickwork import files, session
from wickwork.files import ScratchFolders
from wickwork.operators.messages import encode_trades
from wickwork.sinks import tables
from wickwork.sources.tables import read_output
from wickwork.sources.topics import ArchiveTopic
from wickwork.streaming.publisher import Publisher

COUNTS_SCHEMA = "key string, count long, part int"


def add_up(counts):
    return counts.groupBy("key", "part").agg(F.sum("count").alias("count"))


def upsert_and_read(spark, path, batch_id, *changes):
    tables.upsert_batch(
        spark.createDataFrame(list(changes), COUNTS_SCHEMA),
        path,
        batch_id,
        "part",
        add_up,
    )
    return rows(read_output(spark, path, COUNTS_SCHEMA))


def test_append_skips_committed_batch_and_rewrites_partial_batch(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.append_batch(spark.range(2), path, 0)
    tables.append_batch(spark.range(10, 13), path, 1)
    Path(tables.get_batch_path(path, 1), "_SUCCESS").unlink()
    tables.append_batch(spark.range(99), path, 0)
    tables.append_batch(spark.range(10, 14), path, 1)
    assert rows(read_output(spark, path, "id long")) == [
        (0,),
        (1,),
        (10,),
        (11,),
        (12,),
        (13,),
    ]


def test_publishing_batch_to_archive_topic_is_atomic(
    spark, tmp_path, work, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("stopped")

    topic = ArchiveTopic(str(tmp_path / "topics"), "trades", partitions=3)
    trades = table(spark, "trades", [trade(i, 0, 1, f"S{i}") for i in range(9)])
    messages = encode_trades(trades.withColumnRenamed("arrived_at", "record_ts"))
    publisher = Publisher(topic, ["trade_id"], work)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", simulate_crash)
        publisher.send(messages, 0)
    assert list(Path(topic.folder).rglob("part-*")) and topic.read(spark).isEmpty()
    with pytest.raises(ValueError, match="another workspace"):
        publisher.require_own_topic("a new job")

    publisher.send(messages, 0)
    assert rows(topic.read(spark), "record_key") == [(b"S%d" % i,) for i in range(9)]


def test_upsert_is_idempotent_per_batch(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_and_read(spark, path, 0)
    upsert_and_read(spark, path, 1, ("a", 1, 0), ("b", 1, 1))
    upsert_and_read(spark, path, 2)
    upsert_and_read(spark, path, 3, ("a", 2, 0), ("c", 1, 0))
    assert upsert_and_read(spark, path, 1, ("a", 1, 0), ("b", 1, 1)) == [
        ("a", 3, 0),
        ("b", 1, 1),
        ("c", 1, 0),
    ]
    assert not list(Path(path, "_batches").rglob("*.parquet"))


@pytest.mark.parametrize("partition_is_lost", [False, True])
def test_upsert_recovers_from_failure_during_publish(
    spark, tmp_path, monkeypatch, partition_is_lost
):
    path = str(tmp_path / "table")
    upsert_and_read(spark, path, 0, ("a", 1, 0), ("b", 1, 0))

    def publish_then_crash(*args, publish=tables.replace_partitions):
        publish(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "replace_partitions", publish_then_crash)
        upsert_and_read(spark, path, 1, ("a", 2, 0))
    if partition_is_lost:
        shutil.rmtree(f"{path}/part=0")
    assert upsert_and_read(spark, path, 1, ("a", 2, 0)) == [("a", 3, 0), ("b", 1, 0)]


def test_upsert_rejects_partition_values_that_are_not_path_safe(spark, tmp_path):
    changes = spark.createDataFrame([("a/b", 1, 0)], COUNTS_SCHEMA)
    tables.upsert_batch(changes.replace("a/b", "a"), str(tmp_path), 0, "key", add_up)
    with pytest.raises(ValueError, match="folder"):
        tables.upsert_batch(changes, str(tmp_path), 1, "key", add_up)


def test_upsert_is_idempotent_when_cluster_disables_success_markers(spark, tmp_path):
    no_marker_session = spark.newSession()
    no_marker_session.conf.set(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    for _ in range(2):
        assert upsert_and_read(
            no_marker_session, str(tmp_path / "table"), 0, ("a", 1, 0)
        ) == [("a", 1, 0)]


def test_missing_previous_batch_raises_except_for_first_batch(spark, tmp_path):
    assert tables.read_previous_batch(spark, str(tmp_path), 0, "id long").isEmpty()
    with pytest.raises(FileNotFoundError):
        tables.read_previous_batch(spark, str(tmp_path), 1, "id long")


def test_scratch_cleanup_preserves_preexisting_folders(spark, tmp_path):
    scratch = ScratchFolders(spark)
    existing_dir = tmp_path / "found"
    new_dir = tmp_path / "made"
    existing_dir.mkdir()
    for folder in (existing_dir, new_dir):
        scratch.claim(str(folder))
        folder.mkdir(exist_ok=True)
        scratch.release(str(folder))
    assert existing_dir.exists() and not new_dir.exists()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert session.new_scratch_path(spark, "x") != session.new_scratch_path(spark, "x")


def test_configure_preserves_caller_settings(spark):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    session.configure(caller_session)
    assert caller_session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert caller_session.conf.get("spark.sql.shuffle.partitions") == "4"
