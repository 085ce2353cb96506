"""Tests for the change feed and key history, checked against hand-computed results and an in-order dict replay."""

import random
from dataclasses import replace

import pytest

from tests.support import (
    at,
    append_to_table,
    drop_last_checkpoint_commit,
    make_record,
    rows,
    table,
)
from wickwork.operators import changelog, topic_log
from wickwork.schemas import RECORDS_SCHEMA
from wickwork.sources.topics import ArchiveTopic
from wickwork.streaming import topics as streams

CHANGE_COLUMNS = (
    "batch",
    "record_key",
    "change",
    "record_value",
    "old_value",
    "old_offset",
)


def feed(folder, work, records):
    source = ArchiveTopic(append_to_table(folder, "topic_records", records))
    return streams.start_compacted_table(source, work, log_changes=True).result()


def generate_random_log(count):
    """Generate records where about half share one hot key. Few distinct values make no-op updates common."""
    rng = random.Random(count)
    keys = [b"hot"] * 5 + [b"A", b"B", b"", b"\xff", None]
    values = ["1", "2", "", None]
    return [
        make_record(
            offset,
            rng.choice(values),
            rng.choice(keys),
            partition=offset % 2,
            seconds=rng.randrange(99),
        )
        for offset in range(count)
    ]


def replay_records(records):
    latest_values = {
        (row[3], row[0]): row[1]
        for row in sorted(records, key=lambda row: row[4])
        if row[0] is not None
    }
    return {key: value for key, value in latest_values.items() if value is not None}


def test_change_feed_logs_only_value_changes(tmp_path, work):
    feed(
        tmp_path,
        work,
        [
            make_record(1, "a"),
            make_record(2, "b"),
            make_record(3, "x", b"B"),
            make_record(4, None, b"never there"),
        ],
    )
    feed(
        tmp_path,
        work,
        [make_record(10, "c"), make_record(11, None, b"B"), make_record(12, "y", None)],
    )
    feed(
        tmp_path,
        work,
        [make_record(13, "c"), make_record(5, "older than its deletion", b"B")],
    )
    feed(
        tmp_path,
        work,
        [make_record(14, ""), make_record(14, ""), make_record(15, "z", b"B")],
    )
    assert set(rows(streams.change_feed(work), *CHANGE_COLUMNS)) == {
        (0, b"A", "insert", b"b", None, None),
        (0, b"B", "insert", b"x", None, None),
        (1, b"A", "update", b"c", b"b", 2),
        (1, b"B", "delete", None, b"x", 3),
        (3, b"A", "update", b"", b"c", 13),
        (3, b"B", "insert", b"z", None, None),
    }
    assert rows(streams.change_feed(work, from_batch=2), "record_offset") == [
        (14,),
        (15,),
    ]


def test_change_feed_keeps_replica_in_sync_across_crashes_and_compaction(
    tmp_path, work, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("stopped")

    work = replace(work, merge_every=2)
    log = generate_random_log(60)
    replica = {}
    shuffled_log = sorted(log, key=lambda row: row[4] + 7 * row[4] % 23)
    for batch_id in range(5):
        batch_records = shuffled_log[12 * batch_id : 12 * batch_id + 12]
        if batch_id == 2:
            # Crash after the batch is appended and the table is compacted, but before the changes are written.
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped"
            ):
                patch.setattr(streams, "changes_between", simulate_crash)
                feed(tmp_path, work, batch_records)
        else:
            feed(tmp_path, work, batch_records)
        if batch_id == 3:
            drop_last_checkpoint_commit(work.root, "latest")

    columns = "batch", "partition_id", "record_key", "record_value", "old_value"
    changes = rows(streams.change_feed(work), *columns)
    for batch_id in range(5):
        for _, *key, value, old_value in (
            change for change in changes if change[0] == batch_id
        ):
            assert replica.pop(tuple(key), None) == old_value != value
            if value is not None:
                replica[tuple(key)] = value
        assert replica == replay_records(shuffled_log[: 12 * batch_id + 12])


def test_lookup_filters_keys_before_shuffle(spark, work):
    latest_table = work.table("latest", combine=topic_log.latest_by_key)
    latest_table.append(
        table(
            spark,
            "topic_records",
            [make_record(n, "old", b"%d" % n) for n in range(500)],
        ),
        0,
    )
    keys_df = latest_table.append(
        table(spark, "topic_records", [make_record(900, "new", b"7")]), 1
    ).select(*topic_log.COMPACTION_KEY)
    matched_df = latest_table.lookup(keys_df, RECORDS_SCHEMA)
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert rows(matched_df, "record_value") == [(b"new",)]
    assert rows(
        latest_table.lookup(keys_df, RECORDS_SCHEMA, without_batch=1), "record_value"
    ) == [(b"old",)]
    with pytest.raises(ValueError, match="not the last"):
        latest_table.lookup(keys_df, RECORDS_SCHEMA, without_batch=0)


def test_key_history_returns_validity_intervals(spark):
    values = [None, "a", "a", "b", None, None, "b", "b"]
    log = [
        make_record(offset, value, seconds=-offset)
        for offset, value in enumerate(values)
    ]
    history_df = changelog.key_history(
        table(spark, "topic_records", [*log, *log, make_record(9, "unkeyed", None)])
    )
    assert rows(
        history_df,
        "record_value",
        "from_offset",
        "to_offset",
        "from_ts",
        "to_ts",
        "ended_by",
    ) == [
        (b"a", 1, 3, at(-1), at(-3), "update"),
        (b"b", 3, 4, at(-3), at(-4), "delete"),
        (b"b", 6, None, at(-6), None, None),
    ]


def test_key_history_reconstructs_table_at_every_offset(spark):
    log = generate_random_log(400)
    history_df = changelog.key_history(table(spark, "topic_records", log + log[::3]))
    offsets = [
        ("trades", partition, offset) for partition in range(2) for offset in range(401)
    ]
    offsets_df = spark.createDataFrame(
        offsets, "topic string, partition_id long, next_offset long"
    )
    actual = rows(
        changelog.table_at_offsets(history_df, offsets_df),
        "next_offset",
        "partition_id",
        "record_key",
        "record_value",
    )
    assert actual == sorted(
        (n, *key, value)
        for n in range(401)
        for key, value in replay_records(log[:n]).items()
    )
