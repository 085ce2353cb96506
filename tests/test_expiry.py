"""Tests for key expiry in a compacted table: live records, purging and key lookups."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    append_to_table,
    drop_last_checkpoint_commit,
    make_record,
    rows,
    table,
)
from wickwork.manifest import latest_snapshot
from wickwork.operators.expiry import ExpiryPolicy, retention_by_topic
from wickwork.schemas import RECORDS_SCHEMA
from wickwork.sinks import batches
from wickwork.sources.topics import ArchiveTopic, BrokerTopic
from wickwork.streaming.topics import read_compacted_table, start_compacted_table


def make_expiry(now_seconds, remember=None):
    """Build an expiry policy with a fixed clock and a 100-second retention for the ``trades`` topic."""
    return ExpiryPolicy(
        {"trades": 100_000},
        None if remember is None else timedelta(seconds=remember),
        lambda: at(now_seconds),
    )


def feed(data_dir, work, records, expiry):
    source = ArchiveTopic(append_to_table(data_dir, "topic_records", records))
    return start_compacted_table(
        source, replace(work, merge_every=3), expiry=expiry
    ).result()


def random_bytes(seed, size=40):
    return random.Random(seed).randbytes(size)


def test_live_and_purged_records_at_retention_boundaries(spark):
    cases = {
        b"young": ("a", 100),
        b"expired": ("b", 100.000001),
        b"deleted": (None, 150),
        b"forgotten": (None, 151),
    }
    latest = [
        make_record(1, value, key, seconds=-age) for key, (value, age) in cases.items()
    ]
    latest = table(
        spark,
        "topic_records",
        [*latest, make_record(1, "c", b"unlimited", "input", seconds=-9999)],
    )
    live = {b"young": b"a", b"unlimited": b"c"}
    tombstones = {b"expired": None, b"deleted": None}
    assert (
        dict(rows(make_expiry(0, 150).live(latest), "record_key", "record_value"))
        == live
    )
    assert (
        dict(rows(make_expiry(0, 150).purged(latest), "record_key", "record_value"))
        == live | tombstones
    )
    assert dict(
        rows(make_expiry(0).purged(latest), "record_key", "record_value")
    ) == live | tombstones | {b"forgotten": None}


def test_null_or_non_positive_retention_is_unlimited(spark):
    settings = [
        (f"topic {retention_ms}", 1, 1, retention_ms, None)
        for retention_ms in (None, -1, 0, 2**62)
    ]
    assert retention_by_topic(table(spark, "topic_settings", settings)) == {
        f"topic {2**62}": 2**62
    }


def test_table_size_stays_bounded_under_key_churn(tmp_path, work):
    """Each minute inserts 100 keys and deletes half of the previous minute's keys. The rest expire."""
    latest_by_key, row_counts = {}, []
    for minute in range(10):
        first_key, now = 100 * minute, 60 * minute
        changes = [(key, None) for key in range(first_key - 100, first_key, 2)]
        changes += [
            (key, random_bytes(key)) for key in range(first_key, first_key + 100)
        ]
        records = [
            make_record(2 * first_key + n, value, b"%d" % key, seconds=now)
            for n, (key, value) in enumerate(changes)
        ]
        latest_by_key |= {b"%d" % key: (value, now) for key, value in changes}
        live = dict(
            rows(
                feed(tmp_path, work, records, make_expiry(now, remember=0)),
                "record_key",
                "record_value",
            )
        )
        assert live == {
            key: value
            for key, (value, updated_at) in latest_by_key.items()
            if value and now - updated_at <= 100
        }
        row_counts.append(work.read("latest", RECORDS_SCHEMA).count())
        if minute == 6:
            drop_last_checkpoint_commit(work.root, "latest")
    assert row_counts[3::3] == [250] * 3 and max(row_counts) == 550


def test_expired_key_is_tombstoned_and_not_restored_by_lower_offset(tmp_path, work):
    for offset in range(4):
        feed(
            tmp_path,
            work,
            [make_record(50 + offset, "expired", b"%d" % offset)],
            make_expiry(500),
        )
    assert (
        work.read("latest", RECORDS_SCHEMA).filter("record_value IS NULL").count() == 3
    )
    late_records = [
        make_record(49, "older, though stamped later", b"0", seconds=499),
        make_record(60, "newer", b"1", seconds=499),
    ]
    assert rows(
        feed(tmp_path, work, late_records, make_expiry(500)),
        "record_key",
        "record_value",
    ) == [(b"1", b"newer")]


def test_tombstone_is_retained_while_unmerged_partition_contains_key(
    spark, tmp_path, work
):
    expiry = ExpiryPolicy(remember=timedelta(0))
    feed(
        tmp_path,
        work,
        [make_record(key, random_bytes(key), b"%d" % key) for key in range(2000)],
        expiry,
    )
    for key in range(6):
        live_df = feed(
            tmp_path, work, [make_record(5000 + key, None, b"%d" % key)], expiry
        )
    assert sorted(latest_snapshot(spark, work.path("latest")).parts) == [
        "batch_id=0",
        "snapshot=6.0",
    ]
    assert rows(live_df, "record_offset") == [(key,) for key in range(6, 2000)]


def test_tombstones_are_purged_by_default_for_kafka_source(tmp_path, work, monkeypatch):
    for offset in range(4):
        archive = append_to_table(
            tmp_path, "topic_records", [make_record(offset, None, b"%d" % offset)]
        )
    monkeypatch.setattr(
        BrokerTopic, "stream", ArchiveTopic(archive, files_per_batch=1).stream
    )
    assert (
        start_compacted_table(
            BrokerTopic("a:9092", "trades"), replace(work, merge_every=3)
        )
        .result()
        .isEmpty()
    )
    assert work.read("latest", RECORDS_SCHEMA).count() == 1


def test_merge_writes_files_with_disjoint_key_ranges(tmp_path, work, monkeypatch):
    monkeypatch.setattr(batches, "FILE_BYTES", 20_000)
    for batch in range(4):
        records = [
            make_record(key, random_bytes(key), b"%04d" % key, partition=key % 7)
            for key in range(batch, 2000, 4)
        ]
        feed(tmp_path, work, records, ExpiryPolicy())
    merged_files = sorted(Path(work.path("latest/snapshot=3.0")).glob("part-*"))
    key_stats = [
        pq.read_metadata(path).row_group(0).column(0).statistics
        for path in merged_files
    ]
    assert len(key_stats) > 3 and all(
        previous.max < current.min for previous, current in pairwise(key_stats)
    )

    lookup_df = read_compacted_table(work, make_expiry(0)).filter(
        "record_key = CAST('1234' AS BINARY)"
    )
    assert (
        "EqualTo(record_key"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(lookup_df, "record_value") == [(random_bytes(1234),)]


def test_change_feed_with_retention_is_rejected(tmp_path, work):
    with pytest.raises(ValueError, match="would miss"):
        start_compacted_table(
            ArchiveTopic(str(tmp_path)), work, log_changes=True, expiry=make_expiry(0)
        )
