"""Tests for daily archive cleanup: record removal, incremental partition rewrites and failure recovery."""

import re
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import at, append_to_table, make_record, rows, table
from tests.test_physical_plans import explain_plan
from wickwork import files
from wickwork.archive import RollingArchive
from wickwork.manifest import SnapshotWriter, latest_snapshot
from wickwork.operators.cleanup import COUNT_COLUMNS
from wickwork.plans import topics
from wickwork.schemas import RECORDS_SCHEMA
from wickwork.sinks.batches import BatchTable
from wickwork.sources.dated import parse_partition_path
from wickwork.sources.topics import ArchiveTopic

HOUR, DAY = 3600, 86_400
DAYS = [at(number * DAY).date() for number in range(3)]
# Topic `aged` has 36-hour retention, `keyed` is compacted with two-day retention, and `kept` has no settings.
TOPIC_SETTINGS = [
    ("aged", 1, 1, 36 * HOUR * 1000, None),
    ("keyed", 1, 1, 2 * DAY * 1000, True),
]
RECORDS_BY_DAY = [
    [
        make_record(1, "early", topic="aged", seconds=12 * HOUR - 0.000001),
        make_record(2, "at the bound", topic="aged", seconds=12 * HOUR),
        make_record(1, "forever", None, "kept"),
        make_record(1, "forever", None, "kept"),
        make_record(10, "a", b"A", "keyed"),
        make_record(30, None, b"B", "keyed"),
        make_record(31, "no key", None, "keyed"),
        make_record(32, "c", b"C", "keyed"),
    ],
    [
        make_record(3, "late", topic="aged", seconds=DAY + 20 * HOUR),
        make_record(20, "older than its deletion", b"B", "keyed", seconds=DAY),
        make_record(40, "aa", b"A", "keyed", seconds=DAY),
    ],
    [make_record(2, "", b"", "kept", seconds=2 * DAY)],
]
ALL_RECORDS = sum(RECORDS_BY_DAY, [])
# Per run and topic: loaded, rejected, compacted, expired and retained record counts, then retained bytes.
EXPECTED_REPORT = [
    (DAYS[0], "aged", 2, 0, 0, 0, 2, 19),
    (DAYS[0], "kept", 1, 0, 0, 0, 1, 7),
    (DAYS[0], "keyed", 4, 1, 1, 0, 2, 4),
    (DAYS[1], "aged", 1, 0, 0, 1, 2, 18),
    (DAYS[1], "kept", 0, 0, 0, 0, 1, 7),
    (DAYS[1], "keyed", 2, 0, 2, 0, 2, 5),
    (DAYS[2], "aged", 0, 0, 0, 1, 1, 5),
    (DAYS[2], "kept", 1, 0, 0, 0, 2, 7),
    (DAYS[2], "keyed", 0, 0, 0, 1, 1, 3),
]


@pytest.fixture
def run(spark, tmp_path):
    records = spark.read.parquet(
        append_to_table(tmp_path, "topic_records", ALL_RECORDS)
    )
    settings = spark.read.parquet(
        append_to_table(tmp_path, "topic_settings", TOPIC_SETTINGS)
    )
    return lambda archive, day: archive.run(records, settings, day)


def report(archive):
    return rows(archive.runs(), "run_date", "topic", *COUNT_COLUMNS)


def parts(work):
    return {
        parse_partition_path(part): part
        for part in latest_snapshot(work.spark, work.path("archive")).parts
    }


def list_stored_partitions(work):
    root = Path(work.path("archive"))
    return {
        str(path.parent.relative_to(root)) for path in root.glob("*/*/topic=*/*/part-*")
    }


def test_runs_account_for_every_record_and_rewrite_only_changed_partitions(
    spark, work, run
):
    archive, snapshots = RollingArchive(work), []
    for day in DAYS:
        if day == DAYS[2]:
            # Corrupt these files to verify that a fully expired partition is never read.
            for path in Path(work.path("archive"), snapshots[1]["aged", DAYS[0]]).glob(
                "part-*"
            ):
                path.write_text("not Parquet")
        run(archive, day)
        snapshots.append(parts(work))
        assert list_stored_partitions(work) == set(snapshots[-1].values())
    assert report(archive) == EXPECTED_REPORT
    assert rows(work.read("rejects", RECORDS_SCHEMA)) == [RECORDS_BY_DAY[0][-2]]

    first, second, third = snapshots
    assert {
        partition for partition in first if second[partition] == first[partition]
    } == {("kept", DAYS[0])}
    assert second.keys() - third.keys() == {("aged", DAYS[0]), ("keyed", DAYS[0])}
    assert third.items() - second.items() == {
        (("kept", DAYS[2]), third["kept", DAYS[2]])
    }

    retained = {
        RECORDS_BY_DAY[0][2],
        RECORDS_BY_DAY[1][0],
        RECORDS_BY_DAY[1][2],
        RECORDS_BY_DAY[2][0],
    }
    assert set(rows(ArchiveTopic(work.path("archive")).read(spark))) == retained
    recent = ArchiveTopic(work.path("archive"), "kept").read(spark, since=at(DAY))
    assert (
        re.search(
            r"PartitionFilters: .*topic.*record_date\S* >= 2024-02-29",
            explain_plan(recent),
        )
        and recent.count() == 1
    )

    for day in DAYS[1:]:
        run(RollingArchive(replace(work)), day)
    assert parts(work) == third and report(archive) == EXPECTED_REPORT
    with pytest.raises(ValueError, match="can't follow"):
        ArchiveTopic(work.path("archive")).stream(spark)


def test_runs_recover_from_failures_before_and_after_commit(
    spark, work, run, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("stopped")

    for day, failure_point in zip(
        DAYS, [(BatchTable, "adopt"), (SnapshotWriter, "commit")]
    ):
        partitions_before = list_stored_partitions(work)
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(*failure_point, simulate_crash)
            run(RollingArchive(replace(work)), day)
    assert (
        report(RollingArchive(work)) == EXPECTED_REPORT[:3]
        and RollingArchive(work).records().count() == 5
    )

    run(RollingArchive(replace(work)), DAYS[1])
    assert partitions_before <= list_stored_partitions(work)
    for folder in files.list_retired_folders(spark, work.root):
        shutil.rmtree(folder)
    assert list_stored_partitions(work) == set(parts(work).values())
    assert (
        report(RollingArchive(work)) == EXPECTED_REPORT[:6]
        and work.read("rejects", RECORDS_SCHEMA).count() == 1
    )


def test_enabling_compaction_applies_to_existing_records(spark, work):
    input_rows = [
        make_record(1, "a"),
        make_record(2, "b"),
        make_record(3, "x", None),
        make_record(4, "y", seconds=DAY),
    ]
    archive = RollingArchive(work)
    records = table(spark, "topic_records", input_rows)
    archive.run(records, table(spark, "topic_settings", []), DAYS[0])
    compaction_settings = table(spark, "topic_settings", [("trades", 1, 1, None, True)])
    archive.run(records, compaction_settings, DAYS[2])
    assert report(archive)[-1] == (DAYS[2], "trades", 0, 1, 1, 0, 1, 2)
    with pytest.raises(ValueError, match="without loading"):
        archive.run(records, compaction_settings, DAYS[1])


def test_retention_prunes_old_partitions_of_date_partitioned_archive(spark, tmp_path):
    append_to_table(tmp_path, "topic_records", ALL_RECORDS)
    topics.topic_archive_by_date(spark, str(tmp_path), str(tmp_path / "landed"))
    (tmp_path / "landed" / "archive").rename(
        tmp_path / "landed" / "topic_records.parquet"
    )
    recent = topics.retain_recent(
        spark, str(tmp_path / "landed"), as_of=at(2 * DAY + HOUR)
    )
    assert re.search(
        r"PartitionFilters: .*record_date\S* >= 2024-02-29", explain_plan(recent)
    )
    assert set(rows(recent)) == {RECORDS_BY_DAY[1][0], RECORDS_BY_DAY[2][0]}
