"""Tests for batch table compaction: bounded file counts, low write amplification and no duplicates after a crash."""

import math
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, sha2

from tests.support import (
    at,
    append_to_table,
    element,
    frame,
    drop_last_checkpoint_commit,
    make_record,
    rows,
    trade,
)
from wickwork import files
from wickwork.manifest import SnapshotWriter, latest_snapshot
from wickwork.operators.topic_log import latest_by_key
from wickwork.sinks import batches
from wickwork.sinks.batches import list_active_folders, select_folders_to_compact
from wickwork.sources.frames import stream_frames
from wickwork.sources.tables import stream_table
from wickwork.sources.topics import ArchiveTopic
from wickwork.streaming.ingest import start_json_lines
from wickwork.streaming.topics import read_compacted_table, start_compacted_table
from wickwork.streaming.trades import start_price_board


def get_data_file_sizes(folder) -> dict[Path, int]:
    return {path: path.stat().st_size for path in Path(folder).rglob("part-*")}


def numbers(spark, batch_id):
    return spark.range(10 * batch_id, 10 * batch_id + 10, 1, 2)


def expected_number_rows(batch_count):
    return [(number,) for number in range(10 * batch_count)]


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=300))
def test_compaction_bounds_folder_count_and_write_amplification(batch_sizes):
    folder_sizes, rewritten_bytes = {}, 0
    for batch_id, size in enumerate(batch_sizes):
        folder_sizes[f"batch {batch_id}"] = size
        if compacted_bytes := sum(
            map(folder_sizes.pop, select_folders_to_compact(folder_sizes))
        ):
            folder_sizes[f"merge {batch_id}"] = compacted_bytes
            rewritten_bytes += compacted_bytes
    doublings = math.log2(sum(batch_sizes) / min(batch_sizes))
    assert len(folder_sizes) <= doublings + 1 and rewritten_bytes <= doublings * sum(
        batch_sizes
    )


def test_file_count_stays_bounded_over_many_batches(spark, work):
    table = replace(work, merge_every=3).table("numbers")
    file_counts = []
    for batch_id in range(25):
        table.append(numbers(spark, batch_id), batch_id)
        file_counts.append(len(get_data_file_sizes(table.path)))
    assert (
        rows(table.read("id long"))
        == rows(work.read("numbers", "id long"))
        == expected_number_rows(25)
    )
    assert max(file_counts) <= 16 and files.list_retired_folders(spark, work.root) == []
    # A read that bypasses the manifest fails instead of returning duplicate rows.
    with pytest.raises(PySparkException, match="(?i)conflicting"):
        spark.read.parquet(table.path)


def test_existing_reader_is_unaffected_by_compaction(spark, work):
    table = replace(work, merge_every=2).table("numbers")
    for batch_id in range(2):
        table.append(numbers(spark, batch_id), batch_id)
    snapshot_df = table.read("id long")
    for batch_id in range(2, 4):
        table.append(numbers(spark, batch_id), batch_id)
    assert latest_snapshot(spark, table.path).number == 2 and rows(
        snapshot_df
    ) == expected_number_rows(2)


@pytest.mark.parametrize("is_committed", [False, True])
def test_crash_during_compaction_does_not_duplicate_rows(
    spark, work, monkeypatch, is_committed
):
    def simulate_crash(*args, publish=files.publish_text):
        if is_committed:
            publish(*args)
        raise OSError("stopped")

    table = replace(work, merge_every=3).table("numbers")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "publish_text", simulate_crash)
        for batch_id in range(4):
            table.append(numbers(spark, batch_id), batch_id)
    assert get_data_file_sizes(f"{table.path}/snapshot=3.0") and rows(
        work.read("numbers", "id long")
    ) == expected_number_rows(4)

    restarted_table = replace(work, merge_every=3).table("numbers")
    for batch_id in (3, 4):
        restarted_table.append(numbers(spark, batch_id), batch_id)
    assert (
        rows(restarted_table.read("id long")) == expected_number_rows(5)
        and len(list_active_folders(spark, table.path)) == 3
    )
    assert files.list_retired_folders(spark, work.root) == (
        [] if is_committed else [f"{table.path}/snapshot=3.0"]
    )


def test_scheduled_runs_keep_earlier_files_and_list_retired_folders(spark, work):
    for batch_id in range(20):
        files_before = get_data_file_sizes(work.root)
        replace(work, merge_every=3).table("numbers").append(
            numbers(spark, batch_id), batch_id
        )
        assert files_before.keys() <= get_data_file_sizes(work.root).keys()
    for folder in files.list_retired_folders(spark, work.root):
        shutil.rmtree(folder)
    assert (
        rows(work.read("numbers", "id long")) == expected_number_rows(20)
        and len(get_data_file_sizes(work.root)) <= 16
    )


def test_compaction_is_skipped_for_full_folders_or_when_disabled(
    spark, work, monkeypatch
):
    monkeypatch.setattr(batches, "FULL_BYTES", 1)
    full_table = replace(work, merge_every=2).table("full")
    uncompacted_table = replace(work, merge_every=0).table("unmerged")
    for table in (full_table, uncompacted_table):
        for batch_id in range(5):
            table.append(numbers(spark, batch_id), batch_id)
        assert len(get_data_file_sizes(table.path)) == 10 and rows(
            table.read("id long")
        ) == expected_number_rows(5)


def test_concurrent_writer_is_rejected(spark, work):
    first_writer, second_writer = (
        SnapshotWriter(spark, work.path("table"), files.ScratchFolders(spark))
        for _ in range(2)
    )
    first_writer.commit(1, first_writer.begin(1), [], [])
    for snapshot_number in (1, 2):
        with pytest.raises(RuntimeError, match="another writer"):
            second_writer.commit(
                snapshot_number, second_writer.begin(snapshot_number), [], []
            )


def test_compacted_table_write_volume_scales_with_batch_size(spark, work):
    def make_records(first_offset, count):
        return spark.range(first_offset, first_offset + count, 1, 1).select(
            (col("id") % 50_000).cast("string").cast("binary").alias("record_key"),
            sha2(col("id").cast("string"), 256).cast("binary").alias("record_value"),
            lit("last_price").alias("topic"),
            lit(0).cast("long").alias("partition_id"),
            col("id").alias("record_offset"),
        )

    table = replace(work, merge_every=3).table("latest", combine=latest_by_key)
    table.append(make_records(0, 50_000), 0)
    base_sizes = get_data_file_sizes(table.path)
    new_sizes = {}
    for batch_id in range(1, 8):
        table.append(make_records(50_000 * batch_id, 10), batch_id)
        new_sizes |= {
            path: size
            for path, size in get_data_file_sizes(table.path).items()
            if path not in base_sizes
        }
    assert (
        base_sizes.items() <= get_data_file_sizes(table.path).items()
        and sum(new_sizes.values()) < sum(base_sizes.values()) / 100
    )
    latest_df = read_compacted_table(work)
    assert latest_df.count() == 50_000 and rows(
        latest_df.filter(col("record_key") == b"7"), "record_offset"
    ) == [(350_007,)]


def test_tombstone_survives_compaction_and_restarts(spark, tmp_path, work):
    def run(*record_batches):
        for records in record_batches:
            archive_path = append_to_table(tmp_path, "topic_records", records)
        latest_df = start_compacted_table(
            ArchiveTopic(archive_path, files_per_batch=1), replace(work, merge_every=3)
        ).result()
        return rows(latest_df, "record_key", "record_offset")

    assert run(
        [make_record(50, None)],
        *([make_record(offset, "b", b"B")] for offset in range(1, 4)),
    ) == [(b"B", 3)]
    drop_last_checkpoint_commit(work.root, "latest")
    assert run(
        [make_record(49, "old")],
        [make_record(4, "b", b"B")],
        [make_record(5, "c", b"C")],
    ) == [(b"B", 4), (b"C", 5)]
    assert len(list_active_folders(spark, work.path("latest"))) <= 3


def test_compaction_does_not_double_count_price_board_trades(spark, tmp_path, work):
    for trade_id in range(7):
        append_to_table(tmp_path, "trades", [trade(trade_id, trade_id, 100 + trade_id)])
    for _ in range(2):
        trades_df = stream_table(spark, str(tmp_path), "trades", files_per_batch=1)
        board_df = start_price_board(trades_df, replace(work, merge_every=3)).result()
        assert rows(board_df, "price", "trades_seen") == [(106.0, 7)]
        drop_last_checkpoint_commit(work.root, "board")


def test_json_append_is_idempotent_and_compaction_preserves_timestamps(work):
    table = replace(work, merge_every=3).table("notes", "json")
    schema = "number long, noted_at timestamp"
    for number in (0, 1, 2, 3, 3, 4):
        table.append_json(
            [{"number": number, "noted_at": "2024-02-28T00:00:00.250Z"}], number, schema
        )
    assert rows(table.read(schema)) == [(number, at(0.25)) for number in range(5)]
    assert len(list_active_folders(work.spark, table.path)) == 3


def test_text_output_is_compacted(spark, tmp_path, work):
    for frame_id in range(7):
        frames_path = append_to_table(
            tmp_path, "feed_frames", [frame(frame_id, element(frame_id, 0))]
        )
    lines_df = start_json_lines(
        stream_frames(spark, frames_path, files_per_batch=1),
        replace(work, merge_every=2),
    ).result()
    assert [line[:12] for (line,) in rows(lines_df)] == [
        f'{{"price":{price}.0' for price in range(7)
    ]
    assert len(list_active_folders(spark, work.path("lines"))) == 3
