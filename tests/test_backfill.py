"""Tests for backfilling stored records through a handler. Malformed values are intentionally synthetic."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.support import append_to_table, make_record, rows, table
from wickwork import files
from wickwork.plans import topics
from wickwork.sinks.handlers import RECEIPTS_SCHEMA, ReceiptWriter
from wickwork.streaming.publisher import FAILURES_SCHEMA
from wickwork.streaming.topics import backfill_handler, backfill_in_steps


def make_call_logging_handler(log_dir: Path, failure_mode: str | None = None):
    """Return a handler that logs calls to one file per task, raises on odd offsets and simulates ``failure_mode``."""

    class CallLoggingHandler:
        def open(self, partition_id, batch_id):
            self.file = Path(log_dir, f"{failure_mode}-{partition_id}").open("w")
            if failure_mode == "open":
                raise ConnectionError("open failed")
            return failure_mode != "declining"

        def process(self, row):
            print(row.partition_id, row.record_offset, file=self.file)
            if row.record_offset % 2:
                raise OSError(f"odd offset {row.record_offset}")

        def close(self, error):
            print("closed", file=self.file)
            self.file.close()
            if failure_mode == "close":
                raise ConnectionError("close failed")

    return CallLoggingHandler()


def test_backfill_preserves_partition_order_and_failed_record_bytes(
    spark, tmp_path, work
):
    offsets = [7 * i % 50 for i in range(50)]
    records = [
        make_record(n, b"\xff%d" % n, None, partition=part, seconds=-n)
        for n in offsets
        for part in range(3)
    ]
    failed_df = backfill_handler(
        table(spark, "topic_records", records + records[:20]),
        make_call_logging_handler(tmp_path),
        work,
    )
    assert set(rows(failed_df)) == {
        (*row, f"OSError: odd offset {row[4]}") for row in records if row[4] % 2
    }
    assert failed_df.count() == 75

    call_logs = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("None-*"))
    ]
    assert len(call_logs) > 1 and all(calls.pop() == "closed" for calls in call_logs)
    assert sum(call_logs, []) == [
        f"{part} {offset}" for part in range(3) for offset in range(50)
    ]
    assert (
        backfill_handler(failed_df, lambda row: None, work).isEmpty()
        and failed_df.count() == 75
    )


@pytest.mark.parametrize(
    "step, complaint",
    [("open", "open failed"), ("close", "close failed"), ("declining", "declined")],
)
def test_handler_open_or_close_failure_fails_job(
    spark, tmp_path, work, step, complaint
):
    records_df = table(
        spark, "topic_records", [make_record(offset, "x") for offset in range(4)]
    )
    with pytest.raises(PythonException, match=complaint):
        backfill_handler(records_df, make_call_logging_handler(tmp_path, step), work)
    assert complaint in rows(work.read("failures", FAILURES_SCHEMA), "error_text")[0][0]
    assert rows(
        backfill_handler(records_df, make_call_logging_handler(tmp_path), work),
        "record_offset",
    ) == [(1,), (3,)]
    assert (tmp_path / "None-0").read_text().splitlines() == [
        "0 0",
        "0 1",
        "0 2",
        "0 3",
        "closed",
    ]


def test_handler_output_failure_does_not_dead_letter_records(spark, tmp_path, work):
    records_df = table(
        spark, "topic_records", [make_record(1, "x"), make_record(2, "y")]
    )
    blocked_path = tmp_path / "a file"
    blocked_path.touch()
    with pytest.raises(PythonException, match="receipts can't be written"):
        backfill_handler(
            records_df, ReceiptWriter(blocked_path.as_uri(), flush_every=1), work
        )
    assert backfill_handler(
        records_df,
        ReceiptWriter(f"file://{work.path('receipts')}", flush_every=1),
        work,
    ).isEmpty()
    assert work.read("receipts", RECEIPTS_SCHEMA).count() == 2


def test_receipt_prev_offset_skips_dead_letters_and_rerun_is_idempotent(
    spark, tmp_path
):
    values = ["1", "NaN", None, "", b"\xff", "{} x", "9" * 5000, " null\n"]
    append_to_table(
        tmp_path,
        "topic_records",
        [make_record(offset, value) for offset, value in enumerate(values)],
    )
    for _ in range(2):
        result_df = topics.topic_handler_backfill(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        handled = rows(
            result_df.filter("status = 'handled'"), "record_offset", "prev_offset"
        )
        assert handled == [(6, 0), (7, 6), (0, None)] and result_df.count() == len(
            values
        )


def make_step_logging_handler(log_file: Path, failing_step: int | None = None):
    """Return a handler that logs each record with its step, raises on odd offsets and declines ``failing_step``."""

    class StepLoggingHandler:
        def open(self, partition_id, batch_id):
            self.step = batch_id
            return batch_id != failing_step

        def process(self, row):
            with log_file.open("a") as log:
                log.write(f"{self.step} {row.partition_id} {row.record_offset}\n")
            if row.record_offset % 2:
                raise ValueError("odd")

    return StepLoggingHandler()


def test_backfill_in_steps_resumes_from_failed_step(spark, tmp_path, work):
    offsets = {0: [*range(8, 45), 2**40, 2**40 + 1], 1: [-1, 700]}
    records = [
        make_record(n, "x", partition=part, seconds=-(n % 99))
        for part in offsets
        for n in offsets[part]
    ]
    records_df = table(spark, "topic_records", records[::-1] + records[:9])
    log_file = tmp_path / "notes"
    with pytest.raises(PythonException, match="declined"):
        backfill_in_steps(
            records_df,
            make_step_logging_handler(log_file, failing_step=3),
            replace(work, merge_every=2),
            10,
        )
    assert rows(work.read("failures", FAILURES_SCHEMA), "step") == [
        ("backfill step 3",)
    ]
    assert files.names(spark, work.path("steps/waiting")) == [
        "step=3",
        "step=4",
        "step=5",
    ]

    for _ in range(2):
        failed_df = backfill_in_steps(
            records_df,
            make_step_logging_handler(log_file),
            replace(work, merge_every=2),
            10,
        )
        assert rows(failed_df, "partition_id", "record_offset") == [
            row[3:5] for row in records if row[4] % 2
        ]
    calls = [
        tuple(map(int, line.split())) for line in log_file.read_text().splitlines()
    ]
    assert {
        part: [call[2] for call in calls if call[1] == part] for part in offsets
    } == offsets
    assert Counter(call[:2] for call in calls) == {
        (0, 0): 2,
        (1, 0): 10,
        (2, 0): 10,
        (3, 0): 10,
        (4, 0): 5,
        (5, 0): 2,
        (0, 1): 1,
        (1, 1): 1,
    }


def test_backfill_in_steps_accepts_empty_input_and_rejects_zero_step_size(spark, work):
    assert backfill_in_steps(
        table(spark, "topic_records", []), print, work, 10
    ).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        backfill_in_steps(table(spark, "topic_records", []), print, work, 0)
