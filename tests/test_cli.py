from pathlib import Path

import pytest

from tests.support import at, append_to_table, element, frame, make_record, rows
from wickwork import cli, plans


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(command.split())


def test_ingest_candles_relay_and_consume_end_to_end(spark, run, tmp_path, capsys):
    frames = append_to_table(
        tmp_path,
        "feed_frames",
        [frame(1, element(10, 0), element(12, 1), element(7, 1, "B"), element(11, 70))],
    )
    archive = tmp_path / "topics"
    run(
        f"ingest --frames {frames} --to {archive} trades --partitions 2 --symbols A --work {tmp_path}/ingest"
    )
    run(
        f"candles --from {archive} trades --window 60 --delay 5 --by-symbol --work {tmp_path}/candles"
    )
    run(
        f"relay --from {archive} trades --to {archive} relayed --since 2024-02-01 --work {tmp_path}/relay"
    )
    run(f"consume --from {archive} relayed --group printer --work {tmp_path}/consumer")

    candles = spark.read.parquet(f"{tmp_path}/candles/candles")
    assert rows(candles, "currency", "window_start", "window_end", "open", "close") == [
        ("A", at(0), at(60), 10.0, 12.0)
    ]
    assert "|10.0|12.0 |" in capsys.readouterr().out
    assert rows(spark.read.text(f"{tmp_path}/consumer/lines"), "value")[0] == (
        'Received message: {"price":"10.0","currency":"A","ts":"2024-02-28T00:00:00","volume":"1.0"}',
    )


def test_lines_and_feed_candles_commands(spark, run, tmp_path):
    frames = append_to_table(tmp_path, "feed_frames", [frame(1, {}, element(11, 70))])
    run(f"lines --frames {frames} --lenient --prefix > --work {tmp_path}/lines")
    run(
        f"feed-candles --frames {frames} --to {tmp_path}/topics trades --work {tmp_path}/all"
    )
    assert rows(spark.read.text(f"{tmp_path}/lines/lines"), "value")[0] == (
        '>{"price":0.0,"currency":"","ts":"1970-01-01T00:00:00","volume":0.0}',
    )
    assert rows(spark.read.parquet(f"{tmp_path}/all/candles"), "open") == [(0.0,)]


def test_run_passes_job_parameters_and_writes_output(spark, run, tmp_path):
    append_to_table(
        tmp_path,
        "topic_records",
        [make_record(1, "old"), make_record(5, "new", seconds=60)],
    )
    append_to_table(tmp_path, "topic_settings", [("trades", 1, 1, 1000, None)])
    run(
        f"run topic_policy_cleanup --tables {tmp_path} --out {tmp_path}/out --as-of 2024-02-28T00:01:01"
    )
    run(f"run topic_offset_gaps --tables {tmp_path} --out {tmp_path}/out")
    assert rows(spark.read.parquet(f"{tmp_path}/out/cleaned"), "record_offset") == [
        (5,)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/topic_offset_gaps"), "missing") == [
        (3,)
    ]


def test_every_job_is_listed_in_help_and_docs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert all(
        name in help_text and f"`{name}`" in jobs_doc for name in plans.get_jobs()
    )


def test_backlog_is_consumed_in_micro_batches_without_data_loss(spark, run, tmp_path):
    for offset in (1, 2, 2):
        archive = append_to_table(
            tmp_path, "topic_records", [make_record(offset, "{}")]
        )
    run(
        f"consume --from {archive} trades --group printer --per-batch 1 --work {tmp_path}/consumer"
    )
    consumed = spark.read.parquet(f"{tmp_path}/consumer/consumed")
    assert (
        rows(consumed, "record_offset") == [(1,), (2,)]
        and consumed.select("batch_id").distinct().count() == 2
    )


@pytest.mark.parametrize(
    "destination, files", [("kafka://a:9092", 16), ("/topics", None)]
)
def test_batch_size_is_limited_by_default_for_kafka_sink(destination, files):
    args = cli.build_parser().parse_args(
        f"relay --from /in trades --to {destination} out --work /w".split()
    )
    assert cli._source(args).files_per_batch == files


def test_feed_candles_reads_frames_from_topic(spark, run, tmp_path, capsys):
    frames = [frame(0, element(2, 0), element(9, 70)), frame(0, element(1, 0))]
    records = [
        make_record(9 - index, frame_row[-1], topic="frames")
        for index, frame_row in enumerate(frames)
    ]
    archive = append_to_table(tmp_path, "topic_records", records)
    run(
        f"feed-candles --from {archive} frames --to {tmp_path}/topics trades --work {tmp_path}/all"
    )
    run(f"folders {tmp_path}/all/candles")
    assert rows(
        spark.read.parquet(*capsys.readouterr().out.split()), "open", "close"
    ) == [(1.0, 2.0)]


def test_archive_cleanup_and_backfill_end_to_end(spark, run, tmp_path, capsys):
    archive = append_to_table(
        tmp_path,
        "topic_records",
        [make_record(1, "old"), make_record(2, "new", seconds=86_400)],
    )
    settings = append_to_table(
        tmp_path, "topic_settings", [("trades", 1, 1, None, True)]
    )
    run(f"archive --from {archive} trades --work {tmp_path}/landed")
    for day in ("2024-02-28", "2024-02-29"):
        run(
            f"cleanup --records {tmp_path}/landed/archive --settings {settings} --date {day} --work {tmp_path}/clean"
        )
    capsys.readouterr()
    run(f"retired {tmp_path}/clean")
    # Records are not numeric, so the math.sqrt handler fails on every one.
    run(
        f"backfill --from {tmp_path}/clean/archive trades --handler math:sqrt --work {tmp_path}/replay"
    )
    assert capsys.readouterr().out.splitlines() == [
        f"{tmp_path}/clean/archive/snapshot=20240228.0",
        "1 dead letters",
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/replay/dead_letters"), "record_value"
    ) == [(b"new",)]


def test_latest_expires_keys_and_backfill_runs_in_batches(spark, run, tmp_path, capsys):
    for offset in range(4):
        archive = append_to_table(
            tmp_path, "topic_records", [make_record(offset, "long ago", b"%d" % offset)]
        )
    settings = append_to_table(
        tmp_path, "topic_settings", [("trades", 1, 1, 1000, True)]
    )
    batch_args = "--per-batch 1 --merge-every 3"
    run(
        f"latest --from {archive} trades --settings {settings} --remember 60 {batch_args} --work {tmp_path}/latest"
    )
    run(f"folders {tmp_path}/latest/latest")
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 1
    run(
        f"backfill --from {archive} trades --handler math:sqrt --step 2 --work {tmp_path}/replay"
    )
    assert capsys.readouterr().out == "4 dead letters\n"


def test_parse_tasks_sets_kafka_min_partitions():
    args = cli.build_parser().parse_args(
        "lines --from kafka://a:9092 frames --parse-tasks 64 --work /w".split()
    )
    assert cli._open_frame_stream(args, None).read_options()["minPartitions"] == "64"
