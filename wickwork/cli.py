"""Command-line interface: ``python -m wickwork COMMAND``, or ``spark-submit wickwork/__main__.py COMMAND``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta, timezone
from pkgutil import resolve_name

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wickwork import files, plans
from wickwork.archive import RollingArchive
from wickwork.functions.times import DAY
from wickwork.operators.candles import WATERMARK_DELAY, WINDOW_SIZE
from wickwork.operators.expiry import ExpiryPolicy, retention_by_topic
from wickwork.schemas import COMMITS_SCHEMA, TOPIC_SETTINGS_SCHEMA
from wickwork.session import build_session, scratch_scope
from wickwork.sinks.batches import MERGE_EVERY, list_active_folders
from wickwork.sinks.console import PREVIEW_ROWS
from wickwork.sinks.tables import replace_table
from wickwork.sources.frames import CAPTURE_FORMATS, stream_frames
from wickwork.sources.tables import read_files
from wickwork.sources.topics import (
    BROKER_SCHEME,
    ArchiveTopic,
    BrokerTopic,
    Topic,
    open_topic,
)
from wickwork.streaming.candles import (
    read_repaired_candles,
    start_feed_to_candles,
    start_topic_candles,
)
from wickwork.streaming.ingest import FrameSource, start_ingest, start_json_lines
from wickwork.streaming.topics import (
    backfill_handler,
    backfill_in_steps,
    start_archiver,
    start_compacted_table,
    start_consumer,
    start_relay,
)
from wickwork.workspace import Running, Workspace

Arguments = argparse.Namespace
LOCATION_HELP = "kafka://host:port[?option=value&...], or the path of a Parquet archive"
FILES_PER_BATCH_TO_BROKER = 16


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"wickwork {args.command}", args.master)
    if "start" in args:
        work = Workspace.open(spark, args.work, args.command, args.every)
        args.start(args, replace(work, merge_every=args.merge_every)).wait()
    else:
        with scratch_scope(spark):
            args.run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickwork", description="Trade feeds, topics and candles on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_stream_command(
        name: str, start: Callable[[Arguments, Workspace], Running], *option_groups
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=start.__doc__, description=start.__doc__
        )
        command.set_defaults(start=start)
        command.add_argument(
            "--work",
            required=True,
            help="folder for outputs and checkpoints; reuse it to resume",
        )
        command.add_argument(
            "--every",
            type=seconds,
            help="keep running, with this many seconds between batches",
        )
        command.add_argument(
            "--merge-every",
            type=int,
            default=MERGE_EVERY,
            help="batches between merges; 0 for none",
        )
        for add_options in option_groups:
            add_options(command)
        return command

    def add_batch_command(
        name: str, run: Callable[[SparkSession, Arguments], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        return command

    ingest = add_stream_command(
        "ingest", _start_ingest, _add_frame_options, _add_destination_options
    )
    ingest.add_argument("--symbols", nargs="+", help="publish only these symbols")
    ingest.add_argument(
        "--salvage", action="store_true", help="keep the good trades behind a bad one"
    )

    lines = add_stream_command("lines", _start_json_lines, _add_frame_options)
    lines.add_argument(
        "--lenient",
        action="store_true",
        help="fill absent members instead of rejecting the trade",
    )
    lines.add_argument("--prefix", default="", help="text before each line's JSON")

    consume = add_stream_command("consume", _start_consumer, _add_source_options)
    consume.add_argument("--group", required=True)
    consume.add_argument(
        "--commits", help="Parquet table of saved positions to start from"
    )

    candles = add_stream_command(
        "candles", _candles, _add_source_options, _add_candle_options
    )
    candles.add_argument(
        "--by-symbol",
        action="store_true",
        help="one candle per symbol instead of all mixed",
    )
    candles.add_argument(
        "--max-lead",
        type=seconds,
        help="reject messages dated this far ahead of their record",
    )
    candles.add_argument(
        "--repairable",
        action="store_true",
        help="from the first run on, store what `repair` needs",
    )
    candles.add_argument(
        "--drop-copies",
        action="store_true",
        help="count a record that an archive repeats once",
    )

    relay = add_stream_command(
        "relay", _start_relay, _add_source_options, _add_destination_options
    )
    relay.add_argument(
        "--since",
        type=utc_time,
        help="where the first run starts; by default after the newest record",
    )

    add_stream_command(
        "feed-candles",
        _start_feed_candles,
        _add_frame_options,
        _add_destination_options,
        _add_candle_options,
    )
    add_stream_command("archive", _start_archive, _add_source_options)

    latest = add_stream_command("latest", _start_latest_records, _add_source_options)
    latest.add_argument(
        "--changes", action="store_true", help="also log each insert, update and delete"
    )
    latest.add_argument(
        "--settings",
        help="Parquet table of each topic's retention, after which a key expires",
    )
    latest.add_argument(
        "--remember",
        type=seconds,
        help="how late an archive may deliver a record; by default forever",
    )

    repair = add_batch_command("repair", _run_repair)
    repair.add_argument(
        "--work", required=True, help="folder of a `candles --repairable` stream"
    )
    repair.add_argument(
        "--window", type=seconds, default=WINDOW_SIZE, help="as given to the stream"
    )
    repair.add_argument(
        "--prices",
        choices=("float", "double"),
        default="float",
        help="as given to the stream",
    )
    repair.add_argument(
        "--by-symbol", action="store_true", help="as given to the stream"
    )

    cleanup = add_batch_command("cleanup", _run_cleanup)
    cleanup.add_argument(
        "--records",
        required=True,
        help="archive to load from; of a dated one only that date is read",
    )
    cleanup.add_argument(
        "--settings",
        required=True,
        help="Parquet table of each topic's compaction and retention",
    )
    cleanup.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="UTC date of the records to load",
    )
    cleanup.add_argument(
        "--work",
        required=True,
        help="folder of the cleaned archive; reuse it for every run",
    )

    backfill = add_batch_command("backfill", _run_backfill)
    _add_topic_option(backfill, "--from", dest="source", required=True)
    backfill.add_argument(
        "--handler",
        type=resolve_name,
        required=True,
        help="module:name of a function or handler",
    )
    backfill.add_argument("--since", type=utc_time)
    backfill.add_argument("--until", type=utc_time)
    backfill.add_argument(
        "--step",
        type=int,
        help="offsets per partition and step; a rerun resumes at the failed step",
    )
    backfill.add_argument("--work", required=True, help="folder for the dead letters")

    add_batch_command("folders", _print_table_folders).add_argument(
        "table", help="a table of a stream, such as WORK/candles"
    )
    add_batch_command("retired", _print_retired_folders).add_argument(
        "work", help="a job's folder"
    )
    _add_job_subcommands(add_batch_command("run", _run_job))
    return parser


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _start_ingest(args: Arguments, work: Workspace) -> Running:
    """Publish the trades of captured frames to a topic, keyed by symbol."""
    return start_ingest(
        _open_frame_stream(args, work),
        _open_destination(args),
        work,
        args.symbols,
        args.salvage,
    )


def _start_json_lines(args: Arguments, work: Workspace) -> Running:
    """Write the trades of captured frames as JSON Lines."""
    return start_json_lines(
        _open_frame_stream(args, work), work, not args.lenient, args.prefix
    )


def _start_consumer(args: Arguments, work: Workspace) -> Running:
    """Log every JSON message of a topic once, as a consumer group."""
    commits = (
        read_files(work.spark, args.commits, COMMITS_SCHEMA) if args.commits else None
    )
    return start_consumer(_source(args), args.group, work, commits)


def _candles(args: Arguments, work: Workspace) -> Running:
    """Aggregate a topic of trade messages into finalized candles."""
    settings = args.window, args.delay, args.by_symbol, args.prices, args.max_lead
    return start_topic_candles(
        _source(args),
        work,
        *settings,
        repairable=args.repairable,
        drop_copies=args.drop_copies,
    )


def _start_relay(args: Arguments, work: Workspace) -> Running:
    """Copy a topic's new messages to another topic, unkeyed and as text."""
    return start_relay(_source(args), _open_destination(args), work, args.since)


def _start_feed_candles(args: Arguments, work: Workspace) -> Running:
    """Publish the trades of captured frames and aggregate them into finalized candles."""
    return start_feed_to_candles(
        _open_frame_stream(args, work),
        _open_destination(args),
        work,
        args.window,
        args.delay,
        args.prices,
    )


def _start_latest_records(args: Arguments, work: Workspace) -> Running:
    """Maintain a table of the latest record for each key in a topic."""
    retention_ms = (
        retention_by_topic(read_files(work.spark, args.settings, TOPIC_SETTINGS_SCHEMA))
        if args.settings
        else {}
    )
    return start_compacted_table(
        _source(args), work, args.changes, ExpiryPolicy(retention_ms, args.remember)
    )


def _start_archive(args: Arguments, work: Workspace) -> Running:
    """Write each record of a topic once to a date-partitioned archive."""
    return start_archiver(_source(args), work)


def _run_cleanup(spark: SparkSession, args: Arguments) -> None:
    """Load one date's records into an archive, and apply each topic's compaction and retention to it."""
    archive = RollingArchive(Workspace.open(spark, args.work, args.command))
    day_start = datetime.combine(args.date, time(), timezone.utc)
    records = ArchiveTopic(args.records).read(spark, day_start, day_start + DAY)
    archive.run(
        records, read_files(spark, args.settings, TOPIC_SETTINGS_SCHEMA), args.date
    )
    archive.runs().filter(col("run_date") == lit(args.date)).show(
        PREVIEW_ROWS, truncate=False
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Replay a topic's stored records through a custom handler, in order within each partition."""
    records = open_topic(*args.source).read(spark, args.since, args.until)
    backfill_args = (
        records,
        args.handler,
        Workspace.open(spark, args.work, args.command),
    )
    dead_letters = (
        backfill_handler(*backfill_args)
        if args.step is None
        else backfill_in_steps(*backfill_args, args.step)
    )
    print(f"{dead_letters.count()} dead letters")


def _run_repair(spark: SparkSession, args: Arguments) -> None:
    """Merge the late trades that a candle stream dropped into its candles, and write all candles to `repaired`."""
    work = Workspace.open(spark, args.work, args.command)
    candles = replace_table(
        read_repaired_candles(work, args.window, args.by_symbol, args.prices),
        work.path("repaired"),
    )
    candles.groupBy("revision").agg(
        count("*").alias("candles"), F.sum("late_trades").alias("late_trades")
    ).show()


def _print_table_folders(spark: SparkSession, args: Arguments) -> None:
    """Print the active folders of a stream's table, which together contain each row exactly once."""
    for folder in list_active_folders(spark, args.table.rstrip("/")):
        print(folder)


def _print_retired_folders(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that earlier runs of a job wrote and that it no longer needs. They are safe to delete."""
    for folder in files.list_retired_folders(spark, args.work.rstrip("/")):
        print(folder)


def _add_topic_option(command, flag: str, **options) -> None:
    command.add_argument(
        flag, nargs=2, metavar=("LOCATION", "TOPIC"), help=LOCATION_HELP, **options
    )


def _add_frame_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--frames", help="file or folder of captured frames")
    _add_topic_option(source_group, "--from", dest="source")
    _add_rate_limit_options(command)
    command.add_argument(
        "--parse-tasks",
        type=int,
        default=0,
        help="spread the frames of few files or partitions",
    )
    command.add_argument("--format", choices=CAPTURE_FORMATS, default="parquet")
    command.add_argument(
        "--files-per-batch",
        type=int,
        help="by default all new files, or 16 when sending to a broker",
    )


def _add_source_options(command: argparse.ArgumentParser) -> None:
    _add_topic_option(command, "--from", dest="source", required=True)
    _add_rate_limit_options(command)


def _add_rate_limit_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--per-batch",
        type=int,
        help="records of a broker (1,000,000), or files of an archive",
    )
    command.add_argument(
        "--source-partitions",
        type=int,
        default=1,
        help="needed if the last has no saved position",
    )


def _add_destination_options(command: argparse.ArgumentParser) -> None:
    _add_topic_option(command, "--to", required=True)
    command.add_argument(
        "--partitions", type=int, default=1, help="of the destination topic"
    )


def _add_candle_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--window", type=seconds, default=WINDOW_SIZE, help="seconds per candle (5)"
    )
    command.add_argument(
        "--delay",
        type=seconds,
        default=WATERMARK_DELAY,
        help="seconds that the watermark waits (10)",
    )
    command.add_argument("--prices", choices=("float", "double"), default="float")


def _open_frame_stream(args: Arguments, work: Workspace) -> FrameSource:
    if args.source:
        return _with_read_parallelism(_source(args), args.parse_tasks)
    files_per_batch = args.files_per_batch or _resolve_files_per_batch(args)
    return stream_frames(
        work.spark, args.frames, args.format, files_per_batch, args.parse_tasks
    )


def _with_read_parallelism(topic: Topic, num_tasks: int) -> Topic:
    """Split a broker read into ``num_tasks`` offset ranges. Archives are already repartitioned by deduplication."""
    if num_tasks and isinstance(topic, BrokerTopic):
        return replace(
            topic, options={"minPartitions": str(num_tasks), **topic.options}
        )
    return topic


def _source(args: Arguments) -> Topic:
    default_per_batch = (
        None
        if args.source[0].startswith(BROKER_SCHEME)
        else _resolve_files_per_batch(args)
    )
    return open_topic(
        *args.source, args.source_partitions, args.per_batch or default_per_batch
    )


def _resolve_files_per_batch(args: Arguments) -> int | None:
    """Limit the batch size when writing to a broker, because one task sends all of a symbol's messages in a batch."""
    return (
        FILES_PER_BATCH_TO_BROKER
        if "to" in args and args.to[0].startswith(BROKER_SCHEME)
        else None
    )


def _open_destination(args: Arguments) -> Topic:
    return open_topic(*args.to, args.partitions)


def _add_job_subcommands(run: argparse.ArgumentParser) -> None:
    """Add one subcommand per job, with an option for each of the job's additional parameters."""
    converters = {
        datetime: utc_time,
        date: date.fromisoformat,
        timedelta: seconds,
        str: str,
        int: int,
    }
    subparsers = run.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in plans.get_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--tables", required=True, help="folder with the input tables"
        )
        command.add_argument(
            "--out", dest="out_dir", help="folder for the job's tables and its result"
        )
        for parameter in inspect.signature(job).parameters.values():
            if converter := converters.get(type(parameter.default)):
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )


def _run_job(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in job on a folder of tables."""
    options = {
        name: getattr(args, name)
        for name in list(inspect.signature(args.job).parameters)[2:]
    }
    result = args.job(spark, args.tables, **options)
    # Jobs without an out_dir parameter don't write their own output.
    if args.out_dir and "out_dir" not in options:
        result = replace_table(result, f"{args.out_dir}/{args.name}")
    result.show(PREVIEW_ROWS, truncate=False)
