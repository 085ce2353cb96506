"""Jobs that read a topic: a consumer, a relay, a callback and its backfill, an archiver and a compacted table."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, current_timestamp, lit, when

from wickwork import files
from wickwork.functions.times import EPOCH, utc_date
from wickwork.operators import topic_log
from wickwork.operators.changelog import CHANGELOG_SCHEMA, changes_between
from wickwork.operators.expiry import ExpiryPolicy
from wickwork.operators.messages import decode_any, decode_texts, encode_texts
from wickwork.schemas import (
    SOURCE_COLUMN_ALIASES,
    COMMITS_SCHEMA,
    RECORD_COLUMNS,
    RECORDS_SCHEMA,
    SOURCE_ORDER_COLUMNS,
)
from wickwork.session import cached
from wickwork.sinks.batches import BatchTable
from wickwork.sinks.handlers import DEAD_LETTERS_SCHEMA, Handler, replay
from wickwork.sinks.tables import (
    append_batch,
    get_batch_path,
    read_previous_batch,
    replace_partitions,
    write_once,
)
from wickwork.sources.dated import DATED_RECORDS_SCHEMA
from wickwork.sources.replay import REPLAY_PAUSE, Replay
from wickwork.sources.tables import empty_dataframe, read_files
from wickwork.sources.topics import ArchiveTopic, BrokerTopic, Topic
from wickwork.streaming.copies import make_batch_deduplicator
from wickwork.streaming.publisher import Publisher, reporting_failure
from wickwork.workspace import Running, Workspace

# Prefix of each consumer log line.
RECEIVED_PREFIX = "Received message: "

CONSUMED = "partition_id bigint, record_offset bigint, status string, json_type string, line string"


def start_consumer(
    source: Topic, group: str, work: Workspace, commits: DataFrame | None = None
) -> Running:
    """Consume a topic as a consumer group, logging each JSON message once.

    The first run starts at the group's latest offsets in ``commits``, falling back to the earliest
    record; earlier offsets are never fetched from a broker. Messages go to the text files in ``lines``,
    undecodable records to ``rejects`` and the group's new offsets to ``commits``. The output
    contains the status of each record.
    """
    all_commits = (
        empty_dataframe(work.spark, COMMITS_SCHEMA) if commits is None else commits
    )
    group_commits = all_commits.filter(
        (col("group_id") == group) & (col("topic") == source.name)
    )
    start_offsets = write_once(
        topic_log.latest_commits(group_commits), work.path("start")
    )
    deduplicate = make_batch_deduplicator(source, work)
    if isinstance(source, BrokerTopic):
        # Collects only one row per topic partition.
        committed_offsets = dict(
            start_offsets.filter(col("next_offset") >= 0)
            .select("partition_id", "next_offset")
            .collect()
        )
        stream = source.stream(work.spark, committed_offsets or "earliest")
    else:
        stream = source.stream(work.spark)
    consumed, rejects, commits_table = map(
        work.table, ("consumed", "rejects", "commits")
    )
    lines = work.table("lines", "text")

    def consume_batch(batch: DataFrame, batch_id: int) -> None:
        records = deduplicate(
            topic_log.filter_from_offsets(batch, start_offsets), batch_id
        )
        is_json = col("json").isNotNull()
        with cached(decode_any(records)) as decoded:
            results = decoded.select(
                "partition_id",
                "record_offset",
                when(is_json, "received").otherwise("rejected").alias("status"),
                "json_type",
                concat(lit(RECEIVED_PREFIX), "json").alias("line"),
            )
            consumed.append(results, batch_id)
            lines.append(results.select("line").dropna(), batch_id)
            rejects.append(decoded.filter(~is_json).select(*RECORD_COLUMNS), batch_id)
            _commit_offsets(decoded, group, start_offsets, commits_table, batch_id)

    return work.each_batch(stream, "consumer", consume_batch).reading(
        lambda: consumed.read(CONSUMED)
    )


def start_relay(
    source: Topic, destination: Topic, work: Workspace, since: datetime | None = None
) -> Running:
    """Copy new messages to another topic, unkeyed and with the four trade fields as strings.

    The first run skips records before ``since``, or all existing records by default.
    Later runs resume from the checkpoint. The output is the delivery report.
    """
    spark = work.spark
    if source.identity(spark) == destination.identity(spark):
        raise ValueError(
            "a relay into the topic it reads would circulate every message forever"
        )
    publisher = Publisher(destination, SOURCE_ORDER_COLUMNS, work)
    publisher.require_own_topic("relay")
    deduplicate = make_batch_deduplicator(source, work)
    if isinstance(source, BrokerTopic):
        stream, start_offsets = source.stream(spark, since or "latest"), None
    else:
        stream = source.stream(spark)
        start_offsets = write_once(
            topic_log.first_offsets_since(source.read(spark), since), work.path("start")
        )

    def relay_batch(batch: DataFrame, batch_id: int) -> None:
        records = deduplicate(
            (
                batch
                if start_offsets is None
                else topic_log.filter_from_offsets(batch, start_offsets)
            ),
            batch_id,
        )
        decoded = decode_texts(records).withColumnsRenamed(SOURCE_COLUMN_ALIASES)
        messages = encode_texts(
            decoded.drop("record_key", "record_value", "topic", "ts_type")
        )
        with (
            nullcontext() if isinstance(destination, BrokerTopic) else cached(messages)
        ):
            publisher.send(messages, batch_id)

    return work.each_batch(stream, "relay", relay_batch).reading(publisher.deliveries)


def start_handler(
    source: Topic, handler: Callable[[Row], None] | Handler, work: Workspace
) -> Running:
    """Call ``handler`` for every record on the executors, with at-least-once semantics."""
    return work.start(source.stream(work.spark).writeStream.foreach(handler), "handler")


def run_handler(
    source: Topic, handler: Callable[[Row], None] | Handler, work: Workspace
) -> None:
    """Run ``start_handler`` until it ends. Errors are recorded in ``failures``; the next run retries the failed batch."""
    with reporting_failure(work, f"handler of topic {source.name}"):
        start_handler(source, handler, work).wait()


def backfill_handler(
    records: DataFrame, handler: Callable[[Row], None] | Handler, work: Workspace
) -> DataFrame:
    """Replay stored records through ``handler`` in one batch and return the persisted dead letters.

    Each completed backfill is a separate batch in ``dead_letters``, whose rows are records that can be replayed
    once the handler is fixed. A failed backfill is recorded in ``failures``; the next one reprocesses all records.
    """
    path = work.path("dead_letters")
    batch_id = next(
        candidate_id
        for candidate_id in count()
        if not files.is_complete(work.spark, get_batch_path(path, candidate_id))
    )
    with reporting_failure(work, f"backfill {batch_id}"):
        return append_batch(replay(records, handler, batch_id), path, batch_id)


def backfill_in_steps(
    records: DataFrame,
    handler: Callable[[Row], None] | Handler,
    work: Workspace,
    offsets_per_step: int,
) -> DataFrame:
    """Run a resumable version of ``backfill_handler``, for inputs too large to reprocess after a failure.

    Each step replays the next ``offsets_per_step`` offsets of every partition, and its number is the handler's batch ID.
    This preserves per-partition order and bounds each task's input regardless of partition size. The first run stages
    the records partitioned by step, so they are read once. Later runs in the same workspace ignore ``records`` and
    resume from the staged data at the first incomplete step. Returns the dead letters of all steps.
    """
    if offsets_per_step < 1:
        raise ValueError("a step needs at least one offset")
    staging_path = work.path("steps/waiting")
    dead_letters = work.table("steps/dead_letters")
    work.own.claim(staging_path)
    write_once(
        topic_log.with_offset_steps(records.select(*RECORD_COLUMNS), offsets_per_step),
        staging_path,
        ["step"],
    )
    last_step = max(
        (
            int(name.removeprefix("step="))
            for name in files.names(work.spark, staging_path)
        ),
        default=-1,
    )
    for step in range(dead_letters.next_batch_id(), last_step + 1):
        step_path = f"{staging_path}/step={step}"
        with reporting_failure(work, f"backfill step {step}"):
            dead_letters.append(
                replay(
                    read_files(work.spark, step_path, RECORDS_SCHEMA), handler, step
                ),
                step,
            )
        work.own.retire(step_path)
    return dead_letters.read(DEAD_LETTERS_SCHEMA)


def start_archiver(source: Topic, work: Workspace) -> Running:
    """Write every record exactly once to ``archive``, partitioned by topic and UTC date. The output is that archive."""
    deduplicate = make_batch_deduplicator(source, work)

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        records = deduplicate(batch, batch_id)
        dated_records = records.withColumns(
            {"record_date": utc_date("record_ts"), "batch_id": lit(batch_id)}
        )
        replace_partitions(
            dated_records, work.path("archive"), ["topic", "record_date", "batch_id"]
        )

    running = work.each_batch(source.stream(work.spark), "archiver", archive_batch)
    return running.reading(
        lambda: work.read("archive", DATED_RECORDS_SCHEMA).fillna({"topic": ""})
    )


def start_compacted_table(
    source: Topic,
    work: Workspace,
    log_changes: bool = False,
    expiry: ExpiryPolicy = ExpiryPolicy(),
) -> Running:
    """Maintain the latest record per key in ``latest`` and write unkeyed records to ``rejects``.

    Each batch writes only the latest record of each key it changes. The output comes from ``read_compacted_table``.
    With ``log_changes`` it also appends to the ``change_feed``, which requires a table scan for its keys' old values.
    Compaction purges data according to ``expiry``, so table size tracks the live keys regardless of key churn.
    A broker never delivers records late, so its tombstones don't need to be retained.
    """
    if log_changes and expiry.retention_ms:
        raise ValueError(
            "keys expire between batches, so a feed of the batches' changes would miss that"
        )
    if isinstance(source, BrokerTopic) and expiry.remember is None:
        expiry = replace(expiry, remember=timedelta(0))
    latest = _open_latest_table(work, expiry)
    rejects = work.table("rejects")
    changes = work.table("changes")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rejects.append(batch.filter(col("record_key").isNull()).distinct(), batch_id)
        updates = latest.append(batch, batch_id)
        if log_changes:
            previous_records = latest.lookup(
                updates.select(*topic_log.COMPACTION_KEY),
                RECORDS_SCHEMA,
                without_batch=batch_id,
            )
            changes.append(
                changes_between(previous_records, updates).withColumn(
                    "batch", lit(batch_id).cast("long")
                ),
                batch_id,
            )

    return work.each_batch(source.stream(work.spark), "latest", merge_batch).reading(
        lambda: read_compacted_table(work, expiry)
    )


def read_compacted_table(
    work: Workspace, expiry: ExpiryPolicy = ExpiryPolicy()
) -> DataFrame:
    """Read the live keys of ``start_compacted_table`` as of its last completed batch. Key filters are pushed down.

    Pass the stream's ``expiry`` to exclude keys as soon as they expire; otherwise they remain until a later compaction.
    """
    return expiry.live(_open_latest_table(work, expiry).read(RECORDS_SCHEMA))


def replay_expiring_table(
    replay_source: Replay, work: Workspace, retention_ms: Mapping[str, int]
) -> DataFrame:
    """Replay deliveries through ``start_compacted_table``, setting its clock to each one's end, and return the table."""
    now, live_work = EPOCH, replace(work, every=REPLAY_PAUSE)
    expiry = ExpiryPolicy(retention_ms, clock=lambda: now)
    running = start_compacted_table(
        ArchiveTopic(replay_source.arrived), live_work, expiry=expiry
    )
    try:
        for _, start, _ in replay_source.deliveries():
            now = start + replay_source.span
            running.catch_up()
    finally:
        running.stop()
    return running.output()


def change_feed(work: Workspace, from_batch: int = 0) -> DataFrame:
    """Return the inserts, updates and deletes per ``batch`` of ``start_compacted_table``, each exactly once.

    Apply them in batch order to keep a replica of the table in sync. Changes are records, so they can be published.
    """
    return (
        work.table("changes")
        .read(f"{CHANGELOG_SCHEMA}, batch bigint")
        .filter(col("batch") >= from_batch)
    )


def _open_latest_table(work: Workspace, expiry: ExpiryPolicy) -> BatchTable:
    key_columns = ("record_key", *topic_log.PARTITION)
    return work.table(
        "latest", combine=topic_log.latest_by_key, key=key_columns, purge=expiry.purged
    )


def _commit_offsets(
    records: DataFrame, group: str, start: DataFrame, commits: BatchTable, batch_id: int
) -> None:
    """Commit the next offset for every partition. A late-arriving record never rewinds a committed offset."""
    offset_columns = ("topic", "partition_id", "next_offset")
    previous_commits = read_previous_batch(
        records.sparkSession, commits.path, batch_id, COMMITS_SCHEMA
    )
    batch_offsets = records.withColumn("next_offset", col("record_offset") + 1)
    candidates = (
        batch_offsets.select(*offset_columns)
        .union(previous_commits.select(*offset_columns))
        .union(start.select(*offset_columns))
    )
    next_offsets = candidates.groupBy(
        lit(group).alias("group_id"), "topic", "partition_id"
    ).agg(F.max("next_offset").alias("next_offset"))
    commits.append(
        next_offsets.withColumn("committed_at", current_timestamp()), batch_id
    )
