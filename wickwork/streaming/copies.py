"""Stream deduplication that avoids task skew and per-row state growth."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, lit, unix_date

from wickwork.functions.times import utc_date
from wickwork.operators.topic_log import offset_bitmask, offset_bitmap_bucket
from wickwork.sinks.logs import CompactingLog
from wickwork.sources.topics import Topic
from wickwork.workspace import Workspace

OFFSET_LEDGER_SCHEMA = (
    "topic string, partition_id bigint, word bigint, bits bigint, record_date date"
)


def deduplicate_within_arrow_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every row, so all duplicates of a heavily repeated row
    would go to one task. Running this first reduces them to one row per batch.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).select(batch.schema.names).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)


def make_batch_deduplicator(
    source: Topic, work: Workspace
) -> Callable[[DataFrame, int], DataFrame]:
    """Return a ``(records, batch_id)`` function that deduplicates a batch if ``source`` can redeliver records."""
    ledger = open_offset_ledger(work.spark, work.path("ledger"))
    return lambda records, batch_id: (
        deduplicate_across_batches(records, ledger, batch_id)
        if source.repeats_records
        else records
    )


def open_offset_ledger(spark: SparkSession, path: str) -> CompactingLog:
    return CompactingLog(spark, path, OFFSET_LEDGER_SCHEMA, ["record_date"])


def deduplicate_across_batches(
    batch: DataFrame, ledger: CompactingLog, batch_id: int
) -> DataFrame:
    """Return a micro-batch's distinct records not seen in any earlier batch, however late a duplicate arrives.

    The ledger tracks delivered offsets in a bitmap, one bit each. Duplicates share a timestamp,
    so the ledger is read only for the dates present in this batch.
    """
    bucket_key = ["topic", "partition_id", "word"]

    def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(*bucket_key, "record_date").agg(
            bit_or("bits").alias("bits"), F.max("is_new").alias("is_new")
        )

    record_date = utc_date("record_ts").alias("record_date")
    bitmask = offset_bitmask().alias("bits")
    offsets = batch.select(
        "topic",
        "partition_id",
        offset_bitmap_bucket(),
        record_date,
        bitmask,
        lit(True).alias("is_new"),
    )
    batch_bitmaps = ledger.append(offsets, batch_id, merge_bitmaps).filter("is_new")
    if batch_id == 0:
        return batch.distinct()

    dates = [
        row[0]
        for row in batch_bitmaps.select(unix_date("record_date")).distinct().collect()
    ]
    previous_bitmaps = ledger.before(batch_id).filter(
        unix_date("record_date").isin(dates)
    )
    seen_bitmaps = (
        previous_bitmaps.join(batch_bitmaps, bucket_key, "left_semi")
        .groupBy(*bucket_key)
        .agg(bit_or("bits").alias("bits"))
    )
    joined = (
        batch.distinct()
        .withColumn("word", offset_bitmap_bucket())
        .join(seen_bitmaps, bucket_key, "left")
    )
    return joined.filter(
        coalesce("bits", lit(0)).bitwiseAND(offset_bitmask()) == 0
    ).select(*batch.columns)
