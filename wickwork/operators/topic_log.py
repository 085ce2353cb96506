"""Apply topic compaction, retention and partitioning policies to archived records."""

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wickwork.functions.times import floor_div, millis_between
from wickwork.operators.ordered import RowOrder, preceding_sum
from wickwork.schemas import SOURCE_COLUMN_ALIASES, RECORD_COLUMNS, SOURCE_ORDER_COLUMNS

PARTITION = ("topic", "partition_id")
COMPACTION_KEY = (*PARTITION, "record_key")
OFFSETS_PER_WORD = 64


def key_hex() -> Column:
    return F.hex("record_key").alias("key_hex")


def value_bytes() -> Column:
    return length("record_value").cast("bigint").alias("value_bytes")


def payload_bytes() -> Column:
    key_size, value_size = (
        coalesce(length(name).cast("bigint"), lit(0))
        for name in ("record_key", "record_value")
    )
    return (key_size + value_size).alias("payload_bytes")


def offset_bitmap_bucket() -> Column:
    """Return the offset's bitmap bucket. Use with ``offset_bitmask`` to deduplicate and pack 64 offsets per long."""
    return shiftright("record_offset", OFFSETS_PER_WORD.bit_length() - 1).alias("word")


def offset_bitmask() -> Column:
    bit_position = pmod("record_offset", lit(OFFSETS_PER_WORD)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)


def latest_by_key(records: DataFrame) -> DataFrame:
    """Return the record with the highest offset per topic, partition and non-null key, including tombstones."""
    non_key_cols = [name for name in records.columns if name not in COMPACTION_KEY]
    keyed = records.filter(col("record_key").isNotNull())
    latest = keyed.groupBy(*COMPACTION_KEY).agg(
        max_by(struct(*non_key_cols), "record_offset").alias("latest")
    )
    return latest.select(*COMPACTION_KEY, "latest.*").select(*records.columns)


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per key (by offset, not timestamp), dropping the key if that record is a tombstone."""
    return latest_by_key(records).filter(col("record_value").isNotNull())


def apply_retention(
    records: DataFrame, retention: timedelta | None, as_of: datetime
) -> DataFrame:
    """Drop records older than ``retention`` with a filter that supports pushdown. None or zero means unlimited."""
    return filter_by_time_range(records, as_of - retention) if retention else records


def filter_by_time_range(
    records: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Filter records to ``[since, until)``, also filtering on ``record_date``, if present, for partition pruning."""
    inclusive_end = until and until - timedelta(microseconds=1)
    for bound, is_within in ((since, operator.ge), (inclusive_end, operator.le)):
        if bound:
            records = records.filter(is_within(col("record_ts"), lit(bound)))
            if "record_date" in records.columns:
                records = records.filter(
                    is_within(
                        col("record_date"), lit(bound.astimezone(timezone.utc).date())
                    )
                )
    return records


def is_expired(time_col: str, as_of: datetime) -> Column:
    """Check if ``time_col`` is over ``retention_ms`` before ``as_of``. Null or non-positive retention is unlimited."""
    age_ms = -millis_between(lit(as_of), time_col)
    return when(col("retention_ms") > 0, age_ms > col("retention_ms")).otherwise(False)


def apply_policies(
    records: DataFrame, settings: DataFrame, as_of: datetime
) -> DataFrame:
    """Deduplicate records and apply each topic's compaction policy, then its retention period if positive."""
    with_settings = with_topic_settings(records, settings)
    is_compacted = col("compaction")
    is_retained = ~is_expired("record_ts", as_of)
    # Apply retention after compaction, because an expired record still supersedes earlier records with its key.
    compacted = (
        compact(with_settings.filter(is_compacted))
        .filter(is_retained)
        .select(*RECORD_COLUMNS)
    )
    uncompacted = (
        with_settings.filter(~is_compacted & is_retained)
        .select(*RECORD_COLUMNS)
        .distinct()
    )
    return compacted.unionByName(uncompacted)


def unkeyed_in_compacted(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the records that compaction rejects because their key is null."""
    unkeyed = with_topic_settings(records.filter(col("record_key").isNull()), settings)
    return unkeyed.filter("compaction").select(*RECORD_COLUMNS).distinct()


def partition_for(num_partitions: Column, fallback_cols: Sequence[str]) -> Column:
    """Assign a deterministic partition from the key's CRC-32, or from a hash of ``fallback_cols`` for null keys."""
    return pmod(
        coalesce(crc32("record_key"), xxhash64(*fallback_cols)), num_partitions
    ).cast("bigint")


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    with_copies: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, running in parallel even for a single group.

    If ``df`` was deduplicated, pass the original as ``with_copies``: sampling it avoids two extra deduplications.
    """
    row_order = RowOrder.fit(
        df if with_copies is None else with_copies, group_cols, order_cols
    )
    numbered = row_order.scan(df, **{output_col: preceding_sum(lit(1))})
    return numbered.withColumn(output_col, coalesce(output_col, lit(0)))


def repartition_by_key(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Repartition each topic by key to its configured partition count, preserving per-key order.

    ``source_partition`` and ``source_offset`` hold each record's original partition and offset.
    """
    with_settings = records.join(
        settings.select("topic", "num_partitions"), "topic", "left"
    ).withColumnsRenamed(SOURCE_COLUMN_ALIASES)
    target_partition = partition_for(
        greatest("num_partitions", lit(1)), SOURCE_ORDER_COLUMNS
    )
    assigned = with_settings.withColumn("partition_id", target_partition).drop(
        "num_partitions"
    )
    numbered = with_row_numbers(
        assigned.distinct(),
        PARTITION,
        SOURCE_ORDER_COLUMNS,
        "record_offset",
        with_copies=assigned,
    )
    return numbered.select(*RECORD_COLUMNS, *SOURCE_ORDER_COLUMNS)


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer group's most recently committed offset per partition, even if it was a rewind."""
    valid_commits = commits.filter(col("next_offset").isNotNull())
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return valid_commits.groupBy("group_id", *PARTITION).agg(
        latest_offset.alias("next_offset")
    )


def first_offsets_since(records: DataFrame, since: datetime | None) -> DataFrame:
    """Return each partition's lowest offset timestamped at or after ``since``, or its end offset if there is none."""
    is_recent = lit(False) if since is None else col("record_ts") >= lit(since)
    start_offset = coalesce(
        F.min(when(is_recent, col("record_offset"))), F.max("record_offset") + 1
    )
    return records.groupBy(*PARTITION).agg(start_offset.alias("next_offset"))


def filter_from_offsets(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep records at or after their partition's ``next_offset``. Partitions without one are kept in full."""
    joined = records.join(
        start_offsets.select(*PARTITION, "next_offset"), list(PARTITION), "left"
    )
    is_in_range = col("next_offset").isNull() | (
        col("record_offset") >= col("next_offset")
    )
    return joined.filter(is_in_range).select(*records.columns)


def with_offset_steps(records: DataFrame, offsets_per_step: int) -> DataFrame:
    """Bucket each partition into fixed-size offset ranges and number the non-empty buckets from 0 as ``step``."""
    bucketed = records.withColumn(
        "stretch", floor_div(col("record_offset"), offsets_per_step)
    )
    buckets = bucketed.select(*PARTITION, "stretch").distinct()
    step = row_number().over(Window.partitionBy(*PARTITION).orderBy("stretch")) - 1
    return bucketed.join(buckets.withColumn("step", step), buckets.columns).select(
        *records.columns, "step"
    )


def with_topic_settings(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the topic's ``retention_ms`` and ``compaction`` settings to each row. Compaction defaults to false."""
    joined = records.join(
        settings.select("topic", "retention_ms", "compaction"), "topic", "left"
    )
    return joined.withColumn("compaction", coalesce("compaction", lit(False)))
