"""Incremental compaction and retention for an archive in which only the newest records are not yet cleaned."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from wickwork.operators.topic_log import (
    COMPACTION_KEY,
    PARTITION,
    is_expired,
    payload_bytes,
    with_topic_settings,
)

DATE_PARTITION_KEY = ("topic", "record_date")
STATS_KEY = (*DATE_PARTITION_KEY, "partition_id")

# Reasons for removing a record, in order of precedence.
REMOVAL_REASONS = ("rejected", "compacted", "expired")
COUNT_COLUMNS = ("loaded", *REMOVAL_REASONS, "kept", "kept_bytes")

# Archive statistics per topic, date and partition, including counts from the last run. `is_compacted` means that
# run compacted the topic, so every record has a non-null key and value and is the latest for its key.
STATS_SCHEMA = (
    f"topic string, record_date date, partition_id bigint, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, "
    "oldest timestamp, newest timestamp, is_compacted boolean"
)
KEY_OFFSETS_SCHEMA = (
    "topic string, partition_id bigint, record_key binary, record_offset bigint"
)


def compute_stats(records: DataFrame) -> DataFrame:
    """Compute the ``STATS_SCHEMA`` columns that can be derived from stored records."""
    return records.groupBy(*STATS_KEY).agg(
        count("*").alias("kept"),
        F.sum(payload_bytes()).alias("kept_bytes"),
        F.min("record_ts").alias("oldest"),
        F.max("record_ts").alias("newest"),
    )


def update_stats_after_load(stats: DataFrame, new_records: DataFrame) -> DataFrame:
    """Clear the last run's counts and append stats for ``new_records``. Emptied partitions remain with a null date."""
    previous_stats = stats.drop("loaded", *REMOVAL_REASONS).withColumn(
        "record_date", when(col("kept") > 0, col("record_date"))
    )
    new_stats = compute_stats(new_records).withColumns(
        {"loaded": col("kept"), "is_compacted": lit(False)}
    )
    return previous_stats.unionByName(new_stats, allowMissingColumns=True)


def plan_cleanup(stats: DataFrame, settings: DataFrame, as_of: datetime) -> DataFrame:
    """Determine which cleanup policies may affect each date partition, without scanning any records."""
    return (
        with_topic_settings(stats.filter(col("kept") > 0), settings)
        .groupBy(*DATE_PARTITION_KEY, "compaction", "is_compacted")
        .agg(
            bool_or(is_expired("oldest", as_of)).alias("some_expire"),
            bool_and(is_expired("newest", as_of)).alias("all_expire"),
        )
    )


def highest_offsets(records: DataFrame) -> DataFrame:
    return (
        records.dropna(subset="record_key")
        .groupBy(*COMPACTION_KEY)
        .agg(F.max("record_offset").alias("record_offset"))
    )


def key_heads(
    new_records: DataFrame, compacted: DataFrame, removed_offsets: DataFrame
) -> DataFrame:
    """Return the highest offset ever seen (``head``) for each key in ``new_records``.

    ``beaten_on`` is the date of the key's record in ``compacted`` if that record has been superseded. Record values
    are not read, and both ``compacted`` and ``removed_offsets`` are filtered to the keys in ``new_records``.
    """
    new_offsets = highest_offsets(new_records)
    offset = col("record_offset")
    record_date = col("record_date")
    existing_offsets = compacted.select(*new_offsets.columns, record_date).unionByName(
        removed_offsets, allowMissingColumns=True
    )
    candidates = existing_offsets.join(
        new_offsets, list(COMPACTION_KEY), "left_semi"
    ).unionByName(new_offsets, allowMissingColumns=True)
    is_superseded = F.max(when(record_date.isNotNull(), offset)) < F.max(offset)
    return candidates.groupBy(*COMPACTION_KEY).agg(
        F.max(offset).alias("head"),
        when(is_superseded, F.max(record_date)).alias("beaten_on"),
    )


def with_removal_reason(
    compactable: DataFrame,
    retention_only: DataFrame,
    latest_offsets: DataFrame,
    settings: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Union records from topics with and without compaction and add ``fate``: one of ``REMOVAL_REASONS``, or null.

    ``is_head`` flags the latest record of a compacted key, which must supersede older ones even after it is removed.
    """
    records = compactable.join(
        latest_offsets.drop("beaten_on"), list(COMPACTION_KEY), "left"
    ).unionByName(retention_only, allowMissingColumns=True)
    compaction_enabled = col("compaction")
    has_key = col("record_key").isNotNull()
    is_latest = (
        compaction_enabled
        & has_key
        & coalesce(col("record_offset") >= col("head"), lit(True))
    )
    removal_reason = (
        when(compaction_enabled & ~has_key, "rejected")
        .when(
            compaction_enabled & (~is_latest | col("record_value").isNull()),
            "compacted",
        )
        .when(is_expired("record_ts", as_of), "expired")
    )
    return with_topic_settings(records, settings).select(
        *retention_only.columns,
        removal_reason.alias("fate"),
        is_latest.alias("is_head"),
    )


def tally(classified: DataFrame) -> DataFrame:
    """Count records per ``STATS_KEY`` for each of the ``REMOVAL_REASONS``, plus those retained (``staying``)."""
    removal_reason = col("fate")
    counts = (count_if(removal_reason == name).alias(name) for name in REMOVAL_REASONS)
    return classified.groupBy(*STATS_KEY).agg(
        *counts, count_if(removal_reason.isNull()).alias("staying")
    )


def count_fully_expired(stats: DataFrame, cleanup_plan: DataFrame) -> DataFrame:
    """Return ``tally`` counts for partitions in ``cleanup_plan`` that fully expire and need no key tracking."""
    expired_stats = stats.join(
        cleanup_plan.filter(col("all_expire") & ~col("compaction")),
        list(DATE_PARTITION_KEY),
        "left_semi",
    )
    zero_counts = (
        lit(0).cast("bigint").alias(name)
        for name in ("rejected", "compacted", "staying")
    )
    return expired_stats.select(*STATS_KEY, col("kept").alias("expired"), *zero_counts)


def find_changed_partitions(removal_counts: DataFrame) -> DataFrame:
    """Return the date partitions with records to remove, along with their retained record count (``staying``)."""
    partitions = removal_counts.groupBy(*DATE_PARTITION_KEY).agg(
        F.sum(_removed_count()).alias("removed"), F.sum("staying").alias("staying")
    )
    return partitions.filter(col("removed") > 0).drop("removed")


def update_stats_after_cleanup(
    stats: DataFrame,
    removal_counts: DataFrame,
    rewritten: DataFrame,
    settings: DataFrame,
) -> DataFrame:
    """Recompute stats for changed partitions from their ``rewritten`` records and reuse existing stats for the rest."""
    is_changed = (
        F.sum(_removed_count()).over(Window.partitionBy(*DATE_PARTITION_KEY)) > 0
    )
    recomputed_columns = ("kept", "kept_bytes", "oldest", "newest")
    combined = stats.unionByName(removal_counts, allowMissingColumns=True)
    combined = combined.withColumns(
        {
            name: when(is_changed, None).otherwise(col(name))
            for name in recomputed_columns
        }
    )
    grouped = combined.unionByName(
        compute_stats(rewritten), allowMissingColumns=True
    ).groupBy(*STATS_KEY)
    totals = grouped.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS),
        F.min("oldest").alias("oldest"),
        F.max("newest").alias("newest"),
    )
    return with_topic_settings(totals, settings).select(
        *totals.columns, col("compaction").alias("is_compacted")
    )


def report(stats: DataFrame) -> DataFrame:
    """Sum ``COUNT_COLUMNS`` for each topic partition that has ever contained a record."""
    return stats.groupBy(*PARTITION).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def _removed_count() -> Column:
    return sum(map(col, REMOVAL_REASONS))
