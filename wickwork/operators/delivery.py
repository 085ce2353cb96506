"""Summaries and reconciliation of producer delivery reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from wickwork.functions.times import HOUR, floor_time
from wickwork.operators.topic_audit import most_frequent
from wickwork.schemas import RECORD_ID_COLUMNS

NO_PARTITION = -1


def successful_deliveries(reports: DataFrame) -> DataFrame:
    """Return successful delivery reports that include a partition and offset."""
    return reports.filter(col("error_text").isNull()).dropna(
        subset=["partition_id", "record_offset"]
    )


def delivery_summary(reports: DataFrame) -> DataFrame:
    """Summarize deliveries, failures and the most frequent error per topic, partition and hour."""
    group_keys = ("topic", "partition_id", "hour_start")
    hourly_reports = reports.distinct().withColumns(
        {
            "partition_id": coalesce("partition_id", lit(NO_PARTITION)),
            "hour_start": floor_time("reported_at", HOUR),
        }
    )
    succeeded = col("error_text").isNull()
    offset = when(succeeded, col("record_offset"))
    outcomes = hourly_reports.groupBy(*group_keys, "error_text").agg(
        count_if(succeeded).alias("delivered"),
        F.sum(when(~succeeded, 1)).alias("failed"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    )
    return outcomes.groupBy(*group_keys).agg(
        F.sum("delivered").alias("delivered"),
        coalesce(F.sum("failed"), lit(0)).alias("failed"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        most_frequent("error_text", "failed").alias("top_error"),
    )


def reconcile_deliveries(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Find offsets that were acknowledged but not archived, or vice versa, in topics that have reports.

    A single aggregation over the union of both sides replaces a full outer join and deduplication.
    """
    archived = records.join(
        reports.select("topic").distinct(), "topic", "left_semi"
    ).select(*RECORD_ID_COLUMNS, "record_ts")
    combined = archived.unionByName(
        successful_deliveries(reports).select(*RECORD_ID_COLUMNS, "reported_at"),
        allowMissingColumns=True,
    )
    offsets = combined.groupBy(*RECORD_ID_COLUMNS).agg(
        F.min("record_ts").alias("record_ts"), F.min("reported_at").alias("reported_at")
    )
    is_unarchived = col("record_ts").isNull()
    return offsets.filter(is_unarchived | col("reported_at").isNull()).select(
        *RECORD_ID_COLUMNS,
        when(is_unarchived, "not_archived")
        .otherwise("not_acknowledged")
        .alias("status"),
        coalesce("reported_at", "record_ts").alias("seen_at"),
    )
