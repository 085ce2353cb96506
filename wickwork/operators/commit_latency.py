"""Latency between record timestamps and consumer offset commits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from wickwork.functions.times import HOUR, floor_time, millis_between
from wickwork.operators.ordered import RowOrder, preceding_sum
from wickwork.operators.search import find_first_above
from wickwork.operators.topic_log import PARTITION, with_topic_settings
from wickwork.schemas import RECORD_ID_COLUMNS
from wickwork.session import materialize

CONSUMER_KEY = ("group_id", *PARTITION)


def consumption_times(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per record and consumer group reading its topic, with ``consumed_at`` (null if unconsumed).

    ``consumed_at`` is the time of the group's first commit past the record's offset, at or after the record's
    timestamp. Groups can rewind or overshoot, so committed offsets are not monotonic and an as-of join on either
    time or offset would not find that commit.
    """
    consumer_groups = commits.select("group_id", "topic").distinct()
    group_records = (
        records.select(*RECORD_ID_COLUMNS, "record_ts")
        .distinct()
        .join(consumer_groups, "topic")
    )
    committed_offsets = (
        commits.groupBy(*CONSUMER_KEY, "committed_at")
        .agg(F.max("next_offset").alias("furthest"))
        .dropna()
    )
    events = group_records.select(
        *CONSUMER_KEY, "record_ts", "record_offset", lit(0)
    ).union(committed_offsets.select("*", lit(1)))
    events = materialize(
        events.toDF(*CONSUMER_KEY, "at", "height", "is_commit"), "commit-events"
    )

    order = RowOrder.fit(events, CONSUMER_KEY, ["at", "is_commit", "height"])
    indexed = materialize(
        order.scan(events, place=preceding_sum(col("is_commit"))).fillna({"place": 0}),
        "places",
    )
    is_commit = col("is_commit") == 1
    matches = find_first_above(
        indexed.filter(~is_commit),
        indexed.filter(is_commit).withColumnRenamed("at", "value"),
        CONSUMER_KEY,
    )
    return matches.select(*CONSUMER_KEY, "height", "at", "value").toDF(
        *CONSUMER_KEY, "record_offset", "record_ts", "consumed_at"
    )


def hourly_latency(
    consumption: DataFrame, settings: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate ``consumption_times`` into latency metrics per consumer group, partition and record hour.

    ``past_retention`` counts records that a broker would have deleted before they were consumed. Latency for
    unconsumed records is measured up to ``as_of``.
    """
    is_consumed = col("consumed_at").isNotNull()
    retention_ms = col("retention_ms")
    latency_ms = millis_between("record_ts", coalesce("consumed_at", lit(as_of)))
    return (
        with_topic_settings(consumption, settings)
        .groupBy(*CONSUMER_KEY, floor_time("record_ts", HOUR).alias("hour_start"))
        .agg(
            count_if(is_consumed).alias("consumed"),
            count_if(~is_consumed).alias("unconsumed"),
            avg(when(is_consumed, latency_ms)).alias("mean_wait_ms"),
            F.max(when(is_consumed, latency_ms)).alias("max_wait_ms"),
            count_if((retention_ms > 0) & (latency_ms > retention_ms)).alias(
                "past_retention"
            ),
        )
    )
