"""Feed health metrics: connection statistics, subscription coverage and feed-wide outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sha2,
    unhex,
    when,
)

from wickwork.functions import json_values as json
from wickwork.functions.times import (
    floor_time,
    to_micros,
    micros_between,
    millis_between,
    shift_time,
)
from wickwork.operators import feed
from wickwork.operators.ordered import RowOrder, preceding_max
from wickwork.session import materialize

OUTAGE_THRESHOLD = timedelta(seconds=60)


def connection_health(frames: DataFrame) -> DataFrame:
    """Summarize each connection: frame counts by type, element count, re-sent frames and longest gap.

    A frame is re-sent if it contains trades and its payload was already received on any connection.
    The count is the number of frames with trades minus the first occurrences of each payload. This
    avoids joining frames on payload, where a heavily duplicated payload would become a hot key.
    """
    profile = materialize(_summarize_frames(frames), "frame-profile")
    elements = col("elements")
    counts = profile.groupBy("conn_id").agg(
        count("elements").alias("trade_frames"),
        count_if(col("is_json") & elements.isNull()).alias("skipped_frames"),
        count_if(~col("is_json")).alias("malformed_frames"),
        coalesce(F.sum("elements"), lit(0)).alias("elements"),
        count("digest").alias("filled_frames"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    first_occurrences = (
        profile.dropna(subset="digest")
        .groupBy("digest")
        .agg(min_by("conn_id", "frame_id").alias("conn_id"))
    )
    original_counts = first_occurrences.groupBy("conn_id").agg(
        count("*").alias("originals")
    )

    arrivals = frames.select("conn_id", "received_at", "frame_id")
    order = RowOrder.fit(arrivals, ["conn_id"], ["received_at", "frame_id"])
    gaps = order.scan(arrivals, previous_at=preceding_max(col("received_at")))
    gap_ms = millis_between("previous_at", "received_at")
    longest_gaps = gaps.groupBy("conn_id").agg(
        F.max(gap_ms).alias("longest_silence_ms")
    )

    return (
        counts.join(original_counts, "conn_id", "left")
        .join(longest_gaps, "conn_id")
        .select(
            "conn_id",
            "trade_frames",
            "skipped_frames",
            "malformed_frames",
            "elements",
            (col("filled_frames") - coalesce("originals", lit(0))).alias(
                "resent_frames"
            ),
            "first_at",
            "last_at",
            "longest_silence_ms",
        )
    )


def find_outages(
    frames: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find feed gaps longer than ``threshold`` and count the frames received within ``threshold`` after each.

    An outage cannot fit inside a time bucket of that length, so only each bucket's first and last
    frame matter. Gap detection runs on buckets, whose count is bounded by the time range.
    """
    arrivals = frames.select(
        "received_at", floor_time("received_at", threshold).alias("slot")
    )
    buckets = arrivals.groupBy("slot").agg(
        F.min("received_at").alias("silent_until"),
        F.max("received_at").alias("last_at"),
    )
    buckets = materialize(buckets, "frame-slots")
    gaps = RowOrder.fit(buckets, [], ["slot"]).scan(
        buckets, silent_from=preceding_max(col("last_at"))
    )
    outages = gaps.filter(
        micros_between("silent_from", "silent_until") > to_micros(threshold)
    )

    recovery_buckets = outages.select(
        "silent_from",
        "silent_until",
        explode(array("slot", shift_time("slot", threshold))).alias("slot"),
    )
    recovery_frames = arrivals.join(recovery_buckets, "slot").filter(
        col("received_at") < shift_time("silent_until", threshold)
    )
    recovery_counts = recovery_frames.groupBy("silent_from", "silent_until").agg(
        count("*").alias("frames_after")
    )
    return recovery_counts.select(
        "silent_from",
        "silent_until",
        millis_between("silent_from", "silent_until").alias("silent_ms"),
        "frames_after",
    )


def parse_subscriptions(requests: DataFrame) -> DataFrame:
    """Extract ``conn_id``, ``sent_at`` and ``symbol`` from well-formed ``subscribe`` requests."""
    parsed = json.with_parsed_json(requests, "request")
    parsed = json.evaluate_once(
        parsed,
        kind=json.string(json.get("$.type", "variant")),
        symbol=json.string(json.get("$.symbol", "variant")),
    )
    return (
        parsed.filter(col("kind") == "subscribe")
        .dropna(subset="symbol")
        .select("conn_id", "sent_at", "symbol")
    )


def subscription_coverage(requests: DataFrame, frames: DataFrame) -> DataFrame:
    """Classify each connection and symbol pair as ``active``, ``silent`` (never delivered) or ``unrequested``."""
    received_symbols = feed.sightings(frames.select("conn_id", "frame"))
    events = parse_subscriptions(requests).unionByName(
        received_symbols, allowMissingColumns=True
    )
    coverage = events.groupBy("conn_id", "symbol").agg(
        F.min("sent_at").alias("subscribed_at"),
        count_if(col("sent_at").isNull()).alias("sightings"),
    )
    status = when(col("subscribed_at").isNull(), "unrequested").when(
        col("sightings") == 0, "silent"
    )
    return coverage.withColumn("status", status.otherwise("active"))


def _summarize_frames(frames: DataFrame) -> DataFrame:
    """Profile frames for counting, replacing the potentially large payload with a SHA-256 digest."""
    digest = when(col("elements") > 0, unhex(sha2("frame", 256)))
    return feed.profile(frames).withColumn("digest", digest).drop("frame")
