"""Audits of archived topic records.

An archive may contain duplicate records. Each audit selects only the columns it needs before
deduplicating, so that payloads are rarely shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    sha2,
    struct,
    transform_values,
    unhex,
    when,
)

from wickwork.functions import json_values as json
from wickwork.functions.times import HOUR, SECOND, floor_time
from wickwork.operators.messages import (
    member_number,
    member_string,
    with_members,
    with_text,
)
from wickwork.operators.ordered import RowOrder, preceding_max, preceding_value
from wickwork.operators.topic_log import (
    PARTITION,
    key_hex,
    latest_commits,
    offset_bitmask,
    offset_bitmap_bucket,
    payload_bytes,
)
from wickwork.schemas import RECORD_ID_COLUMNS
from wickwork.session import materialize


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the frequency of each top-level field and JSON type observed in each topic's messages."""
    parsed = json.with_parsed_json(with_text(records), "text")
    objects = json.evaluate_once(
        parsed, members=json.get("$", "map<string,variant>")
    ).dropna(subset="members")
    field_types = transform_values("members", lambda _, value: json.type_name(value))
    record_schemas = objects.select(
        *RECORD_ID_COLUMNS, "record_ts", map_entries(field_types).alias("shape")
    ).distinct()
    # There are few distinct message schemas, so aggregate by schema before exploding the fields.
    schema_counts = record_schemas.groupBy("topic", "shape").agg(
        count("*").alias("records"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
    )
    schema_counts = materialize(schema_counts, "message-shapes")
    fields = schema_counts.select(
        "*", inline("shape").alias("member_name", "json_type")
    )
    field_stats = fields.groupBy("topic", "member_name", "json_type").agg(
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    topic_totals = schema_counts.groupBy("topic").agg(F.sum("records").alias("objects"))
    share = (col("records") / col("objects")).alias("share")
    return field_stats.join(topic_totals, "topic").select(
        "topic", "member_name", "json_type", "records", share, "first_seen", "last_seen"
    )


def find_relay_duplicates(records: DataFrame) -> DataFrame:
    """Find trades that a relay republished to their topic, identified by a null key and a string-typed price."""
    decoded = json.evaluate_once(
        with_members(records, ("price", "currency", "ts")),
        currency=member_string("currency"),
        ts=member_string("ts"),
        original_price=member_number("price"),
        echoed_price=when(
            col("record_key").isNull(), json.parse_number(member_string("price"))
        ),
    )
    republished_at = when(col("echoed_price").isNotNull(), col("record_ts")).alias(
        "echoed_at"
    )
    price = coalesce("original_price", "echoed_price").alias("price")
    trade_key = ("currency", "ts", "price")
    trade_records = (
        decoded.select(*RECORD_ID_COLUMNS, "currency", "ts", price, republished_at)
        .dropna(subset=trade_key)
        .distinct()
    )
    trade_counts = trade_records.groupBy(*trade_key).agg(
        count_if(col("echoed_at").isNull()).alias("originals"),
        count("echoed_at").alias("echoes"),
        F.min("echoed_at").alias("first_echo_at"),
        F.max("echoed_at").alias("last_echo_at"),
    )
    return trade_counts.filter(col("echoes") > 0)


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the record timestamps before and after each gap."""
    offsets = records.select(*RECORD_ID_COLUMNS, "record_ts")
    row_order = RowOrder.fit(offsets, PARTITION, ["record_offset"])
    with_previous = row_order.scan(
        offsets.distinct(),
        below=preceding_max(col("record_offset")),
        before_ts=preceding_value(col("record_ts")),
    )
    offset = col("record_offset")
    prev_offset = col("below")
    return with_previous.filter(offset - prev_offset > 1).select(
        *PARTITION,
        (prev_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - prev_offset - 1).alias("missing"),
        "before_ts",
        col("record_ts").alias("after_ts"),
    )


def audit_keys(records: DataFrame) -> DataFrame:
    """Check that each key maps to a single partition and matches the symbol in its messages."""
    keyed = with_members(records.dropna(subset="record_key"), ["currency"])
    is_mismatch = member_string("currency").cast("binary") != col("record_key")
    checked = keyed.select(
        *RECORD_ID_COLUMNS, "record_key", is_mismatch.alias("differs")
    ).distinct()
    partition_counts = checked.groupBy(*PARTITION, "record_key").agg(
        count("*").alias("records"), count_if("differs").alias("mismatched")
    )
    key_stats = partition_counts.groupBy("topic", key_hex()).agg(
        F.sum("records").alias("records"),
        count("*").alias("partitions"),
        most_frequent("partition_id", "records").alias("main_partition"),
        F.sum("mismatched").alias("mismatched"),
    )
    return key_stats.withColumn(
        "consistent", (col("partitions") == 1) & (col("mismatched") == 0)
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's hourly traffic, share of topic traffic, peak records per second and hottest key."""
    second = floor_time("record_ts", SECOND).alias("second")
    deduplicated = records.select(
        *RECORD_ID_COLUMNS, "record_key", second, payload_bytes()
    ).distinct()
    deduplicated = deduplicated.withColumn("hour_start", floor_time("second", HOUR))
    group_key = (*PARTITION, "hour_start")
    # Grouping sets count every record twice in a single pass: once by second and once by key.
    counts = deduplicated.groupingSets(
        [[*group_key, "second"], [*group_key, "record_key"]],
        *group_key,
        "second",
        "record_key",
    ).agg(count("*").alias("records"), F.sum("payload_bytes").alias("payload_bytes"))
    records_per_second = when(col("second").isNotNull(), col("records"))
    records_per_key = when(col("record_key").isNotNull(), col("records"))
    hourly_load = (
        counts.withColumn("key_records", records_per_key)
        .groupBy(*group_key)
        .agg(
            F.sum(records_per_second).alias("records"),
            F.sum(when(col("second").isNotNull(), col("payload_bytes"))).alias(
                "payload_bytes"
            ),
            F.hex(most_frequent("record_key", "key_records")).alias("top_key_hex"),
            coalesce(F.max("key_records"), lit(0)).alias("top_key_records"),
            F.max(records_per_second).alias("peak_per_second"),
        )
    )
    share = col("records") / F.sum("records").over(
        Window.partitionBy("topic", "hour_start")
    )
    return hourly_load.select(
        *group_key,
        "records",
        "payload_bytes",
        share.alias("topic_share"),
        "top_key_hex",
        "top_key_records",
        "peak_per_second",
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Count the archived records that each consumer group has yet to consume in each partition of its topics."""
    end_offsets = records.groupBy(*PARTITION).agg(
        (F.max("record_offset") + 1).alias("end_offset")
    )
    consumer_key = ["group_id", *PARTITION]
    group_offsets = (
        commits.select("group_id", "topic")
        .distinct()
        .join(end_offsets, "topic")
        .join(
            latest_commits(commits).withColumnRenamed(
                "next_offset", "committed_offset"
            ),
            consumer_key,
            "left",
        )
    )
    group_offsets = materialize(group_offsets, "group-positions")

    committed = col("committed_offset")
    pending = records.join(group_offsets, list(PARTITION)).filter(
        committed.isNull() | (col("record_offset") >= committed)
    )
    offset_bitmaps = pending.groupBy(*consumer_key, offset_bitmap_bucket()).agg(
        bit_or(offset_bitmask()).alias("bits"), F.min("record_ts").alias("oldest")
    )
    backlog = offset_bitmaps.groupBy(*consumer_key).agg(
        F.sum(bit_count("bits")).alias("pending"),
        F.min("oldest").alias("oldest_pending_ts"),
    )
    status = (
        when(committed.isNull(), "never_committed")
        .when(committed > col("end_offset"), "beyond_end")
        .when(col("pending").isNull(), "caught_up")
        .otherwise("behind")
    )
    return group_offsets.join(backlog, consumer_key, "left").select(
        *consumer_key,
        "committed_offset",
        "end_offset",
        coalesce("pending", lit(0)).alias("pending"),
        "oldest_pending_ts",
        status.alias("status"),
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset, causing it to reprocess records."""
    consumer_key = ("group_id", *PARTITION)
    valid_commits = commits.dropna(subset="next_offset")
    row_order = RowOrder.fit(
        valid_commits, consumer_key, ["committed_at", "next_offset"]
    )
    with_previous = row_order.scan(
        valid_commits.distinct(), from_offset=preceding_value(col("next_offset"))
    )
    offsets_back = col("from_offset") - col("next_offset")
    return with_previous.filter(offsets_back > 0).select(
        *consumer_key,
        col("committed_at").alias("rewound_at"),
        "from_offset",
        col("next_offset").alias("to_offset"),
        offsets_back.alias("offsets_back"),
    )


def find_duplicate_messages(records: DataFrame) -> DataFrame:
    """Find messages with the same key and value at multiple offsets within a partition."""
    digest = unhex(sha2("record_value", 256)).alias("digest")
    messages = (
        records.dropna(subset="record_value")
        .select(*RECORD_ID_COLUMNS, "record_key", digest)
        .distinct()
    )
    message_counts = messages.groupBy(*PARTITION, "record_key", "digest").agg(
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        count("*").alias("copies"),
    )
    return message_counts.filter(col("copies") > 1).select(
        *PARTITION, "first_offset", "last_offset", key_hex(), "copies"
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Summarize an already deduplicated archive by topic, ``record_date`` and partition."""
    return archive.groupBy("topic", "record_date", "partition_id").agg(
        count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        count_if(col("record_value").isNull()).alias("null_values"),
        F.sum(payload_bytes()).alias("payload_bytes"),
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the ``value_col`` with the highest non-null ``count_col``, breaking ties by lowest value."""
    return F.min(
        when(
            col(count_col).isNotNull(),
            struct((-col(count_col)).alias("rank"), value_col),
        )
    )[value_col]
