"""Stream-stream join of records with their producers' delivery reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit

from wickwork.functions.times import (
    EPOCH,
    SECOND,
    to_interval_string,
    to_micros,
    micros_between,
    millis_between,
)
from wickwork.operators.candles import WATERMARK_DELAY
from wickwork.operators.delivery import successful_deliveries
from wickwork.operators.topic_log import key_hex
from wickwork.schemas import RECORD_ID_COLUMNS
from wickwork.streaming.copies import deduplicate_within_arrow_batches
from wickwork.workspace import Running, Workspace

ACK_TIMEOUT = timedelta(seconds=60)


def start_delivery_match(
    records: DataFrame,
    reports: DataFrame,
    workspace: Workspace,
    ack_timeout: timedelta = ACK_TIMEOUT,
    delay: timedelta = WATERMARK_DELAY,
) -> Running:
    """Append to ``matches`` each acknowledgement reported at most ``ack_timeout`` after its record.

    The join's time range condition lets Spark evict state on both sides once the watermark shows
    that the rows can no longer match.
    """
    sent = _deduplicate_with_watermark(
        records.select(*RECORD_ID_COLUMNS, "record_ts", key_hex()),
        RECORD_ID_COLUMNS,
        "record_ts",
        "sent",
        delay,
    )
    acks = successful_deliveries(reports).select(
        "report_id", *RECORD_ID_COLUMNS, "reported_at"
    )
    acks = _deduplicate_with_watermark(
        acks, ("report_id",), "reported_at", "heard", delay
    )

    join_conditions: list[Column] = [
        sent[name] == acks[name] for name in RECORD_ID_COLUMNS
    ]
    join_conditions.append(
        expr(
            f"heard BETWEEN sent AND sent + INTERVAL {to_interval_string(ack_timeout)}"
        )
    )
    join_conditions.append(
        micros_between("record_ts", "reported_at").between(0, to_micros(ack_timeout))
    )
    matches = sent.join(acks, join_conditions).select(
        "report_id",
        *(sent[name] for name in RECORD_ID_COLUMNS),
        "key_hex",
        millis_between("record_ts", "reported_at").alias("ack_ms"),
    )
    return workspace.append(matches, "matches")


def _deduplicate_with_watermark(
    df: DataFrame,
    key_cols: tuple[str, ...],
    time_col: str,
    event_time_col: str,
    delay: timedelta,
) -> DataFrame:
    # Clamp the event time: the initial watermark is the epoch, so a row with that timestamp would be dropped as late.
    with_event_time = deduplicate_within_arrow_batches(df).withColumn(
        event_time_col, greatest(time_col, lit(EPOCH + SECOND))
    )
    return with_event_time.withWatermark(
        event_time_col, to_interval_string(delay)
    ).dropDuplicates([*key_cols, event_time_col])
