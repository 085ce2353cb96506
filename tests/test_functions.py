from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, lit, timestamp_micros

from tests.support import rows
from wickwork.functions import times


def utc(*fields) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def test_time_functions_ignore_session_time_zone(spark):
    timestamps = [
        utc(1, 1, 1),
        utc(1582, 10, 10, 12),
        utc(1969, 12, 31, 23, 59, 59, 999_999),
        utc(2024, 3, 10, 2, 30, 1, 999_000),
        utc(2024, 11, 3, 4, 15),
        utc(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    micros_df = spark.createDataFrame(
        [(times.to_micros(dt - times.EPOCH),) for dt in timestamps], "us long"
    )
    ts = timestamp_micros("us")
    text = times.format_iso_seconds(ts)
    result = micros_df.select(
        text.alias("text"),
        times.parse_iso_seconds(text).alias("parsed"),
        times.utc_date(ts).alias("day"),
        times.utc_hour_of_day(ts).alias("hour"),
        times.floor_time(ts, timedelta(seconds=5)).alias("window"),
    )
    assert rows(result) == [
        (
            dt.replace(tzinfo=None).isoformat(timespec="seconds"),
            dt.replace(microsecond=0),
            date(dt.year, dt.month, dt.day),
            dt.hour,
            dt.replace(second=dt.second // 5 * 5, microsecond=0),
        )
        for dt in timestamps
    ]


def test_parse_iso_seconds_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "0000-01-01T00:00:00",
        "2024-1-1T00:00:00",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00.5",
        "2024-01-01T00:00:00\n",
        "",
        None,
    ]
    parsed = spark.createDataFrame(
        [(text,) for text in invalid_inputs], "text string"
    ).select(times.parse_iso_seconds(col("text")))
    assert parsed.dropna().isEmpty()


def test_millis_between_floors_negative_durations(spark):
    durations = spark.createDataFrame(
        [(-1001,), (-1000,), (-1,), (999,), (1000,)], "us long"
    )
    millis = times.millis_between(lit(times.EPOCH), timestamp_micros("us"))
    assert rows(durations.select(millis)) == [(-2,), (-1,), (-1,), (0,), (1,)]
