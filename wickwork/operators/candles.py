"""Open/high/low/close (OHLC) candle aggregation for batch and streaming DataFrames.

Each candle stores the timestamp and tie-breaker of its first and last trade, so candles can be
rolled up or corrected without rereading the trades. Spark prunes any columns that the caller
does not select.
"""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from wickwork.functions.times import (
    floor_time,
    to_interval_string,
    to_micros,
    micros_between,
    shift_time,
)
from wickwork.functions.validity import volume_or_zero, is_valid_for_analytics

# Candles span 5 seconds and allow late trades for 10 seconds of event time.
WINDOW_SIZE = timedelta(seconds=5)
WATERMARK_DELAY = timedelta(seconds=10)

SYMBOL_KEY = ("currency",)
TRADE_ORDER = ("ts", "trade_id")
WINDOW_COLUMNS = ("window_start", "window_end")
PRICE_COLUMNS = ("open", "close", "max", "min")
ENDPOINT_COLUMNS = ("open_time", "open_seq", "close_time", "close_seq")

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_DECIMAL_DIGITS = 38


def ohlc(
    trades: DataFrame,
    window_size: timedelta = WINDOW_SIZE,
    by: Sequence[str] = (),
    time: str = "ts",
    tiebreak: Sequence[str] = ("trade_id",),
    slide: timedelta | None = None,
) -> DataFrame:
    """Return one candle per ``by`` group and non-empty, epoch-aligned window ``[start, end)``.

    Trade timestamps have second precision, so ties are common. They are resolved by ``tiebreak``,
    or by price if it is empty. Trades with a missing time or price are ignored. Streaming input
    needs a watermark on ``time`` to finalize candles, and the output retains the ``window`` struct
    so that downstream aggregations can use the same watermark.
    """
    trades = trades.filter(
        col(time).isNotNull() & col("price").isNotNull() & ~isnan("price")
    )
    if not trades.isStreaming and slide is None and len(tiebreak) <= 1:
        return roll_up(
            per_timestamp_candles(trades, by, time, tiebreak), window_size, by
        )
    windowed = trades.withColumn(
        "window",
        window(
            time,
            to_interval_string(window_size),
            to_interval_string(slide or window_size),
        ),
    )
    aggregates = trade_aggregates(
        trades,
        time,
        tiebreak,
        _order_key_in_window(trades, window_size, time, tiebreak),
    )
    candles = _reorder_columns(
        with_window_bounds(windowed.groupBy(*by, "window").agg(*aggregates)), by
    )
    return candles if trades.isStreaming else candles.drop("window")


def symbol_candles(trades: DataFrame, window_size: timedelta) -> DataFrame:
    """Build per-symbol candles from trades with a positive price. Most analytics use these as input."""
    return ohlc(trades.filter(is_valid_for_analytics()), window_size, SYMBOL_KEY)


def per_timestamp_candles(
    trades: DataFrame,
    by: Sequence[str] = (),
    time: str = "ts",
    tiebreak: Sequence[str] = ("trade_id",),
) -> DataFrame:
    """Pre-aggregate trades into one zero-duration candle per group and timestamp.

    Ordering by time and tie-breaker together forces Spark to sort every trade. Applying the
    tie-breaker here and the time in ``roll_up`` lets both steps use hash aggregation, and for
    dense trading this step greatly reduces the shuffle size.
    """
    sequence = _tiebreak_column(tiebreak)
    candles = trades.groupBy(*by, time).agg(
        *_ohlc_aggregates(trades, sequence, sequence)
    )
    return candles.withColumns({"open_time": col(time), "close_time": col(time)})


def roll_up(
    candles: DataFrame, window_size: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Merge non-overlapping candles into windows of ``window_size``, which must be a multiple of their duration."""
    merged = candles.groupBy(
        *by, floor_time("open_time", window_size).alias("window_start")
    ).agg(*merge_aggregates(candles))
    return _reorder_columns(
        merged.withColumn("window_end", shift_time("window_start", window_size)), by
    )


def merge_late_candles(
    published: DataFrame, late: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge ``published`` candles with candles built from ``late`` trades. Both must include ``ENDPOINT_COLUMNS``.

    ``late_trades`` is the number of late trades. ``revision`` is ``recovered`` if the window had no published candle,
    ``corrected`` if its prices changed, and ``unchanged`` otherwise.
    """
    prices = struct(*PRICE_COLUMNS)
    combined = published.select(
        *by,
        *WINDOW_COLUMNS,
        *PRICE_COLUMNS,
        *ENDPOINT_COLUMNS,
        prices.alias("published"),
    ).unionByName(
        late.select(*by, *WINDOW_COLUMNS, *PRICE_COLUMNS, *ENDPOINT_COLUMNS, "trades"),
        allowMissingColumns=True,
    )
    aggregates = *merge_aggregates(combined, overlapping=True), F.max(
        "published"
    ).alias("published")
    revision = when(col("published").isNull(), "recovered").when(
        col("published") != prices, "corrected"
    )
    audit_columns = coalesce("trades", lit(0)).alias("late_trades"), revision.otherwise(
        "unchanged"
    ).alias("revision")
    return (
        combined.groupBy(*by, *WINDOW_COLUMNS)
        .agg(*aggregates)
        .select(*by, *WINDOW_COLUMNS, *PRICE_COLUMNS, *audit_columns)
    )


def trade_aggregates(
    trades: DataFrame,
    time: str = "ts",
    tiebreak: Sequence[str] = ("trade_id",),
    order_key: Column | None = None,
) -> list[Column]:
    """Return aggregates that build a candle from trades. If set, ``order_key`` must sort by time and tie-breaker."""
    sequence = _tiebreak_column(tiebreak)
    order = (
        struct(col(time), sequence.alias("sequence"))
        if order_key is None
        else order_key
    )
    return [
        *_ohlc_aggregates(trades, order, sequence),
        F.min(time).alias("open_time"),
        F.max(time).alias("close_time"),
    ]


def merge_aggregates(candles: DataFrame, overlapping: bool = False) -> list[Column]:
    """Return aggregates that merge a group of candles. Set ``overlapping`` if they may share a timestamp."""
    open_order = struct("open_time", "open_seq") if overlapping else col("open_time")
    close_order = (
        struct("close_time", "close_seq") if overlapping else col("close_time")
    )
    aggregates = {
        "open": min_by("open", open_order),
        "close": max_by("close", close_order),
        "max": F.max("max"),
        "min": F.min("min"),
        "trades": F.sum("trades"),
        "volume": F.sum("volume"),
        "open_seq": min_by("open_seq", open_order),
        "close_seq": max_by("close_seq", close_order),
        "open_time": F.min("open_time"),
        "close_time": F.max("close_time"),
    }
    return [
        aggregate.alias(name)
        for name, aggregate in aggregates.items()
        if name in candles.columns
    ]


def with_window_bounds(candles: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end`` from the ``window`` struct of a time-window aggregation."""
    return candles.withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    )


def _ohlc_aggregates(
    trades: DataFrame, order: Column, sequence: Column
) -> list[Column]:
    volume = (
        [F.sum(volume_or_zero()).alias("volume")] if "volume" in trades.columns else []
    )
    return [
        min_by("price", order).alias("open"),
        max_by("price", order).alias("close"),
        F.max("price").alias("max"),
        F.min("price").alias("min"),
        count("*").alias("trades"),
        *volume,
        min_by(sequence, order).alias("open_seq"),
        max_by(sequence, order).alias("close_seq"),
    ]


def _order_key_in_window(
    trades: DataFrame, window_size: timedelta, time: str, tiebreak: Sequence[str]
) -> Column | None:
    """Pack time and tie-breakers into an exact decimal sort key within a ``window``, or return None if they don't fit.

    Ordering by a struct makes each task sort all its trades, with one copy per window containing the trade. A numeric
    key allows hash aggregation, which stores one entry per candle regardless of the number of trades.
    """
    time_type, *tiebreak_types = (
        dtype for _, dtype in trades.select(time, *tiebreak).dtypes
    )
    bit_widths = [_INTEGER_BITS.get(dtype) for dtype in tiebreak_types]
    if time_type != "timestamp" or not bit_widths or None in bit_widths:
        return None
    if (
        to_micros(window_size) << sum(bits + 1 for bits in bit_widths)
        >= 10**_DECIMAL_DIGITS
    ):
        return None
    decimal_type = f"decimal({_DECIMAL_DIGITS}, 0)"
    order_key = micros_between("window.start", time).cast(decimal_type)
    for name, bits in zip(tiebreak, bit_widths):
        # Reserve an extra bit for null, which sorts before every integer.
        tiebreak_value = coalesce(
            col(name).cast(decimal_type), lit(Decimal(-(1 << bits)))
        )
        order_key = order_key * lit(Decimal(2 << bits)) + tiebreak_value
    return order_key


def _tiebreak_column(tiebreak: Sequence[str]) -> Column:
    if len(tiebreak) > 1:
        return struct(*tiebreak)
    return col(tiebreak[0] if tiebreak else "price")


def _reorder_columns(candles: DataFrame, by: Sequence[str]) -> DataFrame:
    leading_columns = [*by, *WINDOW_COLUMNS]
    return candles.select(
        *leading_columns,
        *(name for name in candles.columns if name not in leading_columns),
    )
