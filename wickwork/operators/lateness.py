"""Batch simulation of watermark behavior on stored trades, replayed one at a time in arrival order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wickwork.functions.times import (
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    millis_between,
    shift_time,
)
from wickwork.functions.validity import has_plausible_time, has_price, has_symbol
from wickwork.operators.candles import (
    WATERMARK_DELAY,
    PRICE_COLUMNS,
    SYMBOL_KEY,
    TRADE_ORDER,
    WINDOW_SIZE,
)
from wickwork.operators.ordered import RowOrder, preceding_max

CANDIDATE_DELAYS = (0, 5, 10, 30, 60, 600, 3600)


def with_stream_time(
    trades: DataFrame, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Add ``window_end`` and ``stream_time``, the maximum ``ts`` of all trades that arrived earlier."""
    arrival_order = RowOrder.fit(trades, [], ["arrived_at", "trade_id"])
    scanned = arrival_order.scan(trades, stream_time=preceding_max(col("ts")))
    return scanned.withColumn(
        "window_end", shift_time(floor_time("ts", window_size), window_size)
    )


def late_trades(
    trades: DataFrame,
    window_size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return trades that arrived behind the watermark, marked ``kept`` if their window was open, else ``dropped``."""
    replayed = with_stream_time(trades.filter(has_plausible_time()), window_size)
    late = replayed.withColumn(
        "watermark_ts", shift_time("stream_time", -delay)
    ).filter(col("ts") < col("watermark_ts"))
    return late.select(
        "trade_id",
        "currency",
        "ts",
        "watermark_ts",
        "window_end",
        millis_between("ts", "watermark_ts").alias("behind_ms"),
        when(_is_dropped_by_watermark(delay), "dropped")
        .otherwise("kept")
        .alias("verdict"),
    )


def delay_tradeoff(
    trades: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    window_size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Count dropped trades and affected or lost windows for each watermark delay (in seconds), in a single pass."""
    replayed = with_stream_time(trades.filter(has_plausible_time()), window_size)
    drop_counts = (
        count_if(_is_dropped_by_watermark(delay * SECOND)).alias(f"dropped_{delay}")
        for delay in delays
    )
    window_counts = replayed.groupBy("window_end").agg(
        count("*").alias("trades"), *drop_counts
    )

    def summarize_delay(delay: int) -> Column:
        dropped = col(f"dropped_{delay}")
        return struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum("trades"), lit(0)).alias("trades"),
            coalesce(F.sum(dropped), lit(0)).alias("dropped"),
            count_if(dropped > 0).alias("windows_hit"),
            count_if(dropped == col("trades")).alias("windows_lost"),
        )

    return window_counts.agg(
        array(*map(summarize_delay, delays)).alias("costs")
    ).select(inline("costs"))


def late_revisions(
    trades: DataFrame,
    window_size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return per-symbol candles that a streaming job would miss or get wrong, with its prices as ``live_*`` columns."""
    replayed = with_stream_time(
        trades.filter(has_plausible_time() & has_symbol() & has_price()), window_size
    )
    is_late = coalesce(_is_dropped_by_watermark(delay), lit(False))

    def aggregate_prices(prefix: str, condition: Column) -> list[Column]:
        price = when(condition, col("price"))
        sort_key = when(condition, struct(*TRADE_ORDER))
        aggregates = (
            min_by(price, sort_key),
            max_by(price, sort_key),
            F.max(price),
            F.min(price),
        )
        return [
            aggregate.alias(prefix + name)
            for name, aggregate in zip(PRICE_COLUMNS, aggregates)
        ]

    candles = replayed.groupBy(
        *SYMBOL_KEY, floor_time("ts", window_size).alias("window_start")
    ).agg(
        *aggregate_prices("", lit(True)),
        *aggregate_prices("live_", ~is_late),
        count_if(is_late).alias("late_trades"),
    )
    is_unchanged = least(
        *(col(name).eqNullSafe(col(f"live_{name}")) for name in PRICE_COLUMNS)
    )
    return candles.filter(~is_unchanged)


def _is_dropped_by_watermark(delay: timedelta) -> Column:
    return micros_between("window_end", "stream_time") >= to_micros(delay)
