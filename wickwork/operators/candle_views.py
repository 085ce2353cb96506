"""Derived candle views for charts and reports.

The window functions in this module run over candles. Each symbol has at most one candle per
interval regardless of its trade count, so hot symbols do not skew the window partitions.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from wickwork.functions.times import DAY, HOUR, MINUTE, floor_time, to_micros, utc_date
from wickwork.functions.validity import (
    volume_or_zero,
    is_valid_for_candles,
    is_valid_for_analytics,
)
from wickwork.operators.candles import (
    WINDOW_COLUMNS,
    PRICE_COLUMNS,
    SYMBOL_KEY,
    TRADE_ORDER,
    WINDOW_SIZE,
    per_timestamp_candles,
    merge_aggregates,
    ohlc,
    roll_up,
    symbol_candles,
    trade_aggregates,
)
from wickwork.operators.ordered import RowOrder, preceding_sum, group_sum
from wickwork.session import materialize

RESOLUTIONS = {"1m": MINUTE, "1h": HOUR, "1d": DAY}
CHART_WINDOW = timedelta(minutes=5)
BARS_PER_DAY = 50
MAX_VOLUME = 1e12
TOP_N = 5


def multi_resolution_candles(
    trades: DataFrame, resolutions: Mapping[str, timedelta] = RESOLUTIONS
) -> DataFrame:
    """Build each symbol's candles at several resolutions.

    ``resolutions`` must be ordered finest first, each a multiple of the previous one. The trades
    are scanned once; each coarser level is rolled up from the previous level.
    """
    columns = (
        *SYMBOL_KEY,
        *WINDOW_COLUMNS,
        *PRICE_COLUMNS,
        "trades",
        "volume",
        "open_time",
        "close_time",
    )
    candles = per_timestamp_candles(trades.filter(is_valid_for_candles()), SYMBOL_KEY)
    levels = []
    for name, window_size in resolutions.items():
        candles = roll_up(candles, window_size, SYMBOL_KEY).select(*columns)
        if not levels:
            candles = materialize(candles, "finest-candles")
        levels.append(candles.select(lit(name).alias("resolution"), *columns[:-2]))
    return reduce(DataFrame.union, levels)


def candles_for_load(
    trades: DataFrame, load_date: date, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Build each symbol's candles from one load of trades, with the schema that ``merge_loads`` expects."""
    candles = ohlc(
        trades.filter(is_valid_for_candles()).drop("volume"), window_size, SYMBOL_KEY
    )
    with_load_dates = candles.withColumns(
        {"first_load": lit(load_date), "last_load": lit(load_date)}
    )
    return with_load_dates.withColumn("window_date", utc_date("window_start"))


def merge_loads(candles: DataFrame) -> DataFrame:
    """Merge candles for the same symbol and window across loads, as if their trades had arrived in one load."""
    return candles.groupBy(*SYMBOL_KEY, *WINDOW_COLUMNS, "window_date").agg(
        *merge_aggregates(candles, overlapping=True),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


def gap_filled_candles(
    trades: DataFrame, window_size: timedelta = CHART_WINDOW
) -> DataFrame:
    """Build candles from each day's first traded window to its last, forward-filling gaps with the previous close."""
    day_window = Window.partitionBy(*SYMBOL_KEY, utc_date("window_start")).orderBy(
        "window_start"
    )
    start = unix_micros("window_start")
    step = lit(to_micros(window_size))
    fill_end = coalesce(lead(start).over(day_window) - step, start)
    spans = symbol_candles(trades, window_size).withColumn("until", fill_end)
    windows = spans.select(
        "*", posexplode(sequence(start, "until", step)).alias("age", "at")
    )
    is_filled = col("age") > 0
    return windows.select(
        *SYMBOL_KEY,
        timestamp_micros("at").alias("window_start"),
        *(
            when(is_filled, col("close")).otherwise(col(name)).alias(name)
            for name in PRICE_COLUMNS
        ),
        when(is_filled, 0).otherwise(col("trades")).alias("trades"),
        is_filled.alias("is_filled"),
    )


def compute_vwap(trades: DataFrame, window_size: timedelta = MINUTE) -> DataFrame:
    """Compute each window's volume, turnover and volume-weighted average price (VWAP), plus the running daily VWAP."""
    windows = (
        trades.filter(is_valid_for_analytics())
        .groupBy(*SYMBOL_KEY, floor_time("ts", window_size).alias("window_start"))
        .agg(
            count("*").alias("trades"),
            F.sum(volume_or_zero()).alias("volume"),
            F.sum(col("price") * volume_or_zero()).alias("turnover"),
            F.min("price").alias("min"),
            F.max("price").alias("max"),
        )
    )
    running_window = Window.partitionBy(*SYMBOL_KEY, utc_date("window_start")).orderBy(
        "window_start"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Clamp to the window's price range, since floating-point error could push the VWAP slightly outside it.
    vwap = least(greatest(try_divide("turnover", "volume"), "min"), "max")
    return windows.select(
        *SYMBOL_KEY,
        "window_start",
        "trades",
        "volume",
        "turnover",
        when(col("volume") > 0, vwap).alias("vwap"),
        try_divide(
            F.sum("turnover").over(running_window), F.sum("volume").over(running_window)
        ).alias("day_vwap"),
    )


def equal_volume_bars(trades: DataFrame, bars_per_day: int = BARS_PER_DAY) -> DataFrame:
    """Bucket each symbol's daily trades into ``bars_per_day`` bars of roughly equal volume, without splitting trades.

    Volumes are summed as decimals with scale 6, so bar assignment doesn't depend on the
    order in which partial sums are added.
    """
    valid_trades = (
        trades.filter(
            is_valid_for_analytics()
            & (col("volume") > 0)
            & (col("volume") < MAX_VOLUME)
        )
        .withColumns(
            {
                "trade_date": utc_date("ts"),
                "size": col("volume").try_cast("decimal(18,6)"),
            }
        )
        .filter(col("size") > 0)
        .drop("volume")
    )
    day_key = (*SYMBOL_KEY, "trade_date")
    order = RowOrder.fit(valid_trades, day_key, TRADE_ORDER)
    with_totals = order.scan(
        valid_trades, before=preceding_sum(col("size")), total=group_sum(col("size"))
    )
    bar_index = call_function(
        "div",
        coalesce("before", lit(0)).cast("decimal(34,6)") * bars_per_day,
        col("total"),
    )
    candles = with_totals.groupBy(*day_key, bar_index.cast("int").alias("bar")).agg(
        *trade_aggregates(with_totals), F.sum("size").cast("double").alias("volume")
    )
    return candles.select(
        *day_key, "bar", "open_time", "close_time", *PRICE_COLUMNS, "trades", "volume"
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Build each symbol's daily candles, with the earliest high and low times and the ratio to the previous close."""
    ticks = per_timestamp_candles(trades.filter(is_valid_for_analytics()), SYMBOL_KEY)
    daily = ticks.groupBy(*SYMBOL_KEY, utc_date("ts").alias("trade_date")).agg(
        *merge_aggregates(ticks),
        min_by("ts", struct(-col("max"), "ts")).alias("max_at"),
        min_by("ts", struct("min", "ts")).alias("min_at"),
    )
    daily = daily.withColumn(
        "prev_close",
        lag("close").over(Window.partitionBy(*SYMBOL_KEY).orderBy("trade_date")),
    )
    change_ratio = (col("close") / col("prev_close")).alias("change_ratio")
    return daily.select(
        *SYMBOL_KEY,
        "trade_date",
        *PRICE_COLUMNS,
        "max_at",
        "min_at",
        "trades",
        "volume",
        "prev_close",
        change_ratio,
    )


def top_movers(trades: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each hour. Each task ranks its own candles before the shuffle."""
    ratio = col("change_ratio")
    moves = (
        symbol_candles(trades, HOUR)
        .withColumn("change_ratio", col("close") / col("open"))
        .filter(ratio != 1)
    )
    moves = moves.withColumns(
        {
            "hour_start": col("window_start"),
            "side": when(ratio > 1, "up").otherwise("down"),
        }
    )
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        sort_key, *SYMBOL_KEY
    )
    ranked = moves.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        "hour_start", "side", "place", *SYMBOL_KEY, "open", "close", "change_ratio"
    )
