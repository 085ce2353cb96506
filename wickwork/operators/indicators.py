"""Technical indicators over each symbol's series of candles. Windows without trades are skipped, not filled.

The input has at most one row per symbol and time step, so no symbol becomes a hot key.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    ln,
    row_number,
    sqrt,
    stddev_pop,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from wickwork.functions.times import utc_date


@dataclass(frozen=True)
class EmaSpec:
    """An exponential moving average (EMA) with smoothing factor ``weight``, seeded with the series' first value."""

    value: Callable[[pd.DataFrame], pd.Series]
    weight: float


def symbol_window() -> WindowSpec:
    return Window.partitionBy("currency").orderBy("window_start")


def moving_bands(
    candles: DataFrame, periods: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Compute the close's moving average, Bollinger Bands and the price channel; null until ``periods`` candles."""
    rolling_window = symbol_window().rowsBetween(1 - periods, Window.currentRow)

    def mask_warmup(value: Column) -> Column:
        return when(row_number().over(symbol_window()) >= periods, value)

    sma = avg("close").over(rolling_window)
    band_offset = num_stddev * stddev_pop("close").over(rolling_window)
    return candles.select(
        "currency",
        "window_start",
        "close",
        mask_warmup(sma).alias("sma"),
        mask_warmup(sma + band_offset).alias("upper_band"),
        mask_warmup(sma - band_offset).alias("lower_band"),
        mask_warmup(F.max("max").over(rolling_window)).alias("channel_max"),
        mask_warmup(F.min("min").over(rolling_window)).alias("channel_min"),
    )


def ema_trend(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of the close, their ratio, and a signal line (the EMA of that ratio)."""
    ema_specs = {
        "ema_fast": EmaSpec(itemgetter("close"), 2 / (fast + 1)),
        "ema_slow": EmaSpec(itemgetter("close"), 2 / (slow + 1)),
        "signal_ratio": EmaSpec(
            lambda batch: batch["ema_fast"] / batch["ema_slow"], 2 / (signal + 1)
        ),
    }
    smoothed = with_emas(
        candles.select("currency", "window_start", "close").repartition("currency"),
        ema_specs,
    )
    trend = (col("ema_fast") / col("ema_slow")).alias("trend_ratio")
    return smoothed.select(
        "currency",
        "window_start",
        "close",
        "ema_fast",
        "ema_slow",
        trend,
        "signal_ratio",
    )


def rsi_atr(candles: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range once ``periods`` price changes are available."""
    previous_close = lag("close").over(symbol_window())
    metrics = {
        "gain": greatest(col("close") - previous_close, lit(0.0)),
        "loss": greatest(previous_close - col("close"), lit(0.0)),
        "true_range": greatest("max", previous_close) - least("min", previous_close),
    }
    changes = candles.withColumns(
        {**metrics, "change": row_number().over(symbol_window()) - 1}
    ).where(col("change") > 0)
    cumulative_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    seeded = changes.withColumns(
        {
            name: when(
                col("change") == periods, avg(name).over(cumulative_window)
            ).otherwise(col(name))
            for name in metrics
        }
    )
    inputs = seeded.where(col("change") >= periods).select(
        "currency", "window_start", "close", *metrics
    )
    smoothed = with_emas(
        inputs,
        {f"mean_{name}": EmaSpec(itemgetter(name), 1 / periods) for name in metrics},
    )
    gain = col("mean_gain")
    loss = col("mean_loss")
    rsi = coalesce(100 * try_divide(gain, gain + loss), lit(50.0))
    return smoothed.select(
        "currency",
        "window_start",
        "close",
        rsi.alias("rsi"),
        col("mean_true_range").alias("atr"),
    )


def realized_volatility(candles: DataFrame) -> DataFrame:
    """Compute daily volatility per symbol from close-to-close returns and high-low ranges (Parkinson's estimator)."""
    with_date = candles.withColumn("trade_date", utc_date("window_start"))
    daily_window = Window.partitionBy("currency", "trade_date").orderBy("window_start")
    returns = with_date.withColumn(
        "log_return", ln(col("close") / lag("close").over(daily_window))
    )
    return returns.groupBy("currency", "trade_date").agg(
        count("*").alias("candles"),
        sqrt(F.sum(F.pow("log_return", 2))).alias("close_volatility"),
        sqrt(F.sum(F.pow(ln(col("max") / col("min")), 2)) / (4 * math.log(2))).alias(
            "range_volatility"
        ),
    )


def with_emas(df: DataFrame, ema_specs: Mapping[str, EmaSpec]) -> DataFrame:
    """Add EMA columns in the given order. ``df`` must already be partitioned by ``currency``.

    Spark window functions cannot express a recurrence. Each task streams its sorted rows through pandas
    in Arrow batches and carries the last row into the next batch, so a full series need not fit in memory.
    """

    def compute_emas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            is_same_symbol = (
                last_row is not None
                and last_row["currency"].iloc[0] == batch["currency"].iloc[0]
            )
            if is_same_symbol:
                batch = pd.concat([last_row, batch], ignore_index=True)
            for name, spec in ema_specs.items():
                values = spec.value(batch).copy()
                if is_same_symbol:
                    values.iloc[0] = last_row[name].iloc[0]
                per_symbol = values.groupby(batch["currency"], sort=False).ewm(
                    alpha=spec.weight, adjust=False
                )
                batch[name] = per_symbol.mean().droplevel(0)
            last_row = batch.tail(1)
            yield batch.iloc[int(is_same_symbol) :]

    ordered = df.sortWithinPartitions("currency", "window_start")
    # Pass timestamps as epoch microseconds because pandas timestamps overflow in the year 2262.
    ordered = ordered.withColumn("window_start", unix_micros("window_start"))
    schema = StructType(
        [*ordered.schema, *(StructField(name, DoubleType()) for name in ema_specs)]
    )
    return ordered.mapInPandas(compute_emas, schema).withColumn(
        "window_start", timestamp_micros("window_start")
    )
