"""A geometric market index, weighted by the previous day's turnover and chain-linked across days.

The log of the index is a weighted sum, so each member's log return can be accumulated as it occurs. This avoids
forward-filling prices for minutes in which a symbol has no trades.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, exp, lag, ln, max_by

from wickwork.functions.times import MINUTE, utc_date
from wickwork.functions.validity import (
    volume_or_zero,
    has_plausible_time,
    has_positive_price,
)
from wickwork.operators.candles import SYMBOL_KEY, ohlc

BASE_LEVEL = 100.0


def turnover_minutes(trades: DataFrame) -> DataFrame:
    """Compute ``close`` and ``turnover`` per symbol and minute from trades with a valid symbol, price and time."""
    valid_trades = trades.filter(
        (col("currency") != "") & has_positive_price() & has_plausible_time()
    )
    candles = ohlc(
        valid_trades.withColumn("volume", col("price") * volume_or_zero()),
        MINUTE,
        SYMBOL_KEY,
    )
    index_date = utc_date("window_start").alias("index_date")
    return candles.select(
        "currency", index_date, "window_start", "close", col("volume").alias("turnover")
    )


def index_members(minute_candles: DataFrame) -> DataFrame:
    """Return each date's symbols with prior-day turnover, their turnover share and the prior close as ``base``."""
    daily_stats = minute_candles.groupBy(
        "currency", date_add("index_date", 1).alias("index_date")
    ).agg(
        F.sum("turnover").alias("turnover"),
        max_by("close", "window_start").alias("base"),
    )
    daily_stats = daily_stats.filter(col("turnover") > 0)
    totals = daily_stats.groupBy("index_date").agg(
        F.sum("turnover").alias("total"), count("*").alias("members")
    )
    weight = (col("turnover") / col("total")).alias("weight")
    return daily_stats.join(totals, "index_date").select(
        "index_date", "currency", weight, "base", "members"
    )


def index_levels(minute_candles: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the index level and its ratio to the start-of-day level for each minute in which a member trades."""
    symbol_day_window = Window.partitionBy("currency", "index_date").orderBy(
        "window_start"
    )
    weighted_return = col("weight") * (
        ln("close") - ln(coalesce(lag("close").over(symbol_day_window), "base"))
    )
    member_returns = minute_candles.join(
        members, ["currency", "index_date"]
    ).withColumn("change", weighted_return)
    index_returns = member_returns.groupBy("index_date", "window_start", "members").agg(
        F.sum("change").alias("change")
    )
    # These windows hold one row per minute, regardless of the number of symbols and trades.
    intraday_return = F.sum("change").over(
        Window.partitionBy("index_date").orderBy("window_start")
    )
    cumulative_return = F.sum("change").over(Window.orderBy("window_start"))
    level = BASE_LEVEL * exp(cumulative_return)
    return index_returns.select(
        "window_start",
        "members",
        exp(intraday_return).alias("day_ratio"),
        level.alias("level"),
    )
