"""Log returns between adjacent candles, and their correlation across symbols."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    lag,
    ln,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from wickwork.functions.times import HOUR
from wickwork.operators.candles import symbol_candles
from wickwork.operators.feed import watched
from wickwork.operators.indicators import symbol_window
from wickwork.session import materialize

MIN_SHARED_HOURS = 5


def with_returns(candles: DataFrame) -> DataFrame:
    """Add the close-to-close ``log_return``, which is null if the immediately preceding window has no candle."""
    is_adjacent = lag("window_end").over(symbol_window()) == col("window_start")
    return candles.withColumn(
        "log_return",
        when(is_adjacent, ln(col("close") / lag("close").over(symbol_window()))),
    )


def log_returns(trades: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Compute ``log_return`` per ``currency`` and ``window_start``, dropping rows where it is undefined."""
    return (
        with_returns(symbol_candles(trades, window_size))
        .select("currency", "window_start", "log_return")
        .dropna()
    )


def return_series(returns: DataFrame) -> DataFrame:
    """Collect ``at`` (epoch seconds) and ``log_return`` arrays per symbol. Their size is bounded by the time range."""
    point = struct(unix_seconds("window_start").alias("at"), "log_return")
    series = returns.groupBy("currency").agg(
        sort_array(collect_list(point)).alias("points")
    )
    return series.select("currency", "points.at", "points.log_return")


def watchlist_correlation(
    returns: DataFrame, watchlist: DataFrame, min_shared_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Compute the correlation and beta of every symbol against each watchlist symbol over their overlapping hours."""
    returns = materialize(returns, "returns")
    benchmarks = watched(returns, watchlist).withColumnsRenamed(
        {"currency": "watched", "log_return": "benchmark"}
    )
    # Materialize so that Spark has size statistics when deciding whether to use a broadcast join.
    benchmarks = materialize(benchmarks, "watched-returns")
    paired_returns = returns.join(benchmarks, "window_start").filter(
        col("currency") != col("watched")
    )
    moments = paired_returns.groupBy("watched", "currency").agg(
        count("*").alias("hours"),
        covar_pop("log_return", "benchmark").alias("covariance"),
        var_pop("log_return").alias("variance"),
        var_pop("benchmark").alias("benchmark_variance"),
        (
            (F.min("log_return") < F.max("log_return"))
            & (F.min("benchmark") < F.max("benchmark"))
        ).alias("both_vary"),
    )
    correlation = try_divide(
        "covariance", sqrt("variance") * sqrt("benchmark_variance")
    )
    return moments.filter((col("hours") >= min_shared_hours) & col("both_vary")).select(
        "watched",
        "currency",
        "hours",
        correlation.alias("correlation"),
        try_divide("covariance", "benchmark_variance").alias("beta"),
    )
