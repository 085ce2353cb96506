"""Detect classic candlestick patterns and measure the price change that follows them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    when,
)

from wickwork.operators.indicators import symbol_window


def pattern_rules() -> dict[str, Column]:
    """Return each pattern's condition on the current and previous candle. The body spans open to close."""
    body_top = greatest("open", "close")
    body_bottom = least("open", "close")
    body = body_top - body_bottom
    upper_wick = col("max") - body_top
    lower_wick = body_bottom - col("min")
    is_bullish = col("close") > col("open")
    is_bearish = col("close") < col("open")

    def get_previous(value: Column) -> Column:
        return lag(value).over(symbol_window())

    is_engulfing = (get_previous(body_top) < body_top) & (
        get_previous(body_bottom) > body_bottom
    )
    return {
        "doji": (col("max") > col("min")) & (10 * body <= col("max") - col("min")),
        "hammer": (body > 0) & (lower_wick >= 2 * body) & (upper_wick <= body),
        "shooting_star": (body > 0) & (upper_wick >= 2 * body) & (lower_wick <= body),
        "bullish_engulfing": is_bullish & get_previous(is_bearish) & is_engulfing,
        "bearish_engulfing": is_bearish & get_previous(is_bullish) & is_engulfing,
    }


def pattern_outcomes(candles: DataFrame, horizon: int = 5) -> DataFrame:
    """Return one row per pattern match. ``forward_ratio`` is the close ``horizon`` candles later over this close."""
    matched_patterns = array(
        *(when(rule, name) for name, rule in pattern_rules().items())
    )
    forward_ratio = lead("close", horizon).over(symbol_window()) / col("close")
    classified = candles.withColumns(
        {"patterns": matched_patterns, "forward_ratio": forward_ratio}
    )
    pattern = explode(array_compact("patterns")).alias("pattern")
    return classified.select(
        "currency", "window_start", pattern, "close", "forward_ratio"
    )
