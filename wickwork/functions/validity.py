"""Validation rules for ingested trades. Jobs combine the rules they need."""

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from wickwork.functions.times import EPOCH, shift_time

# How far a trade's event time may be ahead of its arrival time before it counts as future-dated.
MAX_CLOCK_SKEW = timedelta(seconds=60)


def is_finite(column_name: str) -> Column:
    """Check for a finite value. Spark sorts NaN above infinity, so two bounds suffice; both push down to Parquet."""
    return (col(column_name) > -math.inf) & (col(column_name) < math.inf)


def finite_or_null(column_name: str) -> Column:
    return when(is_finite(column_name), col(column_name))


def has_symbol() -> Column:
    return col("currency").isNotNull()


def has_price() -> Column:
    return is_finite("price")


def has_positive_price() -> Column:
    return (col("price") > 0) & (col("price") < math.inf)


def has_volume() -> Column:
    return (col("volume") >= 0) & (col("volume") < math.inf)


def volume_or_zero() -> Column:
    """Return the volume, or 0 where it is null, negative or not finite."""
    return when(has_volume(), col("volume")).otherwise(0.0)


def is_after_epoch() -> Column:
    """Check that ``ts`` is after the epoch, which ingest uses as the sentinel for a missing timestamp."""
    return col("ts") > lit(EPOCH)


def is_future_dated() -> Column:
    return col("ts") > shift_time("arrived_at", MAX_CLOCK_SKEW)


def has_plausible_time() -> Column:
    """Check that ``ts`` is safe for a watermark, which one future-dated trade would advance for every symbol."""
    return is_after_epoch() & ~is_future_dated()


def is_valid_for_candles() -> Column:
    """Check that a trade has the timestamp, symbol and finite price required for per-symbol candles."""
    return col("ts").isNotNull() & has_symbol() & has_price()


def is_valid_for_analytics() -> Column:
    """Check that a trade is valid for analytics that divide prices or take their logarithm."""
    return col("ts").isNotNull() & has_symbol() & has_positive_price()


def fails(rule: Column) -> Column:
    """Return the null-safe negation of ``rule``: true where it is false or null."""
    return ~coalesce(rule, lit(False))


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule that a row fails, or null if it passes them all."""
    return coalesce(*(when(fails(rule), name) for name, rule in rules.items()))
