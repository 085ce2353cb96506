"""Validation and cleaning of landed trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)

from wickwork.functions import validity
from wickwork.functions.times import shift_time, utc_date
from wickwork.operators.candles import WATERMARK_DELAY


def violations() -> dict[str, Column]:
    """Return the violation condition for each data quality rule. A trade may violate several rules."""
    return {
        "no_ts": col("ts").isNull(),
        "epoch_ts": ~validity.is_after_epoch(),
        "future_ts": validity.is_future_dated(),
        "late": validity.is_after_epoch()
        & (shift_time("ts", WATERMARK_DELAY) < col("arrived_at")),
        "no_price": validity.fails(validity.has_price()),
        "nonpositive_price": validity.has_price() & (col("price") <= 0),
        "no_symbol": validity.fails(col("currency") != ""),
        "bad_volume": validity.fails(validity.has_volume()),
    }


def quality_report(trades: DataFrame) -> DataFrame:
    """Count violations per arrival date and rule, evaluating all rules in a single pass."""
    rule_metrics = [
        struct(
            lit(rule).alias("rule"),
            count_if(is_violated).alias("violations"),
            F.min(when(is_violated, col("trade_id"))).alias("first_trade_id"),
        )
        for rule, is_violated in violations().items()
    ]
    daily_stats = trades.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("trades"), array(*rule_metrics).alias("tallies")
    )
    return daily_stats.select("arrival_date", "trades", inline("tallies")).select(
        "arrival_date", "rule", "violations", "trades", "first_trade_id"
    )


def invalid_trades(trades: DataFrame) -> DataFrame:
    """Return the trades rejected by ``clean_trades``, with the first violated rule as ``reason``."""
    return trades.withColumn("reason", _first_violation()).dropna(subset="reason")


def clean_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate valid trades, keeping the lowest ``trade_id`` and a ``copies`` count. Late trades are still valid."""
    grouped = trades.filter(_first_violation().isNull()).groupBy(
        "currency", "ts", "price", "volume"
    )
    deduplicated = grouped.agg(
        F.min("trade_id").alias("trade_id"), count("*").alias("copies")
    )
    return deduplicated.select(
        "trade_id",
        utc_date("ts").alias("trade_date"),
        "ts",
        "price",
        "currency",
        "volume",
        "copies",
    )


def find_symbol_variants(trades: DataFrame) -> DataFrame:
    """Find symbols that differ from a more frequently traded one only in case, padding or Unicode form."""
    symbols = (
        trades.filter(validity.has_symbol())
        .groupBy("currency")
        .agg(count("*").alias("trades"))
    )
    symbols = symbols.withColumn("folded", collate(trim("currency"), "UNICODE_CI"))
    most_traded = F.min(struct((-col("trades")).alias("rank"), "currency"))
    canonical_symbols = symbols.groupBy("folded").agg(
        most_traded["currency"].alias("usual_spelling"),
        F.max("trades").alias("usual_trades"),
    )
    variants = symbols.join(canonical_symbols, "folded").filter(
        col("currency") != col("usual_spelling")
    )
    return variants.select("currency", "trades", "usual_spelling", "usual_trades")


def float_precision_loss(trades: DataFrame) -> DataFrame:
    """Report per symbol how many distinct prices a cast to 32-bit float loses, and the maximum rounding error."""
    prices = (
        trades.filter(validity.is_valid_for_analytics())
        .select("currency", "price")
        .distinct()
    )
    float_price = col("price").cast("float")
    float_stats = prices.groupBy("currency", float_price.alias("narrowed")).agg(
        count("*").alias("prices"),
        F.max(F.abs(float_price - col("price"))).alias("max_error"),
    )
    return float_stats.groupBy("currency").agg(
        F.sum("prices").alias("prices"),
        (F.sum("prices") - count("*")).alias("prices_lost"),
        F.max("max_error").alias("max_error"),
    )


def _first_violation() -> Column:
    return coalesce(
        *(
            when(is_violated, rule)
            for rule, is_violated in violations().items()
            if rule != "late"
        )
    )
