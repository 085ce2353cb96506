"""Backtests of trading rules and risk estimates on historical candles, without look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    size,
    sort_array,
    struct,
)

from wickwork.operators.indicators import symbol_window

RULE_KEY = ("currency", "fast", "slow")
CROSSOVERS = ((5, 20), (10, 50), (50, 200))
TRANSACTION_COST = 0.0005

# The fast average must exceed the slow one by more than rounding error, or flat prices would trigger trades.
MIN_CROSSOVER_RATIO = 1.000000001


def round_trips(
    candles: DataFrame,
    rules: Sequence[tuple[int, int]] = CROSSOVERS,
    cost: float = TRANSACTION_COST,
) -> DataFrame:
    """Return the round trips from going long while the ``fast`` moving average of closes is above the ``slow`` one.

    Signal changes are filled at the next candle's open, and any open position is sold at the last close.
    ``growth`` is the round trip's equity multiplier, net of ``cost`` on both entry and exit.
    """

    def moving_average(period: int) -> Column:
        return avg("close").over(
            symbol_window().rowsBetween(1 - period, Window.currentRow)
        )

    def build_signal(fast: int, slow: int) -> Column:
        is_long = (row_number().over(symbol_window()) >= slow) & (
            moving_average(fast) > MIN_CROSSOVER_RATIO * moving_average(slow)
        )
        return struct(
            lit(fast).alias("fast"), lit(slow).alias("slow"), is_long.alias("is_long")
        )

    unbounded_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    signals = candles.select(
        "currency",
        "window_start",
        lead(_order_fill("open")).over(symbol_window()).alias("fill"),
        last(_order_fill("close")).over(unbounded_window).alias("closing"),
        array(*(build_signal(*rule) for rule in rules)).alias("stances"),
    ).select("currency", "window_start", "fill", "closing", inline("stances"))

    rule_window = Window.partitionBy(*RULE_KEY).orderBy("window_start")
    signals = signals.withColumn(
        "was_long", lag("is_long", default=False).over(rule_window)
    )
    orders = signals.filter(
        (col("is_long") != col("was_long")) & col("fill").isNotNull()
    )
    trips = orders.withColumn(
        "sale", coalesce(lead("fill").over(rule_window), "closing")
    ).filter("is_long")
    return trips.select(
        *RULE_KEY,
        col("fill.minute").alias("entry_minute"),
        col("fill.price").alias("entry_price"),
        col("sale.minute").alias("exit_minute"),
        col("sale.price").alias("exit_price"),
        (col("sale.price") / col("fill.price") * (1 - cost) ** 2).alias("growth"),
    )


def summarize_backtests(
    candles: DataFrame, trips: DataFrame, rules: Sequence[tuple[int, int]] = CROSSOVERS
) -> DataFrame:
    """Summarize ``trips`` per symbol and rule against a cost-free buy-and-hold benchmark, with initial equity of 1."""
    hold_equity = max_by("close", "window_start") / min_by("open", "window_start")
    rule_array = array(
        *(
            struct(lit(fast).alias("fast"), lit(slow).alias("slow"))
            for fast, slow in rules
        )
    )
    benchmark = (
        candles.groupBy("currency")
        .agg(hold_equity.alias("hold_equity"))
        .select("*", inline(rule_array))
    )
    trip_stats = trips.groupBy(*RULE_KEY).agg(
        count("*").alias("round_trips"),
        count_if(col("growth") > 1).alias("winners"),
        product("growth").alias("final_equity"),
    )
    results = benchmark.join(trip_stats, list(RULE_KEY), "left").fillna(
        {"round_trips": 0, "winners": 0, "final_equity": 1.0}
    )
    return results.select(
        *RULE_KEY, "round_trips", "winners", "final_equity", "hold_equity"
    )


def value_at_risk(
    candles: DataFrame,
    lookback: int = 250,
    min_history: int = 20,
    tail_percent: int = 1,
) -> DataFrame:
    """Compute each candle's loss, historical value at risk and expected shortfall.

    The estimates use up to ``lookback`` earlier losses. The tail is the worst ``tail_percent`` of those, rounded up
    to a whole number of observations.
    """
    losses = candles.withColumn(
        "loss", 1 - col("close") / lag("close").over(symbol_window())
    )
    with_history = losses.withColumn(
        "earlier", collect_list("loss").over(symbol_window().rowsBetween(-lookback, -1))
    )
    with_history = with_history.withColumn("history", size("earlier")).filter(
        col("history") >= min_history
    )
    tail_size = ceil(col("history") * tail_percent / 100).cast("int")
    tails = with_history.withColumn(
        "tail", F.slice(sort_array("earlier", asc=False), 1, tail_size)
    )
    var_threshold = element_at("tail", -1)
    return tails.select(
        "currency",
        "window_start",
        "loss",
        "history",
        var_threshold.alias("value_at_risk"),
        (
            aggregate("tail", lit(0.0), lambda total, loss: total + loss) / tail_size
        ).alias("expected_shortfall"),
        (col("loss") > var_threshold).alias("breached"),
    )


def _order_fill(price_column: str) -> Column:
    return struct(col("window_start").alias("minute"), col(price_column).alias("price"))
