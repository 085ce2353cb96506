"""Trade-level price path analytics per symbol, ordered by ``(ts, trade_id)``.

To avoid sending all of a symbol's trades to one task, these operators either use ``RowOrder`` or
pre-aggregate to one row per timestamp and then partition by a short time bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wickwork.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from wickwork.functions.validity import volume_or_zero, is_valid_for_analytics
from wickwork.operators.candles import SYMBOL_KEY, TRADE_ORDER, per_timestamp_candles
from wickwork.operators.ordered import SLICE, RowOrder, preceding_max
from wickwork.session import materialize

MAX_HOLD = timedelta(seconds=300)
MAX_QUOTE_AGE = timedelta(seconds=60)
SPIKE_RADIUS = 5
SPIKE_MIN_NEIGHBOURS = 4
NORMAL_RATIO_RANGE = (0.95, 1.05)


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time its price first recovers to the prior peak.

    Each trade at or above the running maximum starts an episode, which ends at the next such trade.
    A trough and its recovery belong to the same episode, so a single pass finds both.
    """
    trades = trades.filter(is_valid_for_analytics())
    # On price ties, the maximum episode key is the latest trade and the maximum peak key is the earliest.
    episode_key = struct("price", "ts", "trade_id")
    peak_key = struct("price", (-unix_micros("ts")).alias("earliness"))
    row_order = RowOrder.fit(trades, SYMBOL_KEY, TRADE_ORDER)
    running_highs = row_order.scan(
        trades, opener=preceding_max(episode_key), peak=preceding_max(peak_key)
    )

    # A symbol's first trade has no preceding rows, so it is its own peak and belongs to the episode it starts.
    episode_id = coalesce("opener.trade_id", "trade_id").alias("episode")
    peak = coalesce("peak", peak_key)
    ratio = least(col("price") / peak["price"], lit(1.0))
    drawdown = struct(
        ratio.alias("trough_ratio"),
        col("ts").alias("trough_at"),
        "trade_id",
        col("price").alias("trough_price"),
        peak["price"].alias("peak_price"),
        timestamp_micros(-peak["earliness"]).alias("peak_at"),
    )
    recovery_ts = when(col("price") >= col("peak.price"), col("ts"))
    episodes = running_highs.groupBy(*SYMBOL_KEY, episode_id).agg(
        F.min(drawdown).alias("fall"), F.min(recovery_ts).alias("recovered_at")
    )
    max_drawdowns = episodes.groupBy(*SYMBOL_KEY).agg(
        F.min(struct("fall", "recovered_at")).alias("deepest")
    )
    return max_drawdowns.select(
        *SYMBOL_KEY, "deepest.fall.*", "deepest.recovered_at"
    ).select(
        *SYMBOL_KEY,
        "peak_at",
        "peak_price",
        "trough_at",
        "trough_price",
        "trough_ratio",
        "recovered_at",
    )


def time_weighted_price(trades: DataFrame, max_hold: timedelta = MAX_HOLD) -> DataFrame:
    """Compute hourly TWAP per symbol, weighting each price by its duration, capped at ``max_hold`` (at most an hour).

    A price that may extend into the next hour is duplicated there, so each hour can be computed independently.
    """
    prices = per_timestamp_candles(
        trades.filter(is_valid_for_analytics()), SYMBOL_KEY
    ).select(*SYMBOL_KEY, "ts", "close")
    hour_starts = array_distinct(
        array(floor_time("ts", HOUR), floor_time(shift_time("ts", max_hold), HOUR))
    )
    bucketed = prices.withColumn("hour_start", explode(hour_starts))
    next_trade_ts = lead("ts").over(
        Window.partitionBy(*SYMBOL_KEY, "hour_start").orderBy("ts")
    )
    valid_until = least(
        next_trade_ts, shift_time("ts", max_hold), shift_time("hour_start", HOUR)
    )
    durations = bucketed.withColumn(
        "held", micros_between(greatest("ts", "hour_start"), valid_until)
    ).filter(col("held") > 0)
    return durations.groupBy(*SYMBOL_KEY, "hour_start").agg(
        (F.sum("held") / 1e6).alias("covered_seconds"),
        (F.sum(col("close") * col("held")) / F.sum("held")).alias("twap"),
    )


def order_flow(trades: DataFrame) -> DataFrame:
    """Aggregate hourly buys and sells using the tick rule, which classifies a trade by the last price change.

    Trades are classified within segments keyed by symbol, slice and hour. Only the leading run at a segment's
    opening price cannot be classified locally; it is resolved afterwards by a window over segment summaries.
    """
    trades = trades.filter(is_valid_for_analytics()).withColumn(
        "hour_start", floor_time("ts", HOUR)
    )
    segment_keys = (*SYMBOL_KEY, SLICE, "hour_start")
    segment_window = Window.partitionBy(*segment_keys).orderBy(*TRADE_ORDER)
    classified = (
        RowOrder.fit(trades, SYMBOL_KEY, TRADE_ORDER)
        .sliced(trades)
        .withColumns(
            {
                "place": row_number().over(segment_window),
                "uptick": _is_uptick(lag("price").over(segment_window), col("price")),
            }
        )
    )
    classified = classified.withColumn(
        "is_buy", _last_non_null("uptick", segment_window, Window.currentRow)
    )
    side_conditions = {
        "buy": col("is_buy"),
        "sell": ~col("is_buy"),
        "opening": col("is_buy").isNull(),
    }
    segments = classified.groupBy(*segment_keys).agg(
        *(
            count_if(condition).alias(f"{side}_trades")
            for side, condition in side_conditions.items()
        ),
        *(
            F.sum(_value_or_zero(condition, volume_or_zero())).alias(f"{side}_volume")
            for side, condition in side_conditions.items()
        ),
        min_by("price", "place").alias("open"),
        max_by("price", "place").alias("close"),
        max_by("is_buy", "place").alias("closes_as_buy"),
    )

    symbol_window = Window.partitionBy(*SYMBOL_KEY).orderBy(SLICE, "hour_start")
    resolved = segments.withColumn(
        "seam", _is_uptick(lag("close").over(symbol_window), col("open"))
    )
    resolved = resolved.withColumn("last_tick", coalesce("closes_as_buy", "seam"))
    resolved = resolved.withColumn(
        "opens_as_buy", coalesce("seam", _last_non_null("last_tick", symbol_window, -1))
    )
    opening_conditions = {"buy": col("opens_as_buy"), "sell": ~col("opens_as_buy")}

    def sum_side(side: str, measure: str) -> Column:
        return F.sum(
            col(f"{side}_{measure}")
            + _value_or_zero(opening_conditions[side], col(f"opening_{measure}"))
        )

    return resolved.groupBy(*SYMBOL_KEY, "hour_start").agg(
        sum_side("buy", "trades").alias("buys"),
        sum_side("sell", "trades").alias("sells"),
        F.sum(
            _value_or_zero(col("opens_as_buy").isNull(), col("opening_trades"))
        ).alias("unclassified"),
        sum_side("buy", "volume").alias("buy_volume"),
        sum_side("sell", "volume").alias("sell_volume"),
    )


def detect_price_spikes(
    trades: DataFrame,
    radius: int = SPIKE_RADIUS,
    normal_range: tuple[float, float] = NORMAL_RATIO_RANGE,
) -> DataFrame:
    """Return trades whose price ratio to the median of up to ``radius`` trades on each side is outside ``normal_range``."""
    trades = trades.filter(is_valid_for_analytics()).select(
        *SYMBOL_KEY, *TRADE_ORDER, "price"
    )
    offsets = {
        f"neighbour_{offset + radius}": offset
        for offset in range(-radius, radius + 1)
        if offset
    }
    neighbour_prices = RowOrder.fit(trades, SYMBOL_KEY, TRADE_ORDER).with_neighbours(
        trades,
        radius,
        lambda window: {
            name: lag("price", offset).over(window) for name, offset in offsets.items()
        },
    )
    # The neighbours' min and max bound the median, so pre-filter on them to avoid computing it for every trade.
    price, (min_ratio, max_ratio) = col("price"), normal_range
    candidates = neighbour_prices.filter(
        (price / least(*offsets) > max_ratio) | (price / greatest(*offsets) < min_ratio)
    )
    candidates = candidates.withColumn(
        "around", sort_array(array_compact(array(*offsets)))
    )

    neighbour_count = size("around")
    median = (
        get("around", shiftright(neighbour_count - 1, 1))
        + get("around", shiftright(neighbour_count, 1))
    ) / 2
    scored = candidates.withColumn("median_price", median).withColumn(
        "ratio", price / col("median_price")
    )
    spikes = scored.filter(
        when(
            neighbour_count >= SPIKE_MIN_NEIGHBOURS,
            ~col("ratio").between(min_ratio, max_ratio),
        )
    )
    return spikes.select(
        "trade_id", *SYMBOL_KEY, "ts", "price", "median_price", "ratio"
    )


def cross_venue_spread(
    trades: DataFrame, max_age: timedelta = MAX_QUOTE_AGE
) -> DataFrame:
    """Aggregate by hour the ratios of trade prices to the same instrument's latest price on each other venue.

    This is an as-of join that avoids a trade-level self-join. Trades are pre-aggregated by symbol and
    timestamp. Each aggregate is joined once to every venue that quoted its instrument in the same or
    previous time bucket, and a window forward-fills that venue's latest price.
    """
    ticks = materialize(
        _venue_ticks(trades).withColumn("slot", floor_time("ts", max_age)),
        "venue-ticks",
    )
    quote = struct("ts", "close")
    shifted_ticks = ticks.withColumns(
        {"slot": shift_time("slot", max_age), "carried": quote}
    )
    venues = (
        ticks.unionByName(shifted_ticks, allowMissingColumns=True)
        .groupBy("instrument", "slot", col("venue").alias("other_venue"))
        .agg(F.max("carried").alias("carried"))
    )

    is_same_venue = col("venue") == col("other_venue")
    as_of_window = Window.partitionBy("instrument", "slot", "other_venue").orderBy("ts")
    latest_quote = coalesce(
        F.max(when(is_same_venue, quote)).over(as_of_window), "carried"
    )
    joined = ticks.join(venues, ["instrument", "slot"]).withColumn(
        "other", latest_quote
    )
    matches = joined.filter(
        ~is_same_venue & (micros_between("other.ts", "ts") <= to_micros(max_age))
    )
    other_price = col("other.close")
    return matches.groupBy(
        "instrument", "venue", "other_venue", floor_time("ts", HOUR).alias("hour_start")
    ).agg(
        F.sum("trades").alias("matches"),
        (F.sum(col("price_sum") / other_price) / F.sum("trades")).alias("mean_ratio"),
        F.min(col("min") / other_price).alias("min_ratio"),
        F.max(col("max") / other_price).alias("max_ratio"),
    )


def _venue_ticks(trades: DataFrame) -> DataFrame:
    """Aggregate trades by symbol and timestamp, for symbols in ``venue:instrument`` format."""
    venue_trades = trades.filter(
        is_valid_for_analytics() & col("currency").contains(":")
    )
    ticks = venue_trades.groupBy(*SYMBOL_KEY, "ts").agg(
        count("*").alias("trades"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        max_by("price", "trade_id").alias("close"),
    )
    symbol_parts = split("currency", ":", 2)
    return ticks.withColumns(
        {"venue": symbol_parts[0], "instrument": symbol_parts[1]}
    ).drop("currency")


def _is_uptick(previous_price: Column, price: Column) -> Column:
    """Return true for an uptick, false for a downtick and null for an unchanged price."""
    return when(price != previous_price, price > previous_price)


def _last_non_null(name: str, window: WindowSpec, frame_end: int) -> Column:
    return last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _value_or_zero(condition: Column, value: Column) -> Column:
    return when(condition, value).otherwise(0)
