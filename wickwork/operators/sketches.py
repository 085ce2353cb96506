"""Approximate aggregates using mergeable sketches. Each task shuffles one small sketch per group, regardless of skew."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from wickwork.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    floor_time,
    millis_between,
    utc_date,
)
from wickwork.functions.validity import (
    has_plausible_time,
    has_symbol,
    is_valid_for_analytics,
)
from wickwork.operators.candles import WATERMARK_DELAY

# A quantile's rank error is at most 1 / accuracy of the group size.
PRICE_ACCURACY = 1_000
DELAY_ACCURACY = 5_000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# At this size, the frequent-items sketch has an error below 0.1% of the daily trade count.
MAX_TRACKED_SYMBOLS = 3_000
HEAVY_HITTER_SHARE = 0.015


def price_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate each symbol's daily 5th, 50th and 95th price percentiles, which are robust to spikes."""
    grouped = trades.filter(is_valid_for_analytics()).groupBy(
        "currency", utc_date("ts").alias("trade_date")
    )
    quantiles = _approx_quantiles(
        "price", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, PRICE_ACCURACY
    )
    return grouped.agg(count("*").alias("trades"), *quantiles)


def arrival_delays(
    trades: DataFrame, threshold: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute latency statistics per arrival hour, including the number of trades delayed beyond ``threshold``."""
    delays = trades.filter(has_plausible_time()).withColumn(
        "delay_ms", millis_between("ts", "arrived_at")
    )
    return delays.groupBy(floor_time("arrived_at", HOUR).alias("hour_start")).agg(
        count("*").alias("trades"),
        count_if(col("delay_ms") > threshold // timedelta(milliseconds=1)).alias(
            f"over_{int(threshold.total_seconds())}s"
        ),
        F.max("delay_ms").alias("max_ms"),
        *_approx_quantiles(
            "delay_ms", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}, DELAY_ACCURACY
        ),
    )


def hourly_sketches(records: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of record keys and values per topic and hour."""

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch ignores empty values.
        return hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), HLL_LG_CONFIG_K
        )

    return records.groupBy(
        "topic", floor_time("record_ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("stored_rows"),
        build_sketch("record_key").alias("key_sketch"),
        build_sketch("record_value").alias("value_sketch"),
    )


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct key and value counts by merging ``hourly_sketches`` output."""
    period_starts = {
        "hour": col("hour_start"),
        "day": floor_time("hour_start", DAY),
        "all": lit(EPOCH),
    }
    start_by_grain = create_map(
        *(
            part
            for grain, start in period_starts.items()
            for part in (lit(grain), start)
        )
    )
    periods = sketches.select(
        "*", explode(start_by_grain).alias("grain", "period_start")
    )
    return periods.groupBy("topic", "grain", "period_start").agg(
        F.sum("stored_rows").alias("stored_rows"),
        hll_sketch_estimate(hll_union_agg("key_sketch")).alias("distinct_keys"),
        hll_sketch_estimate(hll_union_agg("value_sketch")).alias("distinct_values"),
    )


def heavy_hitter_symbols(
    trades: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the symbols estimated to account for at least ``min_share`` of the trades on each arrival date."""
    # At most 1 / min_share symbols can reach the threshold.
    top_symbols = call_function(
        "approx_top_k",
        col("currency"),
        lit(int(1 / min_share) + 1),
        lit(MAX_TRACKED_SYMBOLS),
    )
    daily = trades.filter(has_symbol()).groupBy(
        utc_date("arrived_at").alias("arrival_date")
    )
    daily = daily.agg(top_symbols.alias("top"), count("*").alias("day_trades"))
    symbols = daily.select(
        "arrival_date",
        inline("top").alias("currency", "estimated_trades"),
        "day_trades",
    )
    return symbols.filter(col("estimated_trades") >= min_share * col("day_trades"))


def _approx_quantiles(
    column_name: str, quantiles: dict[str, float], accuracy: int
) -> list[Column]:
    """Return one column per quantile. Spark deduplicates identical aggregates, so the columns share one sketch."""
    estimates = percentile_approx(column_name, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
