"""Per-symbol anomaly scoring for candles.

A baseline holds the median and a robust spread of each feature, so outliers cannot mask themselves
by inflating the spread. Each symbol is scored against a weighted average of its own baseline and the
market baseline, with the symbol's weight increasing with its candle count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from wickwork.operators.returns import with_returns

# Lower bound on each feature's spread. Without it, any change in a constant feature would have an infinite z-score.
MIN_SPREADS = {
    "log_return": 1e-4,
    "log_range": 1e-4,
    "log_volume": 0.25,
    "log_trades": 0.5,
}
FEATURES = tuple(MIN_SPREADS)

# Weight of the market baseline, as an equivalent number of the symbol's own candles.
MARKET_PRIOR_CANDLES = 10
ANOMALY_THRESHOLD = 6.0
PERCENTILE_ACCURACY = 2_000

# The 5% and 95% quantiles of a normal distribution are this many standard deviations apart.
NORMAL_90_WIDTH = 3.29


def candle_features(candles: DataFrame) -> DataFrame:
    """Compute log-scaled return, range, volume and trade count features.

    The return is measured from the previous close, or from the candle's own open after a gap.
    """
    return with_returns(candles).select(
        "currency",
        "window_start",
        coalesce("log_return", ln(col("close") / col("open"))).alias("log_return"),
        ln(col("max") / col("min")).alias("log_range"),
        log1p("volume").alias("log_volume"),
        ln("trades").alias("log_trades"),
    )


def fit_baselines(features: DataFrame) -> DataFrame:
    """Fit a baseline per symbol with its ``candles`` count, plus a market baseline with a null ``currency``."""

    def compute_robust_stats(name: str) -> Column:
        quantiles = percentile_approx(name, [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
        spread = greatest(
            (quantiles[2] - quantiles[0]) / NORMAL_90_WIDTH, lit(MIN_SPREADS[name])
        )
        return struct(quantiles[1].alias("median"), spread.alias("spread")).alias(name)

    baseline = struct(*map(compute_robust_stats, FEATURES)).alias("normal")
    return features.rollup("currency").agg(count("*").alias("candles"), baseline)


def score(
    features: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute a robust z-score for each feature, and their Euclidean norm as the ``score``.

    ``own_weight`` is the weight of the symbol's own baseline, or 0 if it has none. Scores are null if no baseline
    is available at all.
    """
    market_baseline = (
        baselines.filter(col("currency").isNull()).select("normal").scalar()
    )
    own_weight = coalesce(
        col("candles") / (col("candles") + MARKET_PRIOR_CANDLES), lit(0.0)
    )
    joined = features.join(baselines, "currency", "left").withColumns(
        {"market": market_baseline, "own_weight": own_weight}
    )

    z_scores = {name.removeprefix("log_"): _robust_z_score(name) for name in FEATURES}
    anomaly_score = sqrt(sum(z * z for z in z_scores.values()))
    magnitudes = (
        struct(F.abs(z).alias("size"), lit(name).alias("name"))
        for name, z in z_scores.items()
    )
    return joined.select(
        "currency",
        "window_start",
        *(z.alias(f"{name}_z") for name, z in z_scores.items()),
        anomaly_score.alias("score"),
        when(anomaly_score.isNotNull(), greatest(*magnitudes)["name"]).alias(
            "top_feature"
        ),
        (anomaly_score >= threshold).alias("is_unusual"),
        col("normal").isNotNull().alias("own_baseline"),
        "own_weight",
    )


def _robust_z_score(feature: str) -> Column:
    def shrink_to_market(statistic: str) -> Column:
        symbol_stat, market_stat = (
            col(baseline)[feature][statistic] for baseline in ("normal", "market")
        )
        return market_stat + coalesce(
            col("own_weight") * (symbol_stat - market_stat), lit(0.0)
        )

    return (col(feature) - shrink_to_market("median")) / shrink_to_market("spread")
