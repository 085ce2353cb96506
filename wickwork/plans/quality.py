"""Data quality jobs covering the validity, timeliness and distribution of landed trades."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.times import utc_date
from wickwork.operators import lateness, quality, sketches
from wickwork.sinks.tables import replace_partitions
from wickwork.sources.tables import read_table
from wickwork.workspace import Workspace


def trades_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each validation rule per arrival date."""
    return quality.quality_report(read_table(spark, data_dir, "trades"))


def trades_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated valid trades partitioned by date, and quarantine invalid trades with a reason."""
    trades = read_table(spark, data_dir, "trades")
    workspace = Workspace.open(spark, out_dir, "clean-trades")
    invalid_trades = quality.invalid_trades(trades).withColumn(
        "arrival_date", utc_date("arrived_at")
    )
    replace_partitions(invalid_trades, workspace.path("quarantine"), ["arrival_date"])
    clean_trades = quality.clean_trades(trades)
    replace_partitions(clean_trades, workspace.path("clean_trades"), ["trade_date"])
    return workspace.read("clean_trades", clean_trades.schema)


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol spelling variants. Jobs match symbols exactly, so each variant produces separate candles."""
    return quality.find_symbol_variants(read_table(spark, data_dir, "trades"))


def float_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols need double precision, as the candle stream's 32-bit default merges distinct prices."""
    return quality.float_precision_loss(read_table(spark, data_dir, "trades"))


def late_trades_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trade that arrived behind the 10-second watermark, and whether its window had closed."""
    return lateness.late_trades(read_table(spark, data_dir, "trades"))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades and candles that would be dropped for each candidate watermark delay."""
    return lateness.delay_tradeoff(read_table(spark, data_dir, "trades"))


def candles_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaming candles that would be incorrect or missing due to late trades, with their corrected values."""
    return lateness.late_revisions(read_table(spark, data_dir, "trades"))


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles, to monitor feed latency against the watermark delay."""
    return sketches.arrival_delays(read_table(spark, data_dir, "trades"))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily median price and a price range that is robust to outliers."""
    return sketches.price_quantiles(read_table(spark, data_dir, "trades"))


def heavy_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter symbols, to plan for hot keys."""
    return sketches.heavy_hitter_symbols(read_table(spark, data_dir, "trades"))
