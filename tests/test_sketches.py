"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, when

from tests.support import at, run_duckdb_query, rows
from wickwork.operators import sketches
from wickwork.plans import audits, common_sql, quality


def assert_quantiles(estimates, quantiles, sorted_values, tolerance):
    rank_error = tolerance * len(sorted_values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - rank_error
            <= quantile * len(sorted_values)
            <= max_rank + rank_error
        )


def test_price_quantiles(spark, data_dir):
    sql = f"SELECT currency, ts::DATE, list(price ORDER BY price) FROM ({common_sql.POSITIVE_PRICE_TRADES}) GROUP BY ALL"
    exact = rows(run_duckdb_query(data_dir, sql))
    for row, (*group, prices) in zip(
        rows(quality.price_quantiles_approx(spark, data_dir)), exact, strict=True
    ):
        assert row[:3] == (*group, len(prices))
        assert_quantiles(row[3:], (0.05, 0.5, 0.95), prices, 0.01)


def test_arrival_delays(spark, data_dir):
    hour = common_sql.floor_time("arrived_at", 3600)
    delay = common_sql.millis_between("ts", "arrived_at")
    sql = f"SELECT {hour}, list_sort(list({delay})) FROM trades WHERE {common_sql.VALID_TIME_PREDICATE} GROUP BY 1"
    exact = rows(run_duckdb_query(data_dir, sql))
    for row, (start, delays) in zip(
        rows(quality.arrival_delay_quantiles_approx(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert row[:4] == (
            start,
            len(delays),
            sum(delay > 10_000 for delay in delays),
            delays[-1],
        )
        assert_quantiles(row[4:], (0.5, 0.9, 0.99), delays, 0.002)


def test_quantiles_stay_within_tolerance_after_merging_many_sketches(spark):
    count = 300_000
    delays = spark.range(0, count, 1, 24).select(
        (col("id") * 7919 % count).alias("ms"), lit(at(1000)).alias("arrived_at")
    )
    trades = delays.withColumn(
        "ts", timestamp_millis(unix_millis("arrived_at") - col("ms"))
    )
    assert_quantiles(
        rows(sketches.arrival_delays(trades))[0][4:],
        (0.5, 0.9, 0.99),
        range(count),
        0.002,
    )


def test_distinct_keys_and_values(spark, data_dir):
    periods = {
        "hour": common_sql.floor_time("record_ts", 3600),
        "day": common_sql.floor_time("record_ts", 86_400),
        "all": "to_timestamp(0)",
    }
    exact_sql = " UNION ALL ".join(
        f"""SELECT topic, '{grain}', {start}, count(*), count(DISTINCT record_key), count(DISTINCT record_value)
            FROM topic_records GROUP BY ALL"""
        for grain, start in periods.items()
    )
    estimates = rows(audits.distinct_messages_approx(spark, data_dir))
    for row, expected in zip(
        estimates, rows(run_duckdb_query(data_dir, exact_sql)), strict=True
    ):
        assert row[:4] == expected[:4]
        assert all(
            abs(approx - count) <= (count and max(3, 0.05 * count))
            for approx, count in zip(row[4:], expected[4:])
        )


def assert_heavy_hitters(result, exact_counts):
    estimates = {
        (day, symbol): (estimate, total) for day, symbol, estimate, total in result
    }
    assert len(estimates) == len(result) > 0
    for day, symbol, count, total in exact_counts:
        if (day, symbol) in estimates:
            assert count >= 0.01 * total and estimates[day, symbol][1] == total
            assert abs(estimates[day, symbol][0] - count) <= 0.005 * total + 1
        else:
            assert count < 0.02 * total


def test_heavy_hitter_symbols(spark, data_dir):
    sql = """SELECT arrived_at::DATE AS day, currency, count(*), (sum(count(*)) OVER (PARTITION BY day))::BIGINT
                FROM trades WHERE currency IS NOT NULL GROUP BY 1, 2"""
    assert_heavy_hitters(
        rows(quality.heavy_symbols_approx(spark, data_dir)),
        rows(run_duckdb_query(data_dir, sql)),
    )


def test_heavy_hitter_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    symbol = when(row_id % 50 == 0, "two percent").when(
        row_id < 3900, "under one percent"
    )
    symbol = symbol.otherwise(row_id.cast("string"))
    trades = spark.range(0, 400_000, 1, 8).select(
        symbol.alias("currency"), lit(at(0)).alias("arrived_at")
    )
    result = rows(sketches.heavy_hitter_symbols(trades))
    assert len(result) == 1
    assert_heavy_hitters(result, [(at(0).date(), "two percent", 8000, 400_000)])
