import math
from datetime import timedelta
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, append_to_table, rows, table, trade
from wickwork.operators.candles import PRICE_COLUMNS, SYMBOL_KEY, ohlc, roll_up
from wickwork.plans import candles as jobs
from wickwork.plans.quality import trades_clean_table

CANDLE_COLUMNS = ("currency", "window_start", *PRICE_COLUMNS, "trades")


def test_ohlc_handles_ties_window_boundaries_and_missing_prices(spark):
    trades = [
        trade(2, 0, 12),
        trade(1, 0, 10),
        trade(5, 4, 11),
        trade(4, 4, 9),
        trade(9, 2, 15),
        trade(6, 5, 131072.01),
    ]
    trades += [
        trade(7, 4, math.nan),
        (8, at(4), None, "A", 1.0, at(4)),
        (10, None, 1.0, "A", 1.0, at(0)),
    ]
    assert rows(
        ohlc(table(spark, "trades", trades)),
        "window_start",
        "window_end",
        *PRICE_COLUMNS,
        "open_time",
    ) == [
        (at(0), at(5), 10.0, 11.0, 15.0, 9.0, at(0)),
        (at(5), at(10), 131072.01, 131072.01, 131072.01, 131072.01, at(5)),
    ]


def test_ohlc_breaks_ties_by_price_without_tiebreak_columns(spark):
    trades_df = table(spark, "trades", [trade(1, 0, 7), trade(2, 0, 3), trade(3, 0, 5)])
    assert rows(ohlc(trades_df, tiebreak=()), "open", "close") == [(3.0, 7.0)]


@pytest.mark.parametrize("widths", [[64], [64, 32], [64, 64]])
def test_sliding_windows_order_by_time_then_tiebreak_columns_nulls_first(spark, widths):
    boundary_values = (
        [None, -(2 ** (bits - 1)), 2 ** (bits - 1) - 2, 2 ** (bits - 1) - 1]
        for bits in widths
    )
    sort_keys = list(product([at(0), at(0.000001)], *boundary_values))
    key_columns = [f"key{index}" for index in range(len(widths))]
    key_schema = ", ".join(
        f"{name} {'bigint' if bits == 64 else 'int'}"
        for name, bits in zip(key_columns, widths)
    )
    # Each pair of adjacent sort keys forms two groups, one for each input row order.
    trades = [
        (2 * pair + flipped, float(rank), *sort_keys[pair + rank])
        for pair, flipped in product(range(len(sort_keys) - 1), (0, 1))
        for rank in (flipped, 1 - flipped)
    ]
    trades_df = spark.createDataFrame(
        trades, f"pair int, price double, ts timestamp, {key_schema}"
    ).coalesce(1)
    candles_df = ohlc(
        trades_df,
        timedelta(minutes=1),
        ["pair"],
        tiebreak=key_columns,
        slide=timedelta(seconds=15),
    )
    assert rows(candles_df, "open", "close") == [(0.0, 1.0)] * (4 * len(trades) // 2)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-40, 40), st.integers(-3, 9), st.sampled_from("AB")),
        min_size=30,
    ),
    st.integers(1, 7),
)
def test_all_aggregation_paths_match_reference_implementation(
    spark, fields, partitions
):
    trades = [
        trade(index, seconds, price, symbol)
        for index, (seconds, price, symbol) in enumerate(fields)
    ]
    expected = []
    sorted_trades = sorted(
        (symbol, seconds // 15 * 15, seconds, index, price)
        for index, (seconds, price, symbol) in enumerate(fields)
    )
    for (symbol, start), group in groupby(sorted_trades, key=lambda row: row[:2]):
        prices = [float(row[4]) for row in group]
        expected.append(
            (
                symbol,
                at(start),
                prices[0],
                prices[-1],
                max(prices),
                min(prices),
                len(prices),
            )
        )

    trades_df = table(spark, "trades", trades).repartition(partitions)
    window_size = timedelta(seconds=15)
    assert rows(ohlc(trades_df, window_size, SYMBOL_KEY), *CANDLE_COLUMNS) == expected
    single_stage_df = ohlc(
        trades_df, window_size, SYMBOL_KEY, tiebreak=["trade_id", "price"]
    )
    assert (
        rows(single_stage_df, *CANDLE_COLUMNS) == expected
        and single_stage_df.columns == ohlc(trades_df, window_size, SYMBOL_KEY).columns
    )
    assert (
        rows(
            roll_up(ohlc(trades_df, by=SYMBOL_KEY), window_size, SYMBOL_KEY),
            *CANDLE_COLUMNS,
        )
        == expected
    )


def test_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    out = str(tmp_path / "out")
    append_to_table(tmp_path / "first", "trades", [trade(1, 0, 1), trade(2, 86_400, 2)])
    append_to_table(
        tmp_path / "second",
        "trades",
        [trade(3, 86_400, 3), trade(4, 86_400, -1, currency=None)],
    )
    for source in ("first", "second", "second"):
        candles_df = jobs.candles_by_symbol(spark, str(tmp_path / source), out)
        clean_df = trades_clean_table(spark, str(tmp_path / source), out)
    assert rows(candles_df, "open") == rows(clean_df, "price") == [(1.0,), (3.0,)]
    assert rows(spark.read.parquet(f"{out}/quarantine"), "trade_id", "reason") == [
        (4, "nonpositive_price")
    ]


def test_late_merge_updates_candles_without_rewriting_other_partitions(spark, tmp_path):
    data_dir = tmp_path / "data"
    out = tmp_path / "out"
    append_to_table(data_dir, "trades", [trade(5, 1, 10), trade(6, -86_400, 7)])
    jobs.candles_late_merge(spark, str(data_dir), str(out))
    unaffected_files = sorted((out / "candles" / "window_date=2024-02-27").iterdir())

    append_to_table(
        data_dir,
        "trades",
        [trade(4, 1, 20, arrived=86_400), trade(7, 0.5, 5, "B", arrived=86_400)],
    )
    for _ in range(2):
        merged = rows(
            jobs.candles_late_merge(spark, str(data_dir), str(out)),
            *CANDLE_COLUMNS,
            "first_load",
            "last_load",
        )
    first_load = at(0).date()
    late_load = at(86_400).date()
    assert merged[1:] == [
        ("A", at(0), 20.0, 10.0, 20.0, 10.0, 2, first_load, late_load),
        ("B", at(0), 5.0, 5.0, 5.0, 5.0, 1, late_load, late_load),
    ]
    assert (
        sorted((out / "candles" / "window_date=2024-02-27").iterdir())
        == unaffected_files
    )
