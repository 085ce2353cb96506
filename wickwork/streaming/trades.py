"""Streams over landed trades: admission rules, removal of re-sent trades, and the price board."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from wickwork.functions import validity
from wickwork.functions.times import to_interval_string
from wickwork.operators.candles import WATERMARK_DELAY
from wickwork.streaming.copies import deduplicate_within_arrow_batches
from wickwork.workspace import Running, Workspace

PRICE_BOARD_SCHEMA = "currency string, trade_id bigint, ts timestamp, price double, volume double, trades_seen bigint"


def build_validation_rules(positive_price: bool = False) -> dict[str, Column]:
    """What a trade needs before it may move a watermark, by the reason given if it lacks it."""
    return {
        "no_symbol": validity.has_symbol(),
        "no_price": (
            validity.has_positive_price() if positive_price else validity.has_price()
        ),
        "no_ts": validity.is_after_epoch(),
        "future_ts": ~validity.is_future_dated(),
    }


def filter_valid_rows(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return rows.filter(reduce(operator.and_, rules.values()))


def start_quarantine(
    trades: DataFrame, rules: dict[str, Column], work: Workspace
) -> Running:
    """Append the trades that ``admit`` leaves out to ``rejects``, each with its reason."""
    return work.append(
        trades.withColumn("reason", validity.first_failed_rule(rules)).dropna(
            subset="reason"
        ),
        "rejects",
    )


def start_distinct_trades(
    trades: DataFrame, work: Workspace, delay: timedelta = WATERMARK_DELAY
) -> Running:
    """Append each distinct trade to ``trades`` as soon as it is first seen.

    Trades behind the watermark are dropped, which lets the job forget those they could repeat.
    """
    values = filter_valid_rows(
        trades, build_validation_rules(positive_price=True)
    ).select(
        # Adding 0 turns a volume of -0.0 into 0.0, which the state would otherwise tell apart.
        "currency",
        "ts",
        "price",
        (validity.finite_or_null("volume") + 0.0).alias("volume"),
    )
    return work.append(
        deduplicate_within_arrow_batches(values)
        .withWatermark("ts", to_interval_string(delay))
        .dropDuplicates(),
        "trades",
    )


def start_price_board(trades: DataFrame, work: Workspace) -> Running:
    """Keep each symbol's latest trade and its number of trades in ``board``. No trade is too late to count.

    A batch writes only the symbols that it changes. The output is the ``price_board``.
    """
    entries = filter_valid_rows(
        trades, build_validation_rules(positive_price=True)
    ).select(
        "currency",
        "trade_id",
        "ts",
        "price",
        validity.finite_or_null("volume").alias("volume"),
        lit(1).cast("bigint").alias("trades_seen"),
    )
    board = work.table("board", combine=_merge_board_entries)
    return work.each_batch(entries, "board", board.append).reading(
        lambda: price_board(work)
    )


def price_board(work: Workspace) -> DataFrame:
    """The table of ``start_price_board`` as of its last finished batch."""
    return work.table("board", combine=_merge_board_entries).read(PRICE_BOARD_SCHEMA)


def _merge_board_entries(entries: DataFrame) -> DataFrame:
    merged = entries.groupBy("currency").agg(
        F.max(struct("ts", "trade_id", "price", "volume")).alias("latest"),
        F.sum("trades_seen").alias("trades_seen"),
    )
    return merged.select("currency", "latest.*", "trades_seen").select(*entries.columns)
