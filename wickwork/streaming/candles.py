"""Streaming OHLC candle aggregations.

The watermark is the maximum trade time across all symbols, minus a delay. An out-of-order trade
is still included while its window is open; once the watermark has passed the window's end,
the candle is final and late trades for it are dropped.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    raise_error,
    session_window,
    when,
    window,
)
from pyspark.sql.types import StructType

from wickwork.functions.times import (
    EPOCH,
    MINUTE,
    SECOND,
    floor_time,
    format_iso_seconds,
    to_interval_string,
    shift_time,
)
from wickwork.functions.validity import (
    MAX_CLOCK_SKEW,
    first_failed_rule,
    has_plausible_time,
    has_price,
)
from wickwork.operators.candles import (
    WINDOW_COLUMNS,
    WATERMARK_DELAY,
    ENDPOINT_COLUMNS,
    PRICE_COLUMNS,
    SYMBOL_KEY,
    WINDOW_SIZE,
    merge_late_candles,
    merge_aggregates,
    ohlc,
    trade_aggregates,
    with_window_bounds,
)
from wickwork.operators.messages import decode_trades
from wickwork.schemas import RECORD_COLUMNS, RECORD_ORDER_COLUMNS, RECORDS_SCHEMA
from wickwork.session import cached
from wickwork.sinks.tables import read_previous_batch, upsert_batch
from wickwork.sources.replay import REPLAY_PAUSE, Replay
from wickwork.sources.topics import ArchiveTopic, Topic
from wickwork.streaming.copies import make_batch_deduplicator
from wickwork.streaming.ingest import FrameSource, get_feed_order_columns, start_ingest
from wickwork.streaming.progress import PROGRESS_SCHEMA, CandleProgressTracker
from wickwork.streaming.trades import (
    filter_valid_rows,
    build_validation_rules,
    start_quarantine,
)
from wickwork.workspace import Running, Workspace

BURST_GAP = timedelta(seconds=30)
LATE_DROPS = "delivered_on date, trades bigint, dropped bigint, watermark_ts timestamp"
DELIVERY_PROGRESS = (
    "delivery_start timestamp, watermark_ts timestamp, unusable bigint, late_dropped bigint, accepted bigint, "
    "candles_emitted bigint, open_windows bigint, last_batch bigint"
)
LATE_TRADES = "partition_id bigint, record_offset bigint, currency string, ts timestamp"
PLAUSIBLE_TIMES = {"max_lead": MAX_CLOCK_SKEW, "not_before": EPOCH + SECOND}
SERVED = (
    "currency string, window_start timestamp, window_end timestamp, open double, close double, "
    "max double, min double, trades bigint, close_time timestamp"
)


def build_final_candles(
    trades: DataFrame,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = ("trade_id",),
    slide: timedelta | None = None,
) -> DataFrame:
    """Build a watermarked candle stream. In append mode, each candle is emitted once, when it is final."""
    return ohlc(
        trades.withWatermark("ts", to_interval_string(delay)),
        size,
        by,
        "ts",
        tiebreak,
        slide,
    )


def start_topic_candles(
    source: Topic,
    work: Workspace,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
    by_symbol: bool = False,
    price_type: str = "float",
    max_lead: timedelta | None = None,
    not_before: datetime = EPOCH,
    preview: bool = True,
    repairable: bool = False,
    drop_copies: bool = False,
) -> Running:
    """Aggregate a topic of trade messages into final candles, written to ``candles`` and previewed on the console.

    Each message is decoded once, into ``decoded`` or ``rejects``. Trades for a closed window go to ``late``, and
    ``progress`` gets one row per batch. A future-dated message closes every earlier window;
    ``max_lead`` rejects messages whose event time is more than that far ahead of their record timestamp.
    Set ``price_type`` to ``double`` to preserve cent precision above 100,000, which ``float`` loses.
    If ``repairable`` is set from the first run, the stream also stores the columns ``read_repaired_candles`` needs.
    A record redelivered by an archive changes no candle, but is counted, rejected or flagged as late again.
    ``drop_copies`` deduplicates these records, at the cost of one shuffle per batch.
    """
    by = SYMBOL_KEY if by_symbol else ()
    endpoint_columns = ENDPOINT_COLUMNS if repairable else ()
    rules = {
        "no_price": col("price").isNotNull(),
        "no_ts": col("ts") >= lit(not_before),
    }
    if by_symbol:
        rules["no_symbol"] = col("currency").isNotNull()
    if max_lead is not None:
        rules["future_ts"] = col("ts") <= shift_time("record_ts", max_lead)
    decoded = decode_trades(source.stream(work.spark), ("price", "ts", *by))
    rejects = work.table("rejects")
    deduplicate = make_batch_deduplicator(source, work)

    def select_valid_trades(messages: DataFrame) -> DataFrame:
        return filter_valid_rows(messages, rules).select(
            *RECORD_ORDER_COLUMNS, *by, "ts", col("price").cast(price_type)
        )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            messages = deduplicate(batch, batch_id) if drop_copies else batch
            validation_results = messages.select(
                *RECORD_COLUMNS, "status", first_failed_rule(rules).alias("reason")
            )
            rejects.append(validation_results.dropna(subset="reason"), batch_id)
            work.hand_over(select_valid_trades(messages), "decoded", batch_id)

    def start_candles(trades: DataFrame) -> Running:
        candles = build_final_candles(
            trades, size, delay, by, RECORD_ORDER_COLUMNS
        ).select(*by, *WINDOW_COLUMNS, *PRICE_COLUMNS, *endpoint_columns)
        return CandleProgressTracker(work, "decoded", size, delay, preview).start(
            trades, candles
        )

    return work.follow(
        work.each_batch(decoded, "decode", route_batch),
        "decoded",
        select_valid_trades(decoded).schema,
        start_candles,
    )


def read_repaired_candles(
    work: Workspace,
    size: timedelta = WINDOW_SIZE,
    by_symbol: bool = False,
    price_type: str = "float",
) -> DataFrame:
    """Read the final candles of ``start_topic_candles`` and merge in late trades. Settings must match the stream's.

    The result equals a batch aggregation over the whole topic, without rereading it. A short watermark delay
    can therefore serve low-latency consumers while complete candles remain available to others.
    """
    by = SYMBOL_KEY if by_symbol else ()
    late_trades = (
        work.table("late").read(f"{LATE_TRADES}, price {price_type}").distinct()
    )
    late_candles = ohlc(late_trades, size, by, tiebreak=RECORD_ORDER_COLUMNS)
    published = work.table("candles").read(
        late_candles.select(
            *by, *WINDOW_COLUMNS, *PRICE_COLUMNS, *ENDPOINT_COLUMNS
        ).schema
    )
    is_repairable = col("open_time").isNotNull() & (
        col("window_end") == shift_time("window_start", size)
    )
    mismatch_error = raise_error(
        lit("the stream was not started as repairable, or with another window")
    )
    return merge_late_candles(
        published.withColumn(
            "open_time", when(is_repairable, col("open_time")).otherwise(mismatch_error)
        ),
        late_candles,
        by,
    )


def start_feed_to_candles(
    frames: FrameSource,
    destination: Topic,
    work: Workspace,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
    price_type: str = "float",
) -> Running:
    """Start the end-to-end pipeline from frames to messages in ``destination`` and final candles in ``candles``.

    Frames are parsed once. The candle query reads the ``decoded`` table rather than the topic, whose
    partitioning would lose the cross-symbol feed order that determines open and close. Trades for a closed
    window go to ``late``, and ``progress`` gets one row per batch.
    """
    order_columns = get_feed_order_columns(frames)
    frame_order_ddl = ", ".join(f"{name} bigint" for name in order_columns[:-1])
    schema = StructType.fromDDL(
        f"{frame_order_ddl}, pos int, ts timestamp, price {price_type}"
    )

    def write_decoded(trades: DataFrame, batch_id: int) -> None:
        valid_trades = trades.filter(
            col("price").isNotNull() & (col("ts") >= lit(EPOCH))
        )
        work.hand_over(
            valid_trades.select(*order_columns, "ts", col("price").cast(price_type)),
            "decoded",
            batch_id,
        )

    def start_candles(trades: DataFrame) -> Running:
        candles = build_final_candles(
            trades, size, delay, tiebreak=order_columns
        ).select(*WINDOW_COLUMNS, *PRICE_COLUMNS)
        return CandleProgressTracker(work, "decoded", size, delay).start(
            trades, candles
        )

    return work.follow(
        start_ingest(frames, destination, work, also=write_decoded),
        "decoded",
        schema,
        start_candles,
    )


def start_symbol_candles(
    trades: DataFrame,
    work: Workspace,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
    slide: timedelta | None = None,
) -> Running:
    """Append each symbol's final candles to ``candles``, using sliding windows if ``slide`` is set."""
    rules = build_validation_rules()
    candles = build_final_candles(
        filter_valid_rows(trades, rules), size, delay, SYMBOL_KEY, slide=slide
    )
    running = work.append(
        candles.select(*SYMBOL_KEY, *WINDOW_COLUMNS, *PRICE_COLUMNS, "trades"),
        "candles",
    )
    return running.along_with(start_quarantine(trades, rules, work))


def start_cascade(
    trades: DataFrame,
    work: Workspace,
    fine_size: timedelta = WINDOW_SIZE,
    coarse_size: timedelta = MINUTE,
    delay: timedelta = WATERMARK_DELAY,
) -> Running:
    """Append final candles to the ``fine`` table and their rollups to ``coarse``, which is the output.

    Both levels come from one query, so they share micro-batches and a watermark: a trade dropped
    as late is missing from both.
    """
    columns = (*SYMBOL_KEY, *WINDOW_COLUMNS, *PRICE_COLUMNS, "trades")
    fine_candles = build_final_candles(
        filter_valid_rows(trades, build_validation_rules()),
        fine_size,
        delay,
        SYMBOL_KEY,
    )
    coarse_candles = fine_candles.groupBy(
        *SYMBOL_KEY, window("window", to_interval_string(coarse_size))
    ).agg(*merge_aggregates(fine_candles), count("*").cast("int").alias("base_candles"))
    coarse_candles = with_window_bounds(coarse_candles).select(*columns, "base_candles")
    fine_table = work.table("fine")
    coarse_table = work.table("coarse")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_fine = col("base_candles").isNull()
        with cached(batch):
            fine_table.append(batch.filter(is_fine).select(*columns), batch_id)
            coarse_table.append(batch.filter(~is_fine), batch_id)

    all_candles = coarse_candles.unionByName(
        fine_candles.select(*columns), allowMissingColumns=True
    )
    return work.each_batch(all_candles, "cascade", write_batch).reading(
        lambda: coarse_table.read(coarse_candles.schema)
    )


def start_serving_candles(
    trades: DataFrame,
    work: Workspace,
    size: timedelta = MINUTE,
    delay: timedelta = WATERMARK_DELAY,
) -> Running:
    """Upsert each symbol's in-progress candles into ``candles``.

    Only candles near the watermark change, so partitioning by hour limits how much each batch rewrites.
    """
    updates = build_final_candles(
        filter_valid_rows(trades, build_validation_rules()), size, delay, SYMBOL_KEY
    )
    updates = updates.select(
        *SYMBOL_KEY, *WINDOW_COLUMNS, *PRICE_COLUMNS, "trades", "close_time"
    )

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        # Every update adds trades to a candle, so the trade count serves as a version number.
        latest_values = (
            max_by(name, "trades").alias(name)
            for name in (*PRICE_COLUMNS, "trades", "close_time")
        )
        return versions.groupBy(*SYMBOL_KEY, *WINDOW_COLUMNS, "window_hour").agg(
            *latest_values
        )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        hour = format_iso_seconds("window_start").substr(1, len("2024-02-27T02"))
        upsert_batch(
            batch.withColumn("window_hour", hour),
            work.path("candles"),
            batch_id,
            "window_hour",
            get_latest_versions,
        )

    return work.each_batch(updates, "candles", upsert, "update").reading(
        lambda: read_serving_candles(work, delay)
    )


def read_serving_candles(
    work: Workspace, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Read the ``start_serving_candles`` table, adding ``is_final`` based on the watermark derived from its trades."""
    candles = work.read("candles", SERVED)
    watermark = candles.select(shift_time(F.max("close_time"), -delay)).scalar()
    return candles.select(
        *SYMBOL_KEY,
        *WINDOW_COLUMNS,
        *PRICE_COLUMNS,
        "trades",
        (col("window_end") <= watermark).alias("is_final"),
    )


def start_bursts(
    trades: DataFrame,
    work: Workspace,
    gap: timedelta = BURST_GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> Running:
    """Append one candle to ``bursts`` per closed session window, grouping a symbol's trades at most ``gap`` apart."""
    bursts = sessions(filter_valid_rows(trades, build_validation_rules()), gap, delay)
    first_ts = col("open_time").alias("first_ts")
    last_ts = col("close_time").alias("last_ts")
    return work.append(
        bursts.select(*SYMBOL_KEY, first_ts, last_ts, *PRICE_COLUMNS, "trades"),
        "bursts",
    )


def sessions(trades: DataFrame, gap: timedelta, delay: timedelta) -> DataFrame:
    """Build one candle per symbol and session window, final once the watermark is ``gap`` past its last trade."""
    watermarked = trades.withWatermark("ts", to_interval_string(delay))
    return watermarked.groupBy(
        *SYMBOL_KEY, session_window("ts", to_interval_string(gap))
    ).agg(*trade_aggregates(trades))


def replay_topic_candles(
    replay: Replay,
    topic: str,
    work: Workspace,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Replay deliveries in order through a running ``start_topic_candles`` and return per-delivery metrics.

    Once the stream has caught up with a delivery, ``delivery_progress`` gets a row summarizing the batches since
    the previous row. Only plausible timestamps can advance the watermark.
    """
    live_work = replace(work, every=REPLAY_PAUSE)
    report = work.table("delivery_progress")
    source = ArchiveTopic(replay.arrived, topic)
    running = start_topic_candles(
        source, live_work, size, delay, preview=False, **PLAUSIBLE_TIMES
    )
    try:
        for delivery_id, start, _ in replay.deliveries():
            running.catch_up()
            previous = read_previous_batch(
                work.spark, report.path, delivery_id, DELIVERY_PROGRESS
            ).first()
            report.append(
                _delivery_progress(
                    work, start, previous.last_batch if previous else -1
                ),
                delivery_id,
            )
    finally:
        running.stop()
    return report.read(DELIVERY_PROGRESS).drop("last_batch")


def _delivery_progress(
    work: Workspace, start: datetime, last_reported_batch: int
) -> DataFrame:
    batches = work.read("progress", PROGRESS_SCHEMA).filter(
        col("batch") > last_reported_batch
    )
    rejects = (
        work.read("rejects", RECORDS_SCHEMA)
        .filter(col("record_ts") >= lit(start))
        .select("record_offset")
    )
    return batches.unionByName(rejects, allowMissingColumns=True).agg(
        lit(start).alias("delivery_start"),
        F.max("watermark_ts").alias("watermark_ts"),
        count("record_offset").alias("unusable"),
        *(
            F.sum(name).alias(name)
            for name in ("late_dropped", "accepted", "candles_emitted")
        ),
        max_by(F.size("open_window_ends"), "batch")
        .cast("bigint")
        .alias("open_windows"),
        F.max("batch").alias("last_batch"),
    )


def replay_and_repair(
    replay: Replay, topic: str, work: Workspace, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Replay deliveries in order through the per-symbol candle stream and return the repaired candles."""
    settings = {"by_symbol": True, "price_type": "double"}
    live_work = replace(work, every=REPLAY_PAUSE)
    options = {"delay": delay, "preview": False, "repairable": True, **PLAUSIBLE_TIMES}
    running = start_topic_candles(
        ArchiveTopic(replay.arrived, topic), live_work, **settings, **options
    )
    try:
        for _ in replay.deliveries():
            running.catch_up()
    finally:
        running.stop()
    return read_repaired_candles(work, **settings)


def replay_daily_candles(
    replay: Replay,
    work: Workspace,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Run the mixed-symbol candle stream once per delivery and return the candles with their emission date.

    ``late_drops`` gets one row per delivery with the number of trades dropped as late.
    """
    rules = {"no_price": has_price(), "implausible_ts": has_plausible_time()}
    trades = replay.stream()
    candles = build_final_candles(filter_valid_rows(trades, rules), size, delay).select(
        *WINDOW_COLUMNS, *PRICE_COLUMNS, "trades"
    )
    for delivery_id, start, delivery in replay.deliveries():
        day = start.date()
        running = work.append(candles.withColumn("emitted_on", lit(day)), "candles")
        running = running.along_with(start_quarantine(trades, rules, work))
        try:
            work.table("late_drops").append(
                _count_late_trades(
                    filter_valid_rows(delivery, rules), day, work, size, delay
                ),
                delivery_id,
            )
        finally:
            running.wait()
    return work.read(
        "candles", candles.withColumn("emitted_on", lit(None).cast("date")).schema
    )


def _count_late_trades(
    trades: DataFrame, day: date, work: Workspace, size: timedelta, delay: timedelta
) -> DataFrame:
    """Count a delivery's late trades directly, since Spark's built-in metric counts partial candles instead."""
    previous_drops = work.read("late_drops", LATE_DROPS).filter(
        col("delivered_on") < lit(day)
    )
    watermark = previous_drops.select(F.max("watermark_ts")).scalar()
    flagged_trades = trades.select(
        "ts", (shift_time(floor_time("ts", size), size) <= watermark).alias("is_late")
    )
    stats = flagged_trades.agg(
        count("*").alias("trades"),
        count_if("is_late").alias("dropped"),
        F.max("ts").alias("latest"),
    )
    new_watermark = greatest(shift_time("latest", -delay), watermark)
    return stats.select(
        lit(day).alias("delivered_on"),
        "trades",
        "dropped",
        new_watermark.alias("watermark_ts"),
    )
