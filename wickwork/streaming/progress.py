"""Per-batch progress tracking for candle streams: accepted trades, late trades and emitted candles.

Spark's built-in ``numRowsDroppedByWatermark`` counts partial candles instead of trades, doesn't identify them, and
can be lost if the job stops. The raw trades are therefore unioned with the aggregate in the same query,
and each batch checks them against the watermark that Spark applied to it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    unix_millis,
)

from wickwork.functions.times import floor_time, to_micros, shift_time
from wickwork.session import cached
from wickwork.sinks.console import print_batch
from wickwork.sinks.tables import LOAD, read_previous_batch
from wickwork.workspace import Running, Workspace

PROGRESS_SCHEMA = (
    "batch bigint, watermark_ts timestamp, closed_through timestamp, late_dropped bigint, accepted bigint, "
    "candles_emitted bigint, open_window_ends array<timestamp>, first_load bigint, next_load bigint"
)
TIMESTAMP_COLUMNS = ("watermark_ts", "closed_through")


@dataclass(frozen=True)
class Progress:
    """A ``PROGRESS_SCHEMA`` row, with timestamps in epoch microseconds.

    A batch emits windows ending at or before ``closed_through``, the watermark after the previous batch. Trades for
    those windows are late from the next batch on. ``open_window_ends`` holds the ends of non-empty windows beyond
    ``watermark_ts``, at most delay / size + 2. The batch's input was the loads in ``[first_load, next_load)``.
    """

    batch: int = -1
    watermark_ts: int | None = None
    closed_through: int | None = None
    late_dropped: int = 0
    accepted: int = 0
    candles_emitted: int = 0
    open_window_ends: Sequence[int] = ()
    first_load: int = 0
    next_load: int = 0

    @classmethod
    def of(cls, progress_df: DataFrame) -> "Progress":
        window_end_micros = {
            "open_window_ends": transform(
                "open_window_ends", lambda end: unix_micros(end)
            )
        }
        row = progress_df.withColumns(
            {name: unix_micros(name) for name in TIMESTAMP_COLUMNS} | window_end_micros
        ).first()
        return cls(**row.asDict()) if row else cls()

    def as_table(self, spark: SparkSession) -> DataFrame:
        def to_literal(name: str, value) -> Column:
            if name == "open_window_ends":
                return array(*map(_timestamp_literal, value)).cast("array<timestamp>")
            return (
                _timestamp_literal(value)
                if name in TIMESTAMP_COLUMNS
                else lit(value).cast("bigint")
            )

        return spark.range(0, 1, 1, 1).select(
            *(to_literal(name, value).alias(name) for name, value in vars(self).items())
        )


class CandleProgressTracker:
    """Writes a stream's candles to ``candles``, late trades to ``late``, and one row per batch to ``progress``."""

    def __init__(
        self,
        work: Workspace,
        source: str,
        size: timedelta,
        delay: timedelta,
        preview: bool = False,
    ):
        self._work = work
        self._source = source
        self._size = size
        self._preview = preview
        # Spark's watermark has millisecond precision.
        self._delay_micros = to_micros(delay) // 1000 * 1000
        self._candles, self._late, self._progress = map(
            work.table, ("candles", "late", "progress")
        )
        self._last = Progress()

    def start(self, trades: DataFrame, candles: DataFrame) -> Running:
        """Start the query. ``trades`` streams the loads staged in the ``source`` table; ``candles`` is its aggregate."""
        combined = candles.unionByName(
            trades.select(struct("*").alias("trade")), allowMissingColumns=True
        )
        running = self._work.each_batch(combined, "candles", self._settle)
        return running.reading(lambda: self._candles.read(candles.schema))

    def _settle(self, combined: DataFrame, batch_id: int) -> None:
        if self._last.batch != batch_id - 1:
            self._last = Progress.of(
                read_previous_batch(
                    combined.sparkSession,
                    self._progress.path,
                    batch_id,
                    PROGRESS_SCHEMA,
                )
            )
        previous = self._last
        window_end = shift_time(floor_time("trade.ts", self._size), self._size)
        is_late = window_end <= _timestamp_literal(previous.closed_through)
        with cached(combined):
            current = self._tally(combined, previous, window_end, is_late)
            if current.late_dropped:
                closed_through = _timestamp_literal(previous.closed_through).alias(
                    "closed_through"
                )
                reason = lit("window_closed")
                self._late.append(
                    combined.filter(is_late).select(
                        "trade.*", closed_through, reason.alias("reason")
                    ),
                    batch_id,
                )
            if current.candles_emitted:
                written_candles = self._candles.append(
                    combined.filter(col("trade").isNull()).drop("trade"), batch_id
                )
                if self._preview:
                    print_batch(written_candles, batch_id)
        self._progress.append(current.as_table(combined.sparkSession), batch_id)
        self._work.retire_loads(
            self._source, range(previous.first_load, previous.next_load)
        )
        self._last = current

    def _tally(
        self,
        combined: DataFrame,
        previous: Progress,
        window_end: Column,
        is_late: Column,
    ) -> Progress:
        count_exprs = count("*"), count("trade"), count_if(is_late)
        max_exprs = unix_millis(F.max("trade.ts")), F.max(f"trade.{LOAD}")
        row_count, trade_count, late_count, latest_millis, last_load = combined.agg(
            *count_exprs, *max_exprs
        ).first()
        current = replace(
            previous,
            batch=previous.batch + 1,
            closed_through=previous.watermark_ts,
            late_dropped=late_count,
            accepted=trade_count - late_count,
            candles_emitted=row_count - trade_count,
            first_load=previous.next_load,
        )
        if not trade_count:
            return current
        batch_watermark = 1000 * latest_millis - self._delay_micros
        watermark = (
            batch_watermark
            if previous.watermark_ts is None
            else max(batch_watermark, previous.watermark_ts)
        )
        batch_window_ends = (
            combined.select(unix_micros(window_end).alias("end"))
            .filter(col("end") > watermark)
            .distinct()
            .collect()
        )
        open_window_ends = sorted(
            end
            for end in {
                *previous.open_window_ends,
                *(row.end for row in batch_window_ends),
            }
            if end > watermark
        )
        return replace(
            current,
            watermark_ts=watermark,
            open_window_ends=open_window_ends,
            next_load=last_load + 1,
        )


def _timestamp_literal(epoch_micros: int | None) -> Column:
    return timestamp_micros(lit(epoch_micros).cast("bigint"))
