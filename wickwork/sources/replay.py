"""Replay stored rows in batches, grouped by arrival time."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from wickwork import files
from wickwork.functions.times import DAY, EPOCH, floor_div, to_micros, utc_date
from wickwork.session import materialize
from wickwork.sources.tables import empty_dataframe, read_files, stream_files

PERIOD_COLUMN = "period"

# How often a query that runs throughout a replay polls for the next batch.
REPLAY_PAUSE = timedelta(milliseconds=50)


def iter_daily_loads(
    df: DataFrame, time_col: str = "arrived_at"
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each UTC date of ``time_col`` and its rows, oldest first. The input is read once and partitioned by date."""
    partitioned = materialize(
        df.withColumn("arrival_date", utc_date(time_col)), "loads", ["arrival_date"]
    )
    for (day,) in sorted(partitioned.select("arrival_date").distinct().collect()):
        yield day, partitioned.filter(col("arrival_date") == lit(day)).drop(
            "arrival_date"
        )


@dataclass(frozen=True)
class Replay:
    """Replays ``rows`` as a stream, one epoch-aligned ``span`` of ``time`` per batch. ``folder`` stores the progress."""

    rows: DataFrame
    folder: str
    time: str = "arrived_at"
    span: timedelta = DAY

    @property
    def arrived(self) -> str:
        """The folder containing the batches delivered so far."""
        files.make_folder(self.rows.sparkSession, f"{self.folder}/arrived")
        return f"{self.folder}/arrived"

    def stream(self) -> DataFrame:
        return stream_files(self.rows.sparkSession, self.arrived, self.rows.schema)

    def deliveries(self) -> Iterator[tuple[int, datetime, DataFrame]]:
        """Deliver one batch per iteration, and yield its index, start time and rows.

        An interrupted replay resumes from its last batch, which may not be fully processed. An empty file is added
        to that batch, because a restarted stream doesn't close any windows until new input arrives.
        """
        spark = self.rows.sparkSession
        pending_path = f"{self.folder}/waiting"
        arrived_path = self.arrived
        if not files.is_complete(spark, pending_path):
            with_period = self.rows.withColumn(
                PERIOD_COLUMN, floor_div(unix_micros(self.time), to_micros(self.span))
            )
            with_period.write.mode("overwrite").partitionBy(PERIOD_COLUMN).parquet(
                pending_path
            )
            files.mark_complete(spark, pending_path)
        delivered, pending = (
            sorted(files.names(spark, folder), key=self._start)
            for folder in (arrived_path, pending_path)
        )
        for index, name in enumerate(delivered[-1:] + pending, len(delivered[:-1])):
            if name in pending:
                files.move(spark, f"{pending_path}/{name}", f"{arrived_path}/{name}")
            else:
                empty_dataframe(spark, self.rows.schema).write.mode("append").parquet(
                    f"{arrived_path}/{name}"
                )
            yield index, self._start(name), read_files(
                spark, f"{arrived_path}/{name}", self.rows.schema
            )

    def _start(self, name: str) -> datetime:
        return EPOCH + int(name.removeprefix(f"{PERIOD_COLUMN}=")) * self.span
