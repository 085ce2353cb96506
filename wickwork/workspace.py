"""A job's workspace directory for tables and checkpoints, and the streaming queries that write to it."""

import math
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wickwork import files
from wickwork.functions.times import to_interval_string
from wickwork.manifest import SNAPSHOT_PREFIX
from wickwork.session import at_least_shuffle_tasks, configure, new_scratch_path
from wickwork.sinks.batches import MERGE_EVERY, BatchTable, CombineFn
from wickwork.sinks.console import PREVIEW_ROWS
from wickwork.sinks.metrics import METRICS_SCHEMA, MetricsLog
from wickwork.sinks.tables import LOAD, get_batch_path, publish_batch_with_load_id
from wickwork.sources.tables import read_output, stream_files

# Metrics save interval. Spark retains a query's last 100 progress reports, and 100 batches take longer than this.
METRICS_SECONDS = 10
# About a million trades as Parquet, whose candles take a few hundred MB in the task that merges them.
BACKLOG_BYTES_PER_STORE = 16 << 20


@dataclass(frozen=True)
class Running:
    """A handle to a job's started streaming queries and the reader for its main output."""

    queries: tuple[StreamingQuery, ...]
    output: Callable[[], DataFrame | None] = lambda: None
    logs: tuple[MetricsLog, ...] = ()

    def reading(self, output: Callable[[], DataFrame]) -> "Running":
        return replace(self, output=output)

    def along_with(self, other: "Running") -> "Running":
        return replace(
            self, queries=self.queries + other.queries, logs=self.logs + other.logs
        )

    def result(self) -> DataFrame | None:
        """Wait for all queries to terminate, then return the output."""
        self.wait()
        return self.output()

    def wait(self) -> None:
        """Wait for all queries to terminate, saving metrics periodically. If one fails, stop them all and raise."""
        try:
            active_queries, last_saved_at = self.queries, time.monotonic()
            while active_queries := [
                query for query in active_queries if not query.awaitTermination(1)
            ]:
                if time.monotonic() > last_saved_at + METRICS_SECONDS:
                    last_saved_at = time.monotonic()
                    self.save_metrics()
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Wait for long-running queries to process all available data, upstream queries first."""
        for query in reversed(self.queries):
            query.processAllAvailable()
        self.save_metrics()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        self.save_metrics()

    def save_metrics(self) -> None:
        for log in self.logs:
            log.save()


@dataclass(frozen=True)
class Workspace:
    """Storage for a job's tables and checkpoints. A job restarted in the same workspace resumes where it stopped.

    If ``every`` is set, streams keep running with that trigger interval. Otherwise they process the
    available data and terminate. Tables compact small directories after ``merge_every`` batches; with 0,
    append-only tables keep one directory per batch, for tools that read those directories directly.
    On its first start, a stream gets one state store per shuffle partition, and at least ``state_stores``.
    """

    spark: SparkSession
    root: str
    every: timedelta | None = None
    merge_every: int = MERGE_EVERY
    state_stores: int = 1

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str | None,
        label: str,
        every: timedelta | None = None,
    ) -> "Workspace":
        """Open the workspace at ``root``, or a new one in the shared scratch directory if no root is given."""
        return cls(
            configure(spark),
            (root or new_scratch_path(spark, label)).rstrip("/"),
            every,
        )

    def sized_for(self, backlog_path: str) -> "Workspace":
        """Return a copy with enough state stores for a first batch of all files at or under ``backlog_path``.

        A single task holds all of a batch's updates to a store, and Spark never repartitions state later.
        """
        backlog_bytes = (
            files.size(self.spark, backlog_path)
            if files.exists(self.spark, backlog_path)
            else 0
        )
        return replace(
            self,
            state_stores=max(
                self.state_stores, math.ceil(backlog_bytes / BACKLOG_BYTES_PER_STORE)
            ),
        )

    @cached_property
    def own(self) -> files.ScratchFolders:
        """The directories that this run created in the workspace and can therefore safely delete."""
        return files.ScratchFolders(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        file_format: str = "parquet",
        combine: CombineFn | None = None,
        key: Sequence[str] = (),
        purge: CombineFn | None = None,
    ) -> BatchTable:
        merge_every = self.merge_every or (MERGE_EVERY if combine else 0)
        return BatchTable(
            self.spark,
            self.path(name),
            self.own,
            file_format,
            combine,
            merge_every,
            key,
            purge,
        )

    def read(
        self, name: str, schema: str | StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table's stored rows, whether or not it has been compacted."""
        if files.glob_paths(self.spark, self.path(name), f"{SNAPSHOT_PREFIX}*"):
            return self.table(name, file_format).read(schema)
        return read_output(self.spark, self.path(name), schema, file_format)

    def metrics(self, name: str) -> DataFrame:
        """Return per-batch progress metrics for the stateful query ``name``: watermark, dropped rows and state."""
        return self._metrics(name).read(METRICS_SCHEMA)

    def has_started(self, name: str) -> bool:
        return files.exists(self.spark, self._checkpoint(name))

    def append(self, stream: DataFrame, name: str) -> Running:
        """Append each row of ``stream`` to the table ``name`` exactly once."""
        table = self.table(name)
        return self.each_batch(stream, name, table.append).reading(
            lambda: table.read(stream.schema)
        )

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> Running:
        """Call ``handler(batch_df, batch_id)`` for each micro-batch. A failed batch is replayed with the same ID."""
        started_batch_ids = set(
            files.names(self.spark, f"{self._checkpoint(name)}/offsets")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if str(batch_id) in started_batch_ids:
                # Force evaluation on replay: the handler may skip a batch it has already written,
                # but Spark commits a stream's state only while the batch is being read.
                batch_df.write.format("noop").mode("overwrite").save()
            handler(batch_df, batch_id)

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch), name
        )

    def hand_over(self, batch_df: DataFrame, name: str, batch_id: int) -> None:
        """Publish a batch as the next load of the table ``name``, for a downstream job to consume via ``follow``."""
        publish_batch_with_load_id(batch_df, self.path(name), batch_id, self.own)

    def follow(
        self,
        upstream: Running,
        name: str,
        schema: StructType,
        start: Callable[[DataFrame], Running],
    ) -> Running:
        """Call ``start`` on the stream of loads that ``upstream`` publishes to the table ``name``, with IDs in ``LOAD``.

        Long-running streams run concurrently. Otherwise the downstream job starts after ``upstream`` terminates.
        """
        if self.every is None:
            upstream.wait()
        files.make_folder(self.spark, self.path(name))
        load_stream = stream_files(
            self.spark, self.path(name), StructType(list(schema)).add(LOAD, "long")
        )
        return start(load_stream).along_with(upstream)

    def retire_loads(self, name: str, load_ids: Iterable[int]) -> None:
        """Acknowledge fully consumed loads, marking the predecessor of each for cleanup.

        The latest load is retained because its writer may replay that batch and must find it already published.
        """
        for load_id in load_ids:
            self.own.retire(get_batch_path(self.path(name), load_id - 1))

    def console(
        self, stream: DataFrame, name: str, num_rows: int = PREVIEW_ROWS
    ) -> Running:
        """Print each micro-batch to the console sink without truncating values."""
        return self.start(
            stream.writeStream.format("console").options(
                truncate=False, numRows=num_rows
            ),
            name,
        )

    def start(self, writer: DataStreamWriter, name: str) -> Running:
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": to_interval_string(self.every)}
        )
        with at_least_shuffle_tasks(self.spark, self.state_stores):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self._checkpoint(name))
                .start()
            )
        return Running((query,), logs=(MetricsLog(query, self._metrics(name)),))

    def _metrics(self, name: str) -> BatchTable:
        return self.table(f"metrics/{name}", "json")

    def _checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")
