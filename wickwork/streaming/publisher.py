"""Micro-batch publishing with delivery reports and failure logging."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from wickwork import files
from wickwork.sinks.batches import BatchTable
from wickwork.sinks.tables import WRITING, get_batch_path, read_previous_batch
from wickwork.sinks.topics import DELIVERIES_SCHEMA, publish
from wickwork.sources.topics import ArchiveTopic, Topic
from wickwork.workspace import Workspace

log = logging.getLogger(__name__)

# Schema of a workspace's `failures` table.
FAILURES_SCHEMA = "failed_at timestamp, step string, error_text string"


@dataclass(frozen=True)
class Publisher:
    """Publishes a job's batches to ``topic`` and records them in the workspace's ``deliveries`` table."""

    topic: Topic
    order: Sequence[str]
    work: Workspace

    def require_own_topic(self, query_name: str) -> None:
        """Enforce a single writer per archive topic, since a second would restart batch IDs and offsets."""
        if isinstance(self.topic, ArchiveTopic) and not self.work.has_started(
            query_name
        ):
            folders = self.topic.folder, f"{self.topic.folder}/{WRITING}"
            if not all(files.is_empty(self.work.spark, folder) for folder in folders):
                raise ValueError(
                    f"{self.topic.folder} was written from another workspace than {self.work.root}"
                )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        reports_path = self._reports.path
        if files.is_complete(spark, get_batch_path(reports_path, batch_id)):
            return
        with reporting_failure(
            self.work, f"batch {batch_id} to topic {self.topic.name}"
        ):
            previous_report = read_previous_batch(
                spark, reports_path, batch_id, DELIVERIES_SCHEMA
            )
            self._reports.append(
                publish(messages, self.topic, self.order, batch_id, previous_report),
                batch_id,
            )

    def deliveries(self) -> DataFrame:
        """Return the total delivered message count and next offset per topic and partition."""
        grouped_reports = self._reports.read(DELIVERIES_SCHEMA).groupBy(
            "topic", "partition_id"
        )
        return grouped_reports.agg(
            F.sum("delivered").alias("delivered"),
            F.max("next_offset").alias("next_offset"),
        )

    @cached_property
    def _reports(self) -> BatchTable:
        return self.work.table("deliveries")


@contextmanager
def reporting_failure(work: Workspace, step: str) -> Iterator[None]:
    """Log any exception, record it in the workspace's ``failures`` table, and re-raise it to fail the job."""
    try:
        yield
    except Exception as error:
        log.error("%s failed: %s", step, error)
        failure = work.spark.range(1).select(
            current_timestamp().alias("failed_at"),
            lit(step).alias("step"),
            lit(str(error)).alias("error_text"),
        )
        failure.write.mode("append").parquet(work.path("failures"))
        raise
