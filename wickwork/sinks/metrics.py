"""Persist the per-batch progress metrics of a stateful query, which Spark otherwise keeps only in memory."""

import json

from pyspark.sql.streaming import StreamingQuery

from wickwork.sinks.batches import BatchTable

# `watermark_ts` is the watermark in effect during the batch. Aggregations drop late rows after partial aggregation
# within each task, so `dropped_by_watermark` signals late data but is only a lower bound on the row count.
METRICS_SCHEMA = (
    "batch bigint, started_at timestamp, millis bigint, input_rows bigint, watermark_ts timestamp, "
    "dropped_by_watermark bigint, state_rows_updated bigint, state_rows_removed bigint, state_bytes bigint"
)
STATE_OPERATOR_METRICS = {
    "dropped_by_watermark": "numRowsDroppedByWatermark",
    "state_rows_updated": "numRowsUpdated",
    "state_rows_removed": "numRowsRemoved",
    "state_bytes": "memoryUsedBytes",
}


class MetricsLog:
    """Writes a query's progress reports to a JSON Lines table. Unsaved reports are lost if the process is killed."""

    def __init__(self, query: StreamingQuery, table: BatchTable):
        self._query = query
        self._table = table
        self._saved = -1

    def save(self) -> None:
        # Fetch each report as JSON, which takes one JVM call instead of one per field.
        reports = (
            json.loads(report.json()) for report in self._query._jsq.recentProgress()
        )
        batch_reports = (
            report
            for report in reports
            if report["stateOperators"] and "addBatch" in report["durationMs"]
        )
        if rows := [
            _progress_to_row(report)
            for report in batch_reports
            if report["batchId"] > self._saved
        ]:
            self._table.append_json(rows, rows[-1]["batch"], METRICS_SCHEMA)
            self._saved = rows[-1]["batch"]


def _progress_to_row(report: dict) -> dict:
    return {
        "batch": report["batchId"],
        "started_at": report["timestamp"],
        "millis": report["durationMs"]["triggerExecution"],
        "input_rows": report["numInputRows"],
        "watermark_ts": report.get("eventTime", {}).get("watermark"),
        **{
            name: sum(state[field] for state in report["stateOperators"])
            for name, field in STATE_OPERATOR_METRICS.items()
        },
    }
