"""Pass records to user-defined handlers. Includes two example handlers that write receipts.

Spark serializes a handler to each task, where it calls ``open``, then ``process`` for every record,
then ``close``. Open connections and files in ``open``, not in the constructor.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timezone
from typing import Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from wickwork.schemas import RECORD_COLUMNS, RECORD_ID_COLUMNS, RECORDS_SCHEMA
from wickwork.session import get_shuffle_partitions

DEAD_LETTERS_SCHEMA = f"{RECORDS_SCHEMA}, error_text string"
RECEIPTS_SCHEMA = "partition_id bigint, record_offset bigint, key_hex string, value_bytes bigint, record_ts timestamp"
JSON_RECEIPTS_SCHEMA = f"{RECEIPTS_SCHEMA}, topic string, prev_offset bigint"


class Handler(Protocol):
    """A record handler that keeps a connection or file open for the duration of a task."""

    def open(self, partition_id: int, batch_id: int) -> bool: ...

    def process(self, record: Row) -> None: ...

    def close(self, error: Exception | None) -> None: ...


class OutputError(Exception):
    """Raised by a handler when the failure is in its output rather than the record. Aborts the replay."""


def replay(
    records: DataFrame, handler: Callable[[Row], None] | Handler, batch_id: int = 0
) -> DataFrame:
    """Pass each record to ``handler`` and return the failed records with ``DEAD_LETTERS_SCHEMA``.

    Records are deduplicated and processed in offset order within each topic partition. One task streams a whole
    partition from a sort that can spill to disk, and partitions run in parallel. If the handler raises, the record
    becomes a dead letter and the replay continues. An ``OutputError`` or a failure to open or close aborts it.
    The handler runs every time the result is evaluated, and a retried task processes its records again.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        make_record, prev_id = Row(*RECORD_COLUMNS), None
        with _open_handler(handler, batch_id) as process:
            for batch in batches:
                columns, errors = batch.to_pydict(), {}
                record_ids = zip(*(columns[name] for name in RECORD_ID_COLUMNS))
                for index, (record_id, fields) in enumerate(
                    zip(record_ids, zip(*columns.values()))
                ):
                    if record_id != prev_id and (
                        error := _try_process_record(process, make_record(*fields))
                    ):
                        errors[index] = error
                    prev_id = record_id
                if errors:
                    yield batch.take(list(errors)).append_column(
                        "error_text", pa.array(errors.values(), pa.string())
                    )

    # A handler can be slow even on little data, so fix the partition count to stop Spark coalescing by size.
    num_partitions = get_shuffle_partitions(records.sparkSession)
    partitioned = records.select(*RECORD_COLUMNS).repartitionByRange(
        num_partitions, "topic", "partition_id"
    )
    return partitioned.sortWithinPartitions(*RECORD_ID_COLUMNS).mapInArrow(
        process_partition, DEAD_LETTERS_SCHEMA
    )


@contextmanager
def _open_handler(
    handler: Callable[[Row], None] | Handler, batch_id: int
) -> Iterator[Callable[[Row], None]]:
    """Yield the handler's ``process`` between ``open`` and ``close``. Both are optional, as in streaming ``foreach``."""
    if (
        hasattr(handler, "open")
        and handler.open(TaskContext.get().partitionId(), batch_id) is False
    ):
        raise OutputError("the handler declined to open, which would lose its records")
    failure = None
    try:
        yield getattr(handler, "process", handler)
    except BaseException as error:
        failure = error
        raise
    finally:
        if hasattr(handler, "close"):
            handler.close(failure)


def _try_process_record(process: Callable[[Row], None], record: Row) -> str | None:
    try:
        process(record)
    except (OutputError, MemoryError):
        raise
    except Exception as error:
        return f"{type(error).__name__}: {error}".encode(
            errors="backslashreplace"
        ).decode()
    return None


class ReceiptWriter:
    """Writes one ``RECEIPTS_SCHEMA`` row per processed record to the shared folder at ``uri``.

    A task's file stays hidden until the task succeeds, so readers never see a partial file.
    """

    types = pa.schema(
        [
            ("partition_id", pa.int64()),
            ("record_offset", pa.int64()),
            ("key_hex", pa.string()),
            ("value_bytes", pa.int64()),
            ("record_ts", pa.timestamp("us", "UTC")),
        ]
    )

    def __init__(self, uri: str, flush_every: int = 50_000):
        self.uri = uri
        self.flush_every = flush_every

    def open(self, partition_id: int, batch_id: int) -> bool:
        self._system, self._folder = pyarrow.fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        self._name = f"receipts-{batch_id}-{partition_id}-{uuid.uuid4().hex}.parquet"
        self._writer = None
        self._pending = []
        return True

    def process(self, record: Row) -> None:
        self._pending.append(self.receipt(record))
        if len(self._pending) >= self.flush_every:
            self._flush()

    def close(self, error: Exception | None) -> None:
        try:
            if error is None:
                self._flush()
        finally:
            if self._writer is not None:
                self._writer.close()
        if self._writer is not None and error is None:
            self._system.move(
                f"{self._folder}/_{self._name}", f"{self._folder}/{self._name}"
            )

    def receipt(self, record: Row) -> dict:
        key = record.record_key
        value = record.record_value
        return {
            "partition_id": record.partition_id,
            "record_offset": record.record_offset,
            "key_hex": None if key is None else key.hex().upper(),
            "value_bytes": None if value is None else len(value),
            "record_ts": record.record_ts.astimezone(timezone.utc),
        }

    def _flush(self) -> None:
        if not self._pending:
            return
        try:
            if self._writer is None:
                self._system.create_dir(self._folder)
                self._writer = pq.ParquetWriter(
                    f"{self._folder}/_{self._name}", self.types, filesystem=self._system
                )
            self._writer.write_table(pa.Table.from_pylist(self._pending, self.types))
        except OSError as error:
            raise OutputError(f"receipts can't be written to {self.uri}") from error
        self._pending = []


class JsonReceiptWriter(ReceiptWriter):
    """Writes ``JSON_RECEIPTS_SCHEMA`` receipts and raises on any value that isn't valid UTF-8 JSON.

    ``prev_offset`` is the last offset successfully processed in the same partition, so receipts show the replay order.
    """

    types = pa.schema(
        [*ReceiptWriter.types, ("topic", pa.string()), ("prev_offset", pa.int64())]
    )

    def open(self, partition_id: int, batch_id: int) -> bool:
        # By default Python accepts NaN and Infinity and rejects very long integers. The JSON spec does the opposite.
        self._json = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=self._refuse
        )
        self._last_offsets = {}
        return super().open(partition_id, batch_id)

    def receipt(self, record: Row) -> dict:
        if record.record_value is None:
            raise ValueError("the record has no value")
        self._json.decode(record.record_value.decode())
        partition = record.topic, record.partition_id
        prev_offset, self._last_offsets[partition] = (
            self._last_offsets.get(partition),
            record.record_offset,
        )
        return super().receipt(record) | {
            "topic": record.topic,
            "prev_offset": prev_offset,
        }

    @staticmethod
    def _refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")
