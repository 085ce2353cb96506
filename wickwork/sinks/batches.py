"""Tables for streaming micro-batch appends, with incremental compaction of small files."""

import json
import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickwork import files
from wickwork.manifest import SnapshotWriter, latest_snapshot
from wickwork.sinks.tables import get_batch_path, write_once
from wickwork.sources.tables import read_folders

MERGE_EVERY = 16
FILE_BYTES = 128 << 20
# In an append-only table, a folder of this size does not benefit from further compaction.
FULL_BYTES = 8 * FILE_BYTES

CombineFn = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A table that writes each batch to a separate folder and periodically compacts small folders.

    Compaction is size-tiered: a folder is only merged with others that total at least its size. Each row is therefore
    rewritten about log2(table size / batch size) times, and a large table is never rewritten for a small batch.
    The table has about that many folders, plus those that reached ``FULL_BYTES`` and the ``merge_every`` newest.
    Setting ``merge_every`` to 0 disables compaction.

    With ``combine``, which returns one row per key, batches are upserts to a keyed table. It is applied both on read
    and during compaction, so it must be commutative and associative.
    With ``key`` columns, compaction range-partitions and sorts its output, so a key filter skips all but one file.
    ``purge`` deletes rows permanently. It only runs in a full compaction, when no older row for a key can reappear.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        own: files.ScratchFolders,
        file_format: str = "parquet",
        combine: CombineFn | None = None,
        merge_every: int = MERGE_EVERY,
        key: Sequence[str] = (),
        purge: CombineFn | None = None,
    ):
        self.path = path
        self._spark = spark
        self._own = own
        self._file_format = file_format
        self._combine = combine
        self._merge_every = merge_every
        self._key = key
        self._purge = purge

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch exactly once and return the stored rows. IDs must increase; only the last may be retried."""
        self._own.claim(get_batch_path(self.path, batch_id))
        stored = write_once(
            self._combined(df),
            get_batch_path(self.path, batch_id),
            file_format=self._file_format,
        )
        self._merge_if_due(batch_id, df.schema)
        return stored

    def append_json(self, rows: list[dict], batch_id: int, schema: str) -> None:
        """Like ``append``, but write a few rows to a JSON table from the driver to avoid the cost of a Spark job."""
        folder = get_batch_path(self.path, batch_id)
        self._own.claim(folder)
        if not files.exists(self._spark, f"{folder}/part-0.json"):
            files.publish_text(
                self._spark,
                f"{folder}/part-0.json",
                "".join(f"{json.dumps(row)}\n" for row in rows),
            )
        files.mark_complete(self._spark, folder)
        self._merge_if_due(batch_id, schema)

    def adopt(self, folder: str, batch_id: int, schema: str) -> None:
        """Like ``append``, but move a completed batch from ``folder``. A missing folder is treated as already moved."""
        if files.is_complete(self._spark, folder):
            files.make_folder(self._spark, self.path)
            self._own.move(folder, get_batch_path(self.path, batch_id))
            self._merge_if_due(batch_id, schema)

    def next_batch_id(self) -> int:
        return max(_list_committed_batches(self._spark, self.path), default=-1) + 1

    def read(self, schema: str | StructType) -> DataFrame:
        """Read all committed batches. ``schema`` must include the columns that ``combine`` uses."""
        folders = list_active_folders(self._spark, self.path)
        df = read_folders(self._spark, folders, schema, self._file_format)
        return self._combined(df) if len(folders) > 1 else df

    def lookup(
        self,
        keys: DataFrame,
        schema: str | StructType,
        without_batch: int | None = None,
    ) -> DataFrame:
        """Return the rows matching ``keys``, optionally excluding ``without_batch``, which must be the latest batch.

        If Spark can broadcast ``keys``, the semi join filters rows as they are scanned, without shuffling the table.
        """
        folders = list_active_folders(self._spark, self.path)
        if without_batch is not None:
            if folders[-1:] != [get_batch_path(self.path, without_batch)]:
                raise ValueError(
                    f"batch {without_batch} is not the last of {self.path}"
                )
            folders.pop()
        df = read_folders(self._spark, folders, schema, self._file_format)
        return self._combined(
            df.join(keys, keys.columns, "left_semi").select(*df.columns)
        )

    @cached_property
    def _snapshots(self) -> SnapshotWriter:
        return SnapshotWriter(self._spark, self.path, self._own)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df) if self._combine else df

    def _merge_if_due(self, batch_id: int, schema: str | StructType) -> None:
        """Compact batches before ``batch_id`` if due. Replaced folders remain for readers until the next compaction."""
        snapshots = self._snapshots if 0 < self._merge_every <= batch_id else None
        if not snapshots or batch_id < snapshots.latest.number + self._merge_every:
            return
        batches = _list_committed_batches(self._spark, self.path)
        added = [
            name
            for committed_id, name in batches.items()
            if snapshots.latest.number <= committed_id < batch_id
        ]
        if len(added) < self._merge_every:
            return
        snapshots.retire_replaced()
        sizes = {
            part: snapshots.size(part) for part in [*snapshots.latest.parts, *added]
        }
        to_compact = select_folders_to_compact(
            {
                part: size
                for part, size in sizes.items()
                if self._combine or size < FULL_BYTES
            }
        )
        folder = snapshots.begin(batch_id)
        if to_compact:
            df = read_folders(
                self._spark,
                [f"{self.path}/{part}" for part in to_compact],
                schema,
                self._file_format,
            )
            num_files = max(math.ceil(sum(map(sizes.get, to_compact)) / FILE_BYTES), 1)
            compacted = self._in_files(df, num_files)
            if self._purge and len(to_compact) == len(sizes):
                compacted = self._purge(compacted)
            compacted.write.save(f"{self.path}/{folder}", self._file_format)
            added.append(folder)
        snapshots.commit(batch_id, folder, added, set(to_compact))

    def _in_files(self, df: DataFrame, count: int) -> DataFrame:
        if not self._key:
            return self._combined(df).coalesce(count)
        # Each key has at most one row per folder, so there is no key skew. `combine` reuses the range partitioning.
        return self._combined(
            df.repartitionByRange(count, *self._key)
        ).sortWithinPartitions(*self._key)


def select_folders_to_compact(sizes: dict[str, int]) -> list[str]:
    """Return the largest set of folders in which no folder is larger than the others combined.

    Each excluded folder is larger than all smaller folders combined.
    """
    candidates = sorted(sizes, key=sizes.get)
    total_bytes = sum(sizes.values())
    while candidates and 2 * sizes[candidates[-1]] > total_bytes:
        total_bytes -= sizes[candidates.pop()]
    return candidates


def list_active_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that together contain each row of a ``BatchTable`` exactly once, for any tool to read."""
    # List batches before reading the snapshot. In the reverse order, a concurrent compaction could hide some batches.
    batches = _list_committed_batches(spark, path)
    snapshot = latest_snapshot(spark, path)
    newer_batches = [
        name
        for batch_id, name in sorted(batches.items())
        if batch_id >= snapshot.number
    ]
    return [f"{path}/{name}" for name in [*snapshot.parts, *newer_batches]]


def _list_committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    names = (
        marker.partition("/")[0]
        for marker in files.glob_paths(spark, path, "batch_id=*/_SUCCESS")
    )
    return {int(name.partition("=")[2]): name for name in names}
