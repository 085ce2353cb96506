"""Streaming state persisted across micro-batches in a self-compacting table."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wickwork import files
from wickwork.sinks.tables import append_batch, get_batch_path
from wickwork.sources.tables import empty_dataframe, read_output


class CompactingLog:
    """A changelog in which each batch appends only its own changes. Compaction follows binary counter carries.

    After n batches the log has at most log2(n) + 1 folders, and each row has been rewritten at most that many times.
    Compacted folders are cleaned up once no retried batch can need them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._own = files.ScratchFolders(spark)

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows appended before ``batch_id``. A key may appear once in each folder."""
        return self._read(_get_covering_folder_ids(batch_id))

    def append(
        self,
        changes: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge ``changes`` with the folders due for compaction, write the result exactly once, and return it."""
        combined = changes.unionByName(
            self._read(_get_merged_folder_ids(batch_id)), allowMissingColumns=True
        )
        self._own.claim(get_batch_path(self._path, batch_id))
        stored = append_batch(
            merge_fn(combined), self._path, batch_id, self._partition_by
        )
        for merged_id in _get_merged_folder_ids(batch_id - 1):
            self._own.retire(get_batch_path(self._path, merged_id))
        return stored

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        folders = [get_batch_path(self._path, batch_id) for batch_id in batch_ids]
        if missing := [
            folder for folder in folders if not files.is_complete(self._spark, folder)
        ]:
            raise FileNotFoundError(
                f"{missing[0]} is missing, and the stream has to continue from it"
            )
        batch_dfs = (
            read_output(self._spark, folder, self._schema) for folder in folders
        )
        return reduce(
            lambda acc, df: acc.union(df),
            batch_dfs,
            empty_dataframe(self._spark, self._schema),
        )


def _get_covering_folder_ids(num_batches: int) -> list[int]:
    """Return the IDs of the folders that hold the first ``num_batches`` batches, one per set bit of that number."""
    return (
        [num_batches - 1, *_get_covering_folder_ids(num_batches & (num_batches - 1))]
        if num_batches > 0
        else []
    )


def _get_merged_folder_ids(batch_id: int) -> list[int]:
    return [
        folder_id
        for folder_id in _get_covering_folder_ids(batch_id)
        if folder_id not in _get_covering_folder_ids(batch_id + 1)
    ]
