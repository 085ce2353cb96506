"""Idempotent writes to Parquet and text tables, so retries and reruns don't duplicate rows."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wickwork import files
from wickwork.session import cached
from wickwork.sources.tables import read_output

FOLDER_VALUE = re.compile(r"[A-Za-z0-9_.+-]+")

# The column that tells a downstream query which upstream micro-batch produced a row.
LOAD = "load"

# The hidden folder within a table where a batch is staged before it is published.
WRITING = "_writing"


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table with ``rows`` and return the stored table."""
    _overwrite(rows, path, partition_by, "static")
    return read_output(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``rows`` and leave the others unchanged."""
    _overwrite(rows, path, partition_by, "dynamic")


def write_once(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``rows`` unless a previous attempt completed, and return the stored data."""
    if not files.is_complete(rows.sparkSession, path):
        _overwrite(rows, path, partition_by, "static", file_format)
        files.mark_complete(rows.sparkSession, path)
    return read_output(rows.sparkSession, path, rows.schema, file_format)


def get_batch_path(path: str, batch_id: int | str) -> str:
    return f"{path}/batch_id={batch_id}"


def append_batch(
    rows: DataFrame, path: str, batch_id: int | str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a micro-batch to a table exactly once and return the stored batch."""
    return write_once(rows, get_batch_path(path, batch_id), partition_by)


def publish_batch_with_load_id(
    rows: DataFrame, path: str, batch_id: int, scratch: files.ScratchFolders
) -> None:
    """Add the batch ID as the ``LOAD`` column, then call ``publish_batch``."""
    publish_batch(
        rows.withColumn(LOAD, lit(batch_id).cast("bigint")), path, batch_id, scratch
    )


def publish_batch(
    rows: DataFrame, path: str, batch_id: int, scratch: files.ScratchFolders
) -> None:
    """Append a micro-batch exactly once, using a single rename so downstream queries see all its files together."""
    spark = rows.sparkSession
    staging_path = f"{path}/{WRITING}/{batch_id}"
    if not files.exists(spark, get_batch_path(path, batch_id)):
        scratch.claim(staging_path)
        write_once(rows, staging_path)
        scratch.move(staging_path, get_batch_path(path, batch_id))


def read_previous_batch(
    spark: SparkSession, path: str, batch_id: int, schema: str | StructType
) -> DataFrame:
    """Read the output of the micro-batch before ``batch_id``. The result is empty for the first batch."""
    folder = get_batch_path(path, batch_id - 1)
    if batch_id > 0 and not files.is_complete(spark, folder):
        raise FileNotFoundError(
            f"{folder} is missing, and batch {batch_id} has to continue from it"
        )
    return read_output(spark, folder, schema)


def upsert_batch(
    changes: DataFrame,
    path: str,
    batch_id: int | str,
    partition: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a batch into a plain Parquet table exactly once, rewriting only the affected partitions.

    ``changes`` must have one row per key. ``merge_fn`` receives the changes unioned with the existing rows of
    those partitions and must also return one row per key. The result is staged before the table is
    modified, so rerunning the batch recovers from a failure at any point. ``partition`` must be a non-null,
    low-cardinality column, such as a date, hour or hash bucket, whose values are valid folder names.
    """
    spark = changes.sparkSession
    commit_path = f"{path}/_batches/{batch_id}"
    if files.is_complete(spark, commit_path):
        return
    staging_path = f"{commit_path}/merged"
    scratch = files.ScratchFolders(spark)
    scratch.claim(staging_path)
    if not files.is_complete(spark, staging_path):
        _stage_merged_partitions(changes, path, staging_path, partition, merge_fn)
    if files.is_complete(spark, staging_path):
        replace_partitions(
            read_output(spark, staging_path, changes.schema), path, [partition]
        )
    files.mark_complete(spark, commit_path)
    scratch.retire(staging_path)


def _stage_merged_partitions(
    changes: DataFrame,
    path: str,
    staging_path: str,
    partition: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Write the merged contents of the affected partitions, if any, to ``staging_path``."""
    spark = changes.sparkSession
    partition_value = col(partition).cast("string")
    if files.is_empty(spark, path):
        write_once(changes, staging_path)
        return
    with cached(changes):
        affected_partitions = [
            row[0] for row in changes.select(partition_value).distinct().collect()
        ]
        if not all(
            name and FOLDER_VALUE.fullmatch(name) for name in affected_partitions
        ):
            raise ValueError(
                f"{partition} has values that don't name a folder as they are"
            )
        # List and merge only the affected partition folders, regardless of how many the table has.
        folders = {name: f"{path}/{partition}={name}" for name in affected_partitions}
        folders = {
            name: folder
            for name, folder in folders.items()
            if files.exists(spark, folder)
        }
        merged = changes
        if folders:
            existing = spark.read.load(
                list(folders.values()), "parquet", changes.schema, basePath=path
            )
            partition_exists = partition_value.isin(*folders)
            merged = changes.filter(~partition_exists).unionByName(
                merge_fn(existing.unionByName(changes.filter(partition_exists)))
            )
        if affected_partitions:
            write_once(merged, staging_path)


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    scope: str,
    file_format: str = "parquet",
) -> None:
    rows.write.save(
        path, file_format, "overwrite", list(partition_by), partitionOverwriteMode=scope
    )
