"""Read archives partitioned as ``topic=<name>/record_date=<UTC date>``, with partition pruning on topic and date."""

from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wickwork import files
from wickwork.manifest import latest_snapshot
from wickwork.schemas import RECORDS_SCHEMA
from wickwork.sources.tables import read_folders, read_output

DATED_RECORDS_SCHEMA = f"{RECORDS_SCHEMA}, record_date date"

# The folder name that Spark uses for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ArchivePartition = tuple[str, date]


def read_dated_archive(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a landed or cleaned archive as ``DATED_RECORDS_SCHEMA``; None if not partitioned by ``DATE_PARTITION_KEY``."""
    if (snapshot := latest_snapshot(spark, path)).folder:
        return read_partitions(spark, path, snapshot.parts)
    if files.glob_paths(spark, path, "topic=*/record_date=*") and not files.glob_paths(
        spark, path, "topic=*/batch_id=*"
    ):
        return read_output(spark, path, DATED_RECORDS_SCHEMA).fillna({"topic": ""})
    return None


def read_partitions(
    spark: SparkSession, path: str, partition_paths: Iterable[str]
) -> DataFrame:
    """Read the given partition folders under ``path`` without listing any others."""
    folders = [f"{path}/{partition_path}" for partition_path in partition_paths]
    return read_folders(spark, folders, DATED_RECORDS_SCHEMA, basePath=path).fillna(
        {"topic": ""}
    )


def parse_partition_path(partition_path: str) -> ArchivePartition:
    topic, record_date = (
        segment.partition("=")[2] for segment in partition_path.split("/")[-2:]
    )
    return (
        "" if topic == HIVE_DEFAULT_PARTITION else unquote(topic)
    ), date.fromisoformat(record_date)
