"""Spark session configuration and scratch storage."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wickwork.files import ScratchFolders

REQUIRED_SETTINGS = {
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark 4.1 lets a union inherit its inputs' partitioning, which adaptive query execution may then change.
    # A downstream join fails intermittently with "Can't zip RDDs with unequal numbers of partitions".
    "spark.sql.unionOutputPartitioning": "false",
}

PREFERRED_SETTINGS = {
    # Split join partitions skewed by a hot symbol, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has statistics for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # State for open windows may not fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot symbol's trades into session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_scratch_tables: ContextVar[ScratchFolders | None] = ContextVar(
    "scratch_tables", default=None
)
_shuffle_setting_lock = threading.Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any preferred settings that the caller has not set."""
    preferred = dict(PREFERRED_SETTINGS)
    if _is_local(spark):
        preferred["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    defaults = {
        key: value
        for key, value in preferred.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "wickwork", master: str | None = None
) -> SparkSession:
    """Return a configured session. The UTC time zone only affects how timestamps are displayed, not results."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    # Capturing a Python stack trace for every column expression slows the planning of each micro-batch.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Configure the session and return its number of shuffle partitions."""
    return int(configure(spark).conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def at_least_shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Use at least ``tasks`` shuffle partitions within the block. A stream started there keeps that count."""
    key = "spark.sql.shuffle.partitions"
    with _shuffle_setting_lock:
        if tasks <= int(spark.conf.get(key)):
            yield
            return
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, str(tasks))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickwork-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/wickwork/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to avoid recomputing reused results.

    The table survives executor loss, and its size statistics let Spark decide
    whether to broadcast it in a join.
    """
    path = new_scratch_path(rows.sparkSession, label)
    if scratch_folders := _scratch_tables.get():
        scratch_folders.claim(path)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Drop scratch tables created within the block on exit. Results that depend on them must be written first."""
    token = _scratch_tables.set(scratch_folders := ScratchFolders(spark))
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        scratch_folders.release_all()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block for reuse across writes. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
