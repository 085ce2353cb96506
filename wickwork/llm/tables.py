"""Helpers for reading corpus tables and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from wickwork.llm.rows import unpack_row, row_struct
from wickwork.session import configure, materialize
from wickwork.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
SHUFFLE_FILE_CLEANUP = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session, capping Arrow batches of long texts for Python workers unless a limit is already set."""
    if spark.conf.get(ARROW_BATCH_BYTES[0], None) is None:
        spark.conf.set(*ARROW_BATCH_BYTES)
    return configure(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def stash(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its shuffle files, which are no longer needed."""
    with _temporary_conf(df.sparkSession, *SHUFFLE_FILE_CLEANUP):
        return materialize(df, label)


def with_stored_progress(df: DataFrame) -> DataFrame:
    """Add ``progress``, each row's relative position (0 to 1) in a sorted table, without re-sorting the rows.

    Spark writes a sorted result to Parquet files numbered in sort order, but reads them back in arbitrary order.
    Position is therefore derived from the file path and row index. Input without file metadata is materialized first.
    """
    try:
        indexed = df.select(row_struct(), "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        indexed = stash(df.select(row_struct()), "sorted").select(
            "row", "_metadata.file_path", "_metadata.row_index"
        )
    file_stats = indexed.groupBy("file_path").agg(
        (F.max("row_index") + 1).alias("rows")
    )
    # This unpartitioned window holds only one row per file, like Spark's own file listing.
    file_window = Window.orderBy(length("file_path"), "file_path")
    total_rows = F.sum("rows").over(
        file_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    file_stats = stash(
        file_stats.withColumns(
            {
                "before": F.sum("rows").over(file_window) - col("rows"),
                "total": total_rows,
            }
        ),
        "files",
    )
    return unpack_row(
        indexed.join(file_stats, "file_path"),
        progress=(col("before") + col("row_index")) / col("total"),
    )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
