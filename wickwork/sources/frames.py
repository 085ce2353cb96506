"""Read feed frames captured to files or a topic. The capture tool manages the socket connection to the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8, xxhash64

from wickwork.schemas import SOURCE_COLUMN_ALIASES, FRAMES_SCHEMA, SOURCE_ORDER_COLUMNS
from wickwork.sources.tables import read_files, stream_files

CAPTURE_FORMATS = ("parquet", "json", "text")


def read_frames(
    spark: SparkSession, path: str, file_format: str = "parquet", parse_tasks: int = 0
) -> DataFrame:
    """Read frames from Parquet or JSON Lines files with ``FRAMES_SCHEMA``, or from text with one frame per line.

    Parsing a frame costs far more than shuffling it, and row groups and compressed text files aren't splittable.
    ``parse_tasks`` repartitions the frames across that many tasks first; 0 keeps the input partitioning.
    """
    return _maybe_repartition(
        _fill_frame_columns(read_files(spark, path, _schema(file_format), file_format)),
        parse_tasks,
    )


def stream_frames(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    parse_tasks: int = 0,
) -> DataFrame:
    return _maybe_repartition(
        _fill_frame_columns(
            stream_files(
                spark, path, _schema(file_format), file_format, files_per_batch
            )
        ),
        parse_tasks,
    )


def records_to_frames(records: DataFrame) -> DataFrame:
    """Decode topic record values as frames, keeping ``SOURCE_ORDER_COLUMNS`` for ordering. Invalid UTF-8 becomes null."""
    frame = try_validate_utf8(col("record_value").cast("string")).alias("frame")
    return records.withColumnsRenamed(SOURCE_COLUMN_ALIASES).select(
        *SOURCE_ORDER_COLUMNS, col("record_ts").alias("received_at"), frame
    )


def _maybe_repartition(frames: DataFrame, num_partitions: int) -> DataFrame:
    return frames.repartition(num_partitions) if num_partitions else frames


def _schema(file_format: str) -> str:
    if file_format not in CAPTURE_FORMATS:
        raise ValueError(
            f"frames are captured as one of {CAPTURE_FORMATS}, not {file_format!r}"
        )
    return "value string" if file_format == "text" else FRAMES_SCHEMA


def _fill_frame_columns(raw_frames: DataFrame) -> DataFrame:
    """Derive the frame columns for plain text. It stores no ordering, so the IDs are arbitrary but deterministic."""
    if "frame" in raw_frames.columns:
        return raw_frames
    metadata = col("_metadata")
    return raw_frames.select(
        xxhash64(metadata["file_path"], "value").alias("frame_id"),
        xxhash64(metadata["file_path"]).alias("conn_id"),
        metadata["file_modification_time"].alias("received_at"),
        col("value").alias("frame"),
    )
