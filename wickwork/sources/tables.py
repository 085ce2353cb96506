"""Batch and streaming readers for files with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wickwork import files
from wickwork.schemas import TABLE_SCHEMAS
from wickwork.session import configure


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    return (
        configure(spark)
        .read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*_to_struct_type(schema).names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_files(
        spark,
        table_path(data_dir, name),
        TABLE_SCHEMAS[name],
        files_per_batch=files_per_batch,
    )


def read_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Recursively read all files at ``path``."""
    return configure(spark).read.load(
        path, file_format, schema, recursiveFileLookup=True
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively stream existing and new files at ``path``. Each file is read once per checkpoint."""
    reader = configure(spark).readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The streaming file source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, filename = path.rpartition("/")
        path = folder + separator + "{" + files.escape_glob(filename) + "}"
    return reader.load(path, file_format, schema)


def read_output(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by one of this library's jobs. The result is empty if nothing has been written yet."""
    if files.is_empty(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.load(path, file_format, schema).select(
        *_to_struct_type(schema).names
    )


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: str | StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read only the given folders, or return an empty DataFrame if there are none."""
    if not folders:
        return empty_dataframe(spark, schema)
    return spark.read.load(list(folders), file_format, schema, **options).select(
        *_to_struct_type(schema).names
    )


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    )
    return spark.range(0).limit(0).select(*null_columns)


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
