"""Path operations on whichever file system Spark is configured for."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Marker file for a folder that its job will never read again. The deepest such folder is an archive's date partition.
RETIRED = "_RETIRED"
MAX_RETIRED_DEPTH = 5


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to ``folder`` has completed."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker. Spark normally writes it, but a cluster may have that disabled."""
    _touch(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which is the same for all equivalent paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``folder``, or an empty list if it doesn't exist."""
    return sorted(_list_visible_names(spark, folder))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``folder``, that match a glob pattern such as ``topic=*/_SUCCESS``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    split_paths = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted(
        "/".join(segments[-1 - pattern.count("/") :]) for segments in split_paths
    )


def escape_glob(path: str) -> str:
    return re.sub(r"([\\{},*?\[\]])", r"\\\1", path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    return next(_list_visible_names(spark, folder), None) is None


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def list_retired_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the outermost retired folders under ``root``. No job needs them, so they can be deleted at any time."""
    outermost: list[str] = []
    for depth in range(1, MAX_RETIRED_DEPTH + 1):
        retired_prefixes = tuple(outermost)
        markers = glob_paths(spark, root, "*/" * depth + RETIRED)
        outermost += [
            marker.removesuffix(RETIRED)
            for marker in markers
            if not marker.startswith(retired_prefixes)
        ]
    return sorted(f"{root}/{folder.rstrip('/')}" for folder in outermost)


class ScratchFolders:
    """Tracks the intermediate folders of one run. Deletes only folders that the run created, never existing ones."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, folder: str) -> None:
        """Register ``folder`` as owned by this run unless it already exists. Call this before writing to it."""
        if not exists(self._spark, folder):
            self._created.add(folder)

    def move(self, source: str, target: str) -> None:
        """Rename a folder. This run claims ``target`` only if it owned ``source``."""
        if self._is_own(source):
            self.claim(target)
        move(self._spark, source, target)
        self._created.discard(source)

    def release(self, folder: str) -> None:
        if self._is_own(folder):
            fs, hadoop_path = _get_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._created.discard(folder)

    def retire(self, folder: str) -> None:
        """Delete ``folder`` if this run created it; otherwise keep it and mark it for ``list_retired_folders``."""
        if self._is_own(folder):
            self.release(folder)
        elif exists(self._spark, folder):
            _touch(self._spark, f"{folder}/{RETIRED}")

    def release_all(self) -> None:
        for folder in list(self._created):
            self.release(folder)

    def _is_own(self, folder: str) -> bool:
        """Return whether this run created ``folder`` or one of its ancestors."""
        segments = folder.split("/")
        ancestor_depths = (
            depth
            for depth in range(1, len(segments) + 1)
            if ".." not in segments[depth:]
        )
        return any(
            "/".join(segments[:depth]) in self._created for depth in ancestor_depths
        )


def _touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.create(hadoop_path).close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name
