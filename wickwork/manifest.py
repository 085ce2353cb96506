"""Snapshot manifests that track which directories make up a table.

The table's single writer puts new files in their own directory, ``snapshot=<number>.<attempt>``, then writes a
manifest listing all active directories, old and new. The manifest is published with an atomic rename, so readers
never see a partial commit, and an interrupted write leaves the table unchanged.
"""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import SparkSession

from wickwork import files

MANIFEST_FILENAME = "_manifest.json"
SNAPSHOT_PREFIX = "snapshot="


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at version ``number``. All paths are relative to the table root.

    ``parts`` maps active directories to their sizes in bytes. ``replaced`` lists the directories that only the
    previous snapshot needs.
    """

    number: int = 0
    folder: str | None = None
    parts: dict[str, int] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)


def latest_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Return the latest committed snapshot of the table at ``path``, or an empty snapshot if there is none."""
    manifests = files.glob_paths(spark, path, f"{SNAPSHOT_PREFIX}*/{MANIFEST_FILENAME}")
    if not manifests:
        return Snapshot()
    return Snapshot(
        **json.loads(
            files.read_text(
                spark, f"{path}/{max(manifests, key=_parse_snapshot_number)}"
            )
        )
    )


class SnapshotWriter:
    """Stages and commits new snapshots on top of a table's ``latest`` snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, scratch_folders: files.ScratchFolders
    ):
        self._spark = spark
        self._path = path
        self._own = scratch_folders
        self.latest = latest_snapshot(spark, path)

    def begin(self, number: int) -> str:
        """Reserve and return a new directory for snapshot ``number``, retiring those left by aborted attempts."""
        if number <= self.latest.number:
            raise ValueError(
                f"{self._path} is already at snapshot {self.latest.number}"
            )
        self._require_no_other_writer()
        for snapshot_dir in files.glob_paths(
            self._spark, self._path, f"{SNAPSHOT_PREFIX}*"
        ):
            if _parse_snapshot_number(snapshot_dir) > self.latest.number:
                self._own.retire(f"{self._path}/{snapshot_dir}")
        attempt_dirs = (f"{SNAPSHOT_PREFIX}{number}.{attempt}" for attempt in count())
        folder = next(
            name
            for name in attempt_dirs
            if not files.exists(self._spark, f"{self._path}/{name}")
        )
        self._own.claim(f"{self._path}/{folder}")
        return folder

    def commit(
        self, number: int, folder: str, added: Collection[str], removed: Collection[str]
    ) -> None:
        """Commit a snapshot of the existing and ``added`` parts, excluding any listed in ``removed``."""
        parts = {
            part: self.size(part)
            for part in [*self.latest.parts, *added]
            if part not in removed
        }
        # A top-level directory is retired as a whole once it contains no active parts.
        active_dirs = {folder, *map(_top_level_dir, parts)}
        obsolete_dirs = {
            part if _top_level_dir(part) in active_dirs else _top_level_dir(part)
            for part in removed
        }
        obsolete_dirs |= {self.latest.folder} - active_dirs - {None}
        snapshot = Snapshot(number, folder, parts, sorted(obsolete_dirs))
        self._require_no_other_writer()
        files.publish_text(
            self._spark,
            f"{self._path}/{folder}/{MANIFEST_FILENAME}",
            json.dumps(asdict(snapshot), indent=1),
        )
        self.latest = snapshot

    def retire_replaced(self) -> None:
        """Retire the directories that only the previous snapshot needs. Readers still using that snapshot will fail."""
        for folder in self.latest.replaced:
            self._own.retire(f"{self._path}/{folder}")

    def size(self, part: str) -> int:
        return self.latest.parts.get(part) or files.size(
            self._spark, f"{self._path}/{part}"
        )

    def _require_no_other_writer(self) -> None:
        """Raise if another writer has committed, e.g. because the job was started twice. This is not a lock."""
        if latest_snapshot(self._spark, self._path).folder != self.latest.folder:
            raise RuntimeError(f"another writer has changed {self._path}")


def _parse_snapshot_number(name: str) -> int:
    return int(name.removeprefix(SNAPSHOT_PREFIX).partition(".")[0])


def _top_level_dir(part: str) -> str:
    return part.partition("/")[0]
