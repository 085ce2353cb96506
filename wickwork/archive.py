"""A record archive whose daily runs incrementally apply each topic's compaction and retention settings.

For a retention-only topic, a run rewrites the single date partition that contains the retention cutoff and drops older
partitions without reading them. For a compacted topic, it reads the stored keys and rewrites the partitions that
contain a superseded record. All other files are left untouched. A run commits atomically when its manifest is written.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wickwork import files
from wickwork.functions.times import DAY, utc_date
from wickwork.manifest import SnapshotWriter
from wickwork.operators import cleanup
from wickwork.operators.cleanup import (
    STATS_SCHEMA,
    COUNT_COLUMNS,
    KEY_OFFSETS_SCHEMA,
    DATE_PARTITION_KEY,
)
from wickwork.operators.topic_log import filter_by_time_range
from wickwork.schemas import RECORD_COLUMNS, RECORDS_SCHEMA
from wickwork.session import materialize, scratch_scope
from wickwork.sinks.tables import write_once
from wickwork.sources.dated import (
    ArchivePartition,
    parse_partition_path,
    read_partitions,
)
from wickwork.sources.tables import read_folders
from wickwork.workspace import Workspace

RUNS_SCHEMA = f"run_date date, topic string, partition_id bigint, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}"


class RollingArchive:
    """Maintains the workspace's ``archive``, which ``ArchiveTopic`` can read, and three supporting tables.

    ``runs`` holds each run's counts and ``rejects`` the null-key records of compacted topics. ``removed_heads`` holds
    the last offset of each deleted or expired key, so that an older, late-arriving record can't restore the key.
    """

    def __init__(self, work: Workspace):
        self._spark = work.spark
        self._path = work.path("archive")
        self._snapshots = SnapshotWriter(work.spark, self._path, work.own)
        self._runs = work.table("runs")
        self._rejects = work.table("rejects")
        self._removed_heads = work.table(
            "removed_heads", combine=cleanup.highest_offsets
        )

    def records(self) -> DataFrame:
        return self._read(self._snapshots.latest.parts)

    def runs(self) -> DataFrame:
        """Return the counts of loaded, rejected, compacted, expired and retained records per run and partition."""
        return self._runs.read(RUNS_SCHEMA)

    def run(self, records: DataFrame, settings: DataFrame, run_date: date) -> None:
        """Load the ``records`` timestamped on ``run_date`` and apply ``settings`` as of the end of that UTC day.

        Dates must be processed in ascending order. Runs are idempotent, so an interrupted run can simply be retried.
        """
        run_number = int(f"{run_date:%Y%m%d}")
        day_start = datetime.combine(run_date, time(), timezone.utc)
        daily_df = filter_by_time_range(records, day_start, day_start + DAY).select(
            *RECORD_COLUMNS
        )
        self._wrap_up()
        if run_number <= self._snapshots.latest.number:
            if (
                self.runs().filter(col("run_date") == lit(run_date)).isEmpty()
                and not daily_df.isEmpty()
            ):
                raise ValueError(
                    f"the archive has gone past {run_date} without loading it"
                )
            return
        folder = self._snapshots.begin(run_number)
        loaded_paths = self._write(
            daily_df.distinct().withColumn("record_date", utc_date("record_ts")),
            f"{folder}/step=load",
        )
        with scratch_scope(self._spark):
            rewritten_paths, replaced_paths = self._clean(
                folder, loaded_paths, settings, day_start + DAY
            )
        self._snapshots.commit(
            run_number, folder, loaded_paths + rewritten_paths, replaced_paths
        )
        self._wrap_up()

    def _clean(
        self, folder: str, loaded_paths: list[str], settings: DataFrame, as_of: datetime
    ) -> tuple[list[str], set[str]]:
        """Rewrite the partitions that have records to remove, and return the new paths and the paths they replace."""
        partition_paths = {
            parse_partition_path(path): path
            for path in [*self._snapshots.latest.parts, *loaded_paths]
        }
        stats_df = materialize(
            cleanup.update_stats_after_load(self._contents(), self._read(loaded_paths)),
            "contents",
        )
        plan_df = cleanup.plan_cleanup(stats_df, settings, as_of)
        # Small enough to collect: one row per topic and date, like the manifest.
        plan = {(row.topic, row.record_date): row for row in plan_df.collect()}
        compactable = {partition for partition, row in plan.items() if row.compaction}
        uncompacted = {
            partition for partition in compactable if not plan[partition].is_compacted
        }
        expiring = {
            partition
            for partition, row in plan.items()
            if row.some_expire and (row.compaction or not row.all_expire)
        }

        def read(partitions: Iterable[ArchivePartition]) -> DataFrame:
            return self._read(partition_paths[partition] for partition in partitions)

        def read_with_removal_reason(partitions: set[ArchivePartition]) -> DataFrame:
            return cleanup.with_removal_reason(
                read(partitions & compactable),
                read(partitions - compactable),
                key_heads_df,
                settings,
                as_of,
            )

        key_heads_df = cleanup.key_heads(
            read(uncompacted),
            read(compactable - uncompacted),
            self._removed_heads.read(KEY_OFFSETS_SCHEMA),
        )
        key_heads_df = materialize(key_heads_df, "key-heads")
        superseded = set(
            map(
                tuple,
                key_heads_df.select("topic", "beaten_on").dropna().distinct().collect(),
            )
        )
        counts_df = cleanup.tally(
            read_with_removal_reason(uncompacted | superseded | expiring)
        )
        counts_df = materialize(
            counts_df.unionByName(cleanup.count_fully_expired(stats_df, plan_df)),
            "tally",
        )
        retained_counts = {
            (topic, day): count
            for topic, day, count in cleanup.find_changed_partitions(
                counts_df
            ).collect()
        }

        self._note_removals(
            folder,
            read_with_removal_reason(compactable & set(retained_counts)).dropna(
                subset="fate"
            ),
        )
        retained_df = read_with_removal_reason(
            {partition for partition, count in retained_counts.items() if count}
        ).filter(col("fate").isNull())
        rewritten_paths = self._write(
            retained_df.drop("fate", "is_head"), f"{folder}/step=clean"
        )
        self._note(
            folder,
            "contents",
            cleanup.update_stats_after_cleanup(
                stats_df, counts_df, self._read(rewritten_paths), settings
            ),
        )
        return rewritten_paths, {
            partition_paths[partition] for partition in retained_counts
        }

    def _note_removals(self, folder: str, removed_df: DataFrame) -> None:
        self._note(
            folder,
            "rejects",
            removed_df.filter(col("record_key").isNull()).select(*RECORD_COLUMNS),
        )
        self._note(
            folder,
            "removed_heads",
            cleanup.highest_offsets(removed_df.filter("is_head")),
        )

    def _wrap_up(self) -> None:
        """Run the latest manifest's post-commit steps. Each is idempotent, so the next run can finish them."""
        latest = self._snapshots.latest
        if latest.folder is None:
            return
        self._rejects.adopt(
            self._notes(latest.folder, "rejects"), latest.number, RECORDS_SCHEMA
        )
        self._removed_heads.adopt(
            self._notes(latest.folder, "removed_heads"),
            latest.number,
            KEY_OFFSETS_SCHEMA,
        )
        run_date = lit(date.fromisoformat(f"{latest.number:08}")).alias("run_date")
        self._runs.append(
            cleanup.report(self._contents()).select(run_date, "*"), latest.number
        )
        self._snapshots.retire_replaced()

    def _write(self, records: DataFrame, folder: str) -> list[str]:
        """Write ``records``, rebalanced for even file sizes despite topic skew, and return the partition paths."""
        records.hint("rebalance", *DATE_PARTITION_KEY).write.parquet(
            f"{self._path}/{folder}", partitionBy=list(DATE_PARTITION_KEY)
        )
        written_paths = files.glob_paths(
            self._spark, f"{self._path}/{folder}", "topic=*/record_date=*"
        )
        return [f"{folder}/{path}" for path in written_paths]

    def _read(self, partition_paths: Iterable[str]) -> DataFrame:
        return read_partitions(self._spark, self._path, partition_paths)

    def _contents(self) -> DataFrame:
        folder = self._snapshots.latest.folder
        return read_folders(
            self._spark,
            [self._notes(folder, "contents")] if folder else [],
            STATS_SCHEMA,
        )

    def _note(self, folder: str, name: str, df: DataFrame) -> None:
        write_once(df, self._notes(folder, name))

    def _notes(self, folder: str, name: str) -> str:
        return f"{self._path}/{folder}/_notes/{name}"
