"""Change data capture and per-key value history for a topic, preserving what log compaction discards.

Records are ordered by offset. A null value is a tombstone, and a record that repeats its key's value is a no-op.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag, lead, when

from wickwork.operators.ordered import RowOrder
from wickwork.operators.topic_log import COMPACTION_KEY, PARTITION
from wickwork.schemas import RECORD_COLUMNS, RECORDS_SCHEMA
from wickwork.session import materialize

CHANGELOG_SCHEMA = (
    f"{RECORDS_SCHEMA}, change string, old_offset bigint, old_value binary"
)


def changes_between(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the changelog from applying ``updates`` to ``snapshot``. Both must have at most one record per key.

    Rows follow ``CHANGELOG_SCHEMA``: the new record, its change type (``insert``, ``update`` or ``delete``), and the
    previous value and offset. Updates no newer than the existing record are ignored, even if it is a tombstone.
    """
    previous = snapshot.select(
        *COMPACTION_KEY,
        col("record_offset").alias("old_offset"),
        col("record_value").alias("old_value"),
    )
    had_value = col("old_value").isNotNull()
    has_value = col("record_value").isNotNull()
    is_newer = col("old_offset").isNull() | (col("record_offset") > col("old_offset"))
    changed = updates.join(previous, list(COMPACTION_KEY), "left").filter(
        is_newer & _differs_from(col("old_value"))
    )
    return changed.select(
        *RECORD_COLUMNS,
        when(~has_value, "delete")
        .when(had_value, "update")
        .otherwise("insert")
        .alias("change"),
        when(had_value, col("old_offset")).alias("old_offset"),
        "old_value",
    )


def key_history(records: DataFrame) -> DataFrame:
    """Build a slowly changing dimension (SCD Type 2) for point-in-time joins, with one row per version of each key.

    A version is valid over ``[from_offset, to_offset)``. ``from_ts`` and ``to_ts`` are the timestamps at those offsets
    and may be out of order. ``ended_by`` is ``update`` or ``delete``. The end columns are null for current versions.
    Each key's records are split into slices so that a hot key is still distributed across many tasks.
    """

    def build_change_flag(window: WindowSpec) -> dict[str, Column]:
        return {"is_change": _differs_from(lag("record_value").over(window))}

    def build_end_columns(window: WindowSpec) -> dict[str, Column]:
        change_type = when(col("record_value").isNull(), "delete").otherwise("update")
        end_columns = {
            "to_offset": col("record_offset"),
            "to_ts": col("record_ts"),
            "ended_by": change_type,
        }
        return {name: lead(value).over(window) for name, value in end_columns.items()}

    keyed = records.dropna(subset="record_key").select(
        *COMPACTION_KEY, "record_value", "record_offset", "record_ts"
    )
    order = RowOrder.fit(keyed, COMPACTION_KEY, ["record_offset"])
    changes = (
        order.with_neighbours(keyed.distinct(), 1, build_change_flag)
        .filter("is_change")
        .drop("is_change")
    )
    versions = order.with_neighbours(
        materialize(changes, "key-changes"), 1, build_end_columns
    ).dropna(subset="record_value")
    return versions.withColumnsRenamed(
        {"record_offset": "from_offset", "record_ts": "from_ts"}
    )


def table_at_offsets(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``key_history`` rows that are current for a consumer at ``next_offset`` in each partition.

    Extra columns in ``positions``, such as the consumer group, are kept. Partitions with no position count as unread.
    """
    next_offset = col("next_offset")
    is_current = (col("from_offset") < next_offset) & (
        col("to_offset").isNull() | (col("to_offset") >= next_offset)
    )
    return history.join(positions, list(PARTITION)).filter(is_current)


def _differs_from(old_value: Column) -> Column:
    return ~col("record_value").eqNullSafe(old_value)
