"""Ordered window functions over skewed groups that are too large for one task.

A regular window sends each group to a single task, and one symbol may account for a third of all
trades. ``RowOrder`` range-partitions the rows into slices of similar size, regardless of group
boundaries, evaluates the window within each slice, and merges results across slices using a small
summary. Results are exact for any slice boundaries; sampling only affects partition balance.
"""

import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

SLICE = "_slice"
MIN_SLICE_ROWS = 2_000
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 200
MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class SlicedAggregate:
    """An aggregate over a group's preceding rows, or all its rows, that can be merged from per-slice results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False
    whole_group: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def preceding_sum(value: Column) -> SlicedAggregate:
    """Sum ``value`` over the group's preceding rows; null for the first row."""
    return SlicedAggregate(
        value, F.sum, lambda carry, local: coalesce(carry + local, carry, local)
    )


def group_sum(value: Column) -> SlicedAggregate:
    """Sum ``value`` over all rows of the group."""
    return SlicedAggregate(value, F.sum, coalesce, whole_group=True)


def preceding_max(value: Column) -> SlicedAggregate:
    """Take the maximum ``value`` over the group's preceding rows; null for the first row."""
    return SlicedAggregate(value, F.max, greatest)


def preceding_value(value: Column) -> SlicedAggregate:
    """Take the last non-null ``value`` from the group's preceding rows."""
    return SlicedAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda carry, local: coalesce(local, carry),
        needs_order=True,
    )


@dataclass(frozen=True)
class RowOrder:
    """A range partitioning of rows grouped on ``by`` and sorted on ``order`` (integer or timestamp columns)."""

    by: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
    ) -> "RowOrder":
        """Choose slice boundaries by sampling ``df``, which may contain duplicates that are removed before a scan.

        Defaults to one slice per shuffle partition. At most about ``MAX_SAMPLES`` sort keys are
        collected to the driver, regardless of input size.
        """
        row_count = df.count()
        if slices is None:
            slices = min(
                _tasks(df.sparkSession), MAX_SLICES, row_count // MIN_SLICE_ROWS
            )
        if slices < 2 or row_count == 0:
            return cls(tuple(by), tuple(order), ())
        sample = df.sample(
            min(SAMPLES_PER_SLICE * slices, MAX_SAMPLES, row_count) / row_count, seed=0
        )
        sort_keys = sorted(
            {tuple(row[0]) for row in sample.select(_position(df, by, order)).collect()}
        )
        boundaries = {
            sort_keys[len(sort_keys) * index // slices]
            for index in range(1, slices)
            if sort_keys
        }
        return cls(tuple(by), tuple(order), tuple(sorted(boundaries)))

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, which is non-decreasing in each group's sort order, and put each slice in its own partition.

        Windows and aggregates whose keys include ``SLICE`` need no further shuffle.
        """
        return self._numbered(df).repartitionById(len(self.cuts) + 1, SLICE)

    def scan(self, df: DataFrame, **aggregates: SlicedAggregate) -> DataFrame:
        """Add one column per aggregate, named after its keyword argument."""
        local_columns = {
            name: agg.over(agg.value, self._within_slice())
            for name, agg in aggregates.items()
        }
        scanned = self.sliced(df).withColumns(local_columns)
        if not self.cuts:
            return scanned.drop(SLICE)

        join_keys = (SLICE, *self.by)
        join_condition = reduce(
            operator.and_,
            (col(key).eqNullSafe(col(f"_carry_{key}")) for key in join_keys),
        )
        # Safe to broadcast: only groups that span a boundary have carry values, so at most two rows per boundary.
        joined = scanned.join(
            broadcast(self._carries(df, aggregates)), join_condition, "left"
        )
        merged_columns = {
            name: agg.combine(col(f"_carry_{name}"), col(name))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(merged_columns).select(*scanned.columns).drop(SLICE)

    def with_neighbours(
        self,
        df: DataFrame,
        radius: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add the columns from ``build_columns(window)``, which may read up to ``radius`` rows in each direction.

        Rows near a slice boundary have neighbours in other slices. They are computed in a second window
        that contains only the few rows on either side of each boundary.
        """
        slice_window = self._within_slice()
        row_count = count("*").over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        row_number = F.row_number().over(slice_window)
        ranked = self.sliced(df).withColumn(
            "_depth", least(row_number, row_count - row_number + 1)
        )
        edge_distance = col("_depth")
        interior_rows = ranked.withColumns(build_columns(slice_window)).filter(
            edge_distance > radius
        )
        boundary_rows = ranked.filter(edge_distance <= 2 * radius).withColumns(
            build_columns(Window.partitionBy(*self.by).orderBy(*self.order))
        )
        return interior_rows.unionByName(
            boundary_rows.filter(edge_distance <= radius)
        ).drop("_depth", SLICE)

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID by binary search over the slice boundaries."""
        df = df.withColumns(
            {"_position": _position(df, self.by, self.order), SLICE: lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            # Each iteration determines one bit of the ID by comparing with the boundary selected by the higher bits.
            boundaries = from_json(
                lit(json.dumps(self.cuts[(1 << bit) - 1 :: 2 << bit])),
                "array<array<bigint>>",
            )
            in_upper_half = get(boundaries, col(SLICE)) <= col("_position")
            df = df.withColumn(
                SLICE, 2 * col(SLICE) + when(in_upper_half, 1).otherwise(0)
            )
        return df.drop("_position")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE, *self.by).orderBy(*self.order)

    def _carries(
        self, df: DataFrame, aggregates: dict[str, SlicedAggregate]
    ) -> DataFrame:
        """Compute carry values: the partial aggregates that each slice of a group needs from its other slices."""

        def summarize_slice(agg: SlicedAggregate) -> Column:
            if agg.needs_order:
                sort_key = (
                    struct(*self.order) if len(self.order) > 1 else col(self.order[0])
                )
                return max_by(agg.value, when(agg.value.isNotNull(), sort_key))
            return agg.aggregate(agg.value)

        summary_columns = (
            summarize_slice(agg).alias(name) for name, agg in aggregates.items()
        )
        slice_summaries = (
            self._numbered(df).groupBy(SLICE, *self.by).agg(*summary_columns)
        )
        # Each group has one row per slice here, so a window partition never exceeds MAX_SLICES rows.
        group_window = Window.partitionBy(*self.by).orderBy(SLICE)
        carries = slice_summaries.select(
            *(col(key).alias(f"_carry_{key}") for key in (SLICE, *self.by)),
            *(
                agg.over(col(name), group_window).alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            ),
            group_sum(lit(1)).over(lit(1), group_window).alias("_slices"),
        )
        return carries.filter(col("_slices") > 1).drop("_slices")


def _position(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Column:
    """Build a row's global sort key as an array of longs. Groups are ordered by the hash of their key."""
    key_parts = [xxhash64(*by)] if by else []
    for name in order:
        is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
        key_parts.append(
            unix_micros(name) if is_timestamp else col(name).cast("bigint")
        )
    return array(*key_parts)


def _tasks(spark: SparkSession) -> int:
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
