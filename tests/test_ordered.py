"""Check that range-partitioned windows match standard windows for any boundaries and split skewed keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    last,
    lit,
    spark_partition_id,
    when,
)

from tests.support import rows
from wickwork.operators.ordered import (
    RowOrder,
    preceding_max,
    preceding_sum,
    preceding_value,
    group_sum,
)

ORDER = ["time", "id"]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot", "hot", "", None, f"rare{index % 40}"]),
            rng.randint(-3, 3),
            index - 150,
            rng.choice([None, None, index % 7]),
        )
        for index in range(300)
    ]
    return spark.createDataFrame(data, "key string, time int, id long, value long")


@pytest.mark.parametrize(
    "by, slices", [(["key"], 1), (["key"], 7), (["key"], 300), ([], 33)]
)
def test_aggregates_and_lags_match_standard_window(events, by, slices):
    order = RowOrder.fit(events, by, ORDER, slices)
    assert len(order.cuts) == slices - 1
    value = col("value")
    standard_window = Window.partitionBy(*by).orderBy(*ORDER)
    preceding_window = standard_window.rowsBetween(Window.unboundedPreceding, -1)

    scanned = order.scan(
        events,
        sum=preceding_sum(value),
        max=preceding_max(value),
        last=preceding_value(value),
        total=group_sum(value),
    )
    assert rows(scanned) == rows(
        events.withColumns(
            {
                "sum": F.sum(value).over(preceding_window),
                "max": F.max(value).over(preceding_window),
                "last": last(value, ignorenulls=True).over(preceding_window),
                "total": F.sum(value).over(Window.partitionBy(*by)),
            }
        )
    )

    def build_lag_columns(window):
        return {
            f"at{offset}": lag("id", offset).over(window) for offset in (-3, -1, 1, 3)
        }

    assert rows(order.with_neighbours(events, 3, build_lag_columns)) == rows(
        events.withColumns(build_lag_columns(standard_window))
    )


def test_skewed_key_with_tied_timestamps_is_partitioned_evenly(spark):
    is_hot = col("id") % 3 == 0
    events = spark.range(90_000).withColumns(
        {"key": when(is_hot, -1).otherwise(col("id") % 500), "time": lit(0)}
    )
    partitioned = RowOrder.fit(events, ["key"], ORDER, slices=30).sliced(events)
    partition_sizes = [
        size for _, size in rows(partitioned.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 30 and max(partition_sizes) < 1.3 * 90_000 / 30


def test_duplicates_in_sample_do_not_skew_partitions(spark):
    events = spark.range(40_000).select(
        greatest("id", lit(20_000)).alias("id"), lit(0).alias("time")
    )
    partitioned = RowOrder.fit(events, [], ORDER, slices=10).sliced(events.distinct())
    assert (
        max(size for _, size in rows(partitioned.groupBy(spark_partition_id()).count()))
        < 1.4 * 20_000 / 10
    )


def test_scan_handles_empty_input(events):
    empty_df = events.limit(0)
    assert (
        RowOrder.fit(empty_df, ["key"], ORDER)
        .scan(empty_df, sum=preceding_sum(col("value")))
        .isEmpty()
    )
