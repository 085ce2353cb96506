"""Group aggregates to join back to skewed data, where a window function would send a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per group so that a join back to ``df`` is eligible for skew join optimization.

    Spark splits a skewed join only if both sides read directly from a shuffle. Passing the keys through an
    aggregate function hides the result's existing partitioning from the planner, which forces that shuffle.
    """
    grouped = df.groupBy(*(col(key).alias(f"_{key}") for key in keys))
    agg_exprs = [F.min(key).alias(key) for key in keys] + [
        column.alias(name) for name, column in aggregates.items()
    ]
    return grouped.agg(*agg_exprs).select(*keys, *aggregates)
