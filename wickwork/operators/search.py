"""Find the first item at or after a position that exceeds a threshold, without joining queries to all items.

Items are grouped into fixed-size blocks, and the block maxima are grouped recursively to form a tree. A query scans
its starting block first. If nothing matches, it searches the next level up to locate the matching block, then scans it.
Every step joins on the block ID, so even a very large group is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, sort_array, struct

from wickwork.functions.times import floor_div
from wickwork.session import materialize

ITEMS_PER_BLOCK = 64


def find_first_above(
    queries: DataFrame,
    items: DataFrame,
    by: Sequence[str],
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Add to each query the ``value`` of its group's first item at or after its ``place`` with a greater ``height``.

    Both inputs need the ``by`` columns, ``place`` and ``height``. Items must have a zero-based ``place`` within their
    group and a non-null ``value``. The resulting ``value`` is null if no item matches.
    """
    position = col("place")
    height = col("height")
    value = col("value")
    join_keys = [*by, "block"]
    block_id = floor_div(position, block_size)
    blocks = items.groupBy(*by, block_id.alias("block")).agg(
        sort_array(collect_list(struct(position, height, value))).alias("items"),
        F.max(height).alias("highest"),
    )
    blocks = materialize(blocks, "search-blocks")

    def search_block(df: DataFrame) -> DataFrame:
        first_match = get(
            F.filter(
                "items", lambda item: (item.place >= position) & (item.height > height)
            ),
            0,
        )
        return df.join(blocks, join_keys, "left").select(
            *queries.columns, first_match["value"].alias("value")
        )

    local_results = search_block(queries.withColumn("block", block_id))
    if blocks.filter(col("block") > 0).isEmpty():
        return local_results
    local_results = materialize(local_results, "search-results")
    original_query = struct(*queries.columns).alias("asked")
    parent_queries = local_results.filter(value.isNull()).select(
        *by, (block_id + 1).alias("place"), height, original_query
    )
    block_maxima = blocks.select(*by, "block", "highest", "block").toDF(
        *by, "place", "height", "value"
    )
    parent_results = find_first_above(
        parent_queries, block_maxima, by, block_size
    ).select("asked.*", value.alias("block"))
    unmatched = parent_results.filter(col("block").isNull()).drop("block")
    matched = local_results.dropna(subset="value").union(
        search_block(parent_results.dropna(subset="block"))
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)
