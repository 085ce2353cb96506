"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The algorithm converges in a logarithmic number of iterations, even on long chains, and never
collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, lit

from wickwork.operators.groups import aggregate_for_skew_join
from wickwork.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its component."""
    src, dst = edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = aggregate_for_skew_join(
        edges, ["node"], lowest=F.min("root")
    ).withColumnRenamed("node", "root")
    return (
        edges.join(min_neighbours, "root", "left")
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_for_skew_join(edges, ["node"], lowest=F.min("root"))
    neighbour_edges = (
        edges.join(min_neighbours, "node")
        .filter(col("root") != col("lowest"))
        .select("root", "lowest")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        count_if("points").alias("out"), count("*").alias("all")
    )
    return degrees.filter((col("out") > 0) & (col("all") > 1)).isEmpty()
