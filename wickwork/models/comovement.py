"""Groups of symbols whose returns are correlated, directly or transitively.

Each pair is correlated over its overlapping hours only, so no index can prune pairs and an exact
result requires comparing all of them. To avoid materializing the pairs, symbols are hashed into
blocks, and each task compares a pair of blocks (a tile) with a few matrix products. It emits one
row per linked symbol: its degree and a neighbour that preserves connectivity.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from wickwork.operators.components import connected_components
from wickwork.operators.returns import return_series
from wickwork.session import materialize

MIN_SHARED_HOURS = 24
MIN_CORRELATION = 0.7
SYMBOLS_PER_BLOCK = 1_500

# Below this fraction of the sum of squares, a variance is floating-point noise on a constant series.
VARIANCE_EPSILON = 1e-12


def comovement_groups(
    returns: DataFrame,
    min_shared_hours: int = MIN_SHARED_HOURS,
    min_correlation: float = MIN_CORRELATION,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's group label (the group's first symbol in sort order), group size and direct link count."""
    series = materialize(return_series(returns), "return-series")
    candidates = series.where(size("at") >= min_shared_hours)
    num_blocks = max(1, math.ceil(candidates.count() / symbols_per_block))

    def compute_edges(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        return _compute_tile_edges(tile, *key, min_shared_hours, min_correlation)

    tiles = candidates.withColumn("block", pmod(xxhash64("currency"), lit(num_blocks)))
    tiles = tiles.withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
    tiles = tiles.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    edges = tiles.groupBy("low", "high").applyInPandas(
        compute_edges, "currency string, links bigint, neighbour string"
    )
    edges = materialize(edges, "tile-links")

    roots = connected_components(edges.select("currency", "neighbour")).toDF(
        "currency", "root"
    )
    degrees = edges.groupBy("currency").agg(F.sum("links").alias("links"))
    group_sizes = roots.groupBy(col("root").alias("group_label")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        series.select("currency")
        .join(roots, "currency", "left")
        .join(degrees, "currency", "left")
    )
    members = members.withColumn("group_label", coalesce("root", "currency")).join(
        group_sizes, "group_label", "left"
    )
    return members.select("currency", "group_label", "group_size", "links").fillna(
        {"group_size": 1, "links": 0}
    )


def _compute_tile_edges(
    tile: pd.DataFrame,
    low_block: int,
    high_block: int,
    min_shared_hours: int,
    min_correlation: float,
) -> pd.DataFrame:
    """Correlate the symbols of two blocks and return each linked symbol's degree and component root in the tile."""
    hours, col_idx = np.unique(
        np.concatenate(tile["at"].to_list()), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(tile)), tile["at"].map(len))
    values, mask = np.zeros((2, len(tile), len(hours)))
    values[row_idx, col_idx], mask[row_idx, col_idx] = (
        np.concatenate(tile["log_return"].to_list()),
        1.0,
    )

    left, right = (
        np.flatnonzero(tile["block"] == block) for block in (low_block, high_block)
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    shared_hours, correlation = _pairwise_correlations(
        values[left], mask[left], values[right], mask[right]
    )
    adjacency[np.ix_(left, right)] = (shared_hours >= min_shared_hours) & (
        correlation >= min_correlation
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    symbols = tile["currency"].to_numpy()
    degrees = adjacency.sum(axis=1)
    edges = pd.DataFrame(
        {
            "currency": symbols,
            "links": degrees,
            "neighbour": symbols[_component_roots(adjacency, symbols)],
        }
    )
    return edges[degrees > 0]


def _pairwise_correlations(
    x: np.ndarray, mask_x: np.ndarray, y: np.ndarray, mask_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and pairwise-complete Pearson correlation (NaN if undefined) for each pair of rows."""
    overlap = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    squares_x = overlap * (x**2 @ mask_y.T)
    squares_y = overlap * (mask_x @ (y**2).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    has_variance = (scaled_var_x > VARIANCE_EPSILON * squares_x) & (
        scaled_var_y > VARIANCE_EPSILON * squares_y
    )
    scaled_cov = overlap * (x @ y.T) - sum_x * sum_y
    return overlap, scaled_cov / np.sqrt(
        np.where(has_variance, scaled_var_x * scaled_var_y, np.nan)
    )


def _component_roots(adjacency: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Map each symbol to the index of the first symbol, in sort order, of its connected component within the tile."""
    roots = np.full(len(symbols), -1)
    for start in np.argsort(symbols):
        frontier = np.array([start] if roots[start] < 0 else [], int)
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
