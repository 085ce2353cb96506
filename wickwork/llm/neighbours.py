"""Approximate nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

Vectors are projected onto random lines, and each line is stored as a sorted array. A query centres a window
on its own projection on every line and widens it incrementally, which is equivalent to rehashing at a larger
radius. A vector that falls inside enough windows becomes a candidate, and its exact distance is computed.

Vectors are partitioned into shards and queries into blocks, so memory per task is fixed and nothing is broadcast.
A shard is shuffled and indexed once per block, and a block is shuffled once per shard. Equal sizes minimise the
shuffle volume. Shards are searched in waves of increasing size, and each query passes its current k-th best distance
to the next wave as the search radius. As a result only the first wave needs to widen windows, and the fraction of
vectors verified falls as the table grows.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wickwork.llm.batches import concat_ranges
from wickwork.llm.tables import stash
from wickwork.sources.tables import empty_dataframe

HALF_WINDOW_PER_RADIUS = 1.4
RADIUS_GROWTH = 1.3
STEPS_TO_FIRST_GUESS = 8
WAVE_GROWTH_FACTOR = 4
# Checking a row's rank against a window is roughly this many times cheaper than counting one window entry.
RANK_ADVANTAGE = 12

CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CollisionSearchConfig:
    """``miss_rate`` bounds the probability of missing a given true neighbour; more ``lines`` mean fewer candidates."""

    lines: int = 96
    miss_rate: float = 0.02
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The highest collision count that a vector within the radius reaches with probability ``1 - miss_rate``."""
        p_hit = math.erf(HALF_WINDOW_PER_RADIUS / math.sqrt(2))
        lines = self.lines
        pmf = (
            math.comb(lines, count) * p_hit**count * (1 - p_hit) ** (lines - count)
            for count in range(lines + 1)
        )
        return next(
            count for count, cdf in enumerate(accumulate(pmf)) if cdf > self.miss_rate
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: CollisionSearchConfig = CollisionSearchConfig(),
    verified: Accumulator | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest vectors for each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the Euclidean distance as ``score``.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches its own id, and only matches vectors of
    the same dimension; if there are at most ``k``, all are returned. Ties are broken by the smaller id. Rows with
    a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite value.
    Duplicate ids keep the smallest vector. Other columns are ignored. ``verified`` accumulates the number of
    distances computed, for tuning ``search``.
    """
    vectors = stash(_filter_valid_vectors(vectors), "vectors")
    queries = stash(_filter_valid_vectors(queries), "queries")
    num_shards = max(math.ceil(vectors.count() / search.shard_rows), 1)
    num_blocks = max(math.ceil(queries.count() / search.block_queries), 1)

    def replicate_and_group(df: DataFrame, partition_col: str, partition_ids: range):
        replicated = df.withColumn(
            partition_col,
            explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1]))),
        )
        return replicated.groupBy("dimensions", "shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(block):
            index = _ProjectionIndex(*_to_numpy_arrays(shard), search)
            for query_id, query, bound in zip(
                *_to_numpy_arrays(block), block["bound"].fill_null(math.inf).to_numpy()
            ):
                ids, scores = index.nearest(query_id, query, k, bound)
                results.append((np.full(len(ids), query_id), ids, scores))
            if verified is not None:
                verified.add(index.verified)
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    vectors = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    )
    queries = queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    top_k = empty_dataframe(vectors.sparkSession, f"{CANDIDATE_SCHEMA}, rank int")
    wave = range(min(WAVE_GROWTH_FACTOR, num_shards))
    while wave:
        bounds = (
            top_k.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "bound")
        )
        vector_groups = replicate_and_group(
            vectors.filter(col("shard").between(wave[0], wave[-1])),
            "block",
            range(num_blocks),
        )
        query_groups = replicate_and_group(
            queries.join(bounds, "vec_id", "left"), "shard", wave
        )
        candidates = vector_groups.cogroup(query_groups).applyInArrow(
            search_shard, CANDIDATE_SCHEMA
        )
        top_k = stash(
            candidates.union(top_k.drop("rank"))
            .withColumn("rank", rank)
            .filter(col("rank") <= k),
            "nearest",
        )
        wave = range(wave.stop, min(WAVE_GROWTH_FACTOR * wave.stop, num_shards))
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimensions", size("embedding"))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


class _ProjectionIndex:
    """In-memory random projection index for one shard."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, search: CollisionSearchConfig
    ):
        self.ids = ids
        self.vectors = vectors
        self.threshold = search.threshold
        self.directions = np.random.default_rng(search.seed).standard_normal(
            (search.lines, vectors.shape[1])
        )
        projected = self.directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self.rows = order.ravel()
        self.keys = _projection_sort_keys(np.take_along_axis(projected, order, axis=1))
        self.ranks = np.argsort(order, axis=1).astype(np.min_scalar_type(len(ids)))
        self.verified = 0

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, bound: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the top ``k`` candidates, widening the search radius until it covers them.

        A finite ``bound`` is the maximum distance to return, and is used directly as the radius in a single pass.
        """
        unverified = self.ids != query_id
        is_bounded = bound < math.inf
        best_ids, scores = self._verify(
            np.flatnonzero(unverified)[: 0 if is_bounded else k], query, unverified
        )
        centres = self.directions @ query
        tolerance = 1e-12 * (np.abs(self.directions) @ np.abs(query))
        radius = (
            bound
            if is_bounded
            else scores.max(initial=0) / RADIUS_GROWTH**STEPS_TO_FIRST_GUESS
        )
        while unverified.any():
            collisions = self._collisions(
                centres, HALF_WINDOW_PER_RADIUS * radius + tolerance
            )
            candidates = self._verify(
                np.flatnonzero(unverified & (collisions >= self.threshold)),
                query,
                unverified,
            )
            best_ids = np.r_[best_ids, candidates[0]]
            scores = np.r_[scores, candidates[1]]
            top_k = np.lexsort((best_ids, scores))[:k]
            best_ids, scores = best_ids[top_k], scores[top_k]
            if is_bounded or scores[-1] <= radius:
                break
            radius = min(radius * RADIUS_GROWTH, scores[-1])
        return best_ids[scores <= bound], scores[scores <= bound]

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Count the windows that contain each vector, using the cheaper of a window scan and a rank comparison."""
        starts = np.searchsorted(
            self.keys, _projection_sort_keys(centres - half_widths), "left"
        )
        widths = (
            np.searchsorted(
                self.keys, _projection_sort_keys(centres + half_widths), "right"
            )
            - starts
        )
        if RANK_ADVANTAGE * widths.sum() < len(self.rows):
            return np.bincount(
                self.rows[concat_ranges(starts, widths)], minlength=len(self.ids)
            )
        first_ranks = (starts - len(self.ids) * np.arange(len(starts))).astype(
            self.ranks.dtype
        )
        # Ranks are unsigned, so those below a window underflow to large values and fail the comparison.
        is_inside = (
            self.ranks - first_ranks[:, None] < widths.astype(self.ranks.dtype)[:, None]
        )
        return is_inside.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(starts))
        )

    def _verify(
        self, rows: np.ndarray, query: np.ndarray, unverified: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unverified[rows] = False
        self.verified += len(rows)
        return self.ids[rows], np.sqrt(
            np.square(self.vectors[rows] - query).sum(axis=1)
        )


def _projection_sort_keys(values: np.ndarray) -> np.ndarray:
    """Encode (line index, value) pairs as complex sort keys.

    Complex numbers sort by their real part first, so a single binary search covers all lines.
    """
    keys = np.empty(values.shape, np.complex128)
    keys.T.real, keys.imag = np.arange(len(values)), values
    return keys.ravel()
