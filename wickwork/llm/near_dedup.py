"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures (Norouzi et al., 2012).

Each signature is split into chunks. If two signatures differ in fewer than ``(errors + 1) * chunks`` positions,
some chunk differs in at most ``errors``, so masking every combination of that many positions in each chunk gives
them a common key. No pair below that distance is missed.

Buckets are never expanded into pairs. Each bucket is identified by its smallest ``doc_id`` (the ``home`` column),
and documents are shuffled to each of their buckets. Within a bucket, a flood fill verifies documents that share a
key against their full shingle sets and emits at most one edge per document.

A skewed bucket is split into tiles, which are verified independently. One pass over the tiles connects a group of
true near duplicates in linear work. Only the documents left outside the largest group still need comparing with the
rest. If there are many, as with pages generated from one template, the bucket is first repartitioned by its members'
rarest shingles (prefix filtering), which never separates a pair that could be linked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickwork.llm.batches import (
    Words,
    to_binary_array,
    counts_to_bounds,
    segment_sums,
    split_batches,
    flatten_text_bytes,
)
from wickwork.llm.rows import (
    DOCUMENT_KEY,
    find_duplicate_rows,
    join_results,
    unpack_row,
    version,
)
from wickwork.llm.tables import stash
from wickwork.operators.components import connected_components
from wickwork.operators.groups import aggregate_for_skew_join
from wickwork.session import get_shuffle_partitions

BLOCK_WEIGHT = 250_000
DOCUMENT_WEIGHT = 256
# The first pass compares all pairs within a tile, so it gains nothing from large tiles.
FIRST_TILE_DOCUMENTS = 128
WITNESSES = 3


@dataclass(frozen=True)
class HammingIndex:
    """Signature layout. With the defaults, one in two billion pairs with a similarity of exactly 0.8 shares no key."""

    chunks: int = 16
    chunk_hashes: int = 5
    errors: int = 1
    bits: int = 15
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.chunks * self.chunk_hashes

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return (self.errors + 1) * self.chunks - 1

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the lowest ``bits`` bits (at most 15) of each set's MinHash values, or zeros for an empty set."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        is_nonempty = bounds[:-1] < bounds[1:]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.hashes, dtype=np.uint32
            )
            | 1
        )
        starts = bounds[:-1][is_nonempty]
        result = np.zeros((len(is_nonempty), self.hashes), np.int16)
        min_hashes = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        result[is_nonempty] = np.transpose(min_hashes) & ((1 << self.bits) - 1)
        return result

    def shares_key(self, signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
        differences = (signatures != other).reshape(
            len(signatures), self.chunks, self.chunk_hashes
        )
        return (differences.sum(axis=2) <= self.errors).any(axis=1)

    def keys(self, signature: Column) -> Column:
        """Return one bucket key for each chunk and combination of masked positions."""
        chunks = np.arange(self.hashes).reshape(self.chunks, -1).tolist()
        unmasked = [
            positions
            for chunk in chunks
            for positions in combinations(chunk, self.chunk_hashes - self.errors)
        ]
        keys = (
            xxhash64(lit(n), *(signature[i] for i in positions))
            for n, positions in enumerate(unmasked)
        )
        return array(*keys)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    index: HammingIndex = HammingIndex()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Words are compared after ASCII lowercasing. A text shorter than the shingle width is a single shingle; a text
    without words has no shingles and is never linked. Duplicate rows get the same result, and rows with the same
    ``doc_id`` but different texts share their edges. A row with a null ``doc_id`` has no component and is not kept.
    """
    texts = docs.select(
        col("doc_id").cast("long"), version(), col("text").cast("string")
    )
    sketches = stash(_compute_sketches(texts, similarity).drop("shingles"), "sketches")
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    unique_docs = eligible.groupBy("digest").agg(
        F.min(struct(*DOCUMENT_KEY, "n_shingles", "signature")).alias("first")
    )
    unique_docs = stash(unique_docs.select("digest", "first.*"), "originals")

    members = stash(_assign_buckets(unique_docs, similarity.index), "visits")
    candidates = texts.join(
        members.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    candidates = candidates.dropDuplicates(["doc_id", "text"])
    sets = _compute_sketches(candidates, similarity, with_sets=True).select(
        "doc_id", "signature", "shingles"
    )
    roots = connected_components(
        _find_verified_edges(members, stash(sets, "sets"), similarity)
    )

    groups = unique_docs.join(roots, col("doc_id") == col("node"), "left")
    groups = groups.select("digest", coalesce("root", "doc_id").alias("lowest"))
    component = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id"))
    return sketches.join(groups, "digest", "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        component.alias("component_id"),
        coalesce(component == col("doc_id"), lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` keeps, with repeated rows deduplicated."""
    kept_keys = (
        find_near_duplicate_groups(docs, similarity)
        .filter("kept")
        .select(*DOCUMENT_KEY)
    )
    return unpack_row(
        join_results(docs, kept_keys, "left_semi").dropDuplicates(DOCUMENT_KEY)
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, with_sets: bool = False
) -> DataFrame:
    """Compute each text's shingle count, set digest, signature and, optionally, sorted 64-bit ``shingles``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, bounds = _build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            signatures = similarity.index.signatures(shingles, bounds)
            row_offsets = np.arange(len(batch) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": np.diff(bounds),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(bounds)
                    ],
                    "signature": pa.ListArray.from_arrays(
                        row_offsets * similarity.index.hashes, signatures.ravel()
                    ),
                    "shingles": (
                        to_binary_array(shingles, bounds)
                        if with_sets
                        else pa.nulls(len(batch), pa.binary())
                    ),
                }
            )

    schema = "doc_id long, version long, n_shingles long, digest binary, signature array<short>, shingles binary"
    return texts.mapInArrow(sketch_batches, schema)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    shingles, first_words = words.windows(width)
    doc_indices = words.owners[first_words]
    bounds = counts_to_bounds(np.bincount(doc_indices, minlength=len(texts)))
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return shingles[is_distinct], counts_to_bounds(segment_sums(is_distinct, bounds))


def _assign_buckets(unique_docs: DataFrame, index: HammingIndex) -> DataFrame:
    """Return one row per bucket (``home``) for each document that shares a key, with a ``weight`` for block sizing."""
    # The keys are many times larger than the signature, so partitioning by signature file would give too few tasks.
    repartitioned = unique_docs.repartition(
        get_shuffle_partitions(unique_docs.sparkSession), "doc_id"
    )
    keys = repartitioned.select(
        "doc_id", explode(index.keys(col("signature"))).alias("key")
    )
    members = (
        find_duplicate_rows(keys, ["key"], home=F.min("doc_id"))
        .select("home", "doc_id")
        .distinct()
    )
    return members.join(
        unique_docs.select(
            "doc_id", (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
        ),
        "doc_id",
    )


def _find_verified_edges(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    may_split: bool = True,
) -> DataFrame:
    """Return verified edges that give the same connected components as verifying every pair in each bucket."""
    sampled_ids = (
        min_by("doc_id", xxhash64(lit(seed), "doc_id")) for seed in range(WITNESSES)
    )
    buckets = members.groupBy("home").agg(
        _num_tiles("weight"), _num_blocks("weight"), array_distinct(array(*sampled_ids))
    )
    skewed = stash(
        buckets.toDF("home", "tiles", "blocks", "witnesses")
        .filter(col("tiles") > 1)
        .drop("tiles"),
        "homes",
    )
    unsplit = members.select(
        "home", lit(0).alias("tile"), "doc_id", lit(False).alias("leads")
    )
    if skewed.isEmpty():
        return _flood(unsplit, sets, similarity).drop("home")

    tiles = unsplit.join(skewed, "home", "left_anti").union(
        _assign_first_pass_tiles(members, skewed)
    )
    first_pass = stash(_flood(tiles, sets, similarity), "links")
    skewed = skewed.drop("witnesses")
    links = first_pass.drop("home")
    unresolved = stash(
        _find_unresolved_members(
            members.join(skewed, "home"), first_pass.join(skewed, "home", "left_semi")
        ),
        "unsettled",
    )
    needs_split = (col("loose") > 1) & lit(may_split)
    any_unsplit, any_split = unresolved.agg(
        bool_or(~needs_split), bool_or(needs_split)
    ).first()
    if any_split:
        sets = stash(
            sets.join(unresolved.select("doc_id").hint("merge"), "doc_id", "left_semi"),
            "sets",
        )
        docs_to_split = (
            unresolved.filter(needs_split).select("doc_id", "group").distinct()
        )
        prefix_members = stash(
            _assign_prefix_filter_buckets(docs_to_split, sets, similarity.percent),
            "visits",
        )
        links = links.union(
            _find_verified_edges(prefix_members, sets, similarity, may_split=False)
        )
    if any_unsplit:
        links = links.union(
            _flood(
                _assign_block_pairs(unresolved.filter(~needs_split)), sets, similarity
            ).drop("home")
        )
    return links


def _assign_first_pass_tiles(members: DataFrame, skewed: DataFrame) -> DataFrame:
    """Assign each document to a single tile, in the first of its ``skewed`` buckets.

    A bucket's ``witnesses`` are randomly sampled members. They are replicated to all of its tiles so that a large
    group gets the same root in each.
    """
    num_tiles = col("tiles")
    skewed_members = members.join(skewed, "home", "left_semi")
    assigned = skewed_members.groupBy("doc_id").agg(
        F.min("home").alias("home"), F.max("weight").alias("weight")
    )
    tile_counts = aggregate_for_skew_join(
        assigned, ["home"], tiles=_num_tiles("weight")
    )
    all_tiles = tile_counts.join(skewed, "home").withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    witnesses = all_tiles.select(
        "home", "tile", explode("witnesses").alias("doc_id"), lit(True).alias("leads")
    )
    return witnesses.union(
        assigned.join(tile_counts, "home").select(
            "home", _hash_to_block(num_tiles), "doc_id", lit(False)
        )
    )


def _find_unresolved_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain more than one group.

    ``is_loose`` flags members outside the bucket's largest group, and ``loose`` is the number of blocks they need.
    A document's ``group`` is the root of its root. Documents in the same group are connected; documents in
    different groups may or may not be.
    """
    roots = links.groupBy("doc_id").agg(F.min("root").alias("root"))
    ancestors = roots.join(roots.toDF("root", "top"), "root", "left")
    grouped = members.join(ancestors, "doc_id", "left").withColumn(
        "group", coalesce("top", "root", "doc_id")
    )
    grouped = stash(grouped.drop("top", "root"), "crowded")
    largest = aggregate_for_skew_join(
        grouped.groupBy("home", "group").count(),
        ["home"],
        main=F.max(struct("count", "group")),
    )
    flagged = grouped.join(largest, "home").withColumn(
        "is_loose", col("group") != col("main.group")
    )
    return flagged.join(
        aggregate_for_skew_join(
            flagged.filter("is_loose"), ["home"], loose=_num_blocks("weight")
        ),
        "home",
    )


def _assign_block_pairs(unresolved: DataFrame) -> DataFrame:
    """Assign documents to tiles, one tile per pair of blocks to compare.

    Documents flagged ``is_loose`` fill a bucket's first blocks. Each of these blocks is paired with every block,
    and the remaining blocks are never paired with each other.
    """
    block, num_blocks, num_loose, is_loose, other_block = map(
        col, ("block", "blocks", "loose", "is_loose", "other")
    )
    block_id = when(is_loose, _hash_to_block(num_loose)).otherwise(
        num_loose + _hash_to_block(num_blocks)
    )
    assigned = unresolved.withColumn("block", block_id)
    paired_blocks = sequence(
        lit(0), when(is_loose, num_loose + num_blocks).otherwise(num_loose) - 1
    )
    tile = least(block, other_block).cast("long") * (num_loose + num_blocks) + greatest(
        block, other_block
    )
    is_witness = lit(False).alias("leads")
    return assigned.withColumn("other", explode(paired_blocks)).select(
        "home", tile.alias("tile"), "doc_id", is_witness
    )


def _assign_prefix_filter_buckets(
    docs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Bucket ``docs`` like ``_assign_buckets``, but keyed by their rarest shingles (Xiao et al., 2008).

    With shingles ordered from rare to common, the entire overlap of two linked documents lies at or after their
    first shared shingle. That overlap is at least ``percent`` of either set, and an even larger share of the
    smaller one. A page with too much unique text to be a near duplicate of its template therefore has no
    qualifying key.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten_text_bytes(batch["shingles"])
            sizes = np.diff(bounds) // 8
            doc_columns = {
                "doc_id": batch["doc_id"].to_numpy(),
                "group": batch["group"].to_numpy(),
                "size": sizes,
            }
            repeated = {
                name: np.repeat(values, sizes) for name, values in doc_columns.items()
            }
            yield pa.record_batch(repeated | {"shingle": data.view(np.int64)})

    doc_sets = stash(sets.drop("signature").join(docs.hint("merge"), "doc_id"), "sets")
    shingles = doc_sets.mapInArrow(
        explode_shingles, "doc_id long, group long, size long, shingle long"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    )
    shared = find_duplicate_rows(shingles, ["shingle"], holders=count("*")).withColumn(
        "rest", frequency_rank
    )
    suffix_size = col("rest").cast("long")
    size = col("size")
    buckets = find_duplicate_rows(
        stash(shared.filter(100 * suffix_size >= percent * size), "rare-shingles"),
        ["shingle"],
        home=F.min("doc_id"),
        may_link=bool_or((100 + percent) * suffix_size >= 2 * percent * size)
        & (F.min("group") < F.max("group")),
    )
    return (
        buckets.filter("may_link")
        .select("home", "doc_id", (size + DOCUMENT_WEIGHT).alias("weight"))
        .distinct()
    )


def _num_blocks(weight_col: str) -> Column:
    return least(ceil(F.sum(weight_col) / BLOCK_WEIGHT), count("*")).cast("int")


def _num_tiles(weight_col: str) -> Column:
    """Return a bucket's first-pass tile count. More than one means it is skewed, by text length or document count."""
    return greatest(
        _num_blocks(weight_col), ceil(count("*") / FIRST_TILE_DOCUMENTS).cast("int")
    )


def _hash_to_block(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), blocks).cast("int")


def _flood(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the connected components within each tile and return an edge from each non-root document to its ``root``.

    The root is the component's smallest ``doc_id``, preferring documents flagged ``leads``.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("leads", "descending"), ("doc_id", "ascending")]
        ).combine_chunks()
        signatures = (
            tile["signature"].chunk(0).flatten().to_numpy().reshape(len(tile), -1)
        )
        data, bounds = flatten_text_bytes(tile["shingles"].chunk(0))
        roots = _flood_fill(
            signatures, data.view(np.uint64), np.diff(bounds) // 8, similarity
        )
        edges = tile.select(["home", "doc_id"]).append_column(
            "root", tile["doc_id"].take(roots)
        )
        return edges.filter(pc.not_equal(edges["doc_id"], edges["root"]))

    tiles_with_sets = tiles.withColumn("tile", col("tile").cast("long")).join(
        sets.hint("merge"), "doc_id"
    )
    return tiles_with_sets.groupBy("home", "tile").applyInArrow(
        find_tile_edges, "home long, doc_id long, root long"
    )


def _flood_fill(
    signatures: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return the first index in each document's connected component. Visited documents are not rechecked."""
    bitsets = _build_membership_bitsets(shingles, sizes)
    roots = np.arange(len(sizes))
    unvisited = np.arange(len(sizes))
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            pivot = frontier.pop()
            candidates = unvisited[
                similarity.index.shares_key(signatures[unvisited], signatures[pivot])
            ]
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[pivot]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= similarity.percent * (sizes[candidates] + sizes[pivot] - overlap)
            ]
            roots[matches] = root
            frontier.extend(matches)
            unvisited = unvisited[roots[unvisited] != root]
    return roots


def _build_membership_bitsets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitset per document, with one bit for each shingle that occurs in at least two documents."""
    _, codes, doc_counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_counts > 1
    shared_mask = is_shared[codes]
    rows = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (rows, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitsets
