"""Build a prefix trie of conversation turns, to measure what prefix caching or tree-structured training would save.

Conversations are range-partitioned and sorted by their turn digests, so no text is shuffled, and even a first turn or
an entire conversation shared by a third of the table is spread over many tasks. Each sorted block builds a local trie
(see ``prefix_forest``) whose interior nodes are final. Their counts are rolled up into the block's two boundary paths,
and only those paths are merged across blocks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from wickwork.llm.batches import WORD_PATTERN
from wickwork.llm.prefix_forest import (
    FRAGMENT_SCHEMA,
    TURN_DIGEST_BYTES,
    build_block_fragments,
)
from wickwork.llm.tables import stash
from wickwork.operators.groups import aggregate_for_skew_join

# A node is identified by the minimum conv_id of its members and its depth.
NODE_KEY = ["conv_id", "depth"]
COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames.

    ``nodes`` has the ``NODE_KEY``, ``parent_conv_id``, ``words`` (the word count of the node's own turn) and the
    ``COUNT_COLUMNS``.

    ``endings`` has the ``NODE_KEY`` and ``ends``, the ascending ids of the conversations that end at the node. A node
    with very many such ids is split over several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, rooted at depth 0.

    A node's members are the conversations that start with its prefix. ``n_convs`` counts the members and ``n_leaves``
    the leaves of the node's subtree, including the node itself. ``saved_tokens`` counts the duplicated words in that
    subtree: the sum of ``words * (n_convs - 1)`` over its nodes.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Ids in ``conversations``
    that have no turns end at the root. Turns are compared by 128 bits of the SHA-256 of role and text, treating null
    as empty. They are ordered by ``turn``, nulls first, with ties broken by role and digest. Duplicate rows count as
    separate turns, and rows with a null ``conv_id`` are dropped. Each conversation is held in one row at 20 bytes per
    turn, regardless of text length. Empty input yields no root node.
    """
    sort_keys = ["path", "conv_id"]
    sorted_paths = (
        _build_paths(turns, conversations)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    fragments = stash(
        sorted_paths.mapInArrow(_build_fragments, FRAGMENT_SCHEMA), "trie-fragments"
    )

    is_boundary = col("prefix").isNotNull()
    boundary_nodes = stash(
        _merge_boundary_fragments(fragments.filter(is_boundary)), "trie-rim"
    )
    min_ids = boundary_nodes.select("prefix", col("conv_id").alias("smallest"))

    def resolve_global_ids(df: DataFrame, prefix_col: str, id_col: str) -> DataFrame:
        joined = df.dropna(subset=prefix_col).join(
            min_ids.withColumnRenamed("prefix", prefix_col), prefix_col
        )
        resolved = joined.withColumn(id_col, col("smallest")).drop("smallest")
        return df.filter(col(prefix_col).isNull()).unionByName(resolved)

    nodes = (
        fragments.filter(~is_boundary)
        .select(*boundary_nodes.columns)
        .union(boundary_nodes)
    )
    endings = fragments.filter(size("ends") > 0).select("prefix", *NODE_KEY, "ends")
    return PrefixTrie(
        resolve_global_ids(nodes, "parent_prefix", "parent_conv_id").select(
            *NODE_KEY, "parent_conv_id", "words", *COUNT_COLUMNS
        ),
        resolve_global_ids(endings, "prefix", "conv_id").drop("prefix"),
    )


def with_ends_digest(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node.

    SHA-256 must consume its input in order, so a single task streams each node's ``endings`` rows through it one by one.
    """
    serialized_ids = (
        array_join(col("ends").cast("array<string>"), ",")
        .cast("binary")
        .alias("spelled")
    )
    chunks = trie.endings.select(
        *NODE_KEY, col("ends")[0].alias("first"), serialized_ids
    )
    sorted_chunks = (
        chunks.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "first")
        .drop("first")
    )
    digests = sorted_chunks.mapInArrow(
        _digest_batches, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests.hint("merge"), NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Join each node to the ``role`` and ``text`` of its turn in the trie's source ``turns``; both are null for the root.

    The result represents all conversations as one tree, so a shared turn is stored, and can be trained on, only once.
    Together with ``endings`` it is lossless. Each node takes the turn of its lowest-id member, so the join has no hot keys.
    """
    keyed_turns = turns.select(
        _conv_id(), _turn_struct(), _string_or_empty("role"), _string_or_empty("text")
    ).dropna(subset="conv_id")
    depth = (
        row_number().over(Window.partitionBy("conv_id").orderBy("step")).cast("long")
    )
    return trie.nodes.join(
        keyed_turns.select("conv_id", depth.alias("depth"), "role", "text").hint(
            "merge"
        ),
        NODE_KEY,
        "left",
    )


def _conv_id() -> Column:
    return col("conv_id").cast("long").alias("conv_id")


def _string_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def _turn_struct() -> Column:
    """Return a compact struct that represents a turn and serves as its sort key within the conversation."""
    role = _string_or_empty("role")
    text = _string_or_empty("text")
    digest = substring(
        sha2(concat(octet_length(role), lit(":"), role, text), 256),
        1,
        2 * TURN_DIGEST_BYTES,
    )
    word_count = regexp_count(text, lit(WORD_PATTERN))
    return struct(
        "turn", role, digest.alias("digest"), word_count.alias("words")
    ).alias("step")


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated turn digests as ``path`` and its per-turn word counts as ``words``."""
    keyed_turns = turns.select(_conv_id(), _turn_struct())
    if conversations is not None:
        keyed_turns = keyed_turns.unionByName(
            conversations.select(_conv_id()), allowMissingColumns=True
        )
    grouped = (
        keyed_turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    return grouped.select(
        "conv_id", unhex(array_join("steps.digest", "")).alias("path"), "steps.words"
    )


def _build_fragments(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build fragments with one block per Arrow batch, which caps its rows and bytes. Block ids increase in sort order."""
    for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        if len(block):
            yield build_block_fragments(block, block_id)


def _merge_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Aggregate each node's fragments, accounting for the edges between one block's last conversation and the next's first."""
    block_ranges = aggregate_for_skew_join(
        fragments, ["prefix"], first_block=F.min("block"), last_block=F.max("block")
    )
    in_prev_block = col("block") > col("first_block")
    in_next_block = col("block") < col("last_block")
    # Nodes shared with the previous block lie on one path, as do those shared with the next, so deeper ones are descendants.
    subtree_window = Window.partitionBy("block").orderBy(desc("depth"))
    has_duplicate_child = in_prev_block & (
        count_if(in_prev_block).over(subtree_window) > 1
    )
    has_false_leaf = in_next_block & bool_or(
        in_next_block & (col("n_children") == 0)
    ).over(subtree_window)
    saved_by_edge = when(
        in_prev_block, F.sum(when(in_prev_block, col("words"))).over(subtree_window)
    ).otherwise(0)
    adjusted = fragments.join(block_ranges, "prefix").withColumns(
        {
            "n_children": col("n_children") - has_duplicate_child.cast("long"),
            "n_leaves": col("n_leaves") - has_false_leaf.cast("long"),
            "saved_tokens": col("saved_tokens") + saved_by_edge,
        }
    )
    return adjusted.groupBy("prefix", "parent_prefix", "depth", "words").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[-1])
        for *_, serialized_ids in chunks:
            hasher.update(b"," + serialized_ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    node_digests = (
        (*node_key, compute_digest(chunks))
        for node_key, chunks in groupby(rows, itemgetter(0, 1))
    )
    for output_rows in batched(node_digests, DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), [*NODE_KEY, "ends_sha256"]
        )
