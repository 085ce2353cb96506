"""Build the prefix trie of one block of sorted conversations, using union-find over the edges between adjacent rows.

An edge's depth is the longest common prefix (LCP) length, in turns, of two adjacent conversations. Edges are processed
deepest first, and each merges two components into a branching node at that depth. The single-child nodes between
branching nodes are filled in afterwards.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from wickwork.llm.batches import counts_to_bounds, concat_ranges, flatten_text_bytes

TURN_DIGEST_BYTES = 16

# Boundary nodes, on the path of the block's first or last conversation, may continue in an adjacent block. Only they
# have a `prefix`: the digest of their turns, used as the key to merge their fragments and join them to their children.
FRAGMENT_SCHEMA = (
    "block long, prefix binary, parent_prefix binary, conv_id long, depth long, parent_conv_id long, words long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
)


@dataclass(frozen=True)
class Components:
    """Parallel arrays of union-find components: one entry per conversation in the block, followed by one per merge.

    A component spans the conversations from ``first`` to ``last``, and covers the trie levels below its parent's depth
    down to its own ``depth``. Connected merges at the same depth form one trie node; ``whole`` is the index of the last
    of them, which represents that node.
    """

    first: np.ndarray
    last: np.ndarray
    depth: np.ndarray
    smallest_id: np.ndarray
    children: np.ndarray
    parent: np.ndarray
    whole: np.ndarray


def common_prefix_lengths(turns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each pair of adjacent conversations."""
    lengths = np.diff(bounds)
    lcp_lengths = np.minimum(lengths[:-1], lengths[1:])
    left = concat_ranges(bounds[:-2], lcp_lengths)
    right = concat_ranges(bounds[1:-1], lcp_lengths)
    mismatches = np.flatnonzero((turns[left] != turns[right]).any(axis=1))
    edges = np.repeat(np.arange(len(lcp_lengths)), lcp_lengths)[mismatches]
    np.minimum.at(lcp_lengths, edges, left[mismatches] - bounds[edges])
    return lcp_lengths


def merge_neighbours(
    ids: np.ndarray, lengths: np.ndarray, lcp_lengths: np.ndarray
) -> Components:
    count = len(ids)
    first = list(range(count))
    last = list(range(count))
    depth = lengths.tolist()
    min_ids = ids.tolist()
    children = [0] * count
    parent = [-1] * (2 * count - 1)
    leader = list(range(2 * count - 1))

    def find(component: int) -> int:
        while leader[component] != component:
            leader[component] = leader[leader[component]]
            component = leader[component]
        return component

    edge_order = np.argsort(-lcp_lengths, kind="stable")
    for merged, (edge, edge_depth) in enumerate(
        zip(edge_order.tolist(), lcp_lengths[edge_order].tolist()), count
    ):
        left, right = find(edge), find(edge + 1)
        leader[left] = leader[right] = parent[left] = parent[right] = merged
        first.append(first[left])
        last.append(last[right])
        depth.append(edge_depth)
        min_ids.append(min(min_ids[left], min_ids[right]))
        children.append(
            sum(
                children[child] if depth[child] == edge_depth else 1
                for child in (left, right)
            )
        )

    representative = list(range(len(parent)))
    for child in reversed(range(len(parent) - 1)):
        if depth[parent[child]] == depth[child]:
            representative[child] = representative[parent[child]]
    return Components(
        *map(np.array, (first, last, depth, min_ids, children, parent, representative))
    )


def build_block_fragments(block: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
    """Build the ``FRAGMENT_SCHEMA`` rows of a block sorted by ``path`` and ``conv_id``, ignoring all other blocks."""
    data, byte_bounds = flatten_text_bytes(block["path"])
    turns = data.view(np.uint64).reshape(-1, TURN_DIGEST_BYTES // 8)
    bounds = byte_bounds // TURN_DIGEST_BYTES
    ids = block["conv_id"].to_numpy()
    lengths = np.diff(bounds)
    lcp_lengths = common_prefix_lengths(turns, bounds)
    components = merge_neighbours(ids, lengths, lcp_lengths)

    min_depth = np.where(
        components.parent < 0, 0, components.depth[components.parent] + 1
    )
    comp_idx = np.repeat(np.arange(len(min_depth)), components.depth - min_depth + 1)
    depth = concat_ranges(min_depth, components.depth - min_depth + 1)
    first = components.first[comp_idx]
    last = components.last[comp_idx]
    parent_comp_idx = np.where(
        depth > min_depth[comp_idx],
        comp_idx,
        components.whole[components.parent[comp_idx]],
    )
    is_branching = depth == components.depth[comp_idx]

    # Each edge saves the words of its common prefix once, and removes a leaf if its left conversation ends there.
    cum_words = counts_to_bounds(block["words"].flatten().to_numpy())
    cum_saved = counts_to_bounds(
        cum_words[bounds[:-2] + lcp_lengths] - cum_words[bounds[:-2]]
    )
    cum_non_leaves = counts_to_bounds(lcp_lengths == lengths[:-1])
    start, end = bounds[first], bounds[first] + depth
    ancestor_words = cum_words[np.maximum(end - 1, start)] - cum_words[start]

    # Conversations that end at a node sort before its other members.
    n_ends = np.where(
        is_branching,
        np.bincount(components.whole[: len(ids)], minlength=len(min_depth))[comp_idx],
        0,
    )
    boundary_digests = _prefix_digests(turns[: bounds[1]]), _prefix_digests(
        turns[bounds[-2] :]
    )

    def lookup_prefix(component: np.ndarray, node_depth: np.ndarray) -> pa.Array:
        is_first = components.first[component] == 0
        is_last = components.last[component] == len(ids) - 1
        indices = pa.array(
            np.where(is_first, node_depth, len(boundary_digests[0]) + node_depth),
            mask=~(is_first | is_last) | (node_depth < 0),
        )
        return pa.array(boundary_digests[0] + boundary_digests[1], pa.binary()).take(
            indices
        )

    return pa.record_batch(
        {
            "block": np.full(len(comp_idx), block_id),
            "prefix": lookup_prefix(comp_idx, depth),
            "parent_prefix": lookup_prefix(parent_comp_idx, depth - 1),
            "conv_id": components.smallest_id[comp_idx],
            "depth": depth,
            "parent_conv_id": pa.array(
                components.smallest_id[parent_comp_idx], mask=depth == 0
            ),
            "words": cum_words[end] - cum_words[start] - ancestor_words,
            "n_convs": last - first + 1,
            "n_children": np.where(is_branching, components.children[comp_idx], 1),
            "n_leaves": last
            - first
            + 1
            - (cum_non_leaves[last] - cum_non_leaves[first]),
            "saved_tokens": cum_saved[last]
            - cum_saved[first]
            - (last - first) * ancestor_words,
            "ends": pa.ListArray.from_arrays(
                counts_to_bounds(n_ends).astype(np.int32),
                ids[concat_ranges(first, n_ends)],
            ),
        }
    )


def _prefix_digests(turns: np.ndarray) -> list[bytes]:
    hasher = xxhash.xxh3_128()
    digests = [hasher.digest()]
    for turn in turns:
        hasher.update(turn.tobytes())
        digests.append(hasher.digest())
    return digests
