"""Find the spans of a corpus that may contain a duplicate byte window, without shuffling any text.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. Equal windows therefore
have equal anchors. Consecutive windows with the same anchor form a fragment. A fragment with a unique anchor
cannot contain a duplicate window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickwork.llm.batches import (
    HASH_MULTIPLIER,
    counts_to_bounds,
    run_bounds,
    flatten_text_bytes,
)

FRAGMENT_TYPES = {
    "doc_id": "long",
    "origin": "int",
    "start": "int",
    "windows": "short",
    "anchor": "long",
}
SEGMENT_BYTES = 1 << 15
MAX_FRAGMENTS_PER_BATCH = 400_000
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def find_shared_fragments(
    chunks: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    num_buckets: int,
    seed: int = 0,
) -> DataFrame:
    """Return the fragments of ``chunks`` whose anchor hash occurs more than once, with the ``FRAGMENT_TYPES`` columns.

    A chunk is the ``text`` of ``doc_id`` from byte offset ``origin``; ``start`` is relative to the whole document.
    ``is_first`` flags each anchor's earliest fragment. Fragments are shuffled in batches, one row of arrays per bucket.
    """

    def bucket_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for fragments in _extract_fragments(
                batch, window_bytes, anchor_bytes, seed
            ):
                buffer.append(fragments)
                buffered_rows += len(fragments)
                if buffered_rows >= MAX_FRAGMENTS_PER_BATCH:
                    yield _partition_fragments(pa.concat_batches(buffer), num_buckets)
                    buffer, buffered_rows = [], 0
        if buffered_rows:
            yield _partition_fragments(pa.concat_batches(buffer), num_buckets)

    def filter_shared_fragments(bucket: pa.Table) -> pa.Table:
        fragments = pa.table(
            {
                name: bucket[name].combine_chunks().flatten()
                for name in [*FRAGMENT_TYPES, "recurs"]
            }
        )
        is_first, is_duplicate = _flag_first_and_duplicates(fragments)
        is_first &= (
            _get_anchor_buckets(fragments, num_buckets) == bucket["bucket"][0].as_py()
        )
        flagged = fragments.drop_columns("recurs").append_column(
            "is_first", pa.array(is_first)
        )
        return flagged.filter(is_duplicate | fragments["recurs"].to_numpy())

    array_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in FRAGMENT_TYPES.items()
    )
    bucketed_df = chunks.select("doc_id", "origin", "text").mapInArrow(
        bucket_fragments, f"bucket int, {array_fields}, recurs array<boolean>"
    )
    fragment_fields = ", ".join(map(" ".join, FRAGMENT_TYPES.items()))
    return bucketed_df.groupBy("bucket").applyInArrow(
        filter_shared_fragments, f"{fragment_fields}, is_first boolean"
    )


def _extract_fragments(
    batch: pa.RecordBatch, window_bytes: int, anchor_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's fragments, scanning overlapping segments so that arrays stay small for any text length."""
    data, bounds = flatten_text_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    origins = batch["origin"].to_numpy()
    last_starts = bounds[1:] - window_bytes
    breakpoints = np.sort(np.r_[bounds, last_starts + 1])
    base = HASH_MULTIPLIER + np.uint64(2 * seed)
    powers = np.full(SEGMENT_BYTES + window_bytes, base).cumprod()
    inverse_powers = (
        np.full(len(powers), pow(int(base), -1, 1 << 64), np.uint64).cumprod()
        * powers[2]
    )
    for offset in range(0, len(data) - window_bytes + 1, SEGMENT_BYTES):
        segment = data[offset : offset + SEGMENT_BYTES + window_bytes - 1]
        prefix_sums = np.r_[np.uint64(0), np.cumsum(segment * powers[: len(segment)])]
        hashes = (
            prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        ) * inverse_powers[: len(prefix_sums) - anchor_bytes]
        anchor_positions = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)

        segment_breakpoints = (
            breakpoints[
                slice(
                    *np.searchsorted(
                        breakpoints, [offset, offset + len(anchor_positions)]
                    )
                )
            ]
            - offset
        )
        fragment_bounds = np.sort(
            np.r_[run_bounds(anchor_positions), segment_breakpoints]
        )
        starts = fragment_bounds[:-1]
        window_counts = np.diff(fragment_bounds)
        row_indices = np.searchsorted(bounds, offset + starts, "right") - 1
        is_valid = (window_counts > 0) & (offset + starts <= last_starts[row_indices])
        starts = starts[is_valid]
        window_counts = window_counts[is_valid]
        row_indices = row_indices[is_valid]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_indices],
                "origin": origins[row_indices],
                "start": (
                    offset + starts - bounds[row_indices] + origins[row_indices]
                ).astype(np.int32),
                "windows": window_counts.astype(np.int16),
                "anchor": hashes[anchor_positions[starts]].view(np.int64),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes by their upper 32 bits; ties go to the first."""
    minima = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & LOW_32_BITS_MASK).view(np.int64)


def _partition_fragments(fragments: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Group fragments into buckets, sending only each anchor's first fragment to its hash bucket to avoid skew.

    The remaining fragments are already known to be duplicates, so they are distributed round-robin across all buckets.
    """
    is_first, is_duplicate = _flag_first_and_duplicates(fragments)
    bucket_ids = np.where(
        is_first,
        _get_anchor_buckets(fragments, num_buckets),
        np.arange(len(fragments)) % num_buckets,
    ).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order]).astype(np.int32)
    sorted_rows = fragments.append_column("recurs", pa.array(is_duplicate)).take(order)
    array_columns = {
        name: pa.ListArray.from_arrays(bounds, sorted_rows[name])
        for name in sorted_rows.column_names
    }
    return pa.record_batch({"bucket": bucket_ids[order[bounds[:-1]]], **array_columns})


def _get_anchor_buckets(
    fragments: pa.Table | pa.RecordBatch, num_buckets: int
) -> np.ndarray:
    return (fragments["anchor"].to_numpy() >> 16) % num_buckets


def _flag_first_and_duplicates(
    fragments: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the earliest fragment of each anchor, and all fragments whose anchor occurs more than once."""
    anchors = fragments["anchor"].to_numpy()
    order = np.argsort(anchors)
    group_sizes = np.diff(run_bounds(anchors[order]))
    duplicate_indices = order[np.repeat(group_sizes > 1, group_sizes)]
    group_sizes = group_sizes[group_sizes > 1]
    is_first = np.ones(len(anchors), bool)
    is_duplicate = np.zeros(len(anchors), bool)
    for name in ("doc_id", "start"):
        values = fragments[name].to_numpy()[duplicate_indices]
        candidate_values = np.where(
            is_first[duplicate_indices], values, np.iinfo(values.dtype).max
        )
        is_first[duplicate_indices] &= values == np.repeat(
            np.minimum.reduceat(candidate_values, counts_to_bounds(group_sizes)[:-1]),
            group_sizes,
        )
    is_duplicate[duplicate_indices] = True
    return is_first, is_duplicate
