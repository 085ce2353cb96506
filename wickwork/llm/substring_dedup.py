"""Exact, corpus-wide substring deduplication using suffix arrays.

A byte is removed if it lies in a window of ``length`` bytes that also occurs earlier: in a document with a smaller
``doc_id``, or at a lower offset in the same one. Windows are matched on the original input and never span documents.

Identical windows share an anchor (see ``anchors``) and therefore a home, defined as the corpus region where that
anchor first occurs. A suffix array is built over all text assigned to each home, making identical windows
adjacent. Hashes are used only for partitioning; every removed byte is confirmed as a duplicate by a suffix array.

A skewed home, whose text occurs in many documents, is split into blocks with the home's own text replicated to each,
so copies of that text are still removed. The few windows that occur first in their block go through another pass,
with whole windows as anchors.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from wickwork.llm.anchors import find_shared_fragments
from wickwork.llm.batches import (
    to_binary_array,
    counts_to_bounds,
    concat_ranges,
    run_bounds,
    flatten_text_bytes,
)
from wickwork.llm.rows import DOCUMENT_KEY, join_results, unpack_row, version
from wickwork.llm.suffix_array import build_suffix_array
from wickwork.llm.tables import stash
from wickwork.operators.groups import aggregate_for_skew_join
from wickwork.session import get_shuffle_partitions

ANCHOR_SHARE = 0.64

# Sizes of a home, a segment, a block, a sort batch and a bucket's text. These affect only how work is partitioned.
HOME_BYTES = 1 << 10
STRETCH_BYTES = 1 << 12
BLOCK_BYTES = 1 << 14
SORT_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20
COPIES_PER_TASK = 1_000
COMPARED_AT_ONCE = 1 << 13

PIECE = ["doc_id", "origin"]
HOME = ["home_doc", "home_part"]
BLOCK = [*HOME, "block"]
STRETCHES = "doc_id long, origin int, home_doc long, home_part int, is_home boolean, start int, size int"
FINDINGS = "doc_id long, start int, end int, undecided binary"


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add ``removed`` (the spans from ``find_repeated_spans``) and ``kept_bytes`` (the remaining UTF-8 bytes).

    All rows are preserved. A span may end mid-character, so the remaining bytes may not be valid UTF-8.
    """
    spans = coalesce("spans", array().cast("array<struct<start:int,end:int>>"))
    data = coalesce(col("row.text").cast("binary"), lit(b""))
    joined = join_results(docs, find_repeated_spans(docs, length)).withColumns(
        {"spans": spans, "data": data}
    )
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", F.length("data"))
    retained_parts = zip_with(
        starts,
        ends,
        lambda start, end: substr("data", start + 1, end - start).cast("string"),
    )
    return unpack_row(
        joined,
        removed=col("spans"),
        kept_bytes=array_join(retained_parts, "").cast("binary"),
    )


def find_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` and sorted, maximal ``spans`` of repeated bytes for each document that has any.

    Duplicate rows count as one document. If a ``doc_id`` has several distinct texts, only one, selected by hash, is
    processed. Rows with a null ``doc_id`` are ignored.
    """
    if not 1 <= length < 1 << 15:
        raise ValueError("length must be from 1 to 32,767 bytes")
    texts = docs.select(
        col("doc_id").cast("long"), version(), col("text").cast("binary")
    )
    texts = texts.filter(col("doc_id").isNotNull() & (F.length("text") >= length))
    aggregates = (
        F.min("version").alias("version"),
        F.count("*").alias("rows"),
        F.max(F.length("text")).alias("size"),
    )
    doc_stats = stash(texts.groupBy("doc_id").agg(*aggregates), "texts")

    pieces = _deduplicate_texts(texts, doc_stats).withColumn("origin", lit(0))
    total_bytes = doc_stats.agg(F.sum("size")).first()[0]
    anchor_bytes = math.ceil(length * ANCHOR_SHARE)
    spans_per_pass = []
    for seed in count():
        num_buckets = max(
            (total_bytes or 0) // BUCKET_BYTES,
            4 * get_shuffle_partitions(docs.sparkSession),
        )
        segments = _build_segments(
            find_shared_fragments(pieces, length, anchor_bytes, num_buckets, seed),
            length,
        )
        findings = stash(
            _search_blocks(_assign_blocks(segments, pieces), segments, length),
            "findings",
        )
        spans_per_pass.append(
            findings.filter(col("undecided").isNull()).drop("undecided")
        )
        pieces = findings.dropna().select(
            "doc_id", col("start").alias("origin"), col("undecided").alias("text")
        )
        # In later passes every window is its own fragment, so put less text in each bucket.
        anchor_bytes = length
        total_bytes = pieces.agg(F.sum(F.length("text")) * 8).first()[0]
        if not total_bytes:
            break
    spans = _merge_spans(reduce(lambda acc, df: acc.union(df), spans_per_pass))
    return stash(spans.join(doc_stats.select(*DOCUMENT_KEY), "doc_id"), "spans")


def _deduplicate_texts(texts: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Keep one text per ``doc_id``. Only duplicated ids are grouped, to avoid shuffling the other texts."""
    duplicate_keys = stash(
        doc_stats.filter(col("rows") > 1).select(*DOCUMENT_KEY), "repeated-ids"
    )
    if duplicate_keys.isEmpty():
        return texts
    return texts.join(duplicate_keys, "doc_id", "left_anti").union(
        texts.join(duplicate_keys, DOCUMENT_KEY, "left_semi").dropDuplicates(
            DOCUMENT_KEY
        )
    )


def _build_segments(fragments: DataFrame, length: int) -> DataFrame:
    """Merge consecutive fragments with the same piece and home into segments.

    The result has the ``STRETCHES`` schema, where ``is_home`` flags the home's own text.
    """

    def merge_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select([*PIECE, *HOME, "is_home"])
            starts = batch["start"].to_numpy()
            ends = starts + batch["windows"].to_numpy()
            is_boundary = (
                _row_change_mask(keys)
                | (starts[1:] != ends[:-1])
                | (np.diff(starts // STRETCH_BYTES) != 0)
            )
            bounds = np.r_[0, np.flatnonzero(is_boundary) + 1, len(batch)]
            run_starts = bounds[:-1]
            sizes = ends[bounds[1:] - 1] - starts[bounds[:-1]] + (length - 1)
            yield keys.take(run_starts).append_column(
                "start", starts[run_starts]
            ).append_column("size", sizes)

    fragments = stash(fragments, "fragments").withColumn(
        "part", floor(col("start") / HOME_BYTES).cast("int")
    )
    homes = (
        fragments.filter("is_first")
        .select("anchor", "doc_id", "part")
        .toDF("anchor", *HOME)
    )
    is_home = (col("doc_id") == col("home_doc")) & (col("part") == col("home_part"))
    with_homes = (
        fragments.drop("is_first")
        .join(homes.hint("merge"), "anchor")
        .withColumn("is_home", is_home)
    )
    sorted_fragments = (
        with_homes.drop("anchor", "part")
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "start")
    )
    return stash(sorted_fragments.mapInArrow(merge_fragments, STRETCHES), "stretches")


def _assign_blocks(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add ``text`` and ``block`` to each segment, replicating a home's own text to all of its blocks."""
    num_blocks = col("blocks")
    is_home = col("is_home")
    block_counts = aggregate_for_skew_join(
        segments, HOME, blocks=ceil(F.sum("size") / BLOCK_BYTES)
    )
    with_counts = segments.join(block_counts.hint("merge"), HOME)
    # Collect each piece's segments into one row before the join, so its text is shuffled only once.
    segments_by_piece = with_counts.groupBy(*PIECE).agg(
        collect_list(struct(*with_counts.drop(*PIECE).columns)).alias("stretches")
    )
    segment_text = substr("text", col("start") - col("origin") + 1, "size")
    with_text = pieces.join(segments_by_piece.hint("merge"), PIECE).select(
        *PIECE, "text", inline("stretches")
    )
    with_text = stash(with_text.withColumn("text", segment_text), "stretch-texts")

    batch_start = explode(sequence(lit(1), num_blocks - 1, lit(COPIES_PER_TASK)))
    replica_batches = with_text.filter(is_home & (num_blocks > 1)).withColumn(
        "lot", batch_start
    )
    replica_blocks = sequence(
        "lot", least(col("lot") + COPIES_PER_TASK, num_blocks) - 1
    )
    replicas = replica_batches.repartition(
        get_shuffle_partitions(replica_batches.sparkSession), *HOME, "lot"
    ).withColumn("block", explode(replica_blocks))
    block = when(is_home, 0).otherwise(pmod(xxhash64("doc_id", "start"), num_blocks))
    return with_text.withColumn("block", block).unionByName(replicas.drop("lot"))


def _search_blocks(blocks: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    def search_group(group: pa.Table) -> pa.Table:
        return _find_block_duplicates(
            group.sort_by(
                [(name, "ascending") for name in (*BLOCK, "doc_id", "start")]
            ),
            length,
        )

    # Suffix sorting is expensive relative to its input size, so Spark must not coalesce these partitions by size.
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    num_sort_groups = num_partitions * math.ceil(
        (segments.agg(F.sum("size")).first()[0] or 1) / SORT_BYTES / num_partitions
    )
    is_fully_compared = (col("blocks") == 1) | col("is_home")
    sort_input = blocks.select(
        *BLOCK, "doc_id", "start", "text", is_fully_compared.alias("meets_all")
    )
    sort_input = sort_input.withColumn(
        "sort", pmod(xxhash64(*BLOCK), lit(num_sort_groups)).cast("int")
    )
    return (
        sort_input.repartitionById(num_partitions, "sort")
        .groupBy("sort")
        .applyInArrow(search_group, FINDINGS)
    )


def _find_block_duplicates(segments: pa.Table, length: int) -> pa.Table:
    """Return the spans of windows that duplicate an earlier window in the same block.

    ``segments`` must be sorted by block and position. Windows that occur first in their block but have not been
    compared with all text assigned to their home are returned as ``undecided`` text.
    """
    data, bounds = flatten_text_bytes(segments["text"].combine_chunks())
    window_counts = np.diff(bounds) - length + 1
    windows = concat_ranges(bounds[:-1], window_counts)
    segment_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    is_duplicate = _duplicate_window_mask(
        data,
        bounds[np.r_[True, _row_change_mask(segments.select(BLOCK)), True]],
        windows,
        length,
    )

    runs = run_bounds(2 * segment_ids + is_duplicate)
    run_starts = runs[:-1]
    sizes = np.diff(runs) + (length - 1)
    should_emit = (
        is_duplicate[run_starts]
        | ~segments["meets_all"].to_numpy()[segment_ids[run_starts]]
    )
    run_starts = run_starts[should_emit]
    sizes = sizes[should_emit]
    starts = (
        segments["start"].to_numpy()[segment_ids[run_starts]]
        + windows[run_starts]
        - bounds[segment_ids[run_starts]]
    )
    undecided_sizes = np.where(is_duplicate[run_starts], 0, sizes)
    texts = to_binary_array(
        data[concat_ranges(windows[run_starts], undecided_sizes)],
        counts_to_bounds(undecided_sizes),
    )
    return pa.table(
        {
            "doc_id": segments["doc_id"].take(segment_ids[run_starts]),
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
            "undecided": texts.take(
                pa.array(np.arange(len(texts)), mask=is_duplicate[run_starts])
            ),
        }
    )


def _duplicate_window_mask(
    data: np.ndarray, block_bounds: np.ndarray, windows: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``windows`` that duplicate an earlier window in the same block."""
    offset_to_window = np.full(len(data), -1, np.int32)
    offset_to_window[windows] = np.arange(len(windows))
    sorted_indices = offset_to_window[build_suffix_array(data, block_bounds)]
    sorted_indices = sorted_indices[sorted_indices >= 0]

    window_bytes = sliding_window_view(data, length).view(f"V{length}")[:, 0]
    is_group_start = np.ones(len(windows), bool)
    for start in range(0, len(windows), COMPARED_AT_ONCE):
        chunk = window_bytes[
            windows[sorted_indices[start : start + COMPARED_AT_ONCE + 1]]
        ]
        is_group_start[start + 1 : start + len(chunk)] = chunk[1:] != chunk[:-1]
    is_group_start[np.searchsorted(windows, block_bounds[:-1])] = True
    is_duplicate = np.ones(len(windows), bool)
    is_duplicate[
        np.minimum.reduceat(sorted_indices, np.flatnonzero(is_group_start))
    ] = False
    return is_duplicate


def _row_change_mask(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return whether each row after the first differs from the previous row."""
    columns = (column.to_numpy(zero_copy_only=False) for column in table.columns)
    return np.any([values[1:] != values[:-1] for values in columns], axis=0)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans. Window partitions are bounded: a document has at most one span per byte."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > previous_max_end, lit(True))
    )
    runs = flagged.withColumn("run", count_if("opens").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    runs = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy("doc_id").agg(sort_array(collect_list("span")).alias("spans"))
