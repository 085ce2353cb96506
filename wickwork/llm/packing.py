"""Shortest-pack-first histogram packing (Krell et al., 2021).

The plan is computed from the length histogram, which has at most one entry per possible length regardless of
corpus size. Pieces are then ranked within each length and joined to the plan by that rank.
"""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    least,
    lit,
    rpad,
    struct,
    when,
)

from wickwork.llm.rows import (
    SHUFFLE_ORDER,
    shuffle_order_columns,
    unpack_row,
    row_struct,
)
from wickwork.llm.tables import stash
from wickwork.llm.tokens import ID_TYPE
from wickwork.operators.ordered import RowOrder, preceding_sum

MAX_PHASES = 64


class Placement(NamedTuple):
    """Assigns pieces of one length, from ``first_rank``, to ``packs`` consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    each: int
    packs: int
    first_sequence: int
    first_offset: int


def plan_packs(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Assign lengths in descending order to the shortest packs, opening new packs when they do not fit.

    A pattern is a run of sequences with identical contents so far, stored with a count and updated in bulk. A pack
    takes as many pieces of a length as fit, which at least halves its remaining capacity. The number of placements
    therefore depends on ``capacity`` and not on the counts.
    """
    patterns: list[tuple[int, int, int]] = []
    placements, num_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            if patterns and patterns[0][0] + length <= capacity:
                used, first_sequence, available = heapq.heappop(patterns)
            else:
                used = 0
                first_sequence = num_sequences
                available = max((count - rank) // (capacity // length), 1)
                num_sequences += available
            per_pack = min((capacity - used) // length, count - rank)
            num_packs = min(available, (count - rank) // per_pack)
            placements.append(
                Placement(length, rank, per_pack, num_packs, first_sequence, used)
            )
            heapq.heappush(
                patterns, (used + per_pack * length, first_sequence, num_packs)
            )
            if num_packs < available:
                heapq.heappush(
                    patterns, (used, first_sequence + num_packs, available - num_packs)
                )
            rank += per_pack * num_packs
    return placements


def pack(pieces: DataFrame, capacity: int, phases: int = 1) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` to ``pieces``. Both are 0-based and leave no gaps.

    Pieces have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``.
    Pieces of equal length are ranked by a hash of ``doc_id`` and ``start``, then by a hash of their content, so the
    result is deterministic. Every duplicate row and every row with a null ``doc_id`` gets its own slot.

    Packing by length does not preserve order. To keep a curriculum, add a ``progress`` column from 0 to 1 (null is
    treated as 0) and set ``phases`` above 1. Phases are equal ranges of progress, packed separately and numbered
    consecutively. The plan size scales with ``phases`` times ``capacity``, not with the corpus.
    """
    if not 1 <= phases <= MAX_PHASES:
        raise ValueError(f"phases must be from 1 to {MAX_PHASES}")
    order_cols = shuffle_order_columns(pieces, "doc_id", "start")
    keyed = stash(
        pieces.select(
            row_struct(),
            _curriculum_phase(phases),
            col("length").try_cast("int"),
            *order_cols,
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histograms = defaultdict(dict)
    for phase, length, count in keyed.groupBy("phase", valid_length).count().collect():
        histograms[phase][length] = count
    if num_invalid := sum(histogram.get(None, 0) for histogram in histograms.values()):
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")

    # Spark packs two int join keys into one long, which halves the size of the broadcast table.
    join_keys = ["phase", "length"]
    schema = ", ".join(
        f"{name} {'int' if name in join_keys else 'long'}"
        for name in ("phase", *Placement._fields)
    )
    plan = broadcast(
        pieces.sparkSession.createDataFrame(_plan_phases(histograms, capacity), schema)
    )
    ranked = RowOrder.fit(keyed, join_keys, SHUFFLE_ORDER).scan(
        keyed, rank=preceding_sum(lit(1))
    )
    joined = ranked.join(plan, join_keys).withColumn(
        "turn", coalesce("rank", lit(0)) - col("first_rank")
    )
    return unpack_row(
        joined.filter(col("turn").between(0, col("each") * col("packs") - 1)),
        sequence_id=col("first_sequence") + expr("turn div each"),
        offset=col("first_offset") + col("turn") % col("each") * col("length"),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int, pad_id: int = 0, id_type: np.dtype = ID_TYPE
) -> DataFrame:
    """Concatenate the pieces' ``ids`` into one row per sequence, with padded ``ids``, ``doc_ids`` and ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        col("parts.ids"), lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(id_type.itemsize, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(ids, capacity * id_type.itemsize, padding).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _curriculum_phase(phases: int) -> Column:
    progress = (
        least(greatest("progress", lit(0.0)), lit(1.0)) if phases > 1 else lit(0.0)
    )
    return least(floor(progress * phases), lit(phases - 1)).cast("int").alias("phase")


def _plan_phases(
    histograms: dict[int, dict[int, int]], capacity: int
) -> list[tuple[int, ...]]:
    """Return ``(phase, *placement)`` rows, with each phase's sequence ids continuing from the previous phase."""
    plan_rows, num_sequences = [], 0
    for phase, histogram in sorted(histograms.items()):
        placements = plan_packs(histogram, capacity)
        plan_rows += [
            (phase, *p._replace(first_sequence=num_sequences + p.first_sequence))
            for p in placements
        ]
        num_sequences += max(p.first_sequence + p.packs for p in placements)
    return plan_rows
