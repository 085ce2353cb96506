"""Curriculum-based mixing of sources to target weights, using only DataFrame functions.

A source's schedule gives its weight at evenly spaced points from the start of training to the end, with linear
interpolation in between. The schedule's integral determines the source's share of the budget, and its cumulative
integral gives the number of words required from the source at each point (its demand). A document's position is
the point at which the cumulative demand reaches that document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sequence,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wickwork.llm.batches import WORD_PATTERN
from wickwork.llm.rows import DOCUMENT_KEY, join_results, unpack_row, version
from wickwork.llm.tables import stash
from wickwork.operators.ordered import RowOrder, preceding_sum


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources of ``docs``, returning ``source`` and ``weights``.

    Sources are ordered by code point, nulls last.
    """
    sources = docs.filter(col("doc_id").isNotNull()).select("source").distinct()
    ordered = sources.orderBy(asc_nulls_last("source")).withColumn(
        "place", monotonically_increasing_id()
    )
    ordered = stash(ordered, "sources")
    ranked = RowOrder.fit(ordered, [], ["place"]).scan(
        ordered, rank=preceding_sum(lit(1))
    )
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return ranked.select(
        "source", choices[coalesce("rank", lit(0)) % len(schedules)].alias("weights")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the sampling plan, with one row per document.

    Returns ``DOCUMENT_KEY``, ``source``, ``size``, ``source_size``, ``target``, ``positions`` and ``taken``.

    Sizes are word counts. The budget is ``budget_share`` times the total word count, split across sources by
    mean weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Documents are sampled epoch by epoch in a seeded order, with ties broken by id. A source's final sample is
    truncated at its ``target``, so its total is within half a word of that. ``positions`` has one entry, from 0
    to the budget, for each time the document is sampled, and ``taken`` has the corresponding word counts.

    ``schedules`` has ``source`` and non-negative ``weights``; if a source has several, the greatest is used.
    Null is treated as a regular source. Sources without a schedule and documents without words are never
    sampled. Duplicate rows count as one document, different texts with the same ``doc_id`` count separately,
    and rows with a null ``doc_id`` are dropped.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", version(), "source", word_count.alias("size")
    )
    doc_sizes = doc_sizes.groupBy(*DOCUMENT_KEY).agg(
        F.min("source").alias("source"), F.min("size").alias("size")
    )
    doc_sizes = stash(
        doc_sizes.withColumn("draw", xxhash64(lit(seed), *DOCUMENT_KEY)), "sizes"
    )
    sources = stash(
        _with_cumulative_demand(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            schedules,
        ),
        "demand",
    )

    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_epochs)
    target = least(cap, col("weight") * _solve_words_per_weight(sources, cap, budget))
    sources = sources.withColumn("target", target).withColumnRenamed("source", "name")

    with_offsets = RowOrder.fit(doc_sizes, ["source"], ["draw", *DOCUMENT_KEY]).scan(
        doc_sizes, before=preceding_sum(col("size"))
    )
    size = col("size")
    quota = F.round("target").cast("long")
    offset = coalesce("before", lit(0))
    starts = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + offset,
    )
    starts = F.filter(starts, lambda start: (start < quota) & (size > 0))
    words_taken = transform(starts, lambda start: least(size, quota - start))
    positions = zip_with(
        starts,
        words_taken,
        lambda start, length: _progress_at_share((start + length / 2) / quota) * budget,
    )
    return with_offsets.join(sources, col("source").eqNullSafe(col("name"))).select(
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
        words_taken.alias("taken")
    )


def build_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per sample in ``plan``, with ``epoch`` and ``position``, range-sorted by position.

    ``is_cut`` flags a sample whose text is truncated after the last word taken. Each source has at most one.
    """
    selected = plan.filter(F.size("positions") > 0).select(
        *DOCUMENT_KEY, "size", "positions", "taken"
    )
    samples = join_results(docs, selected, "inner").dropDuplicates(DOCUMENT_KEY)
    samples = samples.select("*", posexplode("positions").alias("epoch", "position"))
    text = col("row.text")
    words_taken = col("taken")[col("epoch")]
    suffix = element_at(
        split(text, lit(WORD_PATTERN), (words_taken + 1).cast("int")), -1
    )
    is_truncated = words_taken < col("size")
    return unpack_row(
        samples.orderBy("position", *DOCUMENT_KEY),
        text=when(
            is_truncated, left(text, F.length(text) - F.length(suffix))
        ).otherwise(text),
        epoch=col("epoch"),
        position=col("position"),
        is_cut=is_truncated,
    )


def _with_cumulative_demand(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``weights``, their cumulative integral at each schedule point as ``demand``, and their mean as ``weight``."""
    deduplicated = schedules.groupBy(col("source").alias("name")).agg(
        F.max("weights").alias("weights")
    )
    clamped = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    constant = array_repeat(coalesce(get(clamped, 0), lit(0.0)), 2)
    weights = col("weights")
    num_steps = F.size("weights") - 1
    demand = aggregate(
        sequence(lit(1), num_steps),
        array(lit(0.0)),
        lambda acc, step: array_append(
            acc, acc[step - 1] + (weights[step - 1] + weights[step]) / 2
        ),
    )
    return (
        sources.join(deduplicated, col("source").eqNullSafe(col("name")), "left")
        .select(
            "source",
            "source_size",
            when(F.size(clamped) > 1, clamped).otherwise(constant).alias("weights"),
        )
        .withColumn("demand", demand)
        .withColumn("weight", element_at("demand", -1) / num_steps)
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the budget.

    Uses water-filling: each iteration fixes more sources at their cap.
    """
    weighted = sources.filter(col("weight") > 0)
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        capped_words, uncapped_weight = weighted.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level or math.isclose(next_level, level, rel_tol=1e-14):
            return level
        level = next_level


def _progress_at_share(share: Column) -> Column:
    """Return the training progress, from 0 to 1, at which a source reaches ``share`` of its total demand."""
    weights = col("weights")
    demand = col("demand")
    num_steps = F.size("weights") - 1
    target_demand = share * element_at(demand, -1)
    step = (
        least(F.size(F.filter(demand, lambda value: value <= target_demand)), num_steps)
        - 1
    )
    remaining = target_demand - demand[step]
    height = weights[step]
    slope = weights[step + 1] - weights[step]
    # Solve height * x + slope * x^2 / 2 = remaining, in a form that also works when the slope is zero.
    root = try_divide(
        2 * remaining,
        height + sqrt(greatest(height * height + 2 * slope * remaining, lit(0.0))),
    )
    return (step + coalesce(root, lit(0.0))) / num_steps
