"""Remove duplicate and near-duplicate lines with a deletion-neighbourhood join, using only DataFrame functions.

Two lines are within one edit if and only if deleting at most one character from each, at the same position, makes
them equal. A line's deletion variants, hashed together with that position, therefore serve as join keys: all lines
that share a key are within one edit of each other. Each line is compared only with the earliest in its group,
which avoids pairwise comparison.

A line has two variants per character, too many to shuffle for a whole corpus, so two lossless prefilters run
first. They rely on a single edit leaving both the first or last half of the line and everything outside one block
unchanged. Variants are generated only for blocks whose surrounding context is shared with another line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wickwork.llm.batches import WORD_PATTERN
from wickwork.llm.rows import (
    DOCUMENT_KEY,
    digest,
    find_duplicate_rows,
    join_results,
    find_later_duplicates,
    unpack_row,
    version,
)
from wickwork.llm.tables import stash

MIN_BLOCK_CHARS = 16


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from ``docs``, and add ``n_lines`` and ``n_removed_lines``.

    All rows are preserved. A null text stays null and has zero lines; a text with all lines removed becomes empty.
    """
    removed_df = (
        find_repeated_lines(docs, max_edits, min_chars)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("number").alias("removed"))
    )
    lines = split("row.text", "\n")
    # Bind the lines to a lambda argument so the text is split once, even if a later filter inlines this expression.
    deduplicated_text = transform(
        array(lines), lambda doc_lines: _join_lines_excluding(doc_lines, col("removed"))
    )[0]
    return unpack_row(
        join_results(docs, stash(removed_df, "removed-lines")),
        text=when(col("removed").isNull(), col("row.text")).otherwise(
            deduplicated_text
        ),
        n_lines=coalesce(array_size(lines), lit(0)),
        n_removed_lines=coalesce(array_size("removed"), lit(0)),
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` and zero-based ``number`` of each line within ``max_edits`` edits of an earlier one.

    ``max_edits`` must be 0 or 1. Lines shorter than ``min_chars`` match only exact duplicates, and blank lines
    never match. Lines are ordered by ``doc_id``, then by position in the document. Matching runs on the input, so
    an earlier line counts even if it is itself removed. Duplicate rows are treated as one document; other rows
    with the same ``doc_id`` are ordered by a hash of their text. Rows with a null ``doc_id`` are ignored.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    keyed_df = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", version(), "text"
    )
    lines_df = keyed_df.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    lines_df = lines_df.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "chars", F.length("line")
    )
    blocking_keys = when(
        col("chars") >= min_chars, _prefix_suffix_keys(col("line"), col("chars"))
    )
    hashes_df = lines_df.select(
        _line_position(), digest("line").alias("digest"), blocking_keys.alias("halves")
    )
    hashes_df = stash(hashes_df, "lines")

    duplicates_df = find_later_duplicates(
        hashes_df.select("place", "digest"), ["digest"]
    ).select("place")
    if max_edits:
        distinct_df = hashes_df.groupBy("digest").agg(
            F.min("place").alias("place"), first("halves").alias("halves")
        )
        candidates_df = find_duplicate_rows(
            distinct_df.select("place", explode("halves").alias("half")), ["half"]
        )
        blocks_df = stash(
            _split_into_blocks(_fetch_lines(keyed_df, candidates_df.select("place.*"))),
            "line-blocks",
        )
        duplicates_df = duplicates_df.union(
            _find_one_edit_duplicates(
                stash(find_duplicate_rows(blocks_df, ["surroundings"]), "shared-blocks")
            )
        )
    return duplicates_df.select("place.*")


def _join_lines_excluding(lines: Column, excluded_indices: Column) -> Column:
    remaining_indices = array_except(
        sequence(lit(0), size(lines) - 1), excluded_indices
    )
    return array_join(transform(remaining_indices, lambda index: lines[index]), "\n")


def _line_position() -> Column:
    return struct(*DOCUMENT_KEY, "number").alias("place")


def _prefix_suffix_keys(line: Column, length: Column) -> Column:
    """Return hashes of a line's prefix and suffix, treating it as both the shorter and the longer line of a pair.

    The width is rounded down so that both cases produce the same keys for most line lengths.
    """
    widths = [
        floor(shorter_len / 8).cast("int") * 4 for shorter_len in (length, length - 1)
    ]
    prefix_keys = (xxhash64(lit(0), left(line, width)) for width in widths)
    suffix_keys = (xxhash64(lit(1), right(line, width)) for width in widths)
    return array_distinct(array(*prefix_keys, *suffix_keys))


def _fetch_lines(docs: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Look up the text of each line in ``positions_df``."""
    lookup_df = stash(
        positions_df.groupBy(*DOCUMENT_KEY).agg(collect_set("number").alias("numbers")),
        "suspect-lines",
    )
    joined_df = docs.join(lookup_df.hint("merge"), DOCUMENT_KEY).select(
        *DOCUMENT_KEY, split("text", "\n").alias("lines"), "numbers"
    )
    exploded_df = joined_df.select(
        *DOCUMENT_KEY, "lines", explode("numbers").alias("number")
    )
    return exploded_df.select(
        _line_position(), col("lines")[col("number")].alias("line")
    )


def _split_into_blocks(lines_df: DataFrame) -> DataFrame:
    """Return each ``block`` of a line with a digest of its ``surroundings``.

    Each line is treated as both the shorter and the longer line of a pair, and block boundaries are based on the
    shorter line's length. Block width grows with the square root of that length, which keeps very long lines cheap.
    """
    line, length, shorter_len, width, index = map(
        col, ("line", "chars", "shorter", "width", "index")
    )
    sized_df = lines_df.withColumn("chars", F.length(line)).withColumn(
        "shorter", explode(array(length, length - 1))
    )
    sized_df = sized_df.withColumn(
        "width", greatest(ceil(sqrt(shorter_len)).cast("int"), lit(MIN_BLOCK_CHARS))
    )
    blocks_df = sized_df.withColumn(
        "index", explode(sequence(lit(0), floor(shorter_len / width).cast("int")))
    )
    prefix_len = index * width
    suffix_len = greatest(shorter_len - (index + 1) * width, lit(0))
    return blocks_df.select(
        "place",
        digest(
            shorter_len, index, left(line, prefix_len), right(line, suffix_len)
        ).alias("surroundings"),
        substr(line, prefix_len + 1, length - prefix_len - suffix_len).alias("block"),
        (length > shorter_len).alias("is_longer"),
    )


def _find_one_edit_duplicates(blocks_df: DataFrame) -> DataFrame:
    """Return the line positions of blocks that share a variant with an earlier block, verified by edit distance."""
    block, offset, n_deleted = map(col, ("block", "spot", "deleted"))
    offsets_df = blocks_df.withColumn(
        "spot", explode(sequence(lit(0), F.length(block)))
    )
    variants_df = offsets_df.withColumn(
        "deleted", explode(sequence(col("is_longer").cast("int"), lit(1)))
    ).select(
        xxhash64(
            "surroundings", left(block, offset), substr(block, offset + n_deleted + 1)
        ).alias("variant"),
        struct("place", "surroundings", "block").alias("place"),
    )
    same_context = col("place.surroundings") == col("earliest.surroundings")
    within_one_edit = levenshtein("place.block", "earliest.block", 1) >= 0
    return (
        find_later_duplicates(variants_df, ["variant"])
        .filter(same_context & within_one_edit)
        .select("place.place")
    )
