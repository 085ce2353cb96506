"""Quality rules based on word, symbol and repetition counts, and on each document's distance from a language reference.

A language's reference consists of two histograms over its documents, with near-duplicates counted once: one of
character classes, and one of its most common short words plus a bin for all other words. Tables, keyword lists,
all-caps text and symbol noise have a high Jensen-Shannon distance from one or both.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from wickwork.llm.batches import (
    HASH_MULTIPLIER,
    Words,
    to_binary_array,
    counts_to_bounds,
    concat_ranges,
    run_bounds,
    segment_sums,
    split_batches,
    flatten_text_bytes,
)
from wickwork.llm.tables import stash

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = ".,;:?'\"()-"
# Characters are classified by their first UTF-8 byte. Unlisted ASCII characters share one additional class.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "punctuation": PUNCTUATION.encode(),
    "symbol": SYMBOLS,
    "accented": range(0xC2, 0xCC),
    "other alphabet": range(0xCC, 0xE0),
    "wide": range(0xE0, 0xF0),
    "astral": range(0xF0, 0x100),
}
NUM_CLASSES = len(CHARACTER_CLASSES) + 1
MAX_COMMON_WORD_CHARS = 6
OTHER_WORDS_KEY = b""

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Reference:
    """A language's distributions over character classes and over ``words``, with a final bin for all other words."""

    classes: np.ndarray
    words: list[bytes]
    word_shares: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Reference":
        """Create a reference from a row returned by ``build_language_references``."""
        class_counts = np.array(row["class_counts"])
        word_counts = row["word_counts"]
        word_shares = (
            np.array([*word_counts, row["total_words"] - sum(word_counts)])
            / row["total_words"]
        )
        return cls(
            class_counts / class_counts.sum(),
            list(map(bytes, row["words"])),
            word_shares,
        )


@dataclass(frozen=True)
class DivergenceRule:
    """A maximum distance threshold, applied to texts with at least ``min_length`` characters or words."""

    max_distance: float
    min_length: int

    def fails(self, distance: Column, length: Column, num_bins: Column | int) -> Column:
        """Check if the threshold is exceeded, allowing for a finite-sample divergence of about ``num_bins / (8 n ln 2)``."""
        sampling_bias = try_divide(lit(num_bins / (8 * np.log(2))), length)
        return coalesce(
            (length >= self.min_length)
            & (distance**2 > self.max_distance**2 + sampling_bias),
            lit(False),
        )


def build_language_references(docs: DataFrame, num_common_words: int = 32) -> DataFrame:
    """Compute ``class_counts``, ``total_words``, common ``words`` and their ``word_counts`` per ``lang`` that has words.

    Each cluster of near-duplicates counts as one document, regardless of its size. Otherwise boilerplate that appears
    on every third crawled page would dominate the reference, and normal prose would diverge from it. Only counts are
    shuffled, never text. A language with only a few documents still gets its own reference.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), col("text").cast("string")
    )
    profiles = labelled.mapInArrow(
        _compute_profiles,
        "lang string, family long, classes binary, forms binary, uses binary",
    )
    deduplicated = profiles.groupBy("lang", "family").agg(
        F.min(struct("classes", "forms", "uses")).alias("profile")
    )
    counts = deduplicated.select("lang", "profile.*").mapInArrow(
        _aggregate_profiles, "lang string, class int, word binary, count long"
    )
    counts = stash(
        counts.groupBy("lang", "class", "word").agg(F.sum("count").alias("count")),
        "features",
    )

    count = col("count")
    is_word = col("class").isNull()
    totals = counts.groupBy("lang").agg(
        sort_array(collect_list(when(~is_word, struct("class", count))))["count"].alias(
            "class_counts"
        ),
        F.sum(when(is_word, count)).alias("total_words"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(count.desc(), "word"))
    ranked = (
        counts.filter(col("word") != OTHER_WORDS_KEY)
        .withColumn("rank", rank)
        .filter(col("rank") <= num_common_words)
    )
    common_words = ranked.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", count))).alias("common")
    )
    words, word_counts = (
        coalesce(col("common")[name], array()) for name in ("word", "count")
    )
    references = totals.join(common_words, "lang", "left").withColumns(
        {"words": words, "word_counts": word_counts}
    )
    return stash(references.drop("common"), "references")


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    char_rule: DivergenceRule = DivergenceRule(max_distance=0.28, min_length=100),
    word_rule: DivergenceRule = DivergenceRule(max_distance=0.23, min_length=MIN_WORDS),
    max_fallback_langs: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed`` and ``kept`` flags, and reference distances.

    The count columns hold the number of words, characters in words, ``SYMBOLS``, non-blank lines that duplicate an
    earlier line, and words in trigrams that occur more than once.

    The base rules reject a text with fewer than 50 words, or with more than half its words in repeated trigrams.
    Any other text is kept unless it fails a divergence rule. A text is compared with the reference for its ``lang``,
    no matter how many references exist. If it has none, it falls back to the closest of the ``max_fallback_langs``
    references with the most words, with ties broken by name. Without references or words, the distances are null and
    no divergence rule fails. Rows are evaluated independently, so duplicate rows and null ids need no special handling.
    """
    top_references = (
        references.orderBy(desc("total_words"), "lang")
        .limit(max_fallback_langs)
        .collect()
    )
    fallbacks = {
        row.lang: Reference.of(row.asDict())
        for row in sorted(top_references, key=lambda row: row.lang)
    }
    long_fields = ", ".join(
        f"{name} long" for name in ("doc_id", *COUNT_COLUMNS, "chars", "word_bins")
    )
    schema = (
        f"{long_fields}, reference string, class_distance double, word_distance double"
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        col("lang").cast("string"),
        col("text").cast("string"),
    )
    texts = texts.join(
        references.select("lang", struct("*").alias("own")), "lang", "left"
    )
    metrics = texts.mapInArrow(
        lambda batches: (
            _compute_metrics(batch, fallbacks) for batch in split_batches(batches)
        ),
        schema,
    )

    n_words = col("n_words")
    word_bins = col("word_bins")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    diverges = char_rule.fails(col("class_distance"), col("chars"), NUM_CLASSES - 1)
    diverges |= word_rule.fails(col("word_distance"), n_words, word_bins)
    flag_columns = base_failed.alias("base_failed"), (~base_failed & ~diverges).alias(
        "kept"
    )
    return metrics.select(
        "doc_id",
        *COUNT_COLUMNS,
        *flag_columns,
        "reference",
        "class_distance",
        "word_distance",
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the distance, from 0 to 1, between each row of ``counts`` and ``reference_probs``; NaN for an all-zero row."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    totals = counts.sum(axis=1, keepdims=True)
    row_probs = counts / np.where(totals > 0, totals, np.nan)
    return np.sqrt(
        np.maximum(
            entropy((row_probs + reference_probs) / 2)
            - (entropy(row_probs) + entropy(reference_probs)) / 2,
            0,
        )
    )


def _compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a profile for each text that has at least one word.

    A profile holds the text's MinHash (``family``), character class counts (``classes``), normalized short words
    (``forms``) and their counts (``uses``).
    """
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        terms = (
            _normalize_short_words(words).fill_null(OTHER_WORDS_KEY).dictionary_encode()
        )
        doc_term_keys, term_counts = np.unique(
            words.owners << 32 | terms.indices.to_numpy()[words.codes],
            return_counts=True,
        )
        bounds = counts_to_bounds(
            np.bincount(doc_term_keys >> 32, minlength=len(batch))
        )
        terms_per_doc = pa.ListArray.from_arrays(
            bounds.astype(np.int32),
            terms.dictionary.take(doc_term_keys.astype(np.int32)),
        )
        profiles = {
            "lang": batch["lang"],
            "family": _weighted_minhash(words),
            "classes": to_binary_array(
                _class_counts(batch["text"]).ravel(),
                NUM_CLASSES * np.arange(len(batch) + 1),
            ),
            "forms": pc.binary_join(terms_per_doc, b" "),
            "uses": to_binary_array(term_counts.astype(np.int32), bounds),
        }
        yield pa.record_batch(profiles).filter(words.counts > 0)


def _weighted_minhash(words: Words) -> np.ndarray:
    """Compute one weighted MinHash of each text's trigrams. The collision probability approximates trigram similarity."""
    hashes, starts, counts = _count_trigrams(words)
    doc_indices = words.owners[starts]
    scores = -np.log((hashes + 1.0) / 2.0**64) / counts
    min_scores = np.full(len(words.counts), np.inf)
    minhashes = np.zeros(len(words.counts), np.uint64)
    np.minimum.at(min_scores, doc_indices, scores)
    is_min = scores == min_scores[doc_indices]
    minhashes[doc_indices[is_min]] = hashes[is_min]
    return minhashes.view(np.int64)


def _aggregate_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts in each batch of profiles by language and either character class or word."""
    for batch in batches:
        terms = pc.split_pattern(batch["forms"], b" ")
        row_indices = np.arange(len(batch))
        class_counts = {
            "lang": batch["lang"].take(np.repeat(row_indices, NUM_CLASSES)),
            "class": np.tile(np.arange(NUM_CLASSES, dtype=np.int32), len(row_indices)),
            "count": flatten_text_bytes(batch["classes"])[0].view(np.int64),
        }
        word_counts = {
            "lang": batch["lang"].take(terms.value_parent_indices()),
            "word": terms.flatten(),
            "count": flatten_text_bytes(batch["uses"])[0].view(np.int32),
        }
        combined = pa.concat_tables(
            map(pa.table, (class_counts, word_counts)), promote_options="permissive"
        )
        sums = combined.group_by(
            ["lang", "class", "word"], use_threads=False
        ).aggregate([("count", "sum")])
        yield from sums.rename_columns({"count_sum": "count"}).select(
            ["lang", "class", "word", "count"]
        ).to_batches()


def _compute_metrics(
    batch: pa.RecordBatch, fallbacks: dict[str, Reference]
) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    class_counts = _class_counts(batch["text"])
    counts_by_class = dict(zip(CHARACTER_CLASSES, class_counts.T))
    reference_langs, word_bins, class_distance, word_distance = _reference_distances(
        batch, words, class_counts, fallbacks
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "word_chars": class_counts.sum(axis=1) - counts_by_class["space"],
            "n_symbols": counts_by_class["symbol"],
            "n_dup_lines": [
                _count_duplicate_lines(text or b"")
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ],
            "n_repeat_words": _count_repeated_words(words),
            "chars": class_counts.sum(axis=1),
            "word_bins": word_bins,
            "reference": reference_langs,
            "class_distance": class_distance,
            "word_distance": word_distance,
        }
    )


def _reference_distances(
    batch: pa.RecordBatch,
    words: Words,
    class_counts: np.ndarray,
    fallbacks: dict[str, Reference],
) -> tuple[pa.Array, ...]:
    """Return each text's reference language, that reference's vocabulary size, and the class and word distances to it."""
    langs = batch["lang"]
    joined_references = batch["own"]
    reference_rows = (
        joined_references.take(pc.index_in(langs.unique(), langs))
        .drop_null()
        .to_pylist()
    )
    references = fallbacks | {row["lang"]: Reference.of(row) for row in reference_rows}
    reference_langs = pa.array(list(references), pa.string())
    declared_idx = pc.index_in(langs, reference_langs).fill_null(-1).to_numpy()
    terms = _normalize_short_words(words)
    bounds = counts_to_bounds(words.counts)
    best_idx = np.full(len(langs), -1)
    best_distances = np.full((2, len(langs)), np.inf)
    for ref_idx, (lang, reference) in enumerate(references.items()):
        rows = np.flatnonzero(
            ((declared_idx == ref_idx) | (declared_idx < 0) & (lang in fallbacks))
            & (words.counts > 0)
        )
        if not len(rows):
            continue
        num_bins = len(reference.word_shares)
        lengths = words.counts[rows]
        term_to_bin = (
            pc.index_in(terms, pa.array(reference.words, pa.binary()))
            .fill_null(num_bins - 1)
            .to_numpy()
        )
        flat_bins = (
            np.repeat(np.arange(len(rows)) * num_bins, lengths)
            + term_to_bin[words.codes[concat_ranges(bounds[rows], lengths)]]
        )
        histograms = np.bincount(flat_bins, minlength=len(rows) * num_bins).reshape(
            -1, num_bins
        )
        class_distance = jensen_shannon_distance(class_counts[rows], reference.classes)
        distances = np.array(
            [class_distance, jensen_shannon_distance(histograms, reference.word_shares)]
        )
        is_closer = distances.sum(axis=0) < best_distances[:, rows].sum(axis=0)
        best_idx[rows[is_closer]], best_distances[:, rows[is_closer]] = (
            ref_idx,
            distances[:, is_closer],
        )
    vocab_sizes = pa.array(
        [len(reference.words) for reference in references.values()], pa.int64()
    )
    ref_indices, *distance_arrays = (
        pa.array(values, mask=best_idx < 0) for values in (best_idx, *best_distances)
    )
    return (
        reference_langs.take(ref_indices),
        vocab_sizes.take(ref_indices),
        *distance_arrays,
    )


def _class_counts(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, NUM_CLASSES - 1)
    byte_to_class[0x80:0xC0] = NUM_CLASSES
    for class_idx, first_bytes in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(first_bytes)] = class_idx
    data, bounds = flatten_text_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, bounds[1:-1])]
    )
    return byte_counts @ (byte_to_class[:, None] == np.arange(NUM_CLASSES))


def _normalize_short_words(words: Words) -> pa.Array:
    """Lowercase each vocabulary word and strip surrounding punctuation; null if the result is too long or has no letter."""
    terms = pc.ascii_trim(
        pc.ascii_lower(pa.array(words.vocabulary, pa.binary()).view(pa.string())),
        PUNCTUATION + "!",
    )
    lengths = pc.utf8_length(terms).to_numpy()
    has_letter = pc.match_substring_regex(
        terms.cast(pa.binary()), r"[a-z\x80-\xff]"
    ).to_numpy(zero_copy_only=False)
    return pc.if_else(
        has_letter & (lengths <= MAX_COMMON_WORD_CHARS), terms, None
    ).cast(pa.binary())


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    _, starts, counts = _count_trigrams(words)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[counts > 1][:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, counts_to_bounds(words.counts))


def _count_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each trigram's hash, the index of its first word, and its occurrence count within its text."""
    hashes, starts = words.windows(REPEAT_WINDOW)
    order = np.argsort(
        keys := hashes + words.owners[starts].astype(np.uint64) * HASH_MULTIPLIER
    )
    run_lengths = np.diff(run_bounds(keys[order]))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return hashes, starts, counts
