"""Language identification by Bayesian fusion of text content and source metadata.

A row's posterior is the product of the likelihood of its text under byte-trigram models, the likelihood of the
language declared in its markup, and a prior for its host. The prior is estimated from the host's other texts and
smoothed hierarchically towards the rest of its domain, its top-level domain (TLD) and the corpus. The text
likelihood dominates for long texts, while short texts rely more on the metadata.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    desc,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from wickwork.llm.batches import segment_sums, flatten_text_bytes
from wickwork.llm.rows import DOCUMENT_KEY, join_results, unpack_row, version
from wickwork.llm.tables import stash
from wickwork.operators.groups import aggregate_for_skew_join

UNDETERMINED = "und"
TRIGRAM_BITS = 16
SMOOTHING_WEIGHT = 0.02
SEGMENT_BYTES = 1 << 17
# Country-code TLDs that have one dominant language.
COUNTRY_TLDS = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed trigrams, one column per language. The last column, undetermined, is uniform."""

    languages: tuple[str, ...]
    log_chances: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    """Odds multipliers for the declared and country languages, the parent prior's pseudo-count, and the threshold."""

    declared_odds: float = 20.0
    country_odds: float = 5.0
    smoothing: float = 5.0
    min_confidence: float = 0.8


def fit_trigram_model(
    labelled: DataFrame, examples_per_language: int = 2_000, max_languages: int = 256
) -> TrigramModel:
    """Fit on about ``examples_per_language`` texts for each of the ``max_languages`` most frequent ``lang`` values.

    Texts are sampled by hash and deduplicated, so duplicates neither inflate the sample nor dominate the model.
    Rows with a null ``lang`` are ignored. If no row is labelled, the model classifies every text as undetermined.
    """
    train_df = labelled.filter(col("lang") != UNDETERMINED).select(
        "lang", col("text").cast("binary")
    )
    lang_counts = dict(
        train_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    languages = sorted(lang_counts)
    counts = np.zeros((1 << TRIGRAM_BITS, len(languages) + 1))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros((len(languages), 1 << TRIGRAM_BITS), np.int64)
        for batch in batches:
            for lang in batch["lang"].unique():
                for trigrams, _, _ in _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    local_counts[languages.index(lang.as_py())] += np.bincount(
                        trigrams, minlength=local_counts.shape[1]
                    )
        lang_ids, trigrams = np.nonzero(local_counts)
        yield pa.record_batch(
            {
                "number": lang_ids,
                "trigram": trigrams,
                "count": local_counts[lang_ids, trigrams],
            }
        )

    if languages:
        lang_count = create_map(
            *(lit(value) for entry in lang_counts.items() for value in entry)
        )[col("lang")]
        sample_df = train_df.filter(
            pmod(xxhash64("text"), lang_count) < examples_per_language
        ).distinct()
        partial_counts_df = sample_df.mapInArrow(
            count_trigrams, "number long, trigram long, count long"
        )
        totals = partial_counts_df.groupBy("trigram", "number").sum("count").toArrow()
        counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()
    probs = (1 - SMOOTHING_WEIGHT) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + SMOOTHING_WEIGHT / len(counts)
    probs[:, -1] = 1 / len(counts)
    return TrigramModel((*languages, UNDETERMINED), np.log(probs).astype(np.float32))


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, the visible ``text`` and ``declared`` language of ``html``, and the ``host`` of ``url``."""
    markup_regex = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    )
    declared = regexp_extract(
        "html", r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""", 1
    )
    host = regexp_extract("url", r"^(?:\w+://)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return pages.select(
        "page_id",
        regexp_replace("html", markup_regex, " ").alias("text"),
        declared.alias("declared"),
        host.alias("host"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and ``text`` of plain documents, with ``declared`` empty and ``source`` as the host."""
    return docs.select(
        "doc_id",
        version(),
        "text",
        lit("").alias("declared"),
        col("source").alias("host"),
    )


def identify_languages(
    evidence: DataFrame,
    model: TrigramModel,
    id_columns: Sequence[str],
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return ``id_columns``, the most probable ``lang``, its ``confidence`` and a ``kept`` flag for each row.

    ``evidence`` must have ``text``, ``declared`` and ``host``. Null or unknown values favour no language. A row is
    kept if its text contains a letter and one of the model's languages reaches ``config.min_confidence``. Ties are
    broken alphabetically. Every row gets a result and contributes to its host's prior, including duplicates and
    rows with null ids.
    """
    host = rtrim(lower(coalesce(col("host").cast("string"), lit(""))), lit("."))
    declared = lower(col("declared").cast("string")).alias("declared")
    texts_df = evidence.select(
        struct(*id_columns).alias("ids"),
        declared,
        host.alias("host"),
        col("text").cast("binary"),
    )
    scored_df = stash(_with_text_likelihoods(texts_df, model), "text-odds")

    languages = lit(list(model.languages))
    other_votes = zip_with(
        "host_votes", _language_vote(), lambda total, row_vote: total - row_vote
    )
    prior = when(col("host") == "", col("around")).otherwise(
        _smooth_votes(other_votes, col("around"), config)
    )
    joint = zip_with(prior, "text_odds", lambda weight, likelihood: weight * likelihood)
    fused_df = scored_df.join(
        _compute_host_priors(scored_df, model, config), "host"
    ).withColumn(
        "joint",
        _boost_language(joint, languages, col("declared"), config.declared_odds),
    )
    max_joint = array_max("joint")
    lang = languages[array_position("joint", max_joint) - 1]
    confidence = max_joint / _array_sum(col("joint"))
    is_identified = (
        col("has_letter")
        & (lang != UNDETERMINED)
        & (confidence >= config.min_confidence)
    )
    return fused_df.select(
        "ids.*",
        lang.alias("lang"),
        confidence.alias("confidence"),
        is_identified.alias("kept"),
    )


def filter_identified_documents(
    docs: DataFrame, model: TrigramModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have an id and are kept by ``identify_languages``, with the detected ``lang``."""
    identified_df = identify_languages(
        extract_document_evidence(docs), model, DOCUMENT_KEY, config
    ).filter("kept")
    languages_df = stash(
        identified_df.groupBy(*DOCUMENT_KEY).agg(F.min("lang").alias("found")),
        "languages",
    )
    return unpack_row(join_results(docs, languages_df, "inner"), lang=col("found"))


def _hash_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Hash the trigram centred on each letter, one segment at a time.

    Yields the hashes, the slice of texts that overlap the segment, and the bounds of those texts within the hashes.
    ASCII letters are lowercased, and all other ASCII characters are treated as word separators.
    """
    data, bounds = flatten_text_bytes(texts)
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:128] = [
        ord(char.lower()) if char.isalpha() else 0 for char in map(chr, range(128))
    ]
    normalized = np.insert(byte_map[data], bounds, 0)
    bounds = bounds + np.arange(len(bounds))
    for offset in range(0, len(normalized) - 2, SEGMENT_BYTES):
        segment = normalized[offset : offset + SEGMENT_BYTES + 2].astype(np.uint32)
        is_letter = segment[1:-1] > 0
        packed = (segment[:-2] << 16 | segment[1:-1] << 8 | segment[2:])[is_letter]
        first = np.searchsorted(bounds, offset, "right") - 1
        last = np.searchsorted(bounds, offset + len(is_letter))
        hash_bounds = np.r_[0, np.cumsum(is_letter)][
            np.clip(bounds[first : last + 1] - offset, 0, len(is_letter))
        ]
        hashes = packed * np.uint32(0x9E3779B1) >> np.uint32(32 - TRIGRAM_BITS)
        yield hashes.astype(np.intp), slice(first, last), hash_bounds


def _with_text_likelihoods(df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``text`` with ``has_letter`` and ``text_odds``, the per-language likelihoods normalized to sum to 1."""
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(model.log_chances)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probs = broadcast_log_probs.value
        for batch in batches:
            scores = np.zeros((len(batch), log_probs.shape[1]))
            letter_counts = np.zeros(len(batch), np.int64)
            for trigrams, rows, bounds in _hash_trigrams(batch["text"]):
                scores[rows] += segment_sums(
                    log_probs.take(trigrams, axis=0), bounds, np.float64
                )
                letter_counts[rows] += np.diff(bounds)
            # Each letter appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
            odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / 3)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * log_probs.shape[1]
            odds = pa.ListArray.from_arrays(
                offsets, (odds / odds.sum(axis=1, keepdims=True)).ravel()
            )
            output_batch = batch.drop_columns("text").append_column(
                "has_letter", pa.array(letter_counts > 0)
            )
            yield output_batch.append_column("text_odds", odds)

    score_schema = StructType.fromDDL("has_letter boolean, text_odds array<double>")
    return df.mapInArrow(
        score_batches, StructType([*df.drop("text").schema, *score_schema])
    )


def _language_vote() -> Column:
    return transform(
        "text_odds", lambda odds: when(col("has_letter"), odds).otherwise(0.0)
    )


def _compute_host_priors(
    scored_df: DataFrame, model: TrigramModel, config: FusionConfig
) -> DataFrame:
    """Return ``host_votes`` and the parent prior, ``around``, for each ``host``.

    The TLD and domain levels each exclude the votes of the level below to avoid double counting.
    """

    def sum_votes(column: str) -> Column:
        return array(*(F.sum(col(column)[i]) for i in range(len(model.languages))))

    def subtract_votes(parent_column: str, child_column: str) -> Column:
        return zip_with(
            parent_column, child_column, lambda parent, child: parent - child
        )

    hosts_df = (
        scored_df.withColumn("vote", _language_vote())
        .groupBy("host")
        .agg(sum_votes("vote").alias("host_votes"))
    )
    domain = regexp_extract(
        "host",
        r"([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)|^[^.]*+)$",
        1,
    )
    hosts_df = stash(
        hosts_df.withColumns(
            {"domain": domain, "suffix": regexp_extract("host", r"\.([^.]++)$", 1)}
        ),
        "hosts",
    )
    corpus_votes = (
        np.array(
            [votes or 0.0 for votes in hosts_df.agg(sum_votes("host_votes")).first()[0]]
        )
        + 1
    )

    country_lang = coalesce(
        *(when(col("suffix").isin(*tlds), lang) for lang, tlds in COUNTRY_TLDS.items())
    )
    languages = lit(list(model.languages))
    base_prior = _boost_language(
        lit((corpus_votes / corpus_votes.sum()).tolist()),
        languages,
        country_lang,
        config.country_odds,
    )
    return (
        hosts_df.join(
            aggregate_for_skew_join(
                hosts_df, ["domain"], domain_votes=sum_votes("host_votes")
            ),
            "domain",
        )
        .join(
            aggregate_for_skew_join(
                hosts_df, ["suffix"], suffix_votes=sum_votes("host_votes")
            ),
            "suffix",
        )
        .withColumn("around", base_prior)
        .withColumn(
            "around",
            _smooth_votes(
                subtract_votes("suffix_votes", "domain_votes"), col("around"), config
            ),
        )
        .withColumn(
            "around",
            _smooth_votes(
                subtract_votes("domain_votes", "host_votes"), col("around"), config
            ),
        )
        .select("host", "host_votes", "around")
    )


def _smooth_votes(votes: Column, prior: Column, config: FusionConfig) -> Column:
    """Return unnormalized weights: ``votes`` plus ``config.smoothing`` pseudo-counts distributed as in ``prior``."""

    def add_pseudo_counts(total: Column) -> Column:
        return zip_with(
            votes,
            prior,
            lambda n, weight: greatest(n, lit(0.0)) + config.smoothing * weight / total,
        )

    return aggregate(
        prior, lit(0.0), lambda acc, weight: acc + weight, add_pseudo_counts
    )


def _boost_language(
    weights: Column, languages: Column, target_lang: Column, odds: float
) -> Column:
    return zip_with(
        weights,
        languages,
        lambda weight, lang: weight * when(lang == target_lang, odds).otherwise(1),
    )


def _array_sum(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
