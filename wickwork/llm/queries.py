"""Queries that run each operator on a full table in a data directory, using production settings.

Large outputs, such as texts and token ids, are summarized by their sizes and digests.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from wickwork.llm import (
    chat,
    infilling,
    language,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    pii,
    pii_examples,
    prefix_trie,
    quality,
    sharding,
    substring_dedup,
    tokens,
)
from wickwork.llm.chat_grammar import HEADINGS_TEMPLATE
from wickwork.llm.tables import read_corpus_table

NUM_SHARDS = 8
SEQUENCE_TOKENS = 4096
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# Source weights at the start, middle and end of training (means 5, 2 and 1). High weights decay as low ones ramp up.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0, 1, 2))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and verdict, using language references built from the full table."""
    docs = _read_documents(spark, data_dir)
    return quality.evaluate_quality(docs, quality.build_language_references(docs))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after resharding to nine."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    docs = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = sharding.shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard")
    return sharding.assign_shards(docs, NUM_SHARDS).select(
        *docs.columns, lit("key").alias("law"), "shard", "slot", grown_shard
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return pack_with_checksums(_read_documents(spark, data_dir))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize_documents(docs).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(pieces, SEQUENCE_TOKENS)


def tokenize_documents(
    docs: DataFrame, carry: Sequence[str] = (), id_type: np.dtype = tokens.ID_TYPE
) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit a sequence, passing through the ``carry`` columns."""
    path = tokens.resolve_tokenizer_path(TOKENIZER_FILENAME)
    return tokens.tokenize_into_pieces(
        docs,
        path,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        by_word=True,
        carry=carry,
        id_type=id_type,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one character from each document."""
    return line_dedup.remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strict-rule PII matches, plus all spans as ``kind:start:end``."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, data_dir)
    model = pii.fit_span_model(
        pii_examples.generate_synthetic_examples(
            spark, prose=pii_examples.sample_pii_free_words(docs)
        )
    )
    detections = pii.detect_pii(docs, model)
    return detections.withColumn(
        "certain", F.filter("findings", lambda span: span.is_certain)
    ).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        sha2(format_spans(col("certain")), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a similarity threshold of 0.8 on sets of four-word shingles."""
    similarity = near_dedup.SimilarityConfig(shingle_words=4)
    return near_dedup.find_near_duplicate_groups(
        _read_documents(spark, data_dir), similarity
    ).drop("version")


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has a ``doc_id`` or a ``page_id``."""
    docs = _read_documents(spark, data_dir)
    pages = read_corpus_table(spark, data_dir, "pages")
    evidence = language.extract_document_evidence(docs).unionByName(
        language.extract_page_evidence(pages), allowMissingColumns=True
    )
    return language.identify_languages(
        evidence, language.fit_trigram_model(docs), ["doc_id", "page_id"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first use."""
    docs = _read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_schedules_round_robin(docs, CURRICULUM))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        aggregate(
            "taken", lit(0).cast("long"), lambda total, words: total + words
        ).alias("taken"),
        floor(get("positions", 0)).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 100 bytes or more, returning per-document counts and a digest of the remainder."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text"), length=100
    )
    total_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        total_bytes.alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the output and the restored text."""
    return infilling.fill_in_middle(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.restore_text(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then return sizes and digests of the parsed turns and the text selected by the loss mask."""
    formatted = col("formatted")
    loss_text = array_join(chat.extract_masked_texts(formatted, col("loss_mask")), "")
    parsed = chat.format_conversations(turns).select(
        "conv_id",
        "formatted",
        HEADINGS_TEMPLATE.parse(formatted).alias("turns"),
        loss_text.alias("learnt"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie nodes for ``turns``, with a digest of the conversations that end at each node."""
    return prefix_trie.with_ends_digest(
        prefix_trie.build_trie(turns, conversations)
    ).drop("words")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
