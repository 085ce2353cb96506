"""Build training sequences from raw documents: language ID, line dedup, near dedup, source mixing and packing.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``documents`` and drop any others. The first stage filters out rows with a null ``doc_id`` or no
letters, and the third removes duplicate rows. Texts are never truncated on read. Deduplication of lines and documents
keeps the smallest ``doc_id``, and all other ties are also broken by id or content, so reruns are deterministic. Every
stage accepts an empty table.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wickwork.llm import language, line_dedup, mixing, near_dedup, packing, queries
from wickwork.llm.batches import WORD_PATTERN
from wickwork.llm.tables import (
    DOCUMENT_COLUMNS,
    configure_session,
    read_corpus_table,
    stash,
    with_stored_progress,
)
from wickwork.llm.tokens import SHORT_ID_TYPE
from wickwork.session import build_session, new_scratch_path, scratch_scope

CURRICULUM_PHASES = 16


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is identified with confidence, and set ``lang`` to the detected language.

    The trigram model is trained on the labelled documents in ``data_dir``.
    """
    model = language.fit_trigram_model(read_corpus_table(spark, data_dir, "documents"))
    return language.filter_identified_documents(
        _select_document_columns(spark, docs), model
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that duplicate an earlier line, and drop documents left with no words as a result."""
    deduped_df = line_dedup.remove_repeated_lines(_select_document_columns(spark, docs))
    is_changed = col("n_removed_lines") > 0
    n_chars = when(is_changed, length("text").cast("long")).otherwise(col("n_chars"))
    remaining_df = deduped_df.filter(~is_changed | col("text").rlike(WORD_PATTERN))
    return remaining_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return near_dedup.drop_near_duplicates(_select_document_columns(spark, docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per occurrence in training order."""
    docs = _select_document_columns(spark, docs)
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_schedules_round_robin(docs, queries.CURRICULUM)
    )
    mixed_df = mixing.build_training_order(docs, stash(mix_plan, "mix"))
    n_chars = when(col("is_cut"), length("text").cast("long")).otherwise(col("n_chars"))
    return mixed_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str, phases: int = CURRICULUM_PHASES
) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the result into padded sequences of 4,096 16-bit token ids.

    Row order defines the curriculum. It is split into ``phases`` that are packed separately, so ``sequence_id``
    follows curriculum order.
    """
    progress_df = with_stored_progress(
        _select_document_columns(spark, docs).select("doc_id", "text")
    )
    tokenized_df = queries.tokenize_documents(progress_df, ["progress"], SHORT_ID_TYPE)
    packed_df = packing.pack(tokenized_df, queries.SEQUENCE_TOKENS, phases)
    return packing.assemble_sequences(
        packed_df, queries.SEQUENCE_TOKENS, id_type=SHORT_ID_TYPE
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequences."""
    return _run_stages(spark, STAGES, data_dir)


def _run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], data_dir: str
) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet on shared storage and dropping its scratch tables."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in stages:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("out", help="new folder for the sequences")
    parser.add_argument(
        "--phases",
        type=int,
        default=CURRICULUM_PHASES,
        help="of the curriculum, packed apart",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    stages = [*STAGES[:-1], ("packing", partial(pack_sequences, phases=args.phases))]
    _run_stages(spark, stages, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
