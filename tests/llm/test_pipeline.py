from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, repeat, sha2
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_rows,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from wickwork.llm import queries
from wickwork.llm.tables import DOCUMENT_COLUMNS, stash, with_stored_progress
from wickwork.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run the pipeline on sample documents and edge-case rows, and return each stage's output."""
    sample_docs = read_sample_rows(sample_dir)[:200]
    base_doc = max(
        (doc for doc in sample_docs if doc["lang"] == "en"),
        key=lambda doc: len(set(doc["text"].split())),
    )
    single_line_text = base_doc["text"].replace("\n", " ")
    rows = [tuple(doc.values()) for doc in sample_docs] + [
        (1000, base_doc["text"], None, None, None),
        (1001, single_line_text, None, None, None),
        (1002, None, None, None, None),
        (1003, "", "en", "src0", 0),
        (1004, "Это предложение написано совсем другим алфавитом.", "en", "src0", 49),
        (1005, " ".join(f"the and{n}" for n in range(50_000)), None, None, None),
        (None, "the and of it", "en", "src0", 13),
        tuple(base_doc.values()),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    outputs = {"base": base_doc["doc_id"]}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stash(
            stage(spark, with_conflicting_columns(docs_df), sample_dir), name
        )
        outputs[name] = collect_rows(docs_df)
    return outputs


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def unpack_sequences(sequences):
    for sequence in sorted(sequences, key=lambda row: row["sequence_id"]):
        *pieces, padding = np.split(
            np.frombuffer(sequence["ids"], "<u2"), np.cumsum(sequence["lengths"])
        )
        assert len(sequence["ids"]) == 2 * 4096 and not padding.any()
        yield from zip(
            sequence["doc_ids"], (piece.tolist() for piece in pieces), strict=True
        )


def test_intermediate_stages_return_document_columns(results):
    assert all(
        tuple(results[name][0]) == DOCUMENT_COLUMNS
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_each_stage_consumes_previous_stage_output(results):
    after_language_id, after_line_dedup, after_doc_dedup, after_mixing = (
        ids(results[name]) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert {1000, 1001, 1005} <= set(after_language_id) and not {
        1002,
        1003,
        1004,
        None,
    } & set(after_language_id)
    assert len(after_language_id) >= 200 and all(
        row["lang"] for row in results["language_id"]
    )
    assert (
        1000 not in after_line_dedup
        and 1001 in after_line_dedup
        and after_line_dedup <= after_language_id
    )
    assert all(
        row["n_chars"] in (None, len(row["text"])) for row in results["line_dedup"]
    )
    assert (
        1001 not in after_doc_dedup
        and after_doc_dedup[results["base"]] == 1
        and after_doc_dedup <= after_line_dedup
    )
    assert set(after_mixing) <= set(after_doc_dedup) and max(after_mixing.values()) == 3
    assert all(row["n_chars"] in (None, len(row["text"])) for row in results["mixing"])
    assert (
        Counter(
            doc_id
            for doc_id, piece in unpack_sequences(results["packing"])
            if piece[-1] == 2
        )
        == after_mixing
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sequences_contain_token_ids_in_curriculum_order(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 100), "en", "abc"[doc_id % 3], None)
        for doc_id in range(600)
    ]
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    source_order = []
    for doc_id, piece in unpack_sequences(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    ):
        assert piece == [
            *tokenizer.encode(rows[doc_id][1], add_special_tokens=False).ids,
            2,
        ]
        source_order.append(rows[doc_id][3])
    assert Counter(source_order) == {"a": 375, "b": 150, "c": 75}
    # Up to progress t, the source weights 7 - 4t, 2 and 2t integrate to 7t - 2t^2, 2t and t^2, in units of 75 documents.
    for progress in (0.25, 0.5, 0.75):
        expected_counts = [
            75 * share
            for share in (7 * progress - 2 * progress**2, 2 * progress, progress**2)
        ]
        assert [
            source_order[: round(sum(expected_counts))].count(source)
            for source in "abc"
        ] == pytest.approx(expected_counts, abs=4)


def test_progress_follows_stored_row_order(spark):
    # Make later files larger so that Spark reads them first.
    padding = repeat(sha2(col("id").cast("string"), 256), col("id").cast("int"))
    input_df = spark.range(0, 1000, 1, 12).withColumn("progress", padding)
    for df in (input_df, stash(input_df, "sorted")):
        assert sorted(with_stored_progress(df).collect()) == [
            (i, i / 1000) for i in range(1000)
        ]
