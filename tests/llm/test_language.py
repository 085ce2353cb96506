import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from wickwork.llm import language, queries
from wickwork.llm.tables import read_corpus_table

EVIDENCE_SCHEMA = "doc_id long, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return language.fit_trigram_model(
        read_corpus_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc["lang"]: doc["text"]
        for doc in read_sample_rows(sample_dir)
        if doc["n_chars"] > 3000
    }


def identify_by_doc_id(spark, model, rows):
    return collect_by_doc_id(
        language.identify_languages(
            with_conflicting_columns(spark.createDataFrame(rows, EVIDENCE_SCHEMA)),
            model,
            ["doc_id"],
        )
    )


def test_accuracy_on_held_out_documents(spark, sample_dir, model):
    held_out_df = read_corpus_table(spark, sample_dir, "documents").filter(
        "doc_id % 2 = 1"
    )
    predictions = collect_by_doc_id(
        language.filter_identified_documents(
            held_out_df.withColumn("lang", lit(None).cast("string")), model
        )
    )
    ground_truth = [doc for doc in read_sample_rows(sample_dir) if doc["doc_id"] % 2]
    assert (
        np.mean(
            [
                predictions.get(doc["doc_id"], {}).get("lang") == doc["lang"]
                for doc in ground_truth
            ]
        )
        > 0.98
    )


def test_assigns_language_to_every_document_and_page(spark, sample_dir):
    predictions = collect_rows(queries.text_languages(spark, sample_dir))
    pages = read_sample_rows(sample_dir, "pages")
    declared_langs = {
        page["page_id"]: re.search(r'lang="(\w+)"', page["html"])[1] for page in pages
    }
    assert len(predictions) == len(declared_langs) + len(read_sample_rows(sample_dir))
    assert (
        np.mean(
            [
                row["lang"] == declared_langs[row["page_id"]]
                for row in predictions
                if row["doc_id"] is None
            ]
        )
        > 0.97
    )


def test_ambiguous_text_falls_back_to_host_and_declared_language(spark, model, texts):
    background_rows = [
        (100 + n, texts["fr"], None, "a.paris.example") for n in range(20)
    ]
    background_rows += [
        (200 + n, texts["es"], None, "b.madrid.example") for n in range(20)
    ]
    background_rows += [
        (300 + n, texts["de"], None, f"site{n}.test") for n in range(20)
    ]
    background_rows += [(400 + n, texts["en"], None, None) for n in range(25)]
    query_rows = [
        (1, "42", None, "A.Paris.example."),
        (2, "42", None, "new.madrid.example"),
        (3, "42", None, "new.test"),
        (4, "42", None, "alone.fr"),
        (5, "42", "ES", None),
        (6, "42", "klingon", None),
        (7, texts["de"], "fr", "a.paris.example"),
    ]
    predictions = identify_by_doc_id(spark, model, background_rows + query_rows)
    assert [predictions[doc_id]["lang"] for doc_id, *_ in query_rows] == [
        "fr",
        "es",
        "de",
        "fr",
        "es",
        "en",
        "de",
    ]
    # Five pseudo-counts follow the corpus distribution (with add-one smoothing), then French gets twenty votes.
    parent_prior = 21 / 91
    for votes in (20, 0):
        parent_prior = 5 * parent_prior / (votes + 5)
    assert predictions[1]["confidence"] == pytest.approx(
        (20 + 5 * parent_prior) / 26, rel=1e-3
    )


def test_posteriors_match_reference(spark, model, texts):
    def normalize(weights):
        return weights / weights.sum()

    def compute_text_probs(text):
        letters = [
            0,
            *(
                byte if byte > 127 or chr(byte).isalpha() else 0
                for byte in text.encode().lower()
            ),
            0,
        ]
        trigrams = [
            a << 16 | b << 8 | c
            for a, b, c in zip(letters, letters[1:], letters[2:])
            if b
        ]
        log_probs = [
            model.log_chances[(trigram * 0x9E3779B1 % 2**32) >> 16].astype(float)
            for trigram in trigrams
        ]
        return normalize(np.exp(sum(log_probs) / 3))

    def build_boost_weights(lang, odds):
        return np.where(np.array(model.languages) == lang, odds, 1)

    rng = random.Random(0)
    words = re.findall(r"[^\W\d_]{1,3}", " ".join(texts.values()))
    hosts = ["a.one.fr", "b.one.fr", "a.two.fr", "a.one.de", "a.one.org", "b.two.org"]
    rows = [
        (n, rng.choice(words), rng.choice([None, "en", "fr"]), rng.choice(hosts))
        for n in range(60)
    ]
    text_probs = [compute_text_probs(row[1]) for row in rows]
    predictions = identify_by_doc_id(spark, model, rows)
    paths = [[*row[3].split(".")[::-1], row[0]] for row in rows]
    for (doc_id, _, declared, _), path in zip(rows, paths):
        prior = (sum(text_probs) + 1) * build_boost_weights(path[0], 5)
        for depth in (1, 2, 3):
            sibling_ids = [
                other[-1]
                for other in paths
                if other[:depth] == path[:depth] and other[depth] != path[depth]
            ]
            prior = sum(
                text_probs[sibling_id] for sibling_id in sibling_ids
            ) + 5 * normalize(prior)
        posterior = normalize(
            prior * text_probs[doc_id] * build_boost_weights(declared, 20)
        )
        assert predictions[doc_id]["lang"] == model.languages[posterior.argmax()]
        assert predictions[doc_id]["confidence"] == pytest.approx(posterior.max())


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = documents(spark, [(1, "same words")], lang="sv").union(
        documents(spark, [(2, "same words")], lang="da")
    )
    prediction = identify_by_doc_id(
        spark, language.fit_trigram_model(same_text_df), [(1, "same words", None, None)]
    )[1]
    assert (prediction["lang"], prediction["confidence"], prediction["kept"]) == (
        "da",
        pytest.approx(0.5),
        False,
    )


def test_handles_edge_case_texts(spark, model, texts):
    edge_cases = [
        None,
        "",
        "12 34 !!",
        "Это предложение написано совсем другим алфавитом.",
        texts["de"] * 300,
        texts["fr"],
    ]
    predictions = identify_by_doc_id(
        spark,
        model,
        [(doc_id, text, None, None) for doc_id, text in enumerate(edge_cases)],
    )
    assert [predictions[doc_id]["kept"] for doc_id in range(6)] == [False] * 4 + [
        True
    ] * 2
    assert [predictions[doc_id]["lang"] for doc_id in (3, 4, 5)] == ["und", "de", "fr"]
    docs = documents(
        spark,
        [(1, texts["es"]), (1, texts["es"]), (None, texts["es"]), (2, None)],
        source=None,
    )
    identified_rows = (
        language.filter_identified_documents(docs, model)
        .select("doc_id", "lang", "found")
        .collect()
    )
    assert identified_rows == [(1, "es", "theirs")] * 2


def test_model_training_deduplicates_texts(spark):
    rows = [(1, "the cat sat on the mat"), (2, "page not found")]
    duplicated_df = documents(
        spark, rows + [(doc_id, "page not found") for doc_id in range(3, 500)]
    )
    baseline_model = language.fit_trigram_model(documents(spark, rows))
    np.testing.assert_array_equal(
        language.fit_trigram_model(duplicated_df).log_chances,
        baseline_model.log_chances,
    )


def test_extracts_text_declared_language_and_host_from_pages(spark):
    html = '<HTML xml:lang=de-AT><script>var t="</p>";</script><!-- x --><p>Gut&amp;so</p><style>p{}'
    pages = [(1, "https://me@Shop.example.co.uk:80/a?b", html), (2, None, None)]
    actual = language.extract_page_evidence(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    ).collect()
    assert (actual[0]["text"].split(), *actual[0][2:]) == (
        ["Gut", "so"],
        "de",
        "Shop.example.co.uk",
    )
    assert actual[1] == (2, None, None, None)


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [])
    assert language.filter_identified_documents(empty_df, model).count() == 0
    assert (
        identify_by_doc_id(
            spark, language.fit_trigram_model(empty_df), [(1, "word", None, None)]
        )[1]["lang"]
        == "und"
    )
