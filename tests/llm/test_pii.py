"""Tests for PII detection and redaction. All personal data and secrets here are synthetic."""

import hashlib
import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    documents,
    read_sample_rows,
)
from wickwork.llm import pii, pii_examples, queries
from wickwork.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from wickwork.llm.pii_examples import (
    sample_pii_free_words,
    generate_synthetic_examples,
    generate_sentence,
)
from wickwork.llm.pii_spans import find_candidate_spans, find_strict_spans, features


def reference_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_synthetic_examples(spark))


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é",
                "b.c",
                "a@b.c",
                "1",
                "1.2.",
                "255",
                "256",
                "0000",
                "4111",
                "1111",
            ]
        )
    )
)
def test_strict_spans_match_reference_regexes(parts):
    assert find_strict_spans("".join(parts)) == reference_spans("".join(parts))


def test_precision_and_recall_on_held_out_sentences(model):
    expected, predicted = set(), set()
    for i in range(1500):
        text, spans = generate_sentence(random.Random(f"held out {i}"))
        expected |= {(i, *span) for span in spans}
        predicted |= {(i, *finding[:3]) for finding in pii._detect_in_text(text, model)}
    assert len(expected & predicted) > 0.9 * len(expected) and len(
        expected & predicted
    ) > 0.9 * len(predicted)


def test_model_generalizes_to_unseen_layouts(spark, monkeypatch):
    def generate_fold_sentences(count, include_fold):
        def filter_layouts(layouts):
            return [
                layout
                for layout in layouts
                if include_fold(zlib.crc32(layout.encode()) % 4)
            ]

        with monkeypatch.context() as patch:
            patch.setattr(
                pii_examples, "LOOK_ALIKES", filter_layouts(pii_examples.LOOK_ALIKES)
            )
            for name in ("PLAIN_LAYOUTS", "CUED_LAYOUTS"):
                layouts_by_kind = getattr(pii_examples, name).items()
                patch.setattr(
                    pii_examples,
                    name,
                    {
                        kind: filter_layouts(layouts)
                        for kind, layouts in layouts_by_kind
                        if filter_layouts(layouts)
                    },
                )
            return [generate_sentence(random.Random(seed)) for seed in range(count)]

    expected, predicted = set(), set()
    for fold in range(4):
        train_df = spark.createDataFrame(
            generate_fold_sentences(2000, fold.__ne__),
            generate_synthetic_examples(spark).schema,
        )
        model = pii.fit_span_model(train_df)
        for i, (text, spans) in enumerate(generate_fold_sentences(300, fold.__eq__)):
            expected |= {(fold, i, *span) for span in spans}
            predicted |= {
                (fold, i, *finding[:3]) for finding in pii._detect_in_text(text, model)
            }
    assert len(expected & predicted) > 0.8 * len(expected) and len(
        expected & predicted
    ) > 0.8 * len(predicted)


def test_synthetic_examples_use_pii_free_corpus_words(spark):
    texts = [
        "one two three",
        "write to ann@example.org",
        "call 555",
        None,
        "",
        "four " * 100_000,
    ]
    words = sample_pii_free_words(documents(spark, enumerate(texts)), passage_chars=25)
    assert (
        sorted(words) == [*["four"] * 5, "one", "three", "two"]
        and sample_pii_free_words(documents(spark, [])) == []
    )
    assert any(
        "one two three" in row["text"]
        for row in collect_rows(generate_synthetic_examples(spark, 100, prose=words))
    )


def test_overlap_resolution_matches_greedy_reference(model):
    def overlaps(a, b):
        return a.start < b.end and b.start < a.end

    # A slope of 0 gives all candidates the same probability, which exercises tie-breaking.
    for scorer in (model, replace(model, slope=0.0, intercept=9.0)):
        for i in range(150):
            text, _ = generate_sentence(random.Random(f"overlaps {i}"))
            selected, candidates = find_strict_spans(text), find_candidate_spans(text)
            remaining = {
                span: scorer.probabilities(np.array([features(text, span)], float))[0]
                for span in candidates
            }
            while remaining := {
                span: p
                for span, p in remaining.items()
                if not any(overlaps(span, other) for other in selected)
            }:
                best = max(sorted(remaining), key=remaining.get)
                if remaining.pop(best) >= scorer.thresholds[best.kind]:
                    selected.append(best)
            assert sorted(
                finding[:3] for finding in pii._detect_in_text(text, scorer)
            ) == sorted(selected)


def test_redaction_by_format_and_context(spark, model):
    key = "9f2c41d07ab35e68c1d4f0972be6a8531c7d90e4"
    cases = {
        "😀 write to ann@mail.example.org or bob [at] example [dot] com now": "😀 write to [EMAIL] or [EMAIL] now",
        "ring (415) 555-0132 today": "ring [PHONE] today",
        "paid 4111111111111111 5500005555555559 twice": "paid [CARD] [CARD] twice",
        f'set token = "{key}" first': 'set token = "[SECRET]" first',
        "via DE89370400440532013000 and 10.0.0.1": "via [IBAN] and [IP]",
        "My number is 07700 900123": "My number is [PHONE]",
        "my ssn is 123-45-6789.": "my ssn is [SSN].",
    }
    pii_free_texts = [
        f"see commit {key} there",
        "order 4111111111111112 left on 2024-02-27",
        "we met at noon. Version 4.0.",
    ]
    cases |= {text: text for text in [*pii_free_texts, "Open 09.00-17.30", "", None]}
    docs_df = documents(spark, enumerate(cases)).withColumnRenamed("found", "findings")
    actual = collect_by_doc_id(pii.redact(pii.detect_pii(docs_df, model)))
    assert [actual[doc_id]["text"] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert actual[0]["spans"] == "theirs"


def test_long_character_runs_duplicate_rows_and_empty_input(spark, model):
    text = (
        "a" * 300_000
        + "@ "
        + "1" * 300_000
        + " x "
        + "1 " * 20_000
        + "x "
        + "9" * 5_000
        + ".1.1.1 me@example.org"
    )
    actual = collect_rows(
        pii.detect_pii(documents(spark, [(None, text), (None, text)]), model)
    )
    certain_span_ends = [
        [finding["end"] for finding in row["findings"] if finding["is_certain"]]
        for row in actual
    ]
    assert certain_span_ends == [[len(text)]] * 2
    assert pii.detect_pii(documents(spark, []), model).count() == 0


def test_sample_findings_match_reference(spark, sample_dir):
    actual = collect_by_doc_id(queries.personal_data(spark, sample_dir))
    for doc in read_sample_rows(sample_dir):
        row = actual[doc["doc_id"]]
        strict_spans = [
            ":".join(map(str, span)) for span in reference_spans(doc["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            strict_spans
        )
        assert set(strict_spans) <= set(row["spans"].split(","))
        assert row["spans"].count("secret") == len(
            re.findall(r'(?i)token = "\w{40}"', doc["text"])
        )
        assert not row["spans"] or re.search("[0-9]{3}|@", doc["text"])


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    samples = rng.random((8000, 3))
    labels = rng.random(8000) < np.where(
        (samples[:, 0] > 0.4) ^ (samples[:, 1] > 0.7), 0.9, 0.1
    )
    margins = BoostedTrees.fit(
        samples[:4000], labels[:4000], trees=15, depth=2
    ).margins(samples[4000:])
    slope, intercept = fit_platt_scaling(margins, labels[4000:])
    probabilities = sigmoid(slope * margins + intercept)
    assert np.mean((probabilities > 0.5) == labels[4000:]) > 0.85
    assert probabilities[probabilities > 0.5].mean() == pytest.approx(
        labels[4000:][probabilities > 0.5].mean(), abs=0.03
    )
