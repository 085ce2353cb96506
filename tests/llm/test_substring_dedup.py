import hashlib
import random
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    documents,
    generate_text,
    reference_duplicate_mask,
    read_sample_rows,
)
from wickwork.llm import queries, substring_dedup
from wickwork.llm.substring_dedup import remove_repeated_passages
from wickwork.llm.suffix_array import build_suffix_array


def expected_dedup_result(text, duplicate_mask):
    spans = [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer(b"\1+", duplicate_mask)
    ]
    return spans, bytes(
        compress(
            (text or "").encode(), (not is_duplicate for is_duplicate in duplicate_mask)
        )
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(1, 6),
    st.lists(st.integers(0, 300), max_size=12),
)
def test_suffix_array_matches_naive_sort(pattern, repeats, filler):
    symbols = pattern * repeats + filler + pattern
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=15), min_size=1, max_size=6))
def test_suffix_array_sorts_each_text_independently(texts):
    bounds = np.cumsum([0, *map(len, texts)])
    suffix_arrays = [
        sorted(range(len(text)), key=lambda start: text[start:]) for text in texts
    ]
    expected = [
        offset + start
        for offset, suffix_array in zip(bounds, suffix_arrays)
        for start in suffix_array
    ]
    assert build_suffix_array(np.array(sum(texts, [])), bounds).tolist() == expected


def test_sample_matches_sliding_window_reference(spark, sample_dir):
    texts = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample_dir)]
    actual = collect_by_doc_id(queries.deduplicated_passages(spark, sample_dir))
    masks = reference_duplicate_mask(texts, 100)
    for doc_id, text in texts:
        spans, kept_bytes = expected_dedup_result(text, masks[doc_id])
        expected = (
            doc_id,
            len(text.encode()),
            sum(masks[doc_id]),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        assert tuple(actual[doc_id].values()) == expected


@pytest.mark.parametrize(
    "length, block_bytes", [(100, substring_dedup.BLOCK_BYTES), (12, 100)]
)
def test_edge_case_rows_and_passages_near_min_length(
    spark, monkeypatch, length, block_bytes
):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substring_dedup, "COPIES_PER_TASK", 7)
    rng = random.Random(length)
    source = generate_text(1, 60)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 5_000,
        "ab" * 400,
        "é" * 300,
        "è" + "é" * 70 + "ê",
        source,
        source,
    ]
    for _ in range(60):
        starts = [rng.randrange(len(source) - length) for _ in range(3)]
        texts.append(
            "".join(
                source[start : start + length + rng.randint(-6, 20)] + rng.choice("XYZ")
                for start in starts
            )
        )
    texts += [
        "".join(rng.choices("01", k=3_000)),
        generate_text(2, 40_000) + generate_text(2, 9_000),
        source[:60],
        source[60:120],
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    masks = reference_duplicate_mask(rows, length)
    docs_df = documents(spark, [*rows, rows[8], rows[9], (None, source)])
    actual = collect_rows(remove_repeated_passages(docs_df, length))
    assert len(actual) == len(rows) + 3
    for row in actual:
        mask = masks.get(row["doc_id"], bytes(len(source.encode())))
        assert (row["removed"], row["kept_bytes"], row["spans"]) == (
            *expected_dedup_result(row["text"], mask),
            "theirs",
        )


def test_passage_shared_by_all_documents_with_varying_context(spark):
    passage = generate_text(0, 30)
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            f"{generate_text(rng.randrange(900), 9)}{passage}{generate_text(rng.randrange(900), 9)}",
        )
        for doc_id in range(1500)
    ]
    masks = reference_duplicate_mask(rows, 100)
    for row in collect_rows(remove_repeated_passages(documents(spark, rows))):
        assert (row["removed"], row["kept_bytes"]) == expected_dedup_result(
            row["text"], masks[row["doc_id"]]
        )


def test_only_one_text_per_doc_id_is_deduplicated(spark):
    text = generate_text(0, 40)
    actual = collect_rows(
        remove_repeated_passages(
            documents(spark, [(1, text), (2, text + "a"), (2, text + "b")])
        )
    )
    assert sorted((row["doc_id"], len(row["removed"])) for row in actual) == [
        (1, 0),
        (2, 0),
        (2, 1),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
