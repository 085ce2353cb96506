import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    documents,
    generate_text,
    read_sample_rows,
)
from wickwork.llm import queries
from wickwork.llm.batches import flatten_text_bytes
from wickwork.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    find_split_points,
    restore_text,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]*[ \t-\r]+|[^ \t-\r]+",
    "character": r"(?s).",
}
# Byte values adjacent to line feed and whitespace, plus 2- to 4-byte UTF-8 characters containing 0x8A and 0xA0.
ALPHABET = "a \n\n\t\r\x00\x08\x0b\x0e\x1f!\x7fÊ\xa0€😊"


def reference_infill(doc_id, text, config=InfillingConfig()):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(marker in text for marker in config.markers)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:low])
    middle = "".join(units[low:high])
    suffix = "".join(units[high:])
    parts = [config.prefix_marker + prefix, config.suffix_marker + suffix]
    form, parts = (
        ("spm", parts[::-1])
        if draws[3] % 100 < config.suffix_first_percent
        else ("psm", parts)
    )
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(parts) + config.middle_marker + middle,
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.text(ALPHABET, max_size=30), st.integers(0, 99), st.integers(0, 99)
        ),
        min_size=1,
    )
)
def test_split_points_match_regex_reference(unit, cases):
    texts, *draws = zip(*cases)
    actual = find_split_points(
        *flatten_text_bytes(pa.array(texts)), np.array(draws), unit
    )
    for (text, *case_draws), split_points in zip(cases, zip(*actual)):
        units = re.findall(UNIT_PATTERNS[unit], text)
        low, high = sorted(draw % (len(units) + 1) for draw in case_draws)
        prefix = "".join(units[:low])
        middle = "".join(units[low:high])
        assert split_points == (
            len(units),
            len(prefix.encode()),
            len(middle.encode()),
            len(prefix),
            len(middle),
        )


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig("word", 60, 20, 1),
        InfillingConfig("character", 100, 100, 2, "«pre»", "«suf»", "«mid»"),
    ],
)
def test_edge_cases_match_reference_and_round_trip(spark, how):
    edge_cases = [
        None,
        "",
        "\n",
        "\n\n\n",
        "one line",
        "a<M>b\nc",
        "«suf»\n",
        "<\nP>\n<\nM\n>",
        "é\r\n😊\r\n",
        "<S\n<P\n<M",
    ]
    texts = [
        *enumerate(edge_cases * 8),
        (-5, generate_text(1, 200_000, 9)),
        (None, "no\nid"),
        (500, "x\ny\nz"),
        (500, "x\ny\nz"),
    ]
    infilled_df = fill_in_middle(
        documents(spark, texts).withColumns({"form": lit(1), "cuts": lit(2)}), how
    )
    result_rows = collect_rows(
        infilled_df.withColumn("back", restore_text(col("output"), col("form"), how))
    )
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(
        texts
    )
    for row in result_rows:
        actual = tuple(
            row[name]
            for name in ("n_units", "form", "prefix_chars", "middle_chars", "output")
        )
        assert actual == reference_infill(row["doc_id"], row["text"], how)
        assert row["back"] == (row["text"] or "") and (row["cuts"], row["row"]) == (
            2,
            "theirs",
        )


def test_sample_matches_reference_without_shuffle(spark, sample_dir):
    result_df = queries.infilled_documents(spark, sample_dir)
    actual = collect_by_doc_id(result_df)
    for doc in read_sample_rows(sample_dir):
        *split_fields, output = reference_infill(doc["doc_id"], doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (output, doc["text"])
        ]
        assert list(actual.pop(doc["doc_id"]).values())[1:] == split_fields + digests
    assert (
        not actual
        and "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input(spark):
    assert fill_in_middle(documents(spark, [])).select("output").count() == 0


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "page"},
        {"prefix_marker": "<S>"},
        {"middle_marker": "><"},
        {"suffix_marker": ""},
    ],
)
def test_rejects_invalid_or_irreversible_config(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)
