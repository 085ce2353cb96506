import random

import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    documents,
    generate_text,
    split_words,
)
from wickwork.llm import queries
from wickwork.llm.line_dedup import remove_repeated_lines


def is_within_one_edit(a, b):
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return (
        len(b) - len(a) <= 1
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def plain(texts, max_edits):
    seen_lines, deduped_texts = [], {}
    for doc_id, text in sorted(texts):
        retained_lines = []
        for line in text.split("\n"):
            candidates = (
                other
                for other in seen_lines
                if max_edits and min(len(line), len(other)) >= 10
            )
            if not split_words(line) or not (
                line in seen_lines
                or any(is_within_one_edit(line, other) for other in candidates)
            ):
                retained_lines.append(line)
            seen_lines.append(line)
        deduped_texts[doc_id] = "\n".join(retained_lines)
    return deduped_texts


def apply_random_edit(line, rng):
    position = rng.choice([0, len(line), rng.randint(0, len(line))])
    return (
        line[:position]
        + rng.choice(["", "a", "é", "😀"])
        + line[position + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize("max_edits", [0, 1])
def test_matches_all_pairs_reference(spark, max_edits):
    rng, lines = random.Random(3), ["", " ", "", " "]
    for length in [*range(8, 70), 255, 256, 257, 288, 289, 290, 1024, 1025]:
        line = "".join(rng.choices("ab é", k=length))
        lines += [
            line,
            line,
            *(apply_random_edit(line, rng) for _ in range(4)),
            apply_random_edit(apply_random_edit(line, rng), rng),
        ]
        lines.append(line[1] + line[0] + line[2:])
    rng.shuffle(lines)
    texts = [(100 - index, "\n".join(lines[index::40])) for index in range(40)]
    actual = collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts), max_edits)
    )
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == plain(
        texts, max_edits
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 30_000)
    boilerplate = "Subscribe to our newsletter"
    rows = [
        (1, None),
        (2, ""),
        (3, f"{boilerplate}\n\n\nYes."),
        (3, f"{boilerplate}\n\n\nYes."),
        (None, boilerplate),
        (4, boilerplate),
    ]
    rows += [
        (5, f"{boilerplate}!\nYet.\nYes."),
        (6, long_line),
        (7, f"a\n{long_line[:99_999]}{long_line[100_000:]}"),
    ]
    rows += [(8, "\n".join(["again"] * 20_000))]
    result_df = remove_repeated_lines(documents(spark, rows))
    actual = collect_rows(result_df)
    assert sorted(
        (row["doc_id"] or 0, row["text"], row["n_lines"], row["n_removed_lines"])
        for row in actual
    ) == [
        (0, boilerplate, 1, 0),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, f"{boilerplate}\n\n\nYes.", 4, 0),
        (3, f"{boilerplate}\n\n\nYes.", 4, 0),
        (4, "", 1, 1),
        (5, "Yet.", 3, 2),
        (6, long_line, 1, 0),
        (7, "a", 2, 1),
        (8, "again", 20_000, 19_999),
    ]
    assert {(row["removed"], row["lines"], row["version"]) for row in actual} == {
        ("theirs",) * 3
    }


def test_query_handles_parquet_table_with_duplicate_doc_ids(spark, tmp_path):
    texts = [
        (1, "the first of all lines\nshort"),
        (2, "the first of all linen\nshorn\nshort"),
    ]
    same_id_texts = [(3, "a line under one id\na"), (3, "a line under one id\nb")]
    documents(spark, texts + same_id_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(
        queries.deduplicated_lines(spark, str(tmp_path))
        .select("doc_id", "text")
        .collect()
    )
    assert dict(actual[:2]) == plain(texts, 1) and sorted(
        text.count("\n") for _, text in actual[2:]
    ) == [0, 1]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_filter_on_deduplicated_text_scales_to_many_lines(spark):
    text = "x\nx" + "\n" * 300_000
    deduped_df = remove_repeated_lines(
        documents(spark, [(1, text)]), max_edits=0
    ).filter("text RLIKE 'x'")
    assert deduped_df.first()["text"] == text[2:]
