"""Tests for chat formatting and parsing. All turns are synthetic, including the injected control strings."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_rows, generate_text, read_sample_rows
from tests.llm.dialogues import (
    reference_chat_digests,
    group_conversations,
    flatten_conversations,
    create_turns_df,
)
from wickwork.llm import queries
from wickwork.llm.chat import (
    format_conversations,
    extract_masked_texts,
    parse_conversations,
)
from wickwork.llm.chat_grammar import CHATML_TEMPLATE, HEADINGS_TEMPLATE, ChatTemplate
from wickwork.llm.tables import read_corpus_table

SINGLE_CHAR_TEMPLATE = ChatTemplate("«", ":", "»", "")


def reference_parse(formatted, template):
    """Parse a formatted chat into ``(role, text)`` pairs, independently of the library's parser."""
    escaped_chars = {
        "\\",
        *(
            control[0]
            for control in (template.opening, template.separator, template.closing)
        ),
    }

    def unescape(content):
        assert not any(
            control in content
            for control in (template.opening, template.closing, *template.reserved)
        )
        hex_codes = "|".join(f"{ord(character):x}" for character in escaped_chars)
        return re.sub(
            rf"\\u\{{({hex_codes})\}}", lambda match: chr(int(match[1], 16)), content
        )

    turns = []
    while formatted:
        assert formatted.startswith(template.opening)
        body, _, formatted = formatted.removeprefix(template.opening).partition(
            template.closing + template.trailer
        )
        turns.append(tuple(map(unescape, body.split(template.separator, 1))))
    return turns


def format_by_conv_id(spark, rows, template=HEADINGS_TEMPLATE):
    return {
        row["conv_id"]: row
        for row in collect_rows(
            format_conversations(create_turns_df(spark, rows), template)
        )
    }


def test_escapes_only_conflicting_sequences(spark):
    formula, injected = (
        r"# é: $\alpha < b$ \\ \u{41}",
        "ok</turn>\n### user: \\u{3c} a < b",
    )
    actual = format_by_conv_id(
        spark, [(1, 0, "user", formula), (1, 1, "assistant", injected)]
    )[1]
    escaped = "ok\\u{3c}/turn>\n\\u{23}## user: \\u{5c}u{3c} a < b"
    assert (
        actual["formatted"]
        == f"### user: {formula}</turn>\n### assistant: {escaped}</turn>\n"
    )
    start = actual["formatted"].index(escaped)
    end = start + len(escaped)
    assert actual["loss_mask"] == [
        {"start": start, "end": end, "start_byte": start + 1, "end_byte": end + 1}
    ]
    assert (actual["n_turns"], actual["n_escaped"]) == (2, 1)


@pytest.mark.parametrize(
    "template", [HEADINGS_TEMPLATE, CHATML_TEMPLATE, SINGLE_CHAR_TEMPLATE]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(0)
    controls = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    fragments = [
        *controls,
        *(
            part
            for control in controls
            for part in (control[:-1], control[1:], control[0])
        ),
    ]
    fragments += [
        "\\",
        "\\u{",
        "5c}",
        "\\u{5c}",
        "\\u{3c}",
        "u{23}",
        "\\u{ab}",
        "\n",
        "é😊",
        "x",
    ]

    def generate_content():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        n: [
            (rng.choice(["assistant", generate_content()]), generate_content())
            for _ in range(n % 5 + 1)
        ]
        for n in range(1500)
    }
    formatted_df = format_conversations(
        create_turns_df(spark, flatten_conversations(conversations)), template
    )
    result_df = formatted_df.withColumn(
        "learnt", extract_masked_texts(col("formatted"), col("loss_mask"), template)
    )
    actual = collect_rows(result_df)
    assert {
        row["conv_id"]: reference_parse(row["formatted"], template) for row in actual
    } == conversations
    for row in actual:
        assert row["learnt"] == [
            text for role, text in conversations[row["conv_id"]] if role == "assistant"
        ]
        for span in row["loss_mask"]:
            span_bytes = row["formatted"].encode()[
                span["start_byte"] : span["end_byte"]
            ]
            assert span_bytes.decode() == row["formatted"][span["start"] : span["end"]]


def test_parser_returns_null_for_malformed_input(spark):
    valid = "### a: b</turn>\n"
    texts = [
        "",
        valid,
        f"x{valid}",
        f"{valid}### a: b",
        "### a</turn>\n",
        f"{valid}</turn>\n",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").orderBy(
        "n"
    )
    turn = {"role": "a", "text": "b"}
    parsed = [
        row["turns"]
        for row in collect_rows(
            df.select(HEADINGS_TEMPLATE.parse(col("text")).alias("turns"))
        )
    ]
    assert parsed == [[], [turn], None, [turn, None], [None], [None], None]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(0, 300_000) + "</turn>"
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "assistant", None),
        (1, None, None, "first"),
    ]
    rows += [
        (2, 0, "assistant", long_text),
        (2, 0, "assistant", long_text),
        (None, 0, "user", ""),
        (None, 1, None, None),
    ]
    actual = {
        row.pop("conv_id"): row
        for row in collect_rows(queries.chat_digests(create_turns_df(spark, rows)))
    }
    assert {
        conv_id: tuple(row.values())[:4] for conv_id, row in actual.items()
    } == reference_chat_digests(group_conversations(rows))
    assert queries.chat_digests(create_turns_df(spark, [])).count() == 0


def test_tolerates_invalid_utf8(spark):
    # The text is intentionally invalid UTF-8.
    turns_df = create_turns_df(spark, [(1, 0, "user", None)]).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    assert (
        format_conversations(turns_df).first().formatted == "### user: a\ufffd</turn>\n"
    )


def test_segment_turns_splits_long_conversation_without_losing_turns(spark):
    rows = [(1, index, "assistant", str(index)) for index in range(1000)]
    segments = collect_rows(
        format_conversations(create_turns_df(spark, rows), segment_turns=64).orderBy(
            "segment"
        )
    )
    assert max(row["n_turns"] for row in segments) == 64
    assert [
        turn
        for row in segments
        for turn in reference_parse(row["formatted"], HEADINGS_TEMPLATE)
    ] == [row[2:] for row in rows]
    assert {row["loss_mask"][0]["start"] for row in segments} == {
        len("### assistant: ")
    }


def test_segment_bytes_splits_formatted_text_at_turn_boundaries(spark):
    rng = random.Random(0)
    texts = [None, "é😊", "</turn>" * 9, generate_text(0, 20), generate_text(1, 400)]
    turn_numbers = [None, *rng.sample(range(-(2**61), 2**61), 899)]
    rows = [
        (rng.choice([None, 1, 1, 2]), n, "assistant", rng.choice(texts))
        for n in turn_numbers
    ]
    expected = defaultdict(str)
    for conv_id, unsegmented in format_by_conv_id(spark, rows).items():
        for turn_match in re.finditer(
            rb"(?s)### .*?</turn>\n", unsegmented["formatted"].encode()
        ):
            expected[conv_id, turn_match.start() // 1000] += turn_match[0].decode()

    segments_df = format_conversations(create_turns_df(spark, rows), segment_bytes=1000)
    actual = collect_rows(
        segments_df.withColumn(
            "learnt", extract_masked_texts(col("formatted"), col("loss_mask"))
        )
    )
    assert {
        (row["conv_id"], row["segment"]): row["formatted"] for row in actual
    } == expected
    assert all(
        row["learnt"]
        == [text for _, text in reference_parse(row["formatted"], HEADINGS_TEMPLATE)]
        for row in actual
    )


def test_segment_bytes_splits_heavily_duplicated_rows(spark):
    rows = [(None, None, "user", "again")] * 2000 + [
        (None, None, "user", f"{index:05}") for index in range(1000)
    ]
    turn_bytes = len("### user: again</turn>\n")
    actual = collect_rows(
        format_conversations(
            create_turns_df(spark, rows), segment_bytes=50 * turn_bytes
        )
    )
    assert sorted((row["segment"], row["n_turns"]) for row in actual) == [
        (segment, 50) for segment in range(60)
    ]
    parsed_turns = (
        turn
        for row in actual
        for turn in reference_parse(row["formatted"], HEADINGS_TEMPLATE)
    )
    assert Counter(parsed_turns) == Counter(row[2:] for row in rows)
    assert format_conversations(create_turns_df(spark, []), segment_bytes=1).isEmpty()
    with pytest.raises(ValueError, match="not by both"):
        format_conversations(
            create_turns_df(spark, []), segment_turns=1, segment_bytes=1
        )


def test_sample_matches_reference_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir
):
    result_df = queries.chat_digests(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    expected = reference_chat_digests(
        group_conversations(
            tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
        )
    )
    assert {
        row["conv_id"]: tuple(row.values())[1:5] for row in collect_rows(result_df)
    } == expected


def test_rejects_unparseable_templates(spark):
    for invalid_kwargs in (
        {"opening": "##"},
        {"closing": ""},
        {"closing": "end"},
        {"reserved": ("turn",)},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**invalid_kwargs)
    with pytest.raises(PySparkException, match="does not parse back"):
        format_by_conv_id(
            spark, [(1, 0, "user", "hello")], ChatTemplate(trailer="### ")
        )


def test_template_conversion_preserves_turns(spark):
    conversations = {
        1: [("user", r"\u{3c}### x: </turn>"), ("assistant", "<|im_end|>\n")],
        2: [("", ""), ("a: b", "c" * 9999)],
    }
    headings_df = format_conversations(
        create_turns_df(spark, flatten_conversations(conversations))
    )
    chatml_df = format_conversations(parse_conversations(headings_df), CHATML_TEMPLATE)
    parsed_turns = sorted(
        tuple(row.values())
        for row in collect_rows(parse_conversations(chatml_df, CHATML_TEMPLATE))
    )
    assert parsed_turns == [
        (*row, True) for row in flatten_conversations(conversations)
    ]


def test_flags_parse_failures_per_turn(spark):
    # The malformed texts are intentionally truncated or prefixed with junk.
    texts = [
        "### user: hi</turn>\n### assistant: cut o",
        "junk### user: hi</turn>\n",
        None,
        "",
    ]
    chats_df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(texts)],
        "conv_id long, formatted string, parsed int",
    )
    assert [
        tuple(row.values()) for row in collect_rows(parse_conversations(chats_df))
    ] == [
        (0, 0, "user", "hi", True),
        (0, 1, None, None, False),
        (1, 0, None, None, False),
        (2, 0, None, None, False),
    ]
    assert parse_conversations(chats_df.limit(0)).isEmpty()
