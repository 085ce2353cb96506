"""Tests for the conversation prefix trie. All chat turns here are synthetic."""

import random

import pytest

from tests.llm.corpus import collect_rows, generate_text, read_sample_rows
from tests.llm.dialogues import (
    group_conversations,
    flatten_conversations,
    sha256,
    reference_trie_nodes,
    create_turns_df,
)
from wickwork.llm import queries
from wickwork.llm.prefix_trie import build_trie, with_turns
from wickwork.llm.tables import read_corpus_table
from wickwork.session import configure


def session_with_block_size(spark, block_size):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block_size)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def collect_trie_nodes(turns_df, conv_ids_df=None):
    return sorted(
        tuple(row.values())
        for row in collect_rows(queries.trie_nodes(turns_df, conv_ids_df))
    )


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello there")
    answer = ("assistant", "how are you")
    conversations = {
        9: [hello],
        10: [hello, answer],
        4: [hello, answer],
        7: [hello, ("user", "how are you")],
        2: [answer],
    }
    assert collect_trie_nodes(
        create_turns_df(spark, flatten_conversations(conversations))
    ) == [
        (2, 0, None, 5, 2, 3, 9, sha256("")),
        (2, 1, 2, 1, 0, 1, 0, sha256("2")),
        (4, 1, 2, 4, 2, 2, 9, sha256("9")),
        (4, 2, 4, 2, 0, 1, 3, sha256("4,10")),
        (7, 2, 4, 1, 0, 1, 0, sha256("7")),
    ]


@pytest.mark.parametrize("block", [1, 2, 7, 10_000])
def test_trie_is_independent_of_block_size(spark, block):
    session = session_with_block_size(spark, block)
    rng = random.Random(block)
    turn_choices = [
        ("user", "a"),
        ("user", "b c"),
        ("assistant", "b c"),
        ("use", "ra"),
        ("", ""),
    ]
    conv_ids = rng.sample(range(-500, 5000), 600)
    conversations = {
        conv_id: rng.choices(turn_choices, [8, 4, 2, 1, 1], k=rng.randint(0, 6))
        for conv_id in conv_ids
    }
    conv_ids_df = session.createDataFrame(
        [(conv_id,) for conv_id in conv_ids * 2], "conv_id int"
    )
    assert collect_trie_nodes(
        create_turns_df(session, flatten_conversations(conversations)), conv_ids_df
    ) == reference_trie_nodes(conversations)


def test_heavily_duplicated_conversation_is_split_across_blocks(spark):
    session = session_with_block_size(spark, 50)
    system_turn = ("system", "be brief")
    conversations = {
        n: [system_turn, ("user", "hi" if n % 3 == 0 else f"question {n}")]
        for n in range(3000)
    }
    turns_df = create_turns_df(session, flatten_conversations(conversations))
    endings = [
        row["ends"]
        for row in collect_rows(build_trie(turns_df).endings)
        if row["conv_id"] == 0
    ]
    assert max(map(len, endings)) <= 50 and sum(sorted(endings), []) == list(
        range(0, 3000, 3)
    )
    assert collect_trie_nodes(turns_df) == reference_trie_nodes(conversations)


def test_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (1, 5, "user", "x"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "x"),
        (2, 1, "user", "x"),
    ]
    rows += [
        (3, 0, "user", "tie"),
        (3, 0, "assistant", "tie"),
        (4, 0, "assistant", "tie"),
        (4, 0, "user", "tie"),
    ]
    rows += [(conv_id, 0, "user", generate_text(0, 200_000)) for conv_id in (5, 6)]
    rows += [
        (conv_id, turn_index, "user", "again")
        for conv_id in (7, 8)
        for turn_index in range(150 * conv_id)
    ]
    assert collect_trie_nodes(
        create_turns_df(spark, [*rows, (None, 0, "user", "x")])
    ) == reference_trie_nodes(group_conversations(rows))
    assert collect_trie_nodes(create_turns_df(spark, [])) == []


def test_trie_deduplicates_shared_prefixes_and_reconstructs_conversations(spark):
    session = session_with_block_size(spark, 7)
    rng = random.Random(0)
    turn_choices = [
        ("user", "a"),
        ("assistant", "b c"),
        (None, None),
        ("user", generate_text(1, 2_000)),
    ]
    rows = flatten_conversations(
        {
            conv_id: rng.choices(turn_choices, [8, 4, 2, 1], k=rng.randint(1, 5))
            for conv_id in range(200)
        }
    )
    rows += [*rows[:9], (200, None, "user", "tie"), (200, None, "assistant", "tie")]
    turns_df = create_turns_df(session, [*rows, (None, 0, "user", "x")])
    conversations = group_conversations(rows)
    trie = build_trie(turns_df)
    nodes = collect_rows(with_turns(trie, turns_df))
    nodes_by_key = {(node["conv_id"], node["depth"]): node for node in nodes}

    def reconstruct_turns(conv_id, depth):
        node = nodes_by_key[conv_id, depth]
        return (
            [
                *reconstruct_turns(node["parent_conv_id"], depth - 1),
                (node["role"], node["text"]),
            ]
            if depth
            else []
        )

    assert {
        conv_id: reconstruct_turns(row["conv_id"], row["depth"])
        for row in collect_rows(trie.endings)
        for conv_id in row["ends"]
    } == conversations
    assert len(nodes) == len(
        {
            tuple(turns[:depth])
            for turns in conversations.values()
            for depth in range(len(turns) + 1)
        }
    )
    assert with_turns(build_trie(turns_df.limit(0)), turns_df.limit(0)).isEmpty()


def test_sample_trie_matches_reference(spark, sample_dir):
    conversations = group_conversations(
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    )
    assert collect_trie_nodes(
        read_corpus_table(spark, sample_dir, "conversations")
    ) == reference_trie_nodes(conversations)
