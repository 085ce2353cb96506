"""Synthetic test conversations and pure-Python reference implementations of the conversation operators."""

import hashlib
from collections import defaultdict

from tests.llm.corpus import with_conflicting_columns, split_words

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, rows):
    """Create a DataFrame from ``(conv_id, turn, role, text)`` tuples, with extra columns to test name collisions."""
    extra_columns = (
        "path",
        "words",
        "depth",
        "level",
        "written",
        "segment",
        "formatted",
        "parts",
        "step",
    )
    df = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    return df.withColumns(dict.fromkeys(extra_columns, df["row"]))


def flatten_conversations(conversations):
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def group_conversations(rows):
    """Group ``(role, text)`` pairs by conversation id, ordered by turn (nulls first), then role and text."""
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is not None, turn, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv_id.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_chat_digests(conversations):
    """Return each conversation's turn count and digest, and the length and digest of its assistant text."""
    digests = {}
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    return digests


def reference_trie_nodes(conversations):
    """Return one row per trie node, sorted, computed from a dictionary of all conversation prefixes."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    leaf_counts, saved_words, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_words[node] = sum(saved_words[child] for child in child_nodes) + (
            len(conv_ids) - 1
        ) * len(split_words(node[-1][1] if node else ""))
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_words[node],
                sha256(terminal_ids),
            )
        )
        children[node[:-1]].append(node)
    return sorted(rows)
