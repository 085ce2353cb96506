import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_rows,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from wickwork.llm import queries
from wickwork.llm.packing import assemble_sequences, pack, plan_packs
from wickwork.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path


def make_encoder(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def count_sequence_tokens(pieces, capacity):
    """Return the token count per sequence, asserting that its pieces are contiguous and fit the capacity."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted(pieces):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values(), default=0) <= capacity
    )
    return token_counts


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 60)))
def test_plan_assigns_each_rank_exactly_once(histogram):
    ranks, pieces = defaultdict(list), []
    for length, first_rank, per_pack, num_packs, sequence_id, offset in plan_packs(
        histogram, 32
    ):
        ranks[length] += range(first_rank, first_rank + per_pack * num_packs)
        pieces += [
            (sequence_id + i // per_pack, offset + i % per_pack * length, length)
            for i in range(per_pack * num_packs)
        ]
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert (
        sum(
            num_tokens <= 16
            for num_tokens in count_sequence_tokens(pieces, 32).values()
        )
        <= 1
    )


def reference_pack(lengths, capacity):
    """Pack pieces one at a time, longest first.

    A piece goes into the previous piece's pack if their lengths are equal and it fits,
    otherwise into the shortest pack if it fits there, and otherwise into a new pack.
    """
    pack_sizes, placements = [], []
    for length in sorted(lengths, reverse=True):
        previous_pack = (
            [placements[-1][0]] if placements and placements[-1][2] == length else []
        )
        candidates = (
            previous_pack
            + sorted(range(len(pack_sizes)), key=pack_sizes.__getitem__)[:1]
        )
        sequence_id = next(
            (
                candidate
                for candidate in candidates
                if pack_sizes[candidate] + length <= capacity
            ),
            len(pack_sizes),
        )
        pack_sizes += [0] * (sequence_id == len(pack_sizes))
        placements.append((sequence_id, pack_sizes[sequence_id], length))
        pack_sizes[sequence_id] += length
    return sorted(placements)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)))
def test_histogram_plan_matches_reference_packing(histogram):
    planned = [
        (sequence_id + i // per_pack, offset + i % per_pack * length, length)
        for length, _, per_pack, num_packs, sequence_id, offset in plan_packs(
            histogram, 32
        )
        for i in range(per_pack * num_packs)
    ]
    assert sorted(planned) == reference_pack(Counter(histogram).elements(), 32)


def test_pack_matches_reference_packing(spark):
    lengths = [1 + i**2 % 61 for i in range(500)]
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        ["doc_id", "start", "length"],
    )
    packed_df = pack(pieces_df, 64).select("sequence_id", "offset", "length")
    assert sorted(packed_df.collect()) == reference_pack(lengths, 64)


def test_rejects_token_ids_that_overflow_dtype(spark):
    with pytest.raises(PythonException, match="too large"):
        queries.tokenize_documents(
            documents(spark, [(1, "some words")]), id_type=np.dtype("u1")
        ).collect()


def test_plan_fills_shortest_pack_first_and_stays_small_for_large_counts():
    assert [
        (entry.length, entry.first_sequence, entry.first_offset)
        for entry in plan_packs({7: 1, 6: 1, 3: 1}, 10)
    ] == [
        (7, 0, 0),
        (6, 1, 0),
        (3, 1, 6),
    ]
    assert (
        len(plan_packs({length: 10**12 + length**2 for length in range(1, 4097)}, 4096))
        < 20_000
    )


def test_packed_sample_matches_tokenizer(spark, sample_dir):
    encode = make_encoder(queries.TOKENIZER_FILENAME)
    actual = collect_rows(queries.packed_documents(spark, sample_dir))
    expected = []
    for doc in read_sample_rows(sample_dir):
        token_ids = np.array(encode(doc["text"]), "<u4")
        pieces = (
            (start, token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        )
        expected += [
            (doc["doc_id"], start, len(piece), zlib.crc32(piece), len(token_ids))
            for start, piece in pieces
        ]
    assert sorted(tuple(row.values())[:5] for row in actual) == expected
    token_counts = count_sequence_tokens(
        [(row["sequence_id"], row["offset"], row["length"]) for row in actual], 4096
    )
    assert token_counts.total() > 0.98 * 4096 * len(token_counts)


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_round_trip_through_sequences(spark, name, by_word):
    texts = [
        None,
        "",
        " \n",
        "It's ́é ΟΔΟΣ a b 字😀 12<|endoftext|>x\x1c's",
        generate_text(1, 5_000),
        "z" * 9_000,
    ]
    rows = [*enumerate(texts), (1, ""), (None, "a b")]
    encode = make_encoder(name)
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(name), 2, 64, by_word
    )
    actual = Counter()
    for sequence in collect_rows(
        assemble_sequences(pack(with_conflicting_columns(pieces_df), 64), 64, pad_id=7)
    ):
        *pieces, padding = np.split(
            np.frombuffer(sequence["ids"], "<u4"), np.cumsum(sequence["lengths"])
        )
        assert len(sequence["ids"]) == 256 and set(padding) <= {7}
        actual.update(
            (doc_id, tuple(piece.tolist()))
            for doc_id, piece in zip(sequence["doc_ids"], pieces)
        )
    encoded_docs = ((doc_id, encode(text)) for doc_id, text in rows)
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + 64]))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    )


def test_phases_are_packed_separately_and_in_order(spark):
    rows = [
        (doc_id, 0, 1 + doc_id * 7 % 16, doc_id / 400)
        for doc_id in range(400)
        if not 200 <= doc_id < 300
    ]
    rows += [
        (-1, 0, 5, None),
        (-2, 0, 5, -3.0),
        (400, 0, 5, 1.0),
        (401, 0, 5, float("nan")),
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, progress double"
    )
    actual = collect_rows(pack(with_conflicting_columns(pieces_df), 16, phases=4))
    token_counts = count_sequence_tokens(
        [(row["sequence_id"], row["offset"], row["length"]) for row in actual], 16
    )
    assert len(actual) == len(rows) and token_counts.total() > 0.95 * 16 * len(
        token_counts
    )
    sequence_phases = sorted(
        {(row["sequence_id"], min(max(row["doc_id"] // 100, 0), 3)) for row in actual}
    )
    assert len(sequence_phases) == len(token_counts) and sequence_phases == sorted(
        sequence_phases, key=lambda pair: pair[1]
    )
    with pytest.raises(ValueError, match="phases"):
        pack(pieces_df, 16, phases=0)


def test_empty_input_and_invalid_lengths(spark):
    assert queries.pack_with_checksums(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, start long, length long",
            ),
            8,
        )
