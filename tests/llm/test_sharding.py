import zlib
from collections import Counter

import numpy as np
import xxhash

from tests.llm.corpus import collect_rows, documents, read_sample_rows
from wickwork.llm import queries
from wickwork.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)


def assert_contiguous_slots(rows):
    for shard in {row["shard"] for row in rows}:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_jump_hash_matches_known_test_vectors():
    keys = np.array([1, 42, 0xDEAD10CC, 0xDEAD10CC, 256], np.uint64)
    assert [
        jump_hash(keys[[i]], num_shards)[0]
        for i, num_shards in enumerate([1, 57, 1, 666, 1024])
    ] == [0, 43, 0, 361, 520]


def test_adding_shard_stays_balanced_and_only_moves_keys_to_new_shard():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 100_000)
    for num_shards in (1, 2, 8, 31):
        before = jump_hash(keys, num_shards)
        after = jump_hash(keys, num_shards + 1)
        assert set(after[before != after]) == {num_shards}
        np.testing.assert_allclose(
            np.bincount(after), len(keys) / (num_shards + 1), rtol=0.07
        )


def test_shards_sample_documents(spark, sample_dir):
    actual = collect_rows(queries.document_shards(spark, sample_dir))
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_rows(sample_dir)
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert {row["shard"] for row in actual} == set(range(8))
    assert all(row["grown_shard"] in (row["shard"], 8) for row in actual)
    assert_contiguous_slots(actual)


def test_shards_and_slots_match_scalar_reference(spark, sample_dir):
    def reference_jump_hash(key, num_shards):
        shard, next_shard = -1, 0
        while next_shard < num_shards:
            key = (key * 2862933555777941757 + 1) % 2**64
            shard = next_shard
            next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    # Spark hashes the eight bytes of a long with seed 42 and sorts the hash as a signed integer.
    doc_ids = [doc["doc_id"] for doc in read_sample_rows(sample_dir)]
    keys = {
        doc_id: xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        for doc_id in doc_ids
    }
    expected, shard_counts = {}, Counter()
    for doc_id in sorted(doc_ids, key=lambda doc_id: keys[doc_id] ^ 2**63):
        shard = reference_jump_hash(keys[doc_id], 8)
        expected[doc_id] = (
            shard,
            shard_counts[shard],
            reference_jump_hash(keys[doc_id], 9),
        )
        shard_counts[shard] += 1
    actual = collect_rows(queries.document_shards(spark, sample_dir))
    assert {
        row["doc_id"]: (row["shard"], row["slot"], row["grown_shard"]) for row in actual
    } == expected


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (-(2**63), "x" * 1_000_000),
        *((n, "t") for n in range(2, 99)),
    ]
    docs_df = documents(spark, rows)
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    actual = collect_rows(spark.read.parquet(str(tmp_path / "shards")))
    assert sorted(
        map(repr, ((row["doc_id"], row["text"]) for row in actual))
    ) == sorted(map(repr, rows))
    assert {row["row"] for row in actual} == {"theirs"}
    assert len({row["shard"] for row in actual if row["doc_id"] == 1}) == 1
    assert_contiguous_slots(actual)
    assert {
        row["new_shard"] for row in collect_rows(find_moved_rows(docs_df, 3, 4))
    } == {3}
    assert assign_shards(docs_df.limit(0), 3).count() == 0
