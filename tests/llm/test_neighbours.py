import math

import numpy as np
import pytest

from tests.llm.corpus import collect_rows, read_sample_rows, with_conflicting_columns
from wickwork.llm import queries
from wickwork.llm.neighbours import (
    CollisionSearchConfig,
    _ProjectionIndex,
    find_nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_id, k=10):
    query = vectors[query_id]
    return sorted(
        (math.dist(query, vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )[:k]


def mean_recall(result_rows, vectors):
    hits = []
    for query_id in {row["query_id"] for row in result_rows}:
        neighbours = sorted(
            (row["rank"], row["score"], row["vec_id"])
            for row in result_rows
            if row["query_id"] == query_id
        )
        assert [rank for rank, _, _ in neighbours] == list(
            range(1, 11)
        ) and neighbours == sorted(neighbours, key=lambda row: row[1:])
        for _, score, neighbour_id in neighbours:
            assert score == pytest.approx(
                math.dist(vectors[query_id], vectors[neighbour_id]), 1e-12
            )
        hits += [
            vec_id in {neighbour_id for _, _, neighbour_id in neighbours}
            for _, vec_id in brute_force_knn(vectors, query_id)
        ]
    return np.mean(hits)


def test_recall_on_sample(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    actual = collect_rows(queries.embedding_neighbours(spark, sample_dir))
    assert {row["query_id"] for row in actual} == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert mean_recall(actual, vectors) >= 0.9


def test_recall_across_shards_and_query_blocks(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(1)
            .standard_normal((1500, 24))
            .astype(np.float32)
            .tolist()
        )
    )
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    config = CollisionSearchConfig(shard_rows=600, block_queries=30)
    actual = collect_rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), search=config
        )
    )
    assert len(actual) == 750 and mean_recall(actual, vectors) >= 0.95
    single_block_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        search=CollisionSearchConfig(shard_rows=600),
    )
    assert sorted(single_block_df.collect()) == sorted(
        tuple(row.values()) for row in actual
    )


def test_verifies_only_a_small_fraction_of_vectors(monkeypatch):
    vectors = np.random.default_rng(2).standard_normal((5000, 16))
    verified_counts = []
    index = _ProjectionIndex(np.arange(5000), vectors, CollisionSearchConfig())
    original_verify = index._verify
    monkeypatch.setattr(
        index,
        "_verify",
        lambda rows, *args: verified_counts.append(len(rows))
        or original_verify(rows, *args),
    )
    assert len(index.nearest(0, vectors[0], 10)[0]) == 10 and sum(verified_counts) < 500


def test_verified_fraction_decreases_with_table_size(spark):
    verified_fractions = []
    for size in (400, 6400):
        vectors = dict(
            enumerate(
                np.random.default_rng(3)
                .standard_normal((size, 24))
                .astype(np.float32)
                .tolist()
            )
        )
        vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
        verified_counter = spark.sparkContext.accumulator(0)
        queries_df = vectors_df.filter("vec_id % 20 = 0")
        actual = collect_rows(
            find_nearest_neighbours(
                vectors_df,
                queries_df,
                search=CollisionSearchConfig(shard_rows=100),
                verified=verified_counter,
            )
        )
        assert len(actual) == size // 2 and mean_recall(actual, vectors) >= 0.95
        verified_fractions.append(verified_counter.value / (size * size // 20))
    assert verified_fractions[1] < verified_fractions[0] / 3


def test_duplicate_vec_id_keeps_smaller_vector(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [9.0, 0.0])], SCHEMA
    )
    assert find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1")
    ).collect() == [(1, 1, 2, 5.0)]


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [None, 1.0]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
    ]
    valid_rows = [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (13, [4.0, 5.0]),
        (12, [5.0, 4.0]),
        (11, [1.0, 1.0]),
        (14, [3e38, 1.0]),
    ]
    duplicate_rows = [(vec_id, [2.0, 2.0, 2.0]) for vec_id in range(100, 140)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            [*invalid_rows, *valid_rows, *duplicate_rows, (None, [1.0, 1.0])], SCHEMA
        )
    )
    actual = sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id <= 10 or vec_id = 105")
        ).collect()
    )
    assert [tuple(row) for row in actual[:3]] == [
        (10, 1, 11, 0.0),
        (10, 2, 12, 5.0),
        (10, 3, 13, 5.0),
    ]
    assert [row["vec_id"] for row in actual[3:]] == [
        14,
        100,
        101,
        102,
        103,
        104,
        106,
        107,
        108,
        109,
        110,
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).count() == 0
