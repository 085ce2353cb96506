import random

import numpy as np
from pyspark.sql.functions import arrays_overlap, col

from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    reference_components,
    documents,
    generate_text,
    read_sample_rows,
    shingles,
)
from wickwork.llm import near_dedup, queries
from wickwork.llm.near_dedup import (
    HammingIndex,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def test_sample_matches_all_pairs_reference(spark, sample_dir):
    texts = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample_dir)]
    actual = collect_by_doc_id(queries.near_duplicate_documents(spark, sample_dir))
    component_ids = reference_components(texts, 4)
    assert [tuple(actual[doc_id].values()) for doc_id, _ in texts] == [
        (
            doc_id,
            len(shingles(text, 4)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in texts
    ]


def test_dense_cluster_near_threshold_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 4_000)
    rng = random.Random(5)
    variants = [generate_text(1, 150).split()]
    for index in range(150):
        variant = list(rng.choice(variants[:12]))
        for position in rng.sample(range(150), rng.randint(2, 5)):
            variant[position] = f"new{index}"
        variants.append(variant)
    texts = list(zip(rng.sample(range(1000), len(variants)), map(" ".join, variants)))
    expected = reference_components(texts, 5)
    assert 10 < len(set(expected.values())) < 140
    assert (
        dict(
            find_near_duplicate_groups(documents(spark, texts))
            .select("doc_id", "component_id")
            .collect()
        )
        == expected
    )


def test_candidate_pair_is_verified_by_shingles_regardless_of_signature_distance(spark):
    words = [f"w3x10752y{index}" for index in range(13)]
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(words[:11]))])
    assert (
        collect_by_doc_id(
            find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))
        )[2]["component_id"]
        == 1
    )


def test_work_scales_linearly_for_templated_pages(spark, monkeypatch):
    def make_page(doc_id):
        # Every tenth page has a near duplicate. The rest have a similarity of 0.7 due to the shared template.
        seed, suffix = (doc_id - 1, " end") if doc_id % 10 == 1 else (doc_id, "")
        return doc_id, f"{generate_text(-1, 85)} {generate_text(seed + 2, 17)}{suffix}"

    def count_tile_rows(tiles_df, *args, original=near_dedup._flood):
        tile_row_counts[-1] += tiles_df.count()
        return original(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 4_000)
    monkeypatch.setattr(near_dedup, "_flood", count_tile_rows)
    tile_row_counts = []
    for n_pages in (500, 1000):
        tile_row_counts.append(0)
        groups_df = find_near_duplicate_groups(
            documents(spark, list(map(make_page, range(n_pages))))
        )
        assert dict(groups_df.select("doc_id", "component_id").collect()) == {
            n: n - (n % 10 == 1) for n in range(n_pages)
        }
    assert tile_row_counts[1] < 2.2 * tile_row_counts[0] < 2.2 * 2 * 500


def test_many_short_near_duplicates_are_balanced_across_tiles(spark, monkeypatch):
    def record_tile_sizes(tiles_df, *args, original=near_dedup._flood):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("home", "tile").count().collect()
        )
        return original(tiles_df, *args)

    tile_sizes = []
    monkeypatch.setattr(near_dedup, "_flood", record_tile_sizes)
    groups_df = find_near_duplicate_groups(
        documents(
            spark,
            [(doc_id, f"{generate_text(1, 60)} {doc_id}") for doc_id in range(700)],
        )
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == dict.fromkeys(
        range(700), 0
    )
    assert max(tile_sizes) < 1.5 * near_dedup.FIRST_TILE_DOCUMENTS


def test_signatures_within_max_hamming_distance_share_a_key(spark):
    index = HammingIndex()
    rng = np.random.default_rng(0)
    two_per_chunk = [
        position
        for position in range(index.hashes)
        if position % index.chunk_hashes < 2
    ]
    mismatch_cases = [
        two_per_chunk,
        two_per_chunk[1:],
        *(rng.choice(index.hashes, index.max_distance, False) for _ in range(50)),
    ]
    rows = [
        (
            np.isin(np.arange(index.hashes), positions).astype(int).tolist(),
            [0] * index.hashes,
        )
        for positions in mismatch_cases
    ]
    pairs_df = spark.createDataFrame(rows, "a array<short>, b array<short>")
    overlap_df = pairs_df.select(
        arrays_overlap(index.keys(col("a")), index.keys(col("b")))
    )
    assert [row[0] for row in overlap_df.collect()] == [False] + [True] * 51


def test_handles_edge_case_rows(spark):
    long_text = generate_text(2, 200_000)
    borderline_words = generate_text(3, 14).split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (5, "two\twords"),
        (6, "two words more"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, long_text + " end"),
        (None, "two words"),
        (4, "Two Words"),
    ]
    rows += [
        (11, " ".join(borderline_words)),
        (12, " ".join(borderline_words[:-2])),
        (13, " ".join(borderline_words[3:])),
    ]
    deduped_rows = collect_rows(drop_near_duplicates(documents(spark, rows)))
    assert sorted(row["doc_id"] for row in deduped_rows) == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
        13,
    ]
    assert {row["kept"] for row in deduped_rows} == {"theirs"}


def test_texts_sharing_a_doc_id_merge_their_components(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    docs = documents(
        spark, [(1, first), (5, f"{first} more"), (5, f"{second} more"), (3, second)]
    )
    assert {
        row["component_id"] for row in collect_rows(find_near_duplicate_groups(docs))
    } == {1}


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
