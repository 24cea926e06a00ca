"""Tests for SimHash and embedding near-duplicate detection against an all-pairs baseline. All data is synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    make_documents,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import query_sorted_rows, collect_sorted_rows
from txnrisk.llm import groups, queries, simhash
from txnrisk.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_probes_for_recall,
)


def brute_force_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    edges = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()
    return reference_connected_components(range(len(fingerprints)), edges)


def make_vectors(spark, vectors, ids=None):
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": embeddings,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def brute_force_adjacency(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors @ vectors.T / np.outer(norms, norms) >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_connected_components_of_chains_and_stars_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(groups, "LINKS_PER_CONTRACTION", 10)
    shuffled_ids = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *((i, i + 1) for i in range(-20, 20)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        *((999, i) for i in range(200, 900)),
    ]
    actual = dict(
        collect_sorted_rows(
            groups.components(
                spark.createDataFrame(edges, groups.EDGE_SCHEMA).coalesce(1)
            )
        )
    )
    assert actual == reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )


@pytest.mark.parametrize("max_distance, block_rows", [(3, 32), (6, 256)])
def test_pivot_search_matches_brute_force_with_skewed_cells(
    spark, max_distance, block_rows
):
    rng = random.Random(2)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    base_fingerprints = [rng.getrandbits(64) for _ in range(400)]
    neighbors = [
        flip_random_bits(value, max_distance + i % 2)
        for i, value in enumerate(base_fingerprints)
    ]
    dense_cluster = [flip_random_bits(base_fingerprints[0], 3) for _ in range(300)]
    fingerprints = np.unique(
        np.array([*base_fingerprints, *neighbors, *dense_cluster], np.uint64).view(
            np.int64
        )
    )
    vertices_df = spark.createDataFrame(pa.table({"vertex": fingerprints}))
    edges = collect_sorted_rows(
        simhash.link_fingerprints(vertices_df, max_distance, block_rows)
    )
    expected = brute_force_components(fingerprints.view(np.uint64), max_distance)
    assert reference_connected_components(fingerprints.tolist(), edges) == {
        fingerprints[i]: fingerprints[root] for i, root in expected.items()
    }


def test_simhash_handles_edge_cases(spark):
    long_text = random_text(random.Random(3), 120_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE\tTwo",
        "ÉCOLE a b",
        "x y z w",
        long_text,
        f"{long_text} more",
        "one  two",
    ]
    rows = [*texts, {"doc_id": None, "text": "one"}, {"doc_id": 3, "text": "One"}]
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = collect_sorted_rows(simhash.find_near_duplicate_groups(docs))
    assert [row[1] % 2**64 for row in dict.fromkeys(actual)] == [
        *map(brute_force_fingerprint, [*texts, "one"])
    ]
    assert [row[2] for row in actual] == [0, 0, 0, 3, 3, 4, 5, 6, 7, 7, 4, 3]
    assert [doc_id for doc_id, *_, is_kept in actual if is_kept] == [
        0,
        3,
        3,
        4,
        5,
        6,
        7,
    ]
    assert collect_sorted_rows(simhash.drop_near_duplicates(docs), "doc_id", "key") == [
        (doc_id, "extra") for doc_id in (0, 3, 4, 5, 6, 7)
    ]


def test_simhash_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(*query_sorted_rows("SELECT doc_id, text FROM documents", data_dir))
    fingerprints = list(map(brute_force_fingerprint, texts))
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[root], i == root)
        for i, root in brute_force_components(fingerprints).items()
    ]
    assert collect_sorted_rows(queries.simhash_duplicates(spark, data_dir)) == expected


def test_neighbor_counts_are_exact_with_skewed_cells_and_duplicates(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(200, 32))
    dense_cluster = base_vectors[0] + 0.05 * rng.normal(size=(150, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                dense_cluster[:20],
                3 * base_vectors[:40],
                np.tile(base_vectors[50], (100, 1)),
            ]
        )
    )
    adjacency = brute_force_adjacency(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        make_vectors(spark, vectors.tolist()), block_rows=64
    )
    assert collect_sorted_rows(result_df) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in components.items()
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"n_probes": 1, "min_recall": 0.99}],
    ids=["default", "probes_by_trial"],
)
def test_recall_of_pairs_just_above_the_threshold(spark, settings):
    rng = np.random.default_rng(5)
    directions, offsets = np.linalg.qr(rng.normal(size=(3000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.resize([0.901, 0.899], (3000, 1))
    vectors = np.vstack(
        [directions, cosines * directions + np.sqrt(1 - cosines**2) * offsets]
    )
    result_df = find_near_duplicate_vectors(
        make_vectors(spark, vectors.tolist()), **settings
    )
    n_links = np.array(collect_sorted_rows(result_df, "vec_id", "n_links"))[:, 1]
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (n_links <= expected).all()
    assert n_links.sum() / expected.sum() >= 0.98


@pytest.mark.parametrize("n_cells", [64, 16_384])
def test_estimated_probes_maintain_recall_across_cell_counts(n_cells):
    rng = np.random.default_rng(6)
    centroids, sample_vectors = (
        np.linalg.qr(rng.normal(size=(n, 64, 1)))[0][:, :, 0] for n in (n_cells, 2000)
    )
    n_probes = estimate_probes_for_recall(sample_vectors, centroids, 0.9, 0.98)

    directions, offsets = np.linalg.qr(rng.normal(size=(1000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    neighbors = 0.9 * directions + math.sqrt(1 - 0.9**2) * offsets
    left_cells, right_cells = (
        np.argsort(-vectors @ centroids.T)[:, :n_probes]
        for vectors in (directions, neighbors)
    )
    is_candidate_pair = (left_cells == right_cells[:, :1]).any(axis=1) | (
        right_cells == left_cells[:, :1]
    ).any(axis=1)
    assert 0.96 <= is_candidate_pair.mean() < 1


def test_embedding_dedup_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    vectors = [
        *invalid_vectors,
        [1e200, 1e200],
        [1e-200, 1e-200],
        [1.0, 1.0, 0.0],
        [1.0, 1.0],
        [-1.0, 0.0],
        [-1.0, 0.0],
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_vectors(spark, vectors, [*range(15), None, 20, 20])
        )
    )
    assert collect_sorted_rows(result_df) == [
        *[(i, 0, i, True) for i in range(12)],
        *[(12, 2, 12, True), (13, 2, 12, False), (14, 0, 14, True)],
        *[(20, 1, 20, True), (20, 1, 20, True), (None, 2, 12, False)],
    ]
    assert find_near_duplicate_vectors(make_vectors(spark, [])).isEmpty()
