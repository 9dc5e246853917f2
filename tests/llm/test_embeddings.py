"""Test embedding deduplication and nearest-neighbour search against all-pairs brute force."""

import itertools
import math

import numpy as np
import pytest

from offblock.llm import queries
from offblock.llm.e8 import NEIGHBOURS, LatticeHash, nearest_point
from offblock.llm.embedding_dedup import embedding_groups
from offblock.llm.neighbours import NeighbourIndex, exact_neighbours
from offblock.llm.p_stable import PStableHash
from offblock.llm.tables import read_corpus_table
from offblock.llm.vectors import normalize_rows
from tests.llm.made_up import INVALID_VECTORS
from tests.llm.plain import find_connected_components
from tests.support.compare import assert_same_rows


def make_embedding_rows(vectors: list, labels=(0,)) -> list[dict]:
    return [
        {"vec_id": n, "embedding": vector, "label": labels[n % len(labels)]}
        for n, vector in enumerate(vectors)
    ]


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    )


def reference_groups(rows: list) -> list[tuple]:
    valid_rows = [
        row for row in rows if row.label is not None and is_valid_vector(row.embedding)
    ]
    normalized = [
        (row, np.array(row.embedding) / math.hypot(*row.embedding))
        for row in valid_rows
    ]
    edges = [
        (a.vec_id, b.vec_id)
        for (a, x), (b, y) in itertools.combinations(normalized, 2)
        if a.label == b.label and len(x) == len(y) and x @ y >= 0.98
    ]
    groups = find_connected_components((row.vec_id for row in rows), edges)
    endpoints = list(itertools.chain(*edges))
    return sorted(
        (vec_id, endpoints.count(vec_id), group) for vec_id, group in groups.items()
    )


def reference_neighbours(
    rows: list, query_stride: int, k: int = 10
) -> dict[tuple[int, int], tuple]:
    """Return the exact top-k neighbours as ``{(query_id, vec_id): (rank, distance)}``."""
    vectors = {
        row.vec_id: row.embedding for row in rows if is_valid_vector(row.embedding)
    }
    result = {}
    for query in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        candidates = [
            n for n in vectors if n != query and len(vectors[n]) == len(vectors[query])
        ]
        nearest = sorted(
            (math.dist(vectors[query], vectors[n]), n) for n in candidates
        )[:k]
        result.update(
            {
                (query, n): (rank, dist)
                for rank, (dist, n) in enumerate(nearest, start=1)
            }
        )
    return result


def assert_same_neighbours(actual: list, expected: dict) -> None:
    rows = [
        (query, rank, n, pytest.approx(dist))
        for (query, n), (rank, dist) in expected.items()
    ]
    assert sorted(actual) == sorted(rows)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_point(points)
    assert len(NEIGHBOURS) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all()
    assert (decoded % 1 == decoded[:, :1] % 1).all()
    assert ((points - decoded) @ NEIGHBOURS.T <= 1 + 1e-12).all()


@pytest.mark.parametrize("corpus_size", [1000, 10**7, 10**11])
def test_lattice_hash_recalls_pairs_at_similarity_threshold(corpus_size):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(600, 64)))
    noise = rng.normal(size=(600, 64))
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    near_duplicates = 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
    lsh = LatticeHash.sized_for(corpus_size)
    probed_cells = lsh.cells(vectors, 0.2)
    target_cells = lsh.cells(near_duplicates, 0.2)
    assert (probed_cells == target_cells[:, :, :1]).any(axis=(1, 2)).mean() > 0.99
    assert (probed_cells[1:] == target_cells[:-1, :, :1]).any(axis=(1, 2)).mean() < 0.01


def test_embedding_duplicates_matches_brute_force(spark, corpus_dir):
    expected = reference_groups(
        read_corpus_table(spark, corpus_dir, "embeddings").collect()
    )
    actual = sorted(queries.embedding_duplicates(spark, corpus_dir).collect())
    assert actual == [(*row, row[0] == row[2]) for row in expected]


@pytest.mark.usefixtures("nothing_is_small")
def test_counts_edges_once_for_dense_clusters_chains_and_duplicates(make_embeddings):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + rng.normal(0, 0.12, (240, 32))
    chain = [
        [math.cos(n / 7), math.sin(n / 7), 0.0] for n in range(20) for _ in range(4)
    ]
    extremes = [[3e38, 3e38], [1e-44, 1e-44], [1.0, 1.0], [2.0, 2.0]]
    vectors = [
        *cluster.tolist(),
        *chain,
        *extremes,
        *INVALID_VECTORS,
        *[cluster[0].tolist()] * 60,
    ]
    vectors += rng.normal(size=(99, 32)).tolist()
    df = make_embeddings(make_embedding_rows(vectors, labels=(0, 0, 1, None)))
    actual_df = embedding_groups(
        df, within="label", hashing=LatticeHash(tables=16), tile_side=25
    )
    assert sorted(actual_df.collect()) == reference_groups(df.collect())


def test_groups_duplicate_rows_and_drops_null_ids(make_embeddings):
    rows = make_embedding_rows([[1.0, 0.0], [0.0, 1.0]], labels=[None])
    df = make_embeddings([*rows, rows[1], {"vec_id": None, "embedding": [1.0, 0.0]}])
    assert sorted(embedding_groups(df).collect()) == [(0, 0, 0), (1, 1, 1), (1, 1, 1)]


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    lsh = PStableHash(tables=1, projections=5, width=2.0)
    point = np.array([[0.3, -1.2, 0.8]])
    base_bucket, fractions, factors = (part[0] for part in lsh._locate(point))
    deltas = np.array(list(itertools.product((-1, 0, 1), repeat=5)))
    costs = np.square((deltas < 0) * fractions + (deltas > 0) * (1 - fractions)).sum(
        axis=1
    )
    expected = base_bucket + deltas[np.argsort(costs)[:40]] @ factors
    assert lsh.probes(point, 40)[0, 0].tolist() == expected.tolist()


@pytest.mark.parametrize(
    "folder", ["sample_dir", "large_sample_dir", "odd_corpus", "empty_corpus"]
)
def test_nearest_neighbours_reaches_90_percent_recall_with_exact_distances(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = read_corpus_table(spark, data_dir, "embeddings").collect()
    vectors = {row.vec_id: row.embedding for row in rows}
    expected = reference_neighbours(rows, 100)
    actual = sorted(queries.nearest_neighbours(spark, data_dir).collect())
    ranks = sorted((query, rank) for (query, _), (rank, _) in expected.items())
    assert [row[:2] for row in actual] == ranks
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.9 * len(
        expected
    )
    distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-12)


def test_search_scans_small_fraction_of_clustered_data(make_embeddings):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(200, 24)), 21, axis=0) + rng.normal(
        0, 0.1, (4200, 24)
    )
    df = make_embeddings(make_embedding_rows(vectors.tolist()))
    index = NeighbourIndex.build(df, 10)
    actual = index.search(df.filter("vec_id % 20 = 0"), tile_side=300).collect()
    expected = reference_neighbours(df.collect(), 20)
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.95 * len(
        expected
    )
    assert index.plan.distances_per_row < 0.05


@pytest.mark.usefixtures("nothing_is_small")
def test_search_is_exact_for_ties_outliers_duplicates_and_rare_dimensions(
    make_embeddings,
):
    edge_cases = [
        [1e6, 0.0],
        [3e38, -3e38],
        [1.0],
        [2.0],
        [1.0, 2.0, 3.0],
        *INVALID_VECTORS,
    ]
    rows = make_embedding_rows([*[[1.0, 1.0]] * 150, *edge_cases])
    df = make_embeddings([*rows, *rows[:12], {"vec_id": None, "embedding": [1.0, 1.0]}])
    expected = reference_neighbours(df.dropna(subset="vec_id").collect(), 1)
    assert_same_neighbours(exact_neighbours(df, df, 10).collect(), expected)
    actual_df = NeighbourIndex.build(df, 10).search(df, tile_side=40)
    assert_same_neighbours(actual_df.collect(), expected)


def test_index_save_and_load_preserves_results(spark, corpus_dir, tmp_path):
    df = read_corpus_table(spark, corpus_dir, "embeddings")
    index = NeighbourIndex.build(df, 10)
    index.save(str(tmp_path))
    loaded = NeighbourIndex.load(spark, str(tmp_path))
    queries_df = df.filter("vec_id % 20 = 0")
    assert (loaded.plan, loaded.size, loaded.k) == (index.plan, index.size, index.k)
    assert_same_rows(loaded.search(queries_df), index.search(queries_df))
