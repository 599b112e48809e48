import math

import numpy as np
import pytest

from lorelake.llm import projections
from lorelake.llm.embedding_duplicates import PartitionLayout, find_embedding_duplicates
from lorelake.llm.projections import Cells, CollisionCounter, normalize_rows
from tests.helpers import rows
from tests.llm.corpus import (
    create_df,
    reference_connected_components,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rotate_to_cosines(rng, unit_vectors, cosines):
    """Return random unit vectors with exactly the given cosine similarities to `unit_vectors`."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def clustered_embeddings():
    """Generate random vectors, neighbours on both sides of the threshold, a large loose cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((500, 32)))
    neighbours = rotate_to_cosines(
        rng, base_vectors[:300], rng.uniform(0.92, 0.94, (300, 1))
    )
    cluster = rotate_to_cosines(
        rng, base_vectors[[400] * 200], rng.uniform(0.93, 0.99, (200, 1))
    )
    vectors = np.concatenate(
        [base_vectors, 7 * neighbours, cluster, base_vectors[[0] * 50]]
    ).astype(np.float32)
    return rng.permutation(len(vectors)), vectors, np.arange(len(vectors)) % 2


def brute_force_duplicates(ids, vectors, labels):
    unit_vectors = normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (node, degree, roots[node], node == roots[node])
        for node, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def test_collision_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(1)
    counter = CollisionCounter()
    queries = normalize_rows(rng.standard_normal((1500, 64)))
    candidates = counter.colliding(
        queries,
        rotate_to_cosines(rng, queries, np.array(0.93)),
        counter.required_collisions,
    )
    assert candidates.diagonal().all() and candidates.sum() < 1.1 * len(queries)


def test_required_collisions_achieve_target_recall():
    rng = np.random.default_rng(1)
    counter = CollisionCounter(miss_rate=0.1, window=1.0)
    queries = normalize_rows(rng.standard_normal((2000, 512)))
    neighbours = rotate_to_cosines(rng, queries, np.array(0.93))
    required = counter.required_collisions
    recall, stricter_recall = (
        counter.colliding(queries, neighbours, k).diagonal().mean()
        for k in (required, required + 2)
    )
    assert recall >= 0.9 > stricter_recall


@pytest.mark.parametrize("lines", [1, 7, 64])
def test_bitwise_collision_counts_match_reference(lines):
    rng = np.random.default_rng(lines)
    counter = CollisionCounter(projections=lines)
    queries, candidates = (
        normalize_rows(rng.standard_normal((size, 3))) for size in (50, 131)
    )
    projected_diffs = (queries[:, None] - candidates) @ projections._random_directions(
        0, 0, 3, lines
    ).T
    counts = (
        np.abs(projected_diffs) <= counter.window * math.sqrt(2 - 2 * counter.threshold)
    ).sum(axis=2)
    assert all(
        (counter.colliding(queries, candidates, k) == (counts >= k)).all()
        for k in range(lines + 1)
    )


def test_cell_partitioning_costs_far_less_than_all_pairs_for_large_labels():
    assert Cells.cheapest(5_000, 0.93, 1e-4, 1000) == Cells(0, 1)
    cells = Cells.cheapest(10**9, 0.93, 1e-4, 1000)
    assert cells.tables / 2**cells.bits < 1e-4
    assert (1 - (1 - math.acos(0.93) / math.pi) ** cells.bits) ** cells.tables <= 1e-4


@pytest.mark.parametrize(
    "layout",
    [
        PartitionLayout(),
        PartitionLayout(block_size=100),
        PartitionLayout(block_size=40, copy_cost=3),
    ],
)
def test_edge_counts_and_clusters_match_brute_force(spark, as_if_large, layout):
    ids, vectors, labels = clustered_embeddings()
    df = create_df(
        spark, EMBEDDING_SCHEMA, zip(ids.tolist(), vectors.tolist(), labels.tolist())
    )
    assert rows(find_embedding_duplicates(df, layout=layout)) == brute_force_duplicates(
        ids, vectors, labels
    )


def test_invalid_rows_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    records = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    records += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1e-38], 1),
        (3, [1.0, 0.0, 0.0], 1),
    ]
    records += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    df = with_conflicting_columns(create_df(spark, EMBEDDING_SCHEMA, records))
    assert rows(find_embedding_duplicates(df)) == [
        *[(None, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)],
        *[(n, 0, n, True) for n in [3, 4, 5, 6, *range(10, 22)]],
    ]
    assert rows(find_embedding_duplicates(df, label=None).filter("vec_id = 6")) == [
        (6, 5, 1, False)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert rows(find_embedding_duplicates(create_df(spark, EMBEDDING_SCHEMA, []))) == []
