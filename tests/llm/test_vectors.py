"""Tests for embedding deduplication and exact search against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tallyard.llm import queries, queries_sql
from tallyard.llm.grid_order import Grid
from tallyard.llm.vector_dedup import find_near_duplicate_vectors, principal_axes
from tallyard.llm.vector_search import quantize, top_inner_products
from tests.building import create_df
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import documents

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]


def test_link_counts_and_connected_components_match_brute_force(spark, tiny_thresholds):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(300, 5)) * rng.uniform(0.01, 100, (300, 1))
    cluster = random_vectors[0] * (1 + rng.normal(0, 0.2, (80, 5)))
    vectors = rng.permutation(
        np.vstack((random_vectors, cluster, [random_vectors[1]] * 120))
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    reachable = adjacency = unit_vectors @ unit_vectors.T >= 0.95
    for _ in range(9):
        reachable = reachable.astype(float) @ reachable > 0
    expected = zip(range(500), adjacency.sum(axis=1) - 1, reachable.argmax(axis=1))

    embeddings_df = documents(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, n_axes=3, block_rows=10, leaf_rows=4
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_deduplication_handles_edge_case_vectors(spark):
    at_threshold = [[1.0], [19.0, 6.0, 1.0, 1.0, 1.0]]
    extreme_vectors = [[0.0, -1e300], [0.0, -1e-300]]
    isolated_vectors = [
        *INVALID_EMBEDDINGS,
        *INVALID_EMBEDDINGS,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [-1.0],
    ]
    rows = list(enumerate([*at_threshold, *extreme_vectors, *isolated_vectors]))
    result_df = find_near_duplicate_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, [*rows, rows[0], (None, [1.0])])
    )
    expected_linked = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]
    expected_isolated = [(vec_id, 0, vec_id, True) for vec_id in range(4, len(rows))]
    assert (
        sorted(map(tuple, result_df.collect())) == expected_linked + expected_isolated
    )


def test_cosine_threshold_is_accurate_beyond_single_precision(spark):
    # Each pair lies in its own plane, which is not axis-aligned.
    planes = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0].reshape(
        32, 2, 64
    )
    vectors = []
    for (x, y), cosine in zip(planes, [0.95 + 1e-12, 0.95 - 1e-12] * 16):
        vectors += [x.tolist(), (cosine * x + math.sqrt(1 - cosine**2) * y).tolist()]
    result_df = find_near_duplicate_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)), leaf_rows=1
    )
    assert [row.n_links for row in result_df.orderBy("vec_id").collect()] == [
        1,
        1,
        0,
        0,
    ] * 16


def test_deduplication_handles_high_dimensional_vectors(spark):
    # At this dimensionality, the covariance matrix would take 3 GB per task.
    high_dim_vector = [1.0] * 20_000
    rows = enumerate(
        [
            [1.0, 0.0],
            [1.0, 0.1],
            [0.0, 1.0],
            high_dim_vector,
            [*high_dim_vector[1:], -1.0],
        ]
    )
    actual = (
        find_near_duplicate_vectors(create_df(spark, EMBEDDINGS_SCHEMA, rows))
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.n_links, row.component_id) for row in actual] == [
        (1, 0),
        (1, 0),
        (0, 2),
        (1, 3),
        (1, 3),
    ]


@pytest.mark.parametrize("width", [6, 300])
def test_principal_axes_match_covariance_eigenvectors(spark, width):
    std_devs = np.concatenate((np.ones(width - 2), [20, 40]))
    vectors = 5 + np.random.default_rng(0).normal(size=(400, width)) * std_devs
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.linalg.eigh(np.cov(unit_vectors.T))[1][:, [-1, -2]]
    axes = principal_axes(
        create_df(spark, "vector array<double>", zip(vectors.tolist())), width, 2
    )
    assert np.allclose(abs(axes.T @ expected), np.eye(2), atol=1e-3)
    assert np.allclose(axes.T @ axes, np.eye(2), atol=1e-12)


def test_grid_prunes_distant_leaf_pairs():
    points = np.linspace(-1, 1, 64)[:, None]
    all_rows = slice(0, 64)
    leaf_pairs = list(
        Grid(np.eye(1), 0.95, leaf_rows=8).close_leaves(points, all_rows, all_rows)
    )
    # Each of the eight leaves pairs with itself and the next two; without pruning there would be 36 pairs.
    assert len(leaf_pairs) == 8 + 7 + 6


def test_search_matches_brute_force(spark):
    # Use few distinct values to produce many ties and zeros.
    matrix = np.random.default_rng(0).integers(-1, 2, (150, 4)) / 3
    vectors = dict(enumerate(matrix.tolist(), -20))
    vectors |= {
        200: [],
        201: [0.0] * 4,
        210: [0.5] * 9,
        211: [3e9, -3e9],
        220: [3e9, 3e9],
    }
    quantized = {
        vec_id: [math.floor(1_024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        scores = {
            vec_id: sum(map(int.__mul__, quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
        }
        top_ids = sorted(
            set(quantized) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]

    invalid_rows = [
        *((300 + 10 * n, vector) for n, vector in enumerate(INVALID_EMBEDDINGS)),
        (None, [1.0]),
    ]
    sparse_df = quantize(
        documents(
            spark, [*vectors.items(), (0, vectors[0]), *invalid_rows], EMBEDDINGS_SCHEMA
        )
    )
    result_df = top_inner_products(
        sparse_df.filter("vec_id % 10 = 0"), sparse_df, k=5, block_rows=12
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_search_handles_high_dimensional_sparse_vectors_in_bounded_batches(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyard.llm.vector_search.BUNDLE_ENTRIES", 3_000)
    rng = np.random.default_rng(0)
    # Terms range from rare to present in every vector.
    is_present = rng.random((300, 400)) < np.linspace(0, 1, 400) ** 8
    matrix = rng.integers(-9, 10, (300, 400)) * is_present
    expected = [
        (query_id, rank, candidate_id, scores[candidate_id])
        for query_id, scores in enumerate(matrix @ matrix.T)
        for rank, candidate_id in enumerate((-scores).argsort(kind="stable")[:3], 1)
    ]
    sparse_df = quantize(
        create_df(spark, EMBEDDINGS_SCHEMA, enumerate(matrix.astype(float).tolist())),
        scale=1,
    )
    result_df = top_inner_products(sparse_df, sparse_df, k=3, skip_own=False)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_returns_all_candidates_when_fewer_than_k_and_clamps_scores(spark):
    sparse_df = quantize(
        create_df(
            spark, EMBEDDINGS_SCHEMA, [(1, [1e30]), (2, [-1e30]), (3, [0.0, 1.0])]
        )
    )
    result_df = top_inner_products(
        sparse_df.filter("vec_id = 1"), sparse_df, skip_own=False
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 3, 0),
        (1, 3, 2, -(2**63)),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, EMBEDDINGS_SCHEMA, [])
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert top_inner_products(quantize(empty_df), quantize(empty_df)).collect() == []


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["duplicates", "nearest"],
)
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    assert_same_table(query(spark, small_tables).toArrow(), run_sql(sql, small_tables))
