import math
from collections import Counter

import numpy as np

from cinelake.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpus import count_rows, with_clashing_columns
from tests.llm.graphs import connected_components
from tests.support import make_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_split_cells_count_each_edge_once(spark):
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.normal(size=(12, 16)), [100, *[10] * 11], axis=0)
    matrix += 0.2 * rng.normal(size=matrix.shape)
    matrix = np.vstack([matrix, matrix[::7]])
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = connected_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    vectors = make_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)
    result = cluster_embeddings(vectors, cell_rows=30, block_rows=16)
    assert count_rows(result) == Counter(
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in roots
    )


def test_recall_for_pairs_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    n_pairs = 15_000
    cosine = 0.951
    anchors = l2_normalize(rng.normal(size=(n_pairs, 64)))
    noise = rng.normal(size=(n_pairs, 64))
    orthogonal = l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    matrix = np.vstack(
        [anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal]
    )
    result = cluster_embeddings(
        make_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)
    )
    dropped = result.filter("NOT kept").collect()
    assert all(
        (row.n_links, row.component_id) == (1, row.vec_id - n_pairs) for row in dropped
    )
    assert len(dropped) / n_pairs >= 0.99


def test_recall_for_near_duplicate_clusters_spanning_many_cells(spark):
    rng = np.random.default_rng(3)
    noise_scales = [0.1, 0.24, 0.3]
    clusters = [
        rng.normal(size=64) + scale * rng.normal(size=(800, 64))
        for scale in noise_scales
    ]
    matrix = np.vstack([*clusters, rng.normal(size=(800, 64))])
    result = cluster_embeddings(
        make_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA), cell_rows=16
    )
    actual = (
        np.array([row.n_links for row in sorted(result.collect())])
        .reshape(4, -1)
        .sum(axis=1)
    )
    exact = (
        ((l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95).sum(axis=1) - 1)
        .reshape(4, -1)
        .sum(axis=1)
    )
    assert (
        exact[:3].all() and (actual <= exact).all() and (actual >= 0.99 * exact).all()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    expected = [(n, 0, n, True) for n, _ in rows]
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (None, [1e-300, 0.0]),
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    rows += [
        (21, [0.0, 1.0]),
        (30, [0.0, 0.0, 1.0]),
        (31, [-0.0, 0.0, 1.0]),
        (32, [1.0]),
    ]
    expected += [
        (21, 0, 21, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
    ]
    result = cluster_embeddings(
        with_clashing_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA)), cell_rows=3
    )
    assert count_rows(result) == Counter(expected)
