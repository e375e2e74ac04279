"""Test top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm import queries
from titlemart.llm.top_k_search import BallTreeNode, BallTreeSearch, top_inner_products

_NO_LOWER_BOUND = np.iinfo(np.int64).min


def _brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


def _run_search(spark, query_vectors, vectors, k, **options):
    query_vectors = corpora.documents(
        spark, query_vectors, "query_id bigint, vector array<bigint>"
    )
    vectors = corpora.documents(spark, vectors, "vec_id bigint, vector array<bigint>")
    return top_inner_products(query_vectors, vectors, k, **options)


def test_matches_brute_force_across_shards_and_blocks_with_ties(spark, as_on_a_cluster):
    points = np.random.default_rng(0).integers(-4, 5, (4000, 4))
    points[::3] = [4, 4, -4, 3]
    vectors = list(enumerate(points.tolist()))
    result_df = _run_search(
        spark, vectors[::50], vectors, 5, shard_size=400, block_size=30
    )
    assert_same_rows(result_df, _brute_force_top_k(vectors[::50], vectors, 5))


def test_handles_duplicates_ragged_vectors_and_scores_beyond_double_precision(spark):
    vectors = [
        (1, [2**30, 1]),
        (2, [2**30, 0]),
        (3, [2**30, 3, 9]),
        (4, []),
        (5, [-1]),
        (5, [-1]),
    ]
    rows = [*vectors, (None, [1]), (6, None), (7, [1, None])]
    result_df = _run_search(spark, rows, rows, 9)
    assert_same_rows(result_df, _brute_force_top_k(vectors, vectors, 9))


def test_query_floors_components_and_drops_invalid_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [1.0, None]),
        (50, [math.nan]),
        (5, [-math.inf]),
    ]
    data_dir = corpora.write_table(
        spark, tmp_path, "embeddings", rows, "vec_id bigint, embedding array<float>"
    )
    assert_same_rows(queries.ball_tree_search(spark, data_dir), [(0, 1, 1, 127 * 256)])


def test_empty_input_returns_no_rows(spark):
    assert (
        _run_search(spark, [(1, [1])], [], 3).isEmpty()
        and _run_search(spark, [], [(1, [1])], 3).isEmpty()
    )


def test_search_prunes_and_shared_lower_bound_improves_pruning():
    rng = np.random.default_rng(1)
    points = rng.integers(-200, 200, (20, 8)).repeat(200, axis=0) + rng.integers(
        -5, 5, (4000, 8)
    )
    tree = BallTreeNode(points, np.arange(4000), leaf_size=32)
    query_ids = np.arange(0, 4000, 100)
    baseline_search = BallTreeSearch(
        points[query_ids], query_ids, np.full(40, _NO_LOWER_BOUND), 5
    )
    baseline_search.run(tree)
    bounded_search = BallTreeSearch(
        points[query_ids], query_ids, 2 * baseline_search.scores[:, 0], 5
    )
    bounded_search.run(tree)
    assert bounded_search.n_products < baseline_search.n_products < 0.3 * 40 * 4000


def test_raises_when_scores_could_overflow():
    points = np.array([[2**40]])
    with pytest.raises(OverflowError):
        BallTreeSearch(points, np.array([0]), np.array([_NO_LOWER_BOUND]), 1).run(
            BallTreeNode(points, np.array([1]))
        )
