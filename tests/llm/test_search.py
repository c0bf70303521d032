"""Tests for top-k search against a brute-force reference implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, create_df
from tests.support import database
from tillstream.llm import queries, statements
from tillstream.llm.search import quantize, top_inner_products


def create_vectors_df(spark, rows):
    return create_df(spark, list(rows), vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int) -> Counter:
    neighbors = Counter()
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, candidates[vec_id]))
            for vec_id in candidates
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbors.update(
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )
    return neighbors


@pytest.mark.parametrize("largest", [1, 100, 10**6, 2 * 10**8])
def test_search_is_exact_across_cells_with_ties_and_large_values(spark, largest):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (1500, 40))
    matrix[::3] = matrix[0]
    candidates = dict(enumerate(matrix.tolist()))
    query_vectors = {vec_id: candidates[vec_id] for vec_id in range(0, 1500, 10)}
    result_df = top_inner_products(
        create_vectors_df(spark, query_vectors.items()),
        create_vectors_df(spark, candidates.items()),
        7,
        values_per_task=6000,
    )
    assert to_multiset(result_df) == brute_force_top_k(query_vectors, candidates, 7)


def test_pruning_preserves_top_k_in_large_shard(spark):
    matrix = np.random.default_rng(0).normal(0, 30, (8000, 100)).astype(int)
    candidates = dict(enumerate(matrix.tolist()))
    query_vectors = {vec_id: candidates[vec_id] for vec_id in range(20)}
    result_df = top_inner_products(
        create_vectors_df(spark, query_vectors.items()),
        create_vectors_df(spark, candidates.items()),
        5,
    )
    assert to_multiset(result_df) == brute_force_top_k(query_vectors, candidates, 5)


def test_search_handles_duplicate_invalid_and_empty_input(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, -1, 9], 5: [0, 0]}
    ignored_rows = [
        (1, [1, 2]),
        (2, [4]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
    ]
    vectors_df = create_vectors_df(spark, [*valid_vectors.items(), *ignored_rows])
    assert to_multiset(
        top_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 9)
    empty_df = create_vectors_df(spark, [])
    assert top_inner_products(empty_df, vectors_df, 1).count() == 0
    assert top_inner_products(vectors_df, empty_df, 1).count() == 0


def test_quantize_rounds_down_and_nulls_invalid_components(spark):
    values = [-0.001, 0.5, None, float("nan"), float("-inf"), 3e38]
    embeddings_df = create_df(spark, [(values,)], embedding=pa.list_(pa.float32()))
    assert embeddings_df.select(quantize("embedding", 256)).first()[0] == [
        -1,
        128,
        *[None] * 4,
    ]


def test_nearest_embeddings_matches_reference_sql(spark, sample):
    expected = Counter(database(sample).sql(statements.NEAREST_EMBEDDINGS).fetchall())
    assert (
        expected
        and to_multiset(queries.nearest_embeddings(spark, str(sample))) == expected
    )
