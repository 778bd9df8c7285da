"""Tests comparing threshold-based top-k search with brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_rows
from tillstar.llm.top_k import quantize, top_inner_products

VECTORS_SCHEMA = "score long, id array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, queries, candidates, k, **options):
    input_dfs = (make_df(spark, VECTORS_SCHEMA, rows) for rows in (queries, candidates))
    return collect_sorted_rows(top_inner_products(*input_dfs, k, **options))


@pytest.mark.parametrize(
    ("spread", "slices", "block_rows"), [(2, 3, 16), (10**8, 2, 4096)]
)
def test_results_are_exact_with_ties_duplicates_and_large_scores(
    spark, spread, slices, block_rows
):
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (120, 7))
    vectors[::3], vectors[10] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows[::5], rows, 5, slices=slices, block_rows=block_rows)
    assert actual == list(brute_force_top_k(rows[::5], rows, 5))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(-4, [3, -2, 5]), (1, [-1]), (2, []), (3, [-7, 1])]
    invalid_rows = [
        (None, [1]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
        (3, [-7, 1]),
        (3, [-8, 9]),
    ]
    assert search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 5
    ) == list(brute_force_top_k(valid_rows, valid_rows, 5))


def test_returns_empty_result_without_candidates(spark):
    assert search(spark, [(1, [1])], [], 3) == search(spark, [], [], 3) == []


def test_quantize_floors_components_and_maps_non_finite_to_null(spark):
    components = [0.5, -0.001, None, float("nan"), float("-inf"), 1e30]
    vectors_df = make_df(spark, "embedding array<float>", [(components,), (None,)])
    actual = [
        row[0] for row in vectors_df.select(quantize(F.col("embedding"))).collect()
    ]
    assert actual == [[128, -1, None, None, None, None], None]
