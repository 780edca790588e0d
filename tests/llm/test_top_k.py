"""Tests that top-k search results match a brute-force reference."""

import math
from operator import mul

import numpy as np
import pytest

from tablevet.llm.top_k import (
    SortedLists,
    find_top_k_rows,
    exact_top_k,
    quantize_vector,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries, candidates, k):
    result = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


@pytest.mark.parametrize("spread", [1, 30, 10**9])
def test_multi_block_search_handles_ties_and_large_values(frame, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (300, 6)).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 150, -20))
    queries = frame(VECTORS_SCHEMA, rows[::9])
    candidates = frame(VECTORS_SCHEMA, rows)
    result_df = exact_top_k(queries, candidates, 7, query_block=20, candidate_block=100)
    assert_rows(result_df, brute_force_top_k(rows[::9], rows, 7))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(frame):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 0]), (5, [-1, -2, 9])]
    ignored_rows = [(1, [1, 2]), (2, [4]), (6, None), (7, [1, None]), (None, [5, 5])]
    vectors = with_clashing_columns(
        frame(VECTORS_SCHEMA, valid_rows + ignored_rows), "id", "row", "rank", "score"
    )
    assert_rows(
        exact_top_k(vectors, vectors, 20), brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_overflowing_scores_are_clamped_to_int64(frame):
    vectors = frame(VECTORS_SCHEMA, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    result_df = exact_top_k(vectors.where("vec_id = 1"), vectors, 2)
    assert_rows(result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))])


def test_empty_input_or_single_vector_returns_no_rows(frame):
    single_df = frame(VECTORS_SCHEMA, [(1, [1])])
    empty_df = frame(VECTORS_SCHEMA, [])
    for queries, candidates in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert_rows(exact_top_k(queries, candidates, 3), [])


def test_quantize_vector_rounds_down_and_returns_null_for_non_finite_values(frame):
    rows = [[0.5, -0.001, 0.0], [], [1.0, math.nan], [-math.inf], [None], None]
    vectors = frame("v ARRAY<FLOAT>", [(row,) for row in rows]).select(
        quantize_vector("v", 64)
    )
    assert [row[0] for row in vectors.collect()] == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_bounds_hold_at_every_depth():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-9, 9, (101, 5))
    queries = rng.integers(-9, 9, (7, 5))
    lists = SortedLists(matrix)
    scores = queries @ matrix.T
    while 2 * lists.depth < len(matrix):
        lists.advance()
        lower, upper = lists.bounds(queries, np.arange(len(matrix)))
        assert (lower <= scores).all() and (scores <= upper).all()
    assert (lower == upper).all()


def test_scan_stops_early_when_no_other_row_can_reach_top_k():
    matrix = np.random.default_rng(2).integers(-5, 5, (1000, 4))
    matrix[[17, 400]] = [90, -90, 90, 90]
    lists = SortedLists(matrix)
    assert find_top_k_rows(np.array([[1, -1, 2, 0]]), lists, 2).tolist() == [[17, 400]]
    assert 2 * lists.depth <= 750
