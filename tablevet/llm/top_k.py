"""Exact top-k search by inner product, using no-random-access (NRA) aggregation.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Each dimension
of a candidate block is a sorted list. The lists are scanned inward from both ends, since query
weights can be positive or negative. Unread values lie between the two cursors, which gives every
score a lower and an upper bound. A query terminates once no candidate outside the top k has an
upper bound reaching the k-th best lower bound. Only then are the exact top-k scores computed.

Queries and candidates are both split into blocks of bounded size, so neither side is broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tablevet.functions.fields import resolve_field
from tablevet.sources.workspace import materialise_parquet

_QUERY_BATCH_SIZE = 32
_INT64_INFO = np.iinfo(np.int64)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding its own id.

    Vectors are integer arrays (see ``quantize_vector``), and shorter ones are zero-padded. Rows
    with a null id, vector or component are dropped, and duplicate ids keep only the
    lexicographically smallest vector. Ties go to the smaller id. A score that overflows 64 bits is
    ranked exactly within its block but clamped in the output. Other columns are ignored, and the
    result is empty if either input is empty.

    Returns:
        ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    query_df = _prepare_vectors(queries, id_column, vector_column)
    candidate_df = _prepare_vectors(candidates, id_column, vector_column)
    grid_rows = _blocks(query_df, query_block)
    grid_columns = _blocks(candidate_df, candidate_block)
    query_groups = _replicate_to_grid(
        query_df, "row", grid_rows, "column", grid_columns
    ).groupBy("row", "column")
    candidate_groups = _replicate_to_grid(
        candidate_df, "column", grid_columns, "row", grid_rows
    ).groupBy("row", "column")
    scores_df = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_cell(left, right, k),
        "query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class SortedLists:
    """The sorted columns of a matrix, scanned inward from both ends.

    Attributes:
        state: per row, the values read so far (0 if unread), followed by a mask with 1 for unread.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self._rows = np.argsort(matrix, axis=0)
        self._values = np.take_along_axis(matrix, self._rows, axis=0)
        self.state = np.hstack([np.zeros_like(matrix), np.ones_like(matrix)])
        self.depth = 0

    def advance(self) -> None:
        """Advance both cursors, reading the outer three quarters of each list's unread values."""
        n_rows, n_dims = self._values.shape
        step = math.ceil((n_rows - 2 * self.depth) * 3 / 8)
        dims = np.arange(n_dims)
        for start in (self.depth, n_rows - self.depth - step):
            rows = self._rows[start : start + step]
            self.state[rows, dims] = self._values[start : start + step]
            self.state[rows, n_dims + dims] = 0
        self.depth += step

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query with each row."""
        cursor_products = (
            queries * self._values[self.depth - 1],
            queries * self._values[-self.depth],
        )
        state = (self.state if len(rows) == len(self.state) else self.state[rows]).T
        return (
            np.hstack([queries, np.minimum(*cursor_products)]) @ state,
            np.hstack([queries, np.maximum(*cursor_products)]) @ state,
        )


def find_top_k_rows(
    queries: np.ndarray, sorted_lists: SortedLists, k: int
) -> np.ndarray:
    """Return each query's top ``k`` row indices, unordered. Ties go to the lower index."""
    n_rows = len(sorted_lists.state)
    # Scale scores by the row count so that adding a position-based term breaks all ties.
    scaled_queries = queries * n_rows
    tiebreaker = np.arange(n_rows)[::-1].astype(queries.dtype)
    top_rows = np.empty((len(queries), k), np.int64)

    def prune_candidates(
        query_indices: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lower, upper = sorted_lists.bounds(scaled_queries[query_indices], rows)
        lower += tiebreaker[rows]
        upper += tiebreaker[rows]
        lower.partition(-k, axis=1)
        can_qualify = upper >= lower[:, [-k]]
        done = np.count_nonzero(can_qualify, axis=1) == k
        top_rows[query_indices[done]] = rows[np.nonzero(can_qualify[done])[1]].reshape(
            -1, k
        )
        if not done.all():
            yield query_indices[~done], rows[can_qualify[~done].any(axis=0)]

    query_batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERY_BATCH_SIZE)
    )
    searches = [(query_indices, np.arange(n_rows)) for query_indices in query_batches]
    while searches:
        sorted_lists.advance()
        searches = [
            remaining for search in searches for remaining in prune_candidates(*search)
        ]
    return top_rows


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors_df = df.selectExpr(
        f"bigint({resolve_field(df, id_column).sql}) AS id",
        f"CAST({resolve_field(df, vector_column).sql} AS ARRAY<BIGINT>) AS vector",
    )
    valid_df = vectors_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return materialise_parquet(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _blocks(vectors_df: DataFrame, block_size: int) -> int:
    return max(1, math.ceil(vectors_df.count() / block_size))


def _replicate_to_grid(
    vectors_df: DataFrame,
    block_column: str,
    n_blocks: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    return vectors_df.select(
        "id",
        "vector",
        pmod(F.hash("id"), n_blocks).alias(block_column),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_column),
    )


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    candidates = candidates.sort_by("id")
    query_matrix, candidate_matrix = _to_aligned_matrices(queries, candidates)
    # Fetch k + 1 rows, since a query may match itself.
    top_rows = find_top_k_rows(
        query_matrix, SortedLists(candidate_matrix), min(k + 1, len(candidate_matrix))
    )
    scores = np.array(
        [
            candidate_matrix[rows] @ query
            for query, rows in zip(query_matrix, top_rows, strict=True)
        ]
    )
    vec_ids = candidates["id"].to_numpy()[top_rows]
    query_ids = np.broadcast_to(queries["id"].to_numpy()[:, None], vec_ids.shape)
    not_self = vec_ids != query_ids
    scores = scores[not_self].clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    return pa.table(
        {"query_id": query_ids[not_self], "vec_id": vec_ids[not_self], "score": scores}
    )


def _to_aligned_matrices(queries: pa.Table, candidates: pa.Table) -> list[np.ndarray]:
    """Zero-pad both sides to equal width, as float64 if all bounds stay exact, else Python ints."""
    vectors = pa.concat_arrays(
        [*queries["vector"].chunks, *candidates["vector"].chunks]
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    fits_float64 = (max_abs**2 * matrix.shape[1] + 1) * len(candidates) < 2**53
    return np.split(
        matrix.astype(np.float64 if fits_float64 else object), [len(queries)]
    )
