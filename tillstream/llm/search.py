"""Exact top-k inner product search, using branch and bound over a columnar layout.

Query blocks are paired with candidate shards in a grid, so neither side has to fit into a task or
a broadcast. Each cell stores its candidates by dimension and accumulates scores one block of
dimensions at a time. The remaining dimensions contribute at most the product of the residual norms
(Cauchy-Schwarz), so pairs that cannot beat the query's k-th best score are pruned (de Vries et
al., "Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.primitives.keyed import top_n_per_key
from tillstream.session import materialize_as_table

_DIMENSIONS_PER_BLOCK = 16
_QUERIES_PER_TILE = 128
_CANDIDATES_PER_TILE = 2048
# Below this fraction of unpruned pairs, sparse scoring is cheaper than a dense matrix product.
_SPARSE_DENSITY_THRESHOLD = 1 / 32
_MAX_SQUARED_NORM = 2.0**61


def quantize(vector: Column | str, scale: int) -> Column:
    """Map components to ``floor(scale * x)``. NULL, non-finite and out-of-range ones become NULL."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


class _Columns(NamedTuple):
    """Vectors as (block, dimension, vector), with residual norms after each block, rounded up."""

    blocks: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, dtype: type) -> "_Columns":
        blocks = vectors.T.reshape(-1, _DIMENSIONS_PER_BLOCK, len(vectors))
        block_sq_norms = (blocks * blocks).sum(axis=1)
        residual_sq_norms = block_sq_norms.sum(axis=0) - block_sq_norms.cumsum(axis=0)
        residual_norms = np.floor(np.sqrt(residual_sq_norms)) + (residual_sq_norms > 0)
        return cls(np.ascontiguousarray(blocks, dtype), residual_norms.astype(dtype))

    def part(self, start: int, stop: int) -> "_Columns":
        return _Columns(self.blocks[..., start:stop], self.remaining[..., start:stop])


def _find_pairs_above_threshold(
    queries: _Columns, tile: _Columns, thresholds: np.ndarray
) -> list[np.ndarray]:
    """Return query indices, candidate indices and scores of pairs above their query's threshold."""
    block_iter = zip(queries.blocks, queries.remaining, tile.blocks, tile.remaining)
    columns = np.arange(tile.remaining.shape[1])
    scores = np.zeros((len(thresholds), len(columns)), thresholds.dtype)
    for query_block, query_residuals, tile_block, tile_residuals in block_iter:
        scores += query_block.T @ tile_block[:, columns]
        is_active = (
            scores + np.outer(query_residuals, tile_residuals[columns])
            > thresholds[:, None]
        )
        if not (column_mask := is_active.any(axis=0)).all():
            columns = columns[column_mask]
            scores = scores[:, column_mask]
            is_active = is_active[:, column_mask]
        if np.count_nonzero(is_active) <= _SPARSE_DENSITY_THRESHOLD * len(
            thresholds
        ) * len(tile_residuals):
            break

    rows, positions = np.nonzero(is_active)
    columns = columns[positions]
    scores = scores[rows, positions]
    for query_block, query_residuals, tile_block, tile_residuals in block_iter:
        scores += (query_block[:, rows] * tile_block[:, columns]).sum(axis=0)
        is_active = (
            scores + query_residuals[rows] * tile_residuals[columns] > thresholds[rows]
        )
        rows = rows[is_active]
        columns = columns[is_active]
        scores = scores[is_active]
    return [rows, columns, scores]


def _find_top_k(queries: _Columns, candidates: _Columns, k: int) -> list[np.ndarray]:
    """Return query indices, candidate indices and scores of each query's top ``k`` matches.

    Ties are broken by the lower candidate index.
    """
    thresholds = np.full(
        queries.remaining.shape[1], -2 * _MAX_SQUARED_NORM, queries.blocks.dtype
    )
    top_k = [np.empty(0, np.int64), np.empty(0, np.int64), thresholds[:0]]
    start = 0
    while start < candidates.remaining.shape[1]:
        # Start with small tiles to establish pruning thresholds cheaply.
        stop = start + min(max(start, 4 * k), _CANDIDATES_PER_TILE)
        matches = _find_pairs_above_threshold(
            queries, candidates.part(start, stop), thresholds
        )
        matches[1] += start
        rows, columns, scores = map(np.concatenate, zip(top_k, matches))
        order = np.lexsort((columns, -scores, rows))
        ranks = arrays.positions_in_runs(rows[order])
        top_k = [values[order[ranks < k]] for values in (rows, columns, scores)]
        kth_indices = order[ranks == k - 1]
        thresholds[rows[kth_indices]], start = scores[kth_indices], stop
    return top_k


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    values, bounds = arrays.flatten_lists(table["vector"].combine_chunks())
    matrix = np.zeros((len(table), num_dims), np.int64)
    matrix[np.arange(num_dims) < np.diff(bounds)[:, None]] = values
    return matrix


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, num_dims: int
) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(candidates):
        return pa.table([np.empty(0, np.int64)] * 3, column_names)
    candidates = candidates.sort_by("vec_id")
    matrices = _to_matrix(queries, num_dims), _to_matrix(candidates, num_dims)

    # Use the fastest dtype that keeps sums and bounds exact, and put high-magnitude dimensions first.
    max_sq_norm = max(
        np.einsum("ij,ij->i", matrix, matrix).max() for matrix in matrices
    )
    dtype = (
        np.float32
        if max_sq_norm < 2**22
        else np.float64 if max_sq_norm < 2**51 else np.int64
    )
    dim_order = np.argsort(
        -math.prod(np.abs(matrix).mean(axis=0) for matrix in matrices)
    )
    query_vectors, candidate_vectors = (
        _Columns.of(matrix[:, dim_order], dtype) for matrix in matrices
    )

    results = []
    for start in range(0, len(queries), _QUERIES_PER_TILE):
        rows, columns, scores = _find_top_k(
            query_vectors.part(start, start + _QUERIES_PER_TILE), candidate_vectors, k
        )
        ids = [queries["vec_id"].take(rows + start), candidates["vec_id"].take(columns)]
        results.append(pa.table([*ids, scores.astype(np.int64)], column_names))
    return pa.concat_tables(results)


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, with their count and maximum dimensionality."""
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = materialize_as_table(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .filter(F.isnotnull("vec_id") & (sq_norm < _MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return (
        valid_vectors,
        *valid_vectors.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first(),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    values_per_task: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Each task holds
    about ``values_per_task`` components from each side. Ties are broken by the smaller id, and all
    candidates are returned if there are fewer than ``k``. Shorter vectors are zero-padded. For
    duplicate ids, the minimum vector is kept. A row is dropped if its id, vector or any component
    is NULL, or if its squared norm is at least 2^61, beyond which scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, query_count, query_dims = _prepare_vectors(queries)
    candidates, candidate_count, num_dims = _prepare_vectors(candidates)
    num_dims = (
        math.ceil(max(1, num_dims, query_dims) / _DIMENSIONS_PER_BLOCK)
        * _DIMENSIONS_PER_BLOCK
    )

    # Large shards prune best, so use spare cores for more query blocks rather than more shards.
    num_shards = max(1, math.ceil(candidate_count * num_dims / values_per_task))
    cores_per_shard = queries.sparkSession.sparkContext.defaultParallelism // num_shards
    num_blocks = max(1, math.ceil(query_count * num_dims / values_per_task))
    num_blocks = max(num_blocks, min(cores_per_shard, query_count // _QUERIES_PER_TILE))

    def group_by_cell(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            vectors.withColumn(bucket_col, F.pmod(F.hash("vec_id"), F.lit(num_buckets)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .groupBy("block", "shard")
        )

    def search(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        return _search_cell(cell_queries, cell_candidates, k + exclude_self, num_dims)

    matches = (
        group_by_cell(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_cell(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    if exclude_self:
        matches = matches.filter("query_id != vec_id")
    ranked = top_n_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
