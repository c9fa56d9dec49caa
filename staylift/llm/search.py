"""Exact top-k inner-product search by columnar branch-and-bound (after de Vries et al., 2002).

Each query block is paired with each vector shard in a task of bounded size, where vectors are stored in
dimension-major order. Scores accumulate one dimension block at a time, and a candidate is pruned once
the norm of its remaining dimensions is too small for it to beat the query's k-th best score.
"""

from __future__ import annotations

import math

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
    size,
    transform,
    when,
    xxhash64,
)

from staylift.llm.support.arrays import (
    list_offsets,
    offsets_to_run_ids,
    positions_in_runs,
)
from staylift.session import materialize
from staylift.shipping import ship_library

COMPONENTS_PER_BLOCK = 1 << 21
DIMENSION_BLOCKS = 8

_QUERY_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 2048
_SPARSE_DENSITY_THRESHOLD = 1 / 32
_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Returns null for a null vector or a null or non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. With ``exclude_self``, a query never matches its
    own id. Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns them all.

    Rows with a null id, vector or component are dropped. Shorter and empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and empty input on either
    side returns no rows. The search fails if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    (queries, n_queries, query_dims), (vectors, n_vectors, vector_dims) = (
        _filter_valid_vectors(queries),
        _filter_valid_vectors(vectors),
    )
    n_dims = max(query_dims, vector_dims, 1)
    n_shards = max(1, math.ceil(n_vectors * n_dims / components_per_block))
    n_blocks = max(
        1,
        math.ceil(n_queries * max(n_dims, k) / components_per_block),
        min(
            spark.sparkContext.defaultParallelism // n_shards,
            math.ceil(n_queries / _QUERY_BATCH_SIZE),
        ),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, n_dims, k, exclude_self)

    ship_library(spark)
    tiles = _replicate_to_tiles(queries, "block", n_blocks, "shard", n_shards).cogroup(
        _replicate_to_tiles(vectors, "shard", n_shards, "block", n_blocks)
    )
    hits = tiles.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows deduplicated by id, along with their count and maximum vector length."""
    valid = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    typed = valid.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    deduplicated = materialize(
        typed.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    count, n_dims = deduplicated.agg(F.count("*"), F.max(size("vector"))).first()
    return deduplicated, count, n_dims or 0


def _replicate_to_tiles(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
):
    """Hash-partition rows by id, replicate them for each partition of the other side, and group by tile."""
    partitioned = df.withColumn(
        partition_col, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    )
    return partitioned.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    ).groupBy("block", "shard")


def _search_tile(
    block: pa.Table, shard: pa.Table, n_dims: int, k: int, exclude_self: bool
) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _HITS_SCHEMA.empty_table()
    (query_ids, queries), (vec_ids, vectors) = _to_vertical_layout(
        block, n_dims
    ), _to_vertical_layout(shard, n_dims)
    query_norms = _suffix_norms(queries)
    vector_norms = _suffix_norms(vectors)
    exact_dtype = _select_exact_dtype(query_norms[0].max() * vector_norms[0].max())
    queries = queries.astype(exact_dtype)
    vectors = vectors.astype(exact_dtype)

    top_k = _TopKBuffer(len(query_ids), k)
    vector_start = 0
    while vector_start < len(vec_ids):
        # Start with small batches to establish a pruning threshold early.
        vector_batch = slice(
            vector_start,
            vector_start + min(max(vector_start, 2 * k), _VECTOR_BATCH_SIZE),
        )
        for query_start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            query_batch = slice(query_start, query_start + _QUERY_BATCH_SIZE)
            query_idx, vector_idx, score = _scores_above_threshold(
                queries[..., query_batch],
                query_norms[:, query_batch],
                vectors[..., vector_batch],
                vector_norms[:, vector_batch],
                top_k.bar[query_batch],
            )
            query_idx = query_idx + query_start
            vec_id = vec_ids[vector_batch][vector_idx]
            allowed = (query_ids[query_idx] != vec_id) | (not exclude_self)
            top_k.offer(query_idx[allowed], vec_id[allowed], score[allowed])
        vector_start = vector_batch.stop
    query_idx, rank = np.nonzero(top_k.scores != _NO_SCORE)
    return pa.table(
        [
            query_ids[query_idx],
            top_k.ids[query_idx, rank],
            top_k.scores[query_idx, rank],
        ],
        schema=_HITS_SCHEMA,
    )


def _to_vertical_layout(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending ids and their vectors with shape (dimension blocks, dimensions per block, rows)."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    n_blocks = min(DIMENSION_BLOCKS, n_dims)
    columns = np.zeros((n_blocks * math.ceil(n_dims / n_blocks), len(table)), np.int64)
    row_idx = offsets_to_run_ids(list_offsets(vectors))
    columns[positions_in_runs(row_idx), row_idx] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), columns.reshape(n_blocks, -1, len(table))


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute vector norms from each dimension block onward, slightly inflated so rounding never prunes a hit."""
    squares = np.square(vectors, dtype=np.float64).sum(axis=1)
    return np.sqrt(squares[::-1].cumsum(axis=0)[::-1]) * (1 + 1e-6)


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents every partial score exactly."""
    for dtype, limit in ((np.float32, 2**23), (np.float64, 2**52), (np.int64, 2**63)):
        if max_score < limit:
            return dtype
    raise OverflowError("inner products of these vectors may not fit 64 bits")


def _scores_above_threshold(
    queries: np.ndarray,
    query_norms: np.ndarray,
    vectors: np.ndarray,
    vector_norms: np.ndarray,
    threshold: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of the pairs that exceed their query's threshold.

    While many candidate pairs remain, each dimension block is one dense matrix product. After that the
    candidates are compacted into index arrays, which are pruned further with each block.
    """
    # The margin covers rounding when scores above 2^53 are compared with the floating-point bounds.
    cutoff = threshold - query_norms[0] * vector_norms[0].max() * 2.0**-50
    scores = np.zeros((queries.shape[-1], vectors.shape[-1]), queries.dtype)
    for blocks_done in range(1, len(queries) + 1):
        scores += queries[blocks_done - 1].T @ vectors[blocks_done - 1]
        if blocks_done == len(queries):
            is_candidate = scores >= cutoff[:, None]
        else:
            is_candidate = (
                scores + np.outer(query_norms[blocks_done], vector_norms[blocks_done])
                >= cutoff[:, None]
            )
        if (
            np.count_nonzero(is_candidate)
            < _SPARSE_DENSITY_THRESHOLD * is_candidate.size
        ):
            break
    query_idx, vector_idx = np.nonzero(is_candidate)
    score = scores[query_idx, vector_idx]
    for block in range(blocks_done, len(queries)):
        is_candidate = (
            score + query_norms[block, query_idx] * vector_norms[block, vector_idx]
            >= cutoff[query_idx]
        )
        query_idx = query_idx[is_candidate]
        vector_idx = vector_idx[is_candidate]
        score = score[is_candidate] + (
            queries[block][:, query_idx] * vectors[block][:, vector_idx]
        ).sum(axis=0)
    score = score.astype(np.int64)
    above_threshold = score > threshold[query_idx]
    return (
        query_idx[above_threshold],
        vector_idx[above_threshold],
        score[above_threshold],
    )


class _TopKBuffer:
    """Top k hits per query. Vectors arrive in ascending id order, so only a strictly higher score evicts a hit."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)

    @property
    def bar(self) -> np.ndarray:
        return self.scores[:, -1]

    def offer(
        self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
        vec_id = np.concatenate([self.ids[updated_queries].ravel(), vec_id])
        score = np.concatenate([self.scores[updated_queries].ravel(), score])
        order = np.lexsort((~score, query_idx))
        top_idx = order[positions_in_runs(query_idx[order]) < k].reshape(-1, k)
        self.ids[updated_queries], self.scores[updated_queries] = (
            vec_id[top_idx],
            score[top_idx],
        )
