"""Exact top-k vector search using columnar branch and bound (de Vries, Mamoulis, Nes and Kersten, 2002).

Queries are hash-partitioned into blocks and the corpus into slabs. Each task handles one tile, streaming one slab
against one block. It stores candidates with one row per dimension and accumulates their scores a few dimensions at a
time. The remaining dimensions contribute at most the product of the two vectors' remaining norms, so a candidate that
cannot reach a query's k-th best score is pruned, and the rest are compacted before the next step.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size
from pyspark.sql.types import IntegralType

from hearthmap.llm.tasks import map_batches
from hearthmap.operators.ranking import get_top_n_rows
from hearthmap.sources.scratch import materialise

# Vector components per task: the maximum held in memory for queries, and the approximate number streamed for candidates.
COMPONENTS_PER_BLOCK = 4 << 20
COMPONENTS_PER_SLAB = 32 << 20

_DIMENSIONS_PER_STEP = 16
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 4096

# Once less than this fraction of a tile's pairs remains, scoring individual pairs is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 1 / 32

# Tolerance for floating-point rounding in the bounds, as a fraction of the largest possible score.
_ROUNDING_TOLERANCE = 1e-9


def find_top_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    exclude_self: bool = True,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows (all if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the ``"inner_product"``, or
    the negative squared distance for ``"euclidean"``. Ties are broken by the smaller id, and ``exclude_self`` excludes
    the row with the query's own id. Integer vectors get exact 64-bit scores, clamped to the int64 range.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Shorter vectors are treated as zero-padded.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric 'inner_product' or 'euclidean'"
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, corpus = (_prepare_vectors(df, numeric_type) for df in (queries, corpus))
    if metric == "euclidean":
        # Add the squared norms as two extra dimensions, so the inner product becomes 2 q.x - q.q - x.x.
        squared_norm_sql = (
            f"aggregate(vector, {numeric_type}(0), (total, x) -> total + x * x)"
        )
        queries = queries.withColumn(
            "vector",
            expr(f"array(1, {squared_norm_sql}) || transform(vector, x -> 2 * x)"),
        )
        corpus = corpus.withColumn(
            "vector", expr(f"array(-{squared_norm_sql}, -1) || vector")
        )

    num_blocks = _count_partitions(queries, components_per_block)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_slabs = max(
        _count_partitions(corpus, COMPONENTS_PER_SLAB),
        math.ceil(parallelism / num_blocks),
    )
    replicated_queries = queries.selectExpr(
        "*",
        "true AS is_query",
        f"pmod(hash(id), {num_blocks}) AS block",
        f"explode(sequence(0, {num_slabs - 1})) AS slab",
    )
    replicated_corpus = corpus.selectExpr(
        "*",
        "false AS is_query",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
        f"pmod(hash(id), {num_slabs}) AS slab",
    )
    tiles = (
        replicated_queries.union(replicated_corpus)
        .repartitionById(num_blocks * num_slabs, col("block") * num_slabs + col("slab"))
        .sortWithinPartitions(desc("is_query"))
    )
    schema = f"query_id bigint, vec_id bigint, score {numeric_type}"
    tile_matches = map_batches(
        tiles, lambda batches: _search_tile(batches, k, exclude_self), schema
    )
    ranked = get_top_n_rows(
        tile_matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def prune_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs whose inner product may reach the query's threshold.

    Both matrices have one row per dimension and one column per vector.
    """
    dim_slices = [
        slice(start, start + _DIMENSIONS_PER_STEP)
        for start in range(0, len(queries), _DIMENSIONS_PER_STEP)
    ]
    query_norms = _suffix_norms(queries)
    candidate_norms = _suffix_norms(candidates)
    thresholds = (
        thresholds - _ROUNDING_TOLERANCE * query_norms[0] * candidate_norms[0].max()
    )

    active_idx = np.arange(candidates.shape[1])
    partial_scores = np.zeros((queries.shape[1], len(active_idx)))
    for step, dims in enumerate(dim_slices, 1):
        partial_scores += queries[dims].T @ candidates[dims][:, active_idx]
        pair_mask = (
            partial_scores
            + np.outer(query_norms[step], candidate_norms[step, active_idx])
            >= thresholds[:, None]
        )
        if (
            step == len(dim_slices)
            or np.count_nonzero(pair_mask) <= _SPARSE_THRESHOLD * pair_mask.size
        ):
            break
        if not (candidate_mask := pair_mask.any(axis=0)).all():
            active_idx = active_idx[candidate_mask]
            partial_scores = partial_scores[:, candidate_mask]

    query_idx, column_idx = np.nonzero(pair_mask)
    candidate_idx = active_idx[column_idx]
    partial_scores = partial_scores[query_idx, column_idx]
    for step, dims in enumerate(dim_slices[step:], step + 1):
        partial_scores += np.einsum(
            "dp,dp->p", queries[dims][:, query_idx], candidates[dims][:, candidate_idx]
        )
        pair_mask = (
            partial_scores
            + query_norms[step, query_idx] * candidate_norms[step, candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[pair_mask]
        candidate_idx = candidate_idx[pair_mask]
        partial_scores = partial_scores[pair_mask]
    return query_idx, candidate_idx


class _TopKAccumulator:
    """Tracks the running top-k candidates for a batch of queries."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._exclude_self = exclude_self
        self._to_beat = np.full(len(ids), -np.inf)
        self._best = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, vectors.dtype),
        )

    def offer(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        dim_order: np.ndarray,
        columns: np.ndarray,
    ) -> None:
        """Merge a batch of candidates into the top k. ``columns`` is ``vectors`` transposed, with rows in ``dim_order``."""
        query_vectors = np.pad(
            self._vectors, [(0, 0), (0, max(len(columns) - self._vectors.shape[1], 0))]
        )[:, : len(columns)]
        query_idx, candidate_idx = prune_candidate_pairs(
            query_vectors.T[dim_order].astype(float), columns, self._to_beat
        )
        if self._exclude_self:
            not_self = self._ids[query_idx] != ids[candidate_idx]
            query_idx, candidate_idx = query_idx[not_self], candidate_idx[not_self]
        if not len(query_idx):
            return
        chunks = [
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(query_idx), _PAIR_BATCH_SIZE)
        ]
        scores = np.concatenate(
            [
                _exact_inner_products(
                    query_vectors[query_idx[chunk]], vectors[candidate_idx[chunk]]
                )
                for chunk in chunks
            ]
        )
        query_idx, match_ids, scores = map(
            np.concatenate, zip(self._best, (query_idx, ids[candidate_idx], scores))
        )
        order = np.lexsort((match_ids, -scores, query_idx))
        ranks = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        top_k_idx = order[ranks < self._k]
        kth_idx = order[ranks == self._k - 1]
        self._best = query_idx[top_k_idx], match_ids[top_k_idx], scores[top_k_idx]
        self._to_beat[query_idx[kth_idx]] = scores[kth_idx]

    def result(self) -> dict:
        query_idx, match_ids, scores = self._best
        return {"query_id": self._ids[query_idx], "vec_id": match_ids, "score": scores}


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS id", f"cast(embedding AS array<{numeric_type}>) AS vector"
    )
    vectors = vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return materialise(
        get_top_n_rows(vectors, ["id"], [desc("vector")], 1, "copy").drop("copy"),
        "vectors",
    )


def _count_partitions(vectors: DataFrame, components_per_partition: int) -> int:
    (total_components,) = vectors.agg(
        F.sum(size("vector") + _DIMENSIONS_PER_STEP)
    ).first()
    return math.ceil((total_components or 1) / components_per_partition)


def _search_tile(
    batches: Iterator[pa.RecordBatch], k: int, exclude_self: bool
) -> Iterator[dict]:
    accumulators = []
    batch_size = min(4 * k, _CANDIDATE_BATCH_SIZE)
    for batch in batches:
        candidate_start = batch["is_query"].true_count
        for start in range(0, candidate_start, _QUERY_BATCH_SIZE):
            accumulators.append(
                _TopKAccumulator(
                    *_to_ids_and_matrix(
                        batch[start : min(start + _QUERY_BATCH_SIZE, candidate_start)]
                    ),
                    k,
                    exclude_self,
                )
            )
        while accumulators and candidate_start < len(batch):
            ids, vectors = _to_ids_and_matrix(
                batch[candidate_start : candidate_start + batch_size]
            )
            # Order dimensions by descending sum of squares so that the bounds tighten as early as possible.
            columns = vectors.T.astype(float)
            dim_order = np.argsort(-np.square(columns).sum(axis=1))
            columns = np.ascontiguousarray(columns[dim_order])
            for accumulator in accumulators:
                accumulator.offer(ids, vectors, dim_order, columns)
            # Nothing can be pruned until there are score thresholds, so start with small batches and ramp up.
            candidate_start = candidate_start + batch_size
            batch_size = min(2 * batch_size, _CANDIDATE_BATCH_SIZE)
    return (accumulator.result() for accumulator in accumulators)


def _to_ids_and_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lengths = batch["vector"].value_lengths().to_numpy()
    values = batch["vector"].flatten().to_numpy()
    vectors = np.zeros((len(batch), max(lengths.max(), 1)), values.dtype)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    return batch["id"].to_numpy().copy(), vectors


def _suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Return a matrix whose row s holds each vector's norm over the dimensions remaining after s steps."""
    squared_norms = np.add.reduceat(
        np.square(columns), np.arange(0, len(columns), _DIMENSIONS_PER_STEP)
    )
    return np.sqrt(
        np.pad(np.cumsum(squared_norms[::-1], axis=0)[::-1], [(0, 1), (0, 0)])
    )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    int64_max = np.iinfo(np.int64).max
    if left.dtype.kind == "i":
        max_abs_values = [
            max(int(matrix.max()), -int(matrix.min())) for matrix in (left, right)
        ]
        if math.prod(max_abs_values) * left.shape[1] > int64_max:
            return (
                (left.astype(object) * right.astype(object))
                .sum(axis=1)
                .clip(-int64_max, int64_max)
                .astype(np.int64)
            )
    return np.einsum("pd,pd->p", left, right)
