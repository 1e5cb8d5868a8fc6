"""Exact maximum inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are each partitioned into blocks that fit in a task, and every query block is paired
with every candidate block. A task sorts its candidates once per dimension and scans each list in the direction
given by the sign of the query's component. It stops once the upper bound on unseen scores is too low to enter
the top k. This prunes most of the work for vectors with a few dominant dimensions, but little for vectors
with evenly distributed components.
"""

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import add_package_to_worker_path
from skyledger.scratch import materialize
from skyledger.session import shuffle_partitions

BLOCK_VALUES = 2_000_000

_QUERY_BATCH_SIZE = 64
_NO_SCORE = -np.iinfo(np.int64).max
_MATCHES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_row", "query_id", "vec_id", "score")]
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize a vector to the integers ``floor(scale * x)``, or return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates with the
    query's own id are excluded, and ties are broken by the smaller id. Rows with a null id, vector or component
    are dropped. Shorter vectors are zero-padded. Duplicate rows are treated as separate queries or
    candidates. Raises an error if scores could overflow 64 bits.
    """
    spark = candidates.sparkSession
    add_package_to_worker_path(spark)
    queries, candidates = _with_row_ids(queries), _with_row_ids(candidates)
    (n_queries, query_width), (n_candidates, width) = [
        rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        for rows in (queries, candidates)
    ]
    width = max(width or 1, query_width or 1)
    # Keep about one block pair per shuffle partition even for small inputs.
    min_blocks = ceil(sqrt(shuffle_partitions(spark)))
    n_query_blocks = max(min_blocks, ceil(n_queries * max(width, k) / block_values))
    n_candidate_blocks = max(min_blocks, ceil(n_candidates * width / block_values))

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.hash("row"), n_blocks)

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    query_blocks = queries.withColumn(
        "query_block", hash_to_block(n_query_blocks)
    ).withColumn("block", explode_blocks(n_candidate_blocks))
    candidate_blocks = candidates.withColumn(
        "query_block", explode_blocks(n_query_blocks)
    ).withColumn("block", hash_to_block(n_candidate_blocks))
    rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        query_blocks.groupBy("query_block", "block")
        .cogroup(candidate_blocks.groupBy("query_block", "block"))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k, width),
            ", ".join(f"{n} long" for n in _MATCHES_SCHEMA.names),
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


class SortedLists:
    """A per-dimension sorted index over vectors, which must be in ascending id order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._rising = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rising, axis=0)
        self.scored = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and indices of each query's top ``k`` vectors, in descending score order.

        The queries scan the lists as a batch, doubling the depth each iteration, and each terminates independently.
        """
        scores = np.full((len(ids), k), _NO_SCORE)
        top_indices = np.zeros((len(ids), k), np.int64)
        unseen = np.ones(len(self._ids), bool)
        active = np.arange(len(ids))
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            next_depth = min(2 * depth + 1, len(self._ids))
            scanned = np.zeros_like(unseen)
            scanned[
                self._rising[::-1][depth:next_depth, (weights >= 0).any(axis=0)]
            ] = True
            scanned[self._rising[depth:next_depth, (weights < 0).any(axis=0)]] = True
            new_indices = np.flatnonzero(scanned & unseen)
            unseen[new_indices], depth = False, next_depth

            products = (weights @ self._vectors[new_indices].T).astype(np.int64)
            products[ids[active, None] == self._ids[new_indices]] = _NO_SCORE
            self.scored += products.size
            scores[active], top_indices[active] = _merge_top_k(
                scores[active], top_indices[active], products, new_indices
            )

            threshold = (
                weights.clip(min=0) @ self._values[-next_depth]
                + weights.clip(max=0) @ self._values[next_depth - 1]
            )
            # An unseen vector that ties with the k-th score could still win the tie-break on id.
            active = active[scores[active, -1] <= threshold]
        return scores, top_indices


def _merge_top_k(
    scores: np.ndarray,
    indices: np.ndarray,
    products: np.ndarray,
    new_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the inner products for the vectors at ``new_indices`` into each query's running top k."""
    n_queries, k = scores.shape
    kth_score = scores[:, -1:]
    query_idx, column_idx = np.nonzero(
        (products > kth_score)
        | ((products == kth_score) & (new_indices < indices[:, -1:]))
    )
    scores = np.append(scores, products[query_idx, column_idx])
    indices = np.append(indices, new_indices[column_idx])
    query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx)
    order = np.lexsort((indices, -scores, query_idx))
    top_k = order[
        np.searchsorted(query_idx[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return scores[top_k], indices[top_k]


def _with_row_ids(rows: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vector = F.col("vector").cast("array<long>")
    numbered = rows.select(
        F.col("vec_id").cast("long"),
        vector,
        F.monotonically_increasing_id().alias("row"),
    )
    return materialize(numbered.where(is_valid))


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    query_vectors, vectors = map(
        partial(_to_matrix, width=width), (queries["vector"], candidates["vector"])
    )
    score_bound = (
        np.abs(query_vectors, dtype=float).sum(axis=1).max()
        * np.abs(vectors, dtype=float).max()
    )
    if score_bound >= 2.0**63:
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    if score_bound < 2.0**52:
        # float64 is exact in this range, and its matrix multiplication is much faster.
        query_vectors, vectors = query_vectors.astype(float), vectors.astype(float)

    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    sorted_lists = SortedLists(ids, vectors)
    batches = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE)
    ]
    scores, top_indices = map(
        np.vstack,
        zip(
            *[
                sorted_lists.search(query_ids[batch], query_vectors[batch], k)
                for batch in batches
            ]
        ),
    )
    query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
    columns = [
        queries["row"].to_numpy()[query_idx],
        query_ids[query_idx],
        ids[top_indices[query_idx, rank_idx]],
        scores[query_idx, rank_idx],
    ]
    return pa.table(columns, schema=_MATCHES_SCHEMA)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
