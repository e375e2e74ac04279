"""Exact maximum inner product search using branch and bound on per-shard ball trees (Ram and Gray, 2012).

Vectors are partitioned into shards and queries into blocks, both of bounded size, and each task searches one
(block, shard) pair. Shards are processed in rounds of increasing size. Each query carries its k-th best score from
earlier rounds as a lower bound, which later shards use to prune the search and discard lower-scoring candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from titlemart.functions import ColumnOrName
from titlemart.llm.frames import stored
from titlemart.operators.ordering import first_k_per_group
from titlemart.session import get_shuffle_partitions

_NO_SCORE = np.iinfo(np.int64).min
_LEAF_SIZE = 256
_ROUND_GROWTH_FACTOR = 8
# Widen bounds by this relative tolerance so that rounding errors can't prune a vector tied with the k-th result.
_BOUND_TOLERANCE = 1e-9


def quantize(embedding: ColumnOrName, scale: int) -> Column:
    """Quantize components to ``floor(scale * x)``. Return null for a null vector or any null or non-finite value."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 16_384,
    block_size: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top k inner products, or all if there are fewer.

    The inputs are (query_id, vector) and (vec_id, vector), with integer components. Ties are broken by ascending id,
    and a query never matches a vector with the same id. Rows with a null id, vector or component are dropped, and
    shorter vectors are zero-padded. Neither queries nor vectors are deduplicated. Empty input produces an empty
    result. The job fails if vector norms are large enough that a score could overflow int64. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("Ask for one result at least")
    queries, n_blocks = _partition_vectors(queries, "query_id", "block", block_size)
    vectors, n_shards = _partition_vectors(vectors, "vec_id", "shard", shard_size)

    top_k = None
    for first, last in _iter_search_rounds(n_shards):
        round_queries = _with_score_lower_bound(queries, top_k, k).withColumn(
            "shard", explode(sequence(lit(first), lit(last)))
        )
        round_vectors = vectors.where(col("shard").between(first, last))
        round_vectors = round_vectors.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        cogrouped = _group_by_task(round_queries).cogroup(_group_by_task(round_vectors))
        round_results = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "row bigint, query_id bigint, vec_id bigint, score bigint",
        )
        candidates = (
            round_results
            if top_k is None
            else round_results.unionByName(top_k.drop("rank"))
        )
        top_k = stored(
            first_k_per_group(candidates, ["row"], [desc("score"), "vec_id"], k, "rank")
        )
    return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _partition_vectors(
    df: DataFrame, id_column: str, partition_column: str, target_size: int
) -> tuple[DataFrame, int]:
    """Hash valid rows by a generated row id into partitions of about ``target_size`` rows.

    Return the rows and the partition count.
    """
    typed_df = df.selectExpr(
        f"bigint({id_column}) AS {id_column}", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.where(isnotnull(id_column) & forall("vector", isnotnull))
    indexed_df = stored(valid_df.withColumn("row", monotonically_increasing_id()))
    n_partitions = max(1, math.ceil(indexed_df.count() / target_size))
    return (
        indexed_df.withColumn(
            partition_column, pmod(xxhash64("row"), n_partitions).cast("int")
        ),
        n_partitions,
    )


def _iter_search_rounds(n_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive (first, last) shard range of each search round."""
    start, stop = 0, 1
    while start < n_shards:
        yield start, min(stop, n_shards) - 1
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR


def _with_score_lower_bound(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's current k-th best score as ``floor``, or null if it has fewer than k results."""
    if top_k is None:
        return queries.withColumn("floor", lit(None).cast("bigint"))
    return queries.join(
        top_k.where(col("rank") == k).selectExpr("row", "score AS floor"), "row", "left"
    )


def _group_by_task(df: DataFrame) -> GroupedData:
    """Group by (block, shard). An explicit partition count stops Spark from coalescing small, CPU-heavy partitions."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "block", "shard"
    ).groupBy("block", "shard")


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    points = _to_matrix(
        pa.chunked_array(
            block["vector"].chunks + shard["vector"].chunks, pa.list_(pa.int64())
        )
    )
    lower_bounds = block["floor"].fill_null(_NO_SCORE).to_numpy()
    search = BallTreeSearch(
        points[: len(block)], block["query_id"].to_numpy(), lower_bounds, k
    )
    if len(block) and len(shard):
        search.run(BallTreeNode(points[len(block) :], shard["vec_id"].to_numpy()))
    query_idx, rank_idx = np.nonzero(search.scores > _NO_SCORE)
    matches = {
        "vec_id": search.ids[query_idx, rank_idx],
        "score": search.scores[query_idx, rank_idx],
    }
    return pa.table(
        {
            "row": block["row"].take(query_idx),
            "query_id": block["query_id"].take(query_idx),
            **matches,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class BallTreeNode:
    """A ball tree node. Internal nodes split at the median along the axis between two distant pivot points."""

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, leaf_size: int = _LEAF_SIZE
    ) -> None:
        self.centre = points.mean(axis=0)
        centred = points - self.centre
        distances = np.linalg.norm(centred, axis=1)
        self.reach = distances.max() + np.linalg.norm(self.centre)
        self.radius = distances.max() + _BOUND_TOLERANCE * self.reach
        self.children: list[BallTreeNode] = []
        if len(points) <= leaf_size:
            self.points, self.ids = points, ids
        else:
            pivot_a = centred[distances.argmax()]
            pivot_b = centred[np.linalg.norm(centred - pivot_a, axis=1).argmax()]
            halves = np.array_split(np.argsort(centred @ (pivot_a - pivot_b)), 2)
            self.children = [
                BallTreeNode(points[half], ids[half], leaf_size) for half in halves
            ]


class BallTreeSearch:
    """Batched ball tree search that tracks the top-k ``scores`` and ``ids`` for each query in a block."""

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        lower_bounds: np.ndarray,
        k: int,
    ) -> None:
        self._queries = queries
        self._norms = np.linalg.norm(queries, axis=1)
        self._own_ids = query_ids
        self._floors = lower_bounds.copy()
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_products = 0

    def run(self, tree: BallTreeNode) -> None:
        """Find each query's top k vectors in the tree, excluding scores below its lower bound."""
        if self._norms.max() * tree.reach >= 2**63:
            raise OverflowError(
                "These vectors are too long for their inner products to fit 64 bits"
            )
        self._visit(tree, np.arange(len(self._queries)))

    def _bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return self._queries[active] @ node.centre + self._norms[active] * node.radius

    def _visit(self, node: BallTreeNode, active: np.ndarray) -> None:
        """Traverse the node for queries that can't prune it, visiting the child with the higher upper bound first."""
        active = active[self._bounds(node, active) >= self._floors[active]]
        if len(active) and not node.children:
            self._scan(node, active)
        elif len(active):
            left, right = node.children
            is_left_first = self._bounds(left, active) >= self._bounds(right, active)
            self._visit(left, active[is_left_first])
            self._visit(right, active)
            self._visit(left, active[~is_left_first])

    def _scan(self, leaf: BallTreeNode, active: np.ndarray) -> None:
        # Matrix multiplication is much faster in float64, which is exact for integers below 2**53.
        dtype = (
            np.float64 if self._norms[active].max() * leaf.reach < 2**52 else np.int64
        )
        products = (
            self._queries[active].astype(dtype) @ leaf.points.T.astype(dtype)
        ).astype(np.int64)
        self.n_products += products.size
        products[
            (products < self._floors[active, None])
            | (self._own_ids[active, None] == leaf.ids)
        ] = _NO_SCORE
        has_candidates = products.max(axis=1) > _NO_SCORE
        active = active[has_candidates]
        products = products[has_candidates]

        scores = np.hstack([self.scores[active], products])
        ids = np.hstack([self.ids[active], np.broadcast_to(leaf.ids, products.shape)])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[active], self.ids[active] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self._floors[active] = np.maximum(self._floors[active], self.scores[active, -1])
