"""Cosine nearest-neighbour search with one vantage-point tree (Yianilos, 1993) per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each shard
is stored as one row of the index. Queries are replicated to every shard and traverse its tree in
blocks, and the per-shard results are merged into a global top k.

On the unit sphere, Euclidean distance ranks vectors the same way as cosine distance and satisfies
the triangle inequality. A query at distance ``d`` from a vantage point is at least ``|d - radius|``
from every vector on the other side of the radius. That subtree is pruned if this bound, times
``relaxation``, exceeds the distance to the query's current k-th nearest neighbour. A relaxation of
1 gives an exact search; above 1, each result is at most ``relaxation`` times as far away as the
true neighbour of the same rank.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from haulscope.operators.skew import Lookup
from haulscope.session import materialize

_INDEX_SCHEMA = "dimension int, shard long, ids array<long>, vectors array<double>, radii array<double>"
_LEAF_SIZE = 64

# Tolerances that keep floating-point rounding errors from dropping a valid result.
_SIMILARITY_SLACK = 1e-12
_DISTANCE_SLACK = 1e-6


def build_index(vectors: DataFrame, values_per_shard: int = 2**19) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, with one tree per row.

    The index can be stored as Parquet. Each shard holds about ``values_per_shard`` components. Rows
    with a null id are dropped, as are vectors that are null, empty or zero or that contain a null
    or non-finite component.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = F.ceil(F.sum("dimension") / values_per_shard).alias("shards")
    return (
        Lookup(valid_vectors.groupBy("dimension").agg(num_shards), ["dimension"])
        .attach(valid_vectors, "inner", ["vec_id"])
        .withColumn("shard", pmod(xxhash64("vec_id"), "shards"))
        .groupBy("dimension", "shard")
        .applyInArrow(_build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 1.0,
    values_per_block: int = 2**19,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine similarity).

    ``queries`` has ``vec_id`` and ``embedding`` columns and is filtered as in :func:`build_index`.
    A query only matches vectors of the same dimension, and never its own id. Ties go to the smaller
    id. An id with several vectors of one dimension, on either side, is deduplicated by keeping its
    best score. ``index`` is read twice, so it should be persisted.
    """
    valid_queries = _filter_valid_vectors(queries)
    num_values = valid_queries.agg(F.sum("dimension")).first()[0] or 1
    num_blocks = ceil(num_values / values_per_block)
    max_shard_lookup = Lookup(
        index.groupBy("dimension").agg(F.max("shard").alias("last")), ["dimension"]
    )
    shard_queries = max_shard_lookup.attach(valid_queries, "inner", ["vec_id"]).select(
        "vec_id",
        "embedding",
        size("embedding").alias("dimension"),
        explode(sequence(lit(0), "last")).alias("shard"),
        pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int").alias("block"),
    )
    trees = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    group_keys = ("dimension", "shard", "block")
    candidates = (
        trees.groupBy(*group_keys)
        .cogroup(shard_queries.groupBy(*group_keys))
        .applyInArrow(
            partial(_search_shard, k, relaxation),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, relaxation: float = 1.0
) -> DataFrame:
    """Index ``vectors`` and search them once; see :func:`search_index`."""
    return search_index(materialize(build_index(vectors)), queries, k, relaxation)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    # Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    has_no_nulls = size(array_compact(embedding)) == size(embedding)
    return vectors.filter(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    ).select(col("vec_id").cast("long"), embedding, size(embedding).alias("dimension"))


class _Points:
    """A batch of vectors and their ids.

    Each vector is scaled by a power of two, which avoids overflow and preserves cosine similarity.
    """

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        vectors = values.astype(np.float64).reshape(len(ids), -1)
        self.ids = ids
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
        )
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.units = self.vectors / self.norms[:, None]

    @classmethod
    def of(cls, rows: pa.Table) -> "_Points":
        values = rows["embedding"].combine_chunks().flatten().to_numpy()
        return cls(rows["vec_id"].to_numpy(), values)


def _similarity_to_distance(similarity: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarity, 0))


def _child_ranges(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """Return the inner and outer subtree ranges, which follow the vantage point at ``start``."""
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def _build_shard(rows: pa.Table) -> pa.Table:
    points = _Points.of(rows.sort_by("vec_id"))
    order = np.arange(len(points.ids))
    radii = np.zeros(len(order))

    def build_subtree(start: int, stop: int) -> None:
        if stop - start <= _LEAF_SIZE:
            return
        # Use the last point: it is farthest from the parent vantage point, so it is on the boundary.
        vantage = order[stop - 1]
        rest = order[start : stop - 1]
        distances = _similarity_to_distance(points.units[rest] @ points.units[vantage])
        by_distance = np.argsort(distances, kind="stable")
        order[start:stop] = np.append(vantage, rest[by_distance])
        inner, outer = _child_ranges(start, stop)
        radii[start] = distances[by_distance[outer[0] - inner[0]]]
        build_subtree(*inner)
        build_subtree(*outer)

    build_subtree(0, len(order))
    tree = {
        "ids": points.ids[order],
        "vectors": points.vectors[order].ravel(),
        "radii": radii,
    }
    keys = {name: rows[name][:1] for name in ("dimension", "shard")}
    return pa.table({**keys, **{name: [values] for name, values in tree.items()}})


def _search_shard(
    k: int, relaxation: float, trees: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(trees) or not len(block):
        return _TopK(np.empty(0, np.int64), k).as_table()
    ids, vectors, radii = (
        trees[name][0].values.to_numpy() for name in ("ids", "vectors", "radii")
    )
    points = _Points(ids, vectors)
    queries = _Points.of(block)
    top_k = _TopK(queries.ids, k)

    def score_range(active: np.ndarray, start: int, stop: int) -> np.ndarray:
        similarity = queries.units[active] @ points.units[start:stop].T
        rows, columns = np.nonzero(
            similarity >= top_k.worst(active)[:, None] - _SIMILARITY_SLACK
        )
        query_idx = active[rows]
        point_idx = start + columns
        # Unlike a matrix product, this gives identical vectors exactly equal scores.
        dot_products = (queries.vectors[query_idx] * points.vectors[point_idx]).sum(
            axis=1
        )
        scores = dot_products / (queries.norms[query_idx] * points.norms[point_idx])
        top_k.offer(query_idx, points.ids[point_idx], scores)
        return similarity

    def visit(active: np.ndarray, start: int, stop: int, greedy: bool) -> None:
        if not len(active):
            return
        if stop - start <= _LEAF_SIZE:
            score_range(active, start, stop)
            return
        signed_distance = (
            _similarity_to_distance(score_range(active, start, start + 1)[:, 0])
            - radii[start]
        )
        for child, lower_bound in zip(
            _child_ranges(start, stop), (signed_distance, -signed_distance)
        ):
            search_radius = (
                0
                if greedy
                else _similarity_to_distance(top_k.worst(active)) / relaxation
            )
            visit(
                active[lower_bound <= search_radius + _DISTANCE_SLACK], *child, greedy
            )

    # A greedy descent to each query's leaf seeds the pruning threshold for the full traversal.
    for greedy in (True, False):
        visit(np.arange(len(queries.ids)), 0, len(ids), greedy)
    return top_k.as_table()


class _TopK:
    """Track the top ``k`` distinct ids per query id, in descending order of score."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self._query_ids, self._slots = np.unique(query_ids, return_inverse=True)
        self._scores = np.full((len(self._query_ids), k), -np.inf)
        self._ids = np.zeros(self._scores.shape, np.int64)

    def worst(self, query_idx: np.ndarray) -> np.ndarray:
        return self._scores[self._slots[query_idx], -1]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_not_self = ids != self._query_ids[self._slots[query_idx]]
        if not is_not_self.any():
            return
        affected_slots = np.unique(self._slots[query_idx])
        rows, ranks = np.nonzero(self._scores[affected_slots] > -np.inf)
        slots = np.concatenate(
            [affected_slots[rows], self._slots[query_idx[is_not_self]]]
        )
        ids = np.concatenate([self._ids[affected_slots[rows], ranks], ids[is_not_self]])
        scores = np.concatenate(
            [self._scores[affected_slots[rows], ranks], scores[is_not_self]]
        )

        by_id = np.lexsort((-scores, ids, slots))
        distinct = by_id[
            np.append(True, (np.diff(slots[by_id]) != 0) | (np.diff(ids[by_id]) != 0))
        ]
        order = distinct[np.lexsort((-scores[distinct], slots[distinct]))]
        ranks = np.arange(len(order)) - np.searchsorted(slots[order], slots[order])
        order = order[ranks < self._ids.shape[1]]
        ranks = ranks[ranks < self._ids.shape[1]]
        self._ids[slots[order], ranks] = ids[order]
        self._scores[slots[order], ranks] = scores[order]

    def as_table(self) -> pa.Table:
        filled = np.nonzero(self._scores > -np.inf)
        columns = [self._query_ids[filled[0]], self._ids[filled], self._scores[filled]]
        return pa.table(columns, ["query_id", "vec_id", "score"])
