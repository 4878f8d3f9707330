"""Exact top-k search by inner product, reading sorted lists without random access.

Every dimension of a block of vectors is a list sorted by value; a query reads it
from the end where its own component makes the contribution largest.  What a
list hasn't shown yet lies between the last value read and the list's far end, so
each vector has a lower and an upper bound of its score.  Reading goes deeper
until few vectors besides the k best can still qualify; their scores are then
worked out in full.  The bounds of all queries of a group come from one product
of matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 20
BLOCK_VECTORS = 16_384
GROUP_QUERIES = 512
AT_ONCE = 64
"""Queries whose bounds are in memory together."""
FIRST_DEPTH = 8
"""The first round reads this fraction of each list; every further one reads twice as deep."""


def quantise(vector: Column | str, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(finite, scaled)


class SortedLists:
    """The sorted lists of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.values = np.sort(self.vectors, axis=0)
        places = np.argsort(self.vectors, axis=0, kind="stable")
        self.ranks = np.empty_like(places)
        np.put_along_axis(self.ranks, places, np.arange(len(ids))[:, None], axis=0)
        # 32-bit floats are exact as long as no sum of products reaches 2**24
        small = np.abs(vectors).max(initial=0) ** 2 * vectors.shape[1] < 1 << 24
        self.kind = np.float32 if small else np.float64

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The vectors with unread values at their worst and at their best, for lists read from the top and the bottom."""
        size = len(self.ids)
        from_top, from_bottom = self.ranks >= size - depth, self.ranks < depth
        low, high = self.values[0], self.values[-1]
        worst = np.hstack([np.where(from_top, self.vectors, low), np.where(from_bottom, self.vectors, high)])
        last_top, last_bottom = self.values[size - depth], self.values[depth - 1]
        best = np.hstack([np.where(from_top, self.vectors, last_top), np.where(from_bottom, self.vectors, last_bottom)])
        return worst.astype(self.kind), best.astype(self.kind)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its best vectors' ids and scores, ties to smaller ids; vectors with the query's id are left out."""
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(self.kind)
        found, waiting = [], np.arange(len(queries))
        depth = -(-len(self.ids) // FIRST_DEPTH)
        while len(waiting):
            worst, best = self.read(depth)
            still = []
            for start in range(0, len(waiting), AT_ONCE):
                part = waiting[start : start + AT_ONCE]
                lower, upper = signed[part] @ worst.T, signed[part] @ best.T
                own = self.ids == query_ids[part][:, None]
                lower[own] = upper[own] = -np.inf
                others = len(self.ids) - own.sum(axis=1)
                place = max(len(self.ids) - top, 0)
                sure = np.partition(lower, place, axis=1)[:, place]
                qualify = (upper >= sure[:, None]) & ~own
                for i, query in enumerate(part):
                    if qualify[i].sum() > 4 * top and depth < len(self.ids):
                        still.append(query)
                    elif others[i]:
                        rows = np.flatnonzero(qualify[i])
                        scores = self.vectors[rows] @ queries[query]
                        first = np.lexsort((self.ids[rows], -scores))[:top]
                        found.append((query, self.ids[rows[first]], scores[first]))
            waiting = np.array(still, np.int64)
            depth = min(2 * depth, len(self.ids))
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([x.values.to_numpy(zero_copy_only=False) for x in column])


def top_k(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's best vectors.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as doubles.
    A query is compared with all vectors of its length but those with its own id;
    it has fewer than ``top`` rows only if there are fewer such vectors.  Equal
    scores go to the smaller id.  Rows with a null id or vector take no part.
    """
    present = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0"
    vectors = vectors.where(present).select("vec_id", "vector", F.size("vector").alias("length"))
    queries = queries.where(present).select("vec_id", "vector", F.size("vector").alias("length"))
    blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    groups = -(-queries.count() // GROUP_QUERIES) or 1
    key = ["block", "group", "length"]

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Rows with a part of their own, once for each part of the other table."""
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            lists = SortedLists(left["vec_id"].to_numpy(), _matrix(left["vector"]))
            query_ids = right["vec_id"].to_numpy()
            for query, ids, scores in lists.search(query_ids, _matrix(right["vector"]), top):
                columns["query_id"].append(np.full(len(ids), query_ids[query]))
                columns["vec_id"].append(ids)
                columns["score"].append(scores.astype(np.int64))
        return pa.table({k: pa.array(np.concatenate(v) if v else [], pa.int64()) for k, v in columns.items()})

    candidates = (
        dealt(vectors, "block", blocks, "group", groups)
        .groupBy(*key)
        .cogroup(dealt(queries, "group", groups, "block", blocks).groupBy(*key))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")
