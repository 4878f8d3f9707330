"""Nearest neighbours by inner product, from tiles of 8-bit products with bounds on their error.

Query vectors and all vectors are dealt into blocks, and every pair of blocks is
one group of a Spark job.  Within a group, vectors are rounded to 8-bit whole
numbers with a scale of their own.  The product of two tiles of such numbers is
exact, and by the Cauchy-Schwarz inequality it misses the true inner product by no
more than the rounding errors' lengths allow.  Only pairs that can still be among
a query's best are multiplied again in double precision; each query keeps its
best in a heap.  So nothing is lost: the result equals that of all products.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 20
BLOCK_VALUES = 1 << 23
"""Vector components in a block at most, on average."""
SMALL_BLOCK = 4096
"""Tables of fewer than SPREAD full blocks are dealt into smaller ones, down to about so many vectors."""
SPREAD = 32
TILE = 1024, 4096
"""Queries and vectors whose products are in memory together."""
EXACT_VALUES = 1 << 22
"""Components multiplied in double precision at once."""
EXACT_DIMENSIONS = 1024
"""Sums of so many products of 8-bit numbers are exact in 32-bit floats."""


def searchable(vector: Column) -> Column:
    """Whether a vector takes part: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Rounded(NamedTuple):
    """Vectors as 8-bit numbers times a scale, with the lengths of the vectors and of what rounding lost."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    lost: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Rounded:
        vectors = vectors.astype(np.float64)
        scale = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / 127
        codes = np.rint(vectors / scale[:, None]).astype(np.int8)
        lost = np.linalg.norm(vectors - codes * scale[:, None], axis=1)
        return cls(codes, scale, np.linalg.norm(vectors, axis=1), lost)

    def part(self, start: int, stop: int) -> Rounded:
        return Rounded(*(column[start:stop] for column in self))


def tile_bounds(queries: Rounded, vectors: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all pairs of two tiles, and how far they can be off."""
    products = np.zeros((len(queries.codes), len(vectors.codes)))
    for start in range(0, queries.codes.shape[1], EXACT_DIMENSIONS):
        cut = np.s_[:, start : start + EXACT_DIMENSIONS]
        products += queries.codes[cut].astype(np.float32) @ vectors.codes[cut].astype(np.float32).T
    products *= queries.scale[:, None]
    products *= vectors.scale
    # |xy - x'y'| <= |x| |y - y'| + |x - x'| |y'|, and a little for the rounding of doubles
    left = np.c_[queries.length, queries.lost, queries.length]
    right = np.c_[vectors.lost, vectors.length + vectors.lost, 1e-12 * vectors.length]
    return products, left @ right.T


def one_row_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of their ids; of several rows with one id, the least vector."""
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
    first = np.r_[True, np.diff(ids[order]) != 0]
    return ids[order[first]], vectors[order[first]]


def without_spare_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of their ids, with no more than ``copies`` of the same vector.

    Copies score alike and ties go to the smaller id, so later ones can't be among the best.
    """
    bits = np.ascontiguousarray(vectors).view(np.uint32).astype(np.uint64)
    factors = np.random.default_rng(0).integers(0, 1 << 63, bits.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    hashes = (bits * factors).sum(axis=1, dtype=np.uint64)
    order = np.lexsort((ids, hashes))
    # a row is spare if the one so many places before it is the same, with all between them
    same = np.r_[False, (vectors[order[1:]] == vectors[order[:-1]]).all(axis=1)]
    run = np.arange(len(ids)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
    kept = np.sort(order[run < copies])
    return ids[kept], vectors[kept]


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top: int
) -> list[list[tuple[float, int]]]:
    """Each query's ``top`` best vectors but its own, as pairs of score and negative id in heap order."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    rounded_queries, rounded = Rounded.of(queries), Rounded.of(vectors)
    at_once = max(EXACT_VALUES // vectors.shape[1], 1)
    for low in range(0, len(ids), TILE[1]):
        tile_ids = ids[low : low + TILE[1]]
        for first in range(0, len(query_ids), TILE[0]):
            own_ids = query_ids[first : first + TILE[0]]
            estimate, error = tile_bounds(rounded_queries.part(first, first + TILE[0]), rounded.part(low, low + TILE[1]))
            own = np.searchsorted(tile_ids, own_ids)
            own_rows = np.flatnonzero(tile_ids[np.minimum(own, len(tile_ids) - 1)] == own_ids)
            estimate[own_rows, own[own_rows]] = -np.inf
            full = [len(heap) == top for heap in heaps[first : first + TILE[0]]]
            least = np.array([heap[0][0] if len(heap) == top else -np.inf for heap in heaps[first : first + TILE[0]]])
            if len(tile_ids) > top and not all(full):
                sure = np.partition(estimate - error, -top, axis=1)[:, -top]
                least = np.maximum(least, sure)
            rows, places = np.nonzero((estimate + error >= least[:, None]) & (estimate > -np.inf))
            for start in range(0, len(rows), at_once):
                some, at = rows[start : start + at_once], places[start : start + at_once]
                scores = (queries[first + some].astype(np.float64) * vectors[low + at]).sum(axis=1)
                for row, score, vec_id in zip(some.tolist(), scores.tolist(), tile_ids[at].tolist(), strict=True):
                    heap = heaps[first + row]
                    if len(heap) < top:
                        heapq.heappush(heap, (score, -vec_id))
                    elif (score, -vec_id) > heap[0]:
                        heapq.heapreplace(heap, (score, -vec_id))
    return heaps


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's nearest vectors.

    Both tables have ``vec_id`` and ``vector``; the largest inner product is
    nearest, equal ones go to the smaller id.  A query is compared with all
    vectors of its length but its own, and has fewer than ``top`` rows only if
    there are fewer of them.  Rows with a null id and vectors that aren't
    :func:`searchable` take no part; inner products have to stay finite.  Of
    several rows with one id, the one with the least vector counts.
    """

    def present(table: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<float>" if dict(table.dtypes)["vector"] == "array<float>" else "array<double>")
        return table.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.size("vector").alias("length")).where(
            F.col("vec_id").isNotNull() & searchable(F.col("vector"))
        )

    def blocks(table: DataFrame) -> int:
        rows, length = table.agg(F.count(F.lit(1)), F.max("length")).first()
        full = -(-rows * (length or 0) // BLOCK_VALUES)
        return max(full, min(SPREAD, -(-rows // SMALL_BLOCK)), 1)

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Rows with a block of their own, once for each block of the other table."""
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(left) and len(right):
            ids, block = one_row_per_id(left["vec_id"].to_numpy(), _matrix(left["vector"]))
            ids, block = without_spare_copies(ids, block, top + 1)
            query_ids, wanted = one_row_per_id(right["vec_id"].to_numpy(), _matrix(right["vector"]))
            heaps = best_of_block(query_ids, wanted, ids, block, top)
            found = [(query, -vec_id, score) for query, heap in zip(query_ids.tolist(), heaps, strict=True) for score, vec_id in heap]
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = pa.int64(), pa.int64(), pa.float64()
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        return pa.Table.from_arrays(arrays, names=["query_id", "vec_id", "score"])

    vectors, queries = present(vectors), present(queries)
    n_blocks, n_groups = blocks(vectors), blocks(queries)
    key = ["block", "group", "length"]
    candidates = (
        dealt(vectors, "block", n_blocks, "group", n_groups)
        .groupBy(*key)
        .cogroup(dealt(queries, "group", n_groups, "block", n_blocks).groupBy(*key))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")
