"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a codebook.

Vectors are scaled to whole numbers and cut into equal consecutive parts; every
part position has a codebook of its own.  A task sorts the distinct parts of its
vectors, which makes them a trie: parts with the same first components lie next
to each other.  The trie is walked depth first.  A node adds its component's
squared differences from all entries to those of its parent, so components that
many parts share are compared with the codebook once; a leaf takes the nearest
entry.  Training adds up each entry's parts, weighted by how often they occur.

All of this is exact integer arithmetic, so results don't depend on how Spark
deals the vectors or on tasks that run twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 24
"""Scaled components stay below this magnitude, so squared distances fit 64 bits."""
RUN = 1024
"""Nodes of one trie level whose distances are worked out together."""


def usable(vector: Column, scale: int = SCALE) -> Column:
    """Whether a vector has components, all of them finite numbers below LARGEST once scaled."""
    bound = float(LARGEST // scale)
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < bound)), F.lit(False))


def whole_numbers(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, by vector, part and place within the part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(len(vectors), parts, -1)


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest codebook entry, ties to the lower number, and its squared distance.

    ``parts`` are distinct and in lexicographic order, which makes them the leaves of a trie.
    """
    size, width = parts.shape
    nearest, distance = np.zeros(size, np.int64), np.zeros(size, np.int64)
    differs = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    # a level's nodes, each by the first of the leaves below it
    levels = [np.flatnonzero(np.r_[True, differs[:, depth]]) for depth in range(width)]

    def descend(depth: int, parents: np.ndarray, sums: np.ndarray, end: int) -> None:
        first, last = np.searchsorted(levels[depth], [parents[0], end])
        for start in range(first, last, RUN):
            stop = min(start + RUN, last)
            nodes = levels[depth][start:stop]
            parent = np.searchsorted(parents, nodes, "right") - 1
            reached = sums[parent] + (parts[nodes, depth, None] - codebook[:, depth]) ** 2
            if depth + 1 < width:
                descend(depth + 1, nodes, reached, levels[depth][stop] if stop < len(levels[depth]) else size)
            else:
                nearest[nodes] = reached.argmin(axis=1)
                distance[nodes] = reached[np.arange(len(nodes)), nearest[nodes]]

    if size:
        descend(0, np.zeros(1, np.int64), np.zeros((1, len(codebook)), np.int64), size)
    return nearest, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct parts in lexicographic order, and for each given part its number among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)]
    number = np.empty(len(parts), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], number


def _totals(codebooks: np.ndarray, scale: int):
    """Sums and counts of the parts nearest to each codebook entry, one row a number, once a task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, entries, width = codebooks.shape
        totals = np.zeros((positions, entries, width + 1), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors = whole_numbers(batch["vector"], positions, scale)
            for position in range(positions):
                parts, number = distinct_parts(vectors[:, position])
                count = np.bincount(number)
                nearest, _ = nearest_entries(parts, codebooks[position])
                np.add.at(totals[position], nearest, np.c_[parts * count[:, None], count])
        used = np.nonzero(totals)
        columns = [pa.array(x.astype(np.int32)) for x in used] + [pa.array(totals[used])]
        yield pa.RecordBatch.from_arrays(columns, names=["position", "entry", "place", "total"])

    return add_up


def train_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> np.ndarray:
    """Codebooks by part position, entry and place within the part, from ``vec_id`` and ``vector``.

    A codebook starts as the parts of the vectors with the smallest ids.  Every
    round assigns all parts to their nearest entries and replaces each entry by
    the mean of its parts, rounded down; entries without parts stay.  The driver
    gets one number for each component of the codebooks and no more.  Vectors
    that aren't :func:`usable` take no part, nor do those whose length differs
    from that of the vector with the smallest id.  That length has to be a
    multiple of ``parts``.  Without any vector the codebooks are empty.
    """
    vectors = vectors.where(usable(F.col("vector"), scale)).select("vec_id", "vector")
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    length = len(seeds[0]["vector"]) if seeds else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    seeds = pa.array([row["vector"] for row in seeds if len(row["vector"]) == length], pa.list_(pa.float64()))
    if not len(seeds):
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = whole_numbers(seeds, parts, scale).transpose(1, 0, 2).copy()
    vectors = vectors.where(F.size("vector") == length).select("vector")
    for _ in range(rounds):
        sums = vectors.mapInArrow(_totals(codebooks, scale), "position int, entry int, place int, total long")
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for row in sums.groupBy("position", "entry", "place").agg(F.sum("total")).collect():
            totals[row[0], row[1], row[2]] = row[3]
        count = totals[:, :, -1:]
        codebooks = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = SCALE) -> DataFrame:
    """The vectors that the codebooks fit, with their ``code`` and its ``error``.

    A code has two hexadecimal digits for each part, the number of its nearest
    entry; ``error`` is the sum of the parts' squared distances from those
    entries.  Both replace columns of that name; all other columns stay.
    Vectors that aren't :func:`usable` or have another length are left out.
    """
    positions, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError(f"two digits can't number {entries} entries")
    digits = np.array([f"{entry:02x}" for entry in range(entries)], "S2")
    vectors = vectors.drop("code", "error").where(usable(F.col("vector"), scale) & (F.size("vector") == positions * width))
    names = vectors.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            numbers = whole_numbers(batch["vector"], positions, scale)
            code, error = np.empty((len(batch), positions), "S2"), np.zeros(len(batch), np.int64)
            for position in range(positions):
                parts, number = distinct_parts(numbers[:, position])
                nearest, distance = nearest_entries(parts, codebooks[position])
                code[:, position] = digits[nearest[number]]
                error += distance[number]
            codes = pa.array(code.view(f"S{2 * positions}")[:, 0].astype(str).tolist(), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, codes, pa.array(error)], names=[*names, "code", "error"])

    schema = vectors.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}).schema
    return vectors.mapInArrow(encode, schema)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part position, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
