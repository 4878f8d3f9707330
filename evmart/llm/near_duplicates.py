"""Classes of near-duplicate documents: a Jaccard join of word shingles with Bayesian pruning.

1. Every document gets a MinHash signature of its shingles.  Exact copies
   collapse to one representative each, so a text that a third of all rows
   repeat is compared once.
2. Representatives that agree on a whole band of MinHash values meet in a
   bucket.  Bands with the same members count as one bucket; large buckets are
   dealt out as pairs of blocks of bounded size.
3. Within a bucket, pairs are compared a few MinHash values at a time and dropped
   once the posterior probability of reaching the similarity falls below the
   tolerance.  The shingles themselves decide about the rest.

A bucket returns one row for each member that has links, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.llm.components import smallest_in_component
from evmart.llm.words import BASE, Powers, Words, chunks, mix, split_words, window_hashes
from evmart.session import shared_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOLERANCE = 1e-5
BAND_ROWS = 5
"""At a similarity of 0.8, all 25 bands of 5 values differ for 5 pairs in 100,000."""
SIGNATURE = 125
STEP = 25
BLOCK_MEMBERS = 1000

SEEDS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(BASE))
FACTORS = mix(SEEDS) | np.uint64(1)


@lru_cache
def least_matches(similarity: float, tolerance: float) -> tuple[int, ...]:
    """After each step of MinHash values, the fewest matches that keep a pair.

    With a uniform prior, m matches in n values leave the similarity a
    Beta(m + 1, n - m + 1) posterior; its mass above the threshold equals a
    binomial tail: at most m successes in n + 1 trials.
    """
    least = []
    for n in range(STEP, SIGNATURE + 1, STEP):
        mass = 0.0
        for m in range(n + 1):
            mass += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if mass >= tolerance:
                least.append(m)
                break
    return tuple(least)


def _sequence_keys(words: Words, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the whole word sequence of the given texts, which have words."""
    up, down = Powers.of(len(words.hashes))
    starts = words.offsets[texts]
    one = np.add.reduceat(words.hashes * up, starts) * down[starts]
    two = np.add.reduceat(mix(words.hashes ^ SEEDS[0]) * up, starts) * down[starts]
    return mix(one), mix(two)


def _shingles(words: Words, texts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes text by text, and where each text's begin; a shorter text is one shingle."""
    hashes, first_word = window_hashes(words, SHINGLE_WORDS)
    begins = np.searchsorted(first_word, words.offsets[texts])
    short = np.diff(np.r_[begins, len(hashes)]) == 0
    hashes = np.insert(hashes, begins[short], keys[short])
    return hashes, begins + np.cumsum(short) - short


def _signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text."""
    values = np.empty((len(begins), SIGNATURE), np.uint32)
    for k in range(SIGNATURE):
        hashed = ((shingles ^ SEEDS[k]) * FACTORS[k]) >> np.uint64(32)
        values[:, k] = np.minimum.reduceat(hashed, begins)
    return values


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's sequence keys and band keys; null where it has no word."""
    for batch in batches:
        for part in chunks(batch["text"]):
            words = split_words(batch["text"][part])
            texts = np.flatnonzero(np.diff(words.offsets))
            count = part.stop - part.start
            keys = np.zeros((2, count), np.int64)
            bands = np.zeros((count, SIGNATURE // BAND_ROWS), np.int64)
            if len(texts):
                one, two = _sequence_keys(words, texts)
                keys[0, texts], keys[1, texts] = one.view(np.int64), two.view(np.int64)
                values = _signatures(*_shingles(words, texts, one)).astype(np.uint64)
                key = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * np.uint64(BASE)
                for row in range(BAND_ROWS):
                    key = mix(key ^ values[:, row::BAND_ROWS])
                bands[texts] = key.view(np.int64)
            empty = np.diff(words.offsets) == 0
            lists = pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * bands.shape[1], bands.ravel())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"][part],
                    "key": pa.array(keys[0], mask=empty),
                    "key2": pa.array(keys[1], mask=empty),
                    "bands": lists,
                }
            )


def _load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and sorted distinct shingles of each representative."""
    for batch in batches:
        for part in chunks(batch["text"]):
            rows = batch.slice(part.start, part.stop - part.start)
            words = split_words(rows["text"])
            texts = np.flatnonzero(np.diff(words.offsets))
            if not len(texts):
                continue
            keys, _ = _sequence_keys(words, texts)
            # of rows that share an id, only those with the representative's text
            own = keys.view(np.int64) == rows["key"].to_numpy()[texts]
            shingles, begins = _shingles(words, texts, keys)
            values = _signatures(shingles, begins)[own]
            sets = [np.unique(x).tobytes() for x, keep in zip(np.split(shingles, begins[1:]), own, strict=True) if keep]
            rows = rows.take(pa.array(texts[own]))
            yield pa.RecordBatch.from_pydict(
                {
                    "rep": rows["doc_id"],
                    "copies": rows["copies"],
                    "buckets": rows["buckets"],
                    "signature": pa.array([x.tobytes() for x in values], pa.binary()),
                    "shingles": pa.array(sets, pa.binary()),
                }
            )


def _similar_pairs(table: pa.Table, similarity: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that pass all comparisons of MinHash values."""
    values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)
    blocks = table["block"].to_numpy()
    least = least_matches(similarity, tolerance)
    lefts, rights = [], []
    for i in range(len(values) - 1):
        j = np.arange(i + 1, len(values))
        if blocks[0] != blocks[-1]:
            j = j[blocks[j] != blocks[i]]
        matches = np.zeros(len(j), np.int64)
        for step, fewest in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[j, part] == values[i, part]).sum(axis=1)
            j, matches = j[matches >= fewest], matches[matches >= fewest]
        lefts.append(np.full(len(j), i))
        rights.append(j)
    return np.concatenate(lefts), np.concatenate(rights)


def _linker(similarity: float, tolerance: float):
    """Links and the smallest linked document for each member of one pair of blocks."""

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        # repeated rows of a representative bring it several times
        members = zip(table["rep"].to_pylist(), table["signature"].to_pylist(), strict=True)
        own = {member: row for row, member in enumerate(members)}
        table = table.take(list(own.values())).sort_by([("block", "ascending"), ("rep", "ascending")])
        bucket, size = key[0].as_py(), len(table)
        reps, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        links, root = np.zeros(size, np.int64), np.arange(size)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        lefts, rights = _similar_pairs(table, similarity, tolerance) if size > 1 else (np.zeros(0, int),) * 2
        if len(lefts):
            buckets = [frozenset(x["id"] for x in row) for row in table["buckets"].to_pylist()]
            sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
            for i in np.unique(lefts):
                # a pair that meets in several buckets counts in the first of them
                others = [j for j in rights[lefts == i] if min(buckets[i] & buckets[j]) == bucket]
                for j in others:
                    place = np.searchsorted(sets[i], sets[j])
                    common = int((sets[i][np.minimum(place, len(sets[i]) - 1)] == sets[j]).sum())
                    if common >= similarity * (len(sets[i]) + len(sets[j]) - common):
                        links[i] += copies[j]
                        links[j] += copies[i]
                        a, b = top(i), top(j)
                        if reps[a] > reps[b]:
                            a, b = b, a
                        root[b] = a
        found = np.flatnonzero(links)
        roots = reps[[top(i) for i in found]] if len(found) else reps[:0]
        return pa.table({"rep": reps[found], "root": roots, "links": links[found]})

    return link


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every row.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is at least ``similarity``; a class holds all documents
    that chains of links connect and is named by its smallest id.  ``n_links``
    counts a row's links to other rows.  A text of one to four words is one
    shingle.  Null texts and texts without a word have no links, nor do null
    ids; rows that share an id count as one document with several texts.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.mapInArrow(_sign, "doc_id long, key long, key2 long, bands array<long>").checkpoint()
    reps = (
        signed.where("key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("key", "key2")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    ).checkpoint()
    met = reps.select("rep", F.explode("bands").alias("band"))
    member = F.xxhash64("rep")
    buckets = (
        met.groupBy("band")
        .agg(F.count("*").alias("members"), F.bit_xor(member).alias("one"), F.bit_xor(F.xxhash64(member)).alias("two"))
        .where("members > 1")
        .select("band", F.xxhash64("one", "two").alias("id"), "members")
    )
    candidates = (
        met.join(buckets, "band").groupBy("rep").agg(F.collect_set(F.struct("id", "members")).alias("buckets"))
    )
    candidates = candidates.join(reps.select("rep", "key", "copies"), "rep")
    blocks = F.ceil(F.col("bucket.members") / BLOCK_MEMBERS).cast("int")
    loaded = (
        texts.join(candidates, F.col("doc_id") == F.col("rep"))
        .select("doc_id", "text", "key", "copies", "buckets")
        .mapInArrow(
            _load,
            "rep long, copies long, buckets array<struct<id: long, members: long>>, signature binary, shingles binary",
        )
        .select("*", F.explode("buckets").alias("bucket"))
        .withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"), "id": F.col("bucket.id")})
        .drop("bucket", "other")
    )
    found = loaded.groupBy("id", "low", "high").applyInArrow(
        _linker(similarity, tolerance), "rep long, root long, links long"
    ).checkpoint()
    classes = smallest_in_component(found.where("rep <> root").select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    described = (
        reps.select("key", "key2", "rep", "copies")
        .join(links, "rep", "left")
        .join(classes.select(F.col("node").alias("rep"), "component"), "rep", "left")
        .select("key", "key2", F.coalesce("component", "rep").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    named = F.col("doc_id").isNotNull()
    return signed.join(described, ["key", "key2"], "left").select(
        "doc_id",
        F.when(named, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def keep_one_of_each_class(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that a document with a smaller id in their class stands for."""
    spare = near_duplicates(documents, similarity).where("class_id < doc_id").select("doc_id")
    return documents.join(spare, "doc_id", "left_anti").select(documents.columns)
