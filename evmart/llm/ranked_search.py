"""The best documents for each of a set of queries, ranked by the terms they share.

Documents are read once: each becomes the numbers and counts of the query terms
that it holds.  Spark adds up how many documents hold each term, and then searches
the documents where they lie, in blocks.  A block has one list a term, sorted by what a
document's occurrences are worth.  A query reads its lists from the top, in order
only, and keeps a lower and an upper bound of each document's score: what has been
read of it, and besides that the last value read of every list in which it hasn't
shown up.  Documents whose upper bound is too low are forgotten.  Reading goes on
until the others' scores are fully known, so membership, ties and scores are exact.
Only the best of each task are shuffled; a frequent term is never gathered anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evmart.llm.words import chunks, split_words
from evmart.session import shared_root

TOP = 10
LENGTH_SHARE = 75
"""Percentage of a document's term count penalty that follows its length."""
BLOCK_POSTINGS = 1 << 21
"""A task searches its documents in blocks that hold about so many terms."""
FIRST_DEPTH = 64
"""Values read of each list at first; every further step reads twice as far."""
GROUP_BYTES = 8 << 20
"""Query texts handled by one pass over the documents."""
MOST_RATIO = 1_000_000_000

TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[: ord("0")] = TERM_BYTES[ord("9") + 1 : ord("A")] = TERM_BYTES[ord("Z") + 1 : ord("a")] = ord(" ")
TERM_BYTES[ord("z") + 1 : 0x80] = ord(" ")
TERM_BYTES[ord("A") : ord("Z") + 1] += 32
"""Lower-cases A to Z and blanks out every other ASCII character but letters and digits."""


def terms_apart(texts: pa.Array) -> pa.Array:
    """The texts with their terms in lower case and nothing but blanks between them."""
    validity, offsets, body = texts.buffers()
    body = pa.py_buffer(TERM_BYTES[np.frombuffer(body, np.uint8)]) if body else body
    return pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, body], offset=texts.offset)


class Query(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def number_terms(items: list[tuple[int | None, str | None]]) -> tuple[np.ndarray, list[Query]]:
    """Sorted hashes of all query terms, and each query as the numbers of its terms with their repeats."""
    words = split_words(terms_apart(pa.array([text or "" for _, text in items], pa.string())))
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    queries = []
    for i, (item_id, _) in enumerate(items):
        terms, repeats = np.unique(numbers[words.offsets[i] : words.offsets[i + 1]], return_counts=True)
        queries.append(Query(item_id, terms, repeats))
    return vocabulary, queries


def _term_counter(vocabulary: np.ndarray):
    """Each document's number of terms, and which query terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch["text"]):
                words = split_words(terms_apart(batch["text"][part]))
                size = len(words.offsets) - 1
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[place] == words.hashes
                owner = np.repeat(np.arange(size), np.diff(words.offsets))[known]
                pairs, times = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(size + 1) * len(vocabulary)).astype(np.int32))
                columns = [
                    batch["doc_id"][part],
                    pa.array(np.diff(words.offsets)),
                    pa.ListArray.from_arrays(offsets, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "times"])

    return count


class Lists(NamedTuple):
    """A block's documents, and for each term the documents that hold it with their values, greatest first."""

    doc_ids: np.ndarray
    starts: np.ndarray
    documents: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_terms: int, documents: int, all_terms: int) -> Lists:
        table = table.sort_by("doc_id").combine_chunks()
        sizes = table["n_terms"].to_numpy()
        penalty = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // all_terms
        lists = table["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
        terms = lists.flatten().to_numpy()
        times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        values = MOST_RATIO * times // (1000 * times + 8 * penalty[owner])
        order = np.lexsort((-values, terms))
        return cls(table["doc_id"].to_numpy(), np.searchsorted(terms[order], np.arange(n_terms + 1)), owner[order], values[order])

    def best(self, query: Query, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Document ids and scores of the ``top`` best with a score of ``least`` or more, in no particular order."""
        factors = query.repeats * weights[query.terms]
        begins, ends = self.starts[query.terms], self.starts[query.terms + 1]
        lists = np.flatnonzero((factors > 0) & (begins < ends))
        factors, begins, ends = factors[lists], begins[lists], ends[lists]
        lower, open_value = np.zeros(len(self.doc_ids), np.int64), np.zeros(len(self.doc_ids), np.int64)
        candidates, read, depth = np.ones(len(self.doc_ids), bool), begins.copy(), FIRST_DEPTH
        seen_in, seen = [], []
        while True:
            upto = np.minimum(begins + depth, ends)
            for i in np.flatnonzero(read < upto):
                part = slice(read[i], upto[i])
                documents, values = self.documents[part], self.values[part]
                wanted = candidates[documents]
                documents = documents[wanted]
                lower[documents] += factors[i] * values[wanted]
                seen_in.append(np.full(len(documents), i))
                seen.append(documents)
            read = upto
            # what a document can still get from a list in which it hasn't shown up
            last = np.where(read < ends, factors * self.values[np.minimum(read, ends - 1)], 0)
            open_value[:] = last.sum()
            if last.any():
                np.subtract.at(open_value, np.concatenate(seen), last[np.concatenate(seen_in)])
            upper = lower + open_value
            if len(lower) > top:
                least = max(least, int(np.partition(lower, -top)[-top]))
            candidates &= upper >= least
            if not open_value[candidates].any():
                found = np.flatnonzero(candidates)
                found = found[np.lexsort((found, -lower[found]))[:top]]
                return self.doc_ids[found], lower[found]
            depth *= 2


def _searcher(queries: list[Query], weights: np.ndarray, documents: int, all_terms: int, top: int):
    """The best documents of a task for each query."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), 1024):
                waiting.append(batch.slice(start, 1024))
                size += len(waiting[-1]["terms"].flatten())
                if size >= BLOCK_POSTINGS:
                    yield pa.Table.from_batches(waiting)
                    waiting, size = [], 0
        if waiting:
            yield pa.Table.from_batches(waiting)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for block in blocks(batches):
            lists = Lists.of(block, len(weights), documents, all_terms)
            for i, query in enumerate(queries):
                ids, scores = best[i]
                least = int(scores[-1]) if len(scores) == top else 1
                more_ids, more_scores = lists.best(query, weights, top, least)
                ids, scores = np.r_[ids, more_ids], np.r_[scores, more_scores]
                first = np.lexsort((ids, -scores))[:top]
                best[i] = ids[first], scores[first]
        number = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        columns = [pa.array(number)] + [pa.array(np.concatenate([none, *(pair[k] for pair in best)])) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return search


def _rank_for(documents: DataFrame, items: list[tuple[int | None, str | None]], top: int) -> DataFrame:
    spark = documents.sparkSession
    vocabulary, queries = number_terms(items)
    numbered = spark.createDataFrame([(i, query.item_id) for i, query in enumerate(queries)], "query long, item_id long")
    schema = "doc_id long, n_terms long, terms array<int>, times array<int>"
    if len(vocabulary):
        counted = documents.mapInArrow(_term_counter(vocabulary), schema).where("n_terms > 0").checkpoint()
        n_documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    else:
        counted, n_documents, all_terms = spark.createDataFrame([], schema), 0, 0
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))
    found = counted.where(F.size("terms") > 0).mapInArrow(
        _searcher(queries, weights, n_documents, all_terms, top), "query long, doc_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(numbered), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the best documents for each item's text.

    Terms are the longest runs of letters, digits and non-ASCII characters, with
    A to Z in lower case.  A term is worth more the fewer documents hold it, the
    more often it occurs, and the shorter the document is; every occurrence in the
    item counts.  Equal scores go to the smaller ``doc_id``.  Documents that share no
    term with an item, or only ones that all documents hold, aren't returned for it.
    Null texts have no terms, and documents without an id take no part.  Repeated
    items count once; different texts of one ``item_id`` are ranked each on its own.

    Items are read by the driver in groups of about GROUP_BYTES, each with a pass over the
    documents, so memory doesn't grow with their number.  Terms are told apart by 64-bit hashes.
    """
    shared_root(documents.sparkSession)
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.where("text != ''").select(F.col("item_id").cast("long"), "text").distinct()
    groups = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    results = None
    for group in range(groups):
        texts = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        ranked = _rank_for(documents, [(row.item_id, row.text) for row in texts], top)
        results = results.unionByName(ranked) if results else ranked
    return results
