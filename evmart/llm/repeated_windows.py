"""Removal of passages that an earlier document already has.

Every window of a fixed number of words is hashed and counted over the whole
corpus; where a window also starts in a document with a smaller id, its words
go.  Overlapping windows merge into maximal removed intervals.

Hashes travel packed: one row holds the hashes that a chunk of texts has in one
bucket.  A chunk sends each hash once, for its smallest document, so a passage
that a third of all documents share costs a bucket one entry a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.llm.columns import spare_name
from evmart.llm.words import Words, chunks, split_words, window_hashes

WINDOW_WORDS = 13
BUCKET_BYTES = 8 << 20
"""Bytes of text whose window hashes make up one bucket, on average."""

PACKED = "bucket long, ids binary, hashes binary, repeated boolean"
REPEATS = "part long, ids binary, hashes binary"


SHIFTS = 7, 17, 31


def _spread(ids: np.ndarray) -> np.ndarray:
    """Ids mixed with their own higher bits, so that ids with a common factor still fall into all parts."""
    bits = ids.view(np.uint64)
    for shift in SHIFTS:
        bits = bits ^ (ids.view(np.uint64) >> np.uint64(shift))
    return bits.view(np.int64)


def _smallest_holders(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pairs sorted by hash and id, which of them come first for their hash, and whose id that is."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    first = np.ones(len(ids), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    smallest = ids[first][np.cumsum(first) - 1]
    return ids, hashes, first, smallest


def _groups(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each key once, and the bytes of every column's values for it."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    packed = ([part.tobytes() for part in np.split(column[order], cuts)] for column in columns)
    return keys[np.r_[0, cuts]], *packed


def _window_packer(length: int, buckets: int):
    """Rows of PACKED: hashes with an id each, or one document's hashes that are known to be repeated."""

    def rows(bucket, ids, hashes, repeated: bool) -> pa.RecordBatch:
        columns = {
            "bucket": pa.array(bucket, pa.int64()),
            "ids": pa.array(ids, pa.binary()),
            "hashes": pa.array(hashes, pa.binary()),
            "repeated": pa.array([repeated] * len(hashes)),
        }
        return pa.RecordBatch.from_pydict(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch["text"]):
                words = split_words(batch["text"][part])
                hashes, first_word = window_hashes(words, length)
                if not len(hashes):
                    continue
                owner = np.searchsorted(words.offsets, first_word, "right") - 1
                ids = batch["doc_id"][part].to_numpy(zero_copy_only=False)[owner]
                ids, hashes, first, smallest = _smallest_holders(ids, hashes)
                # by id within a bucket: runs of one id shrink to little in the shuffle
                order = np.argsort(ids[first], kind="stable")
                sent = hashes[first][order]
                yield rows(*_groups((sent % np.uint64(buckets)).astype(np.int64), ids[first][order], sent), repeated=False)
                later = ids != smallest
                if later.any():
                    owners, known = _groups(ids[later], hashes[later])
                    yield rows(_spread(owners) % buckets, [owner.tobytes() for owner in owners], known, repeated=True)

    return pack


def _repeat_finder(parts: int):
    """Rows of REPEATS: hashes that a document with a smaller id holds, for the documents of one part."""

    def find(table: pa.Table) -> pa.Table:
        later_ids, later_hashes, ids, hashes = [], [], [], []
        for row in table.to_pylist():
            holders, held = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["hashes"], np.uint64)
            if row["repeated"]:
                later_ids.append(np.full(len(held), holders[0]))
                later_hashes.append(held)
            else:
                ids.append(holders)
                hashes.append(held)
        if ids:
            holders, held, _, smallest = _smallest_holders(np.concatenate(ids), np.concatenate(hashes))
            later_ids.append(holders[holders != smallest])
            later_hashes.append(held[holders != smallest])
        owners, found = np.concatenate(later_ids), np.concatenate(later_hashes)
        part, ids, hashes = _groups(_spread(owners) % parts, owners, found) if len(owners) else ([], [], [])
        columns = pa.array(part, pa.int64()), pa.array(ids, pa.binary()), pa.array(hashes, pa.binary())
        return pa.Table.from_arrays(list(columns), names=["part", "ids", "hashes"])

    return find


def _cut(words: Words, text: int, begins: np.ndarray, length: int) -> tuple[str, int]:
    """A text without the windows that begin at the given words, and how many words that removes."""
    start, stop = words.offsets[text], words.offsets[text + 1]
    change = np.zeros(stop - start + 1, np.int64)
    np.add.at(change, begins - start, 1)
    np.add.at(change, begins - start + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    # each kept run reaches to the start of the word after it, so words stay apart
    edges = np.flatnonzero(np.diff(np.r_[True, gone, True]))
    nexts = np.r_[words.starts[start:stop], words.ends[stop - 1 : stop]]
    pieces = [words.data[nexts[a] : nexts[b]].tobytes() for a, b in edges.reshape(-1, 2)]
    return b"".join(pieces).decode(), int(gone.sum())


def _remover(length: int, names: list[str]):
    """Cuts the repeated windows out of one part's documents."""

    def remove(documents: pa.Table, repeats: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(repeats["ids"].to_pylist()), np.int64)
        hashes = np.frombuffer(b"".join(repeats["hashes"].to_pylist()), np.uint64)
        known = dict(zip(*_groups(ids, hashes), strict=True)) if len(ids) else {}
        results = []
        for batch in documents.to_batches():
            for part in chunks(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                words = split_words(rows["text"])
                hashes, first_word = window_hashes(words, length)
                bounds = np.searchsorted(first_word, words.offsets)
                texts, removed = rows["text"].to_pylist(), [0] * len(rows)
                for i, doc_id in enumerate(rows["doc_id"].to_pylist()):
                    if doc_id in known and bounds[i] < bounds[i + 1]:
                        own = slice(bounds[i], bounds[i + 1])
                        begins = first_word[own][np.isin(hashes[own], np.frombuffer(known[doc_id], np.uint64))]
                        if len(begins):
                            texts[i], removed[i] = _cut(words, i, begins, length)
                own = {"text": pa.array(texts, pa.string()), "n_words": np.diff(words.offsets), "n_removed": removed}
                columns = [pa.array(own[name]) if name in own else rows[name] for name in names]
                results.append(pa.RecordBatch.from_arrays(columns, names=names))
        empty = documents.schema.empty_table().select([n for n in names if n in documents.column_names])
        for name in ("n_words", "n_removed"):
            empty = empty.append_column(name, pa.array([], pa.int64()))
        return pa.Table.from_batches(results) if results else empty

    return remove


def remove_repeated_windows(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The documents without the words of windows that also start in a document with a smaller id.

    ``text`` keeps its other words and the white space after them; ``n_words``
    (words before) and ``n_removed`` are added, or replace columns of that name.
    Windows are judged on the texts as they come in.  Null texts and texts of
    fewer than ``length`` words stay as they are, as do rows with a null id;
    rows that share an id don't count as repeats of each other.
    """
    documents = documents.drop("n_words", "n_removed")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BUCKET_BYTES + 1
    packed = (
        documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_window_packer(length, parts), PACKED)
    )
    repeats = packed.groupBy("bucket").applyInArrow(_repeat_finder(parts), REPEATS)
    # documents without an id have no repeats and can go anywhere
    spread = F.col("doc_id").cast("long")
    for shift in SHIFTS:
        spread = spread.bitwiseXOR(F.shiftrightunsigned(F.col("doc_id").cast("long"), shift))
    part = F.pmod(F.coalesce(spread, F.xxhash64("text")), F.lit(parts))
    name = spare_name(documents, "part")
    schema = documents.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return (
        documents.withColumn(name, part)
        .groupBy(name)
        .cogroup(repeats.groupBy("part"))
        .applyInArrow(_remover(length, schema.names), schema)
    )
