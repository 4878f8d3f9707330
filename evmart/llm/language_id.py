"""Language identification by unigram models over the pieces of a fixed public vocabulary.

A word's probability in a language is the sum over all ways to cut it into
pieces, found by a forward algorithm; a text's is the product over its words.
The piece probabilities of each language come from expectation maximisation over
the words of labelled documents.  All words of a batch go through the algorithm
side by side, one byte position at a time, and whole, however long they are.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.llm.columns import spare_name
from evmart.llm.words import BASE, CODES, Words, chunks, mix, split_words

SAMPLE_PER_LANGUAGE = 2000
"""Labelled documents of each language that the models are fitted on, at most."""
RANKED_PARTS = 256
ROUNDS = 3
BATCH_BYTES = 200_000
"""Words go through the algorithm in batches of about this size."""
REMEMBERED_WORDS = 400_000
"""A task remembers the scores of about this many words; it then goes on with those of the latest texts."""
SMOOTHING = 0.1
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    pieces: np.ndarray
    """Sorted hashes of the vocabulary's pieces."""
    sizes: list[int]
    """Lengths in bytes that the pieces have, ascending."""
    logs: np.ndarray
    """Log probability of each piece in each language."""


def load_pieces(path: str) -> list[bytes]:
    """Pieces that lower-cased words can hold, from a file of base64 tokens and ranks, and all single bytes."""
    with open(path, "rb") as file:
        tokens = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    kept = {t for t in tokens if t.strip() and not any(b < 97 or 122 < b < 128 for b in t.removeprefix(b" "))}
    return sorted(kept | {bytes([b]) for b in range(256)})


def piece_hash(piece: bytes) -> int:
    total = 0
    for byte in piece:
        total = (total * BASE + int(LETTERS[byte])) % (1 << 64)
    return total


LETTERS = np.where(CODES == 0, mix(np.arange(301, 557, dtype=np.uint64)), CODES)


class Lattice(NamedTuple):
    """All ways to cut some words into pieces: a node for each place in a word, an edge for each piece.

    The longest word comes first, and nodes are numbered by place, then word, so the
    nodes of one place lie together.  Edges are ordered by the node they lead to.
    """

    order: np.ndarray
    """The words' numbers, longest first."""
    nodes: np.ndarray
    """First node of each place, from the start of the words to the longest one's end."""
    ends: np.ndarray
    """Last node of each word, in that order."""
    edges: np.ndarray
    """First edge to a node of each place."""
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


def cut(words: Words, chosen: np.ndarray, pieces: np.ndarray, sizes: list[int]) -> Lattice:
    """The lattice of the chosen words, with a space before each."""
    lengths = words.ends[chosen] - words.starts[chosen] + 1
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    # words that reach each place
    reach = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0] + 1))
    nodes = np.concatenate([[0], np.cumsum(reach)])
    place = np.repeat(np.arange(len(reach)), reach)
    word = np.arange(nodes[-1]) - nodes[place]
    letters = LETTERS[words.data[np.clip(words.starts[chosen][order][word] + place - 1, 0, len(words.data) - 1)]]
    letters[: len(order)] = LETTERS[32]
    starts = np.arange(nodes[-1])
    hashes = np.zeros(nodes[-1], np.uint64)
    found, size = [], 0
    for longer in sizes:
        while size < longer:
            # only places with another letter before the word's end
            room = place[starts] + size < lengths[word[starts]]
            starts, hashes = starts[room], hashes[room]
            hashes = hashes * np.uint64(BASE) + letters[nodes[place[starts] + size] + word[starts]]
            size += 1
        if not len(starts):
            break
        number = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
        known = pieces[number] == hashes
        found.append((starts[known], nodes[place[starts[known]] + size] + word[starts[known]], number[known]))
    sources, targets, number = (np.concatenate(part) for part in zip(*found, strict=True))
    by_target = np.argsort(targets, kind="stable")
    targets = targets[by_target]
    return Lattice(
        order, nodes[:-1], nodes[lengths] + np.arange(len(order)), np.searchsorted(targets, nodes),
        sources[by_target], targets, number[by_target],
    )


def forward(lattice: Lattice, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the summed probability of all ways to each node, and each edge's part of its target's sum.

    ``logs`` holds the pieces' log probabilities by piece and language.  Sums are kept as
    logarithms, since those of long words are too small for a floating-point number.
    """
    total = np.zeros((lattice.targets[-1] + 1, logs.shape[1]))
    parts = logs[lattice.pieces]
    firsts = np.flatnonzero(np.diff(lattice.targets, prepend=-1))
    for place in range(1, len(lattice.nodes)):
        here = slice(lattice.edges[place], lattice.edges[place + 1])
        node = lattice.nodes[place]
        # every node can be reached by a single byte, so each has its edges
        groups = firsts[node - lattice.nodes[1] : node - lattice.nodes[1] + _width(lattice, place, len(total))] - here.start
        own = lattice.targets[here] - node
        ways = parts[here]
        ways += total[lattice.sources[here]]
        most = np.maximum.reduceat(ways, groups)
        ways -= most[own]
        np.exp(ways, out=ways)
        sums = np.add.reduceat(ways, groups)
        ways /= sums[own]
        total[node : node + len(sums)] = most + np.log(sums)
    return total, parts


def _width(lattice: Lattice, place: int, nodes: int) -> int:
    after = lattice.nodes[place + 1] if place + 1 < len(lattice.nodes) else nodes
    return after - lattice.nodes[place]


def expected_counts(lattice: Lattice, logs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each language's model uses each piece over all segmentations, weighted by word and language."""
    total, uses = forward(lattice, logs)
    through = np.zeros_like(total)
    through[lattice.ends] = weights[lattice.order]
    for place in range(len(lattice.nodes) - 1, 0, -1):
        here = slice(lattice.edges[place], lattice.edges[place + 1])
        uses[here] *= through[lattice.targets[here]]
        np.add.at(through, lattice.sources[here], uses[here])
    return np.column_stack([np.bincount(lattice.pieces, use, len(logs)) for use in uses.T])


def batches_of(words: Words, chosen: np.ndarray) -> Iterator[slice]:
    """Slices of the chosen words with about BATCH_BYTES bytes each, whole words always."""
    sizes = np.cumsum(words.ends[chosen] - words.starts[chosen] + 1)
    start = 0
    while start < len(chosen):
        before = sizes[start - 1] if start else 0
        stop = max(int(np.searchsorted(sizes, before + BATCH_BYTES, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def letters_only(text: Column | str) -> Column:
    """Lower-cased letters of a text with their vowel signs and accents, and one space for anything between them."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"^\P{L}+|[^\p{L}\p{M}]\P{L}*", " "))


def train(labelled: DataFrame, vocabulary: str | None = None, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fits one model for each value of ``lang`` on the labelled documents (``doc_id``, ``text``, ``lang``).

    Of each language, the ``per_language`` documents with the smallest hashed ids
    are used.  Rows without a language are left out.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary_pieces = load_pieces(path)
    pieces = np.unique(np.array([piece_hash(p) for p in vocabulary_pieces], np.uint64))
    sizes = sorted({len(p) for p in vocabulary_pieces})
    labelled = labelled.select("doc_id", "text", "lang")
    order = F.xxhash64("doc_id"), "doc_id"
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(RANKED_PARTS))
    chosen = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", "lang", part.alias("part"))
        # first within parts, so that no task ranks a whole language
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
        .where(F.col("place") <= per_language)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("place") <= per_language)
        .select("doc_id", F.col("lang").alias("label"))
    )
    words = (
        labelled.join(F.broadcast(chosen), "doc_id")
        .where(F.col("lang") == F.col("label"))
        .select("lang", F.explode(F.split(letters_only("text"), " ")).alias("word"))
        .where("word <> ''")
        .groupBy("word", "lang")
        .count()
        .checkpoint()
    )
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    counted = words.groupBy("word").pivot("lang", languages).sum("count") if languages else words
    logs = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if not languages:
        return Model(languages, pieces, sizes, logs)
    counted = counted.checkpoint()
    for _ in range(ROUNDS):
        now = logs

        def count(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(now)
            for batch in batches:
                words = split_words(batch["word"])
                weights = np.column_stack([x.fill_null(0).to_numpy() for x in batch.columns[1:]])
                for part in batches_of(words, np.arange(len(words.hashes))):
                    lattice = cut(words, np.arange(part.start, part.stop), pieces, sizes)
                    total += expected_counts(lattice, now, weights[part])
            some = np.flatnonzero(total.any(axis=1))
            lists = pa.array(total[some].tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({"piece": pa.array(some), "counts": lists})

        sums = [F.sum(F.col("counts")[i]) for i in range(len(languages))]
        rows = counted.mapInArrow(count, "piece long, counts array<double>").groupBy("piece").agg(*sums).collect()
        chances = np.full_like(logs, SMOOTHING)
        for piece, *counts in rows:
            chances[piece] += counts
        logs = np.log(chances / chances.sum(axis=0))
    return Model(languages, pieces, sizes, logs)


def log_chances(words: Words, chosen: np.ndarray, model: Model) -> np.ndarray:
    """Log probability of each chosen word in each language, summed over all its segmentations."""
    result = np.empty((len(chosen), len(model.languages)))
    for part in batches_of(words, chosen):
        lattice = cut(words, chosen[part], model.pieces, model.sizes)
        result[part.start + lattice.order] = forward(lattice, model.logs)[0][lattice.ends]
    return result


class ScoredWords:
    """Log probabilities of words by language, remembered from one chunk of texts to the next."""

    def __init__(self, model: Model):
        self.model = model
        self.hashes = np.zeros(0, np.uint64)
        self.logs = np.zeros((0, len(model.languages)))

    def of(self, words: Words) -> np.ndarray:
        hashes, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        logs = np.empty((len(hashes), self.logs.shape[1]))
        place = np.searchsorted(self.hashes, hashes)
        old = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        old[inside] = self.hashes[place[inside]] == hashes[inside]
        logs[old] = self.logs[place[old]]
        logs[~old] = log_chances(words, first[~old], self.model)
        if len(self.hashes) + np.count_nonzero(~old) > REMEMBERED_WORDS:
            self.hashes, self.logs = hashes, logs
        else:
            self.hashes = np.insert(self.hashes, place[~old], hashes[~old])
            self.logs = np.insert(self.logs, place[~old], logs[~old], axis=0)
        return logs[number]


def predict_language(documents: DataFrame, model: Model) -> DataFrame:
    """The documents with ``lang_pred``, the likeliest language, and ``score``, its posterior probability.

    All languages are equally likely beforehand.  A text that is null or has no
    letter gets ``und`` and a score of 0, and so does every text if the model knows
    no language.  Columns of these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [name for name in documents.columns if name not in ("lang_pred", "score")]
    letters = spare_name(documents, "letters")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        scored = ScoredWords(shared.value)
        for batch in batches:
            for part in chunks(batch[letters]):
                rows = batch.slice(part.start, part.stop - part.start)
                words = split_words(rows[letters])
                known = np.diff(words.offsets) > 0
                best, chance = np.zeros(len(rows), int), np.zeros(len(rows))
                if languages and known.any():
                    sums = np.add.reduceat(scored.of(words), words.offsets[:-1][known])
                    sums = np.exp(sums - sums.max(axis=1, keepdims=True))
                    best[known] = sums.argmax(axis=1)
                    chance[known] = 1 / sums.sum(axis=1)
                else:
                    known = np.zeros(len(rows), bool)
                predicted = [languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
                columns = [rows[name] for name in names] + [pa.array(predicted, pa.string()), pa.array(chance)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "lang_pred", "score"])

    prepared = documents.select(*names, letters_only("text").alias(letters))
    schema = documents.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return prepared.mapInArrow(score, schema)


def held_out(doc_id: Column | str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part
