"""Byte-pair encoding of whole texts, and decoding back to vocabulary strings.

The tokenizer file is a JSON description of a lower-casing BPE with word ends:
text is composed (NFC), lower-cased and split by a fixed pattern; white space
goes; each piece is merged on its own.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from evmart.llm.word_ids import WordIds
from evmart.llm.words import chunks

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
)


REMEMBERED_PIECES = 200_000
"""Pieces whose ids a worker keeps: words that differ in case or punctuation alone share them."""


@lru_cache
def byte_characters() -> tuple[str, ...]:
    """The printable character that stands for each byte: itself where it prints, else the next from U+0100."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return tuple(chr(b) if b in prints else chr(next(others)) for b in range(256))


class Bpe:
    """Encodes words by merging their symbols in the order of the merge ranks."""

    def __init__(self, description: str):
        content = json.loads(description)
        vocabulary = content["model"]["vocab"]
        suffix = content["model"]["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.inner = [vocabulary[c] for c in byte_characters()]
        self.last = [vocabulary[c + suffix] for c in byte_characters()]
        self.merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(content["model"]["merges"])
        }
        self.strings = np.empty(max([*vocabulary.values(), *self.special.values()]) + 1, object)
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.strings[number] = token.encode()
        self.piece_ids = lru_cache(REMEMBERED_PIECES)(self.merge)

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece: a queue holds the known pairs by rank, a linked list the symbols left."""
        *inner, last = piece.encode()
        symbols: list[int | None] = [self.inner[b] for b in inner] + [self.last[last]]
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if found := self.merges.get((symbols[i], symbols[j])):
                heapq.heappush(queue, (found[0], i, symbols[i], symbols[j], found[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while queue:
            _, i, left, right, joined = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = joined, None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [symbol for symbol in symbols if symbol is not None]

    def encode(self, word: str) -> list[int]:
        """Ids of a text; special tokens written out in it get their own ids."""
        if self.specials and self.specials.search(word):
            ids = []
            for part in self.specials.split(word):
                ids += [self.special[part]] if part in self.special else self.encode(part)
            return ids
        # lower() alone would pick the final form of a sigma at a word's end
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return [i for piece in PIECES.findall(word) for i in self.piece_ids(piece)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The vocabulary strings, joined by a space; word ends stay as the vocabulary writes them."""
        return b" ".join(self.strings[ids].tolist())


@lru_cache(maxsize=1)
def _word_ids(description: str) -> tuple[Bpe, WordIds]:
    bpe = Bpe(description)
    return bpe, WordIds(lambda words: [bpe.encode(word) for word in words])


def encode_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The documents with ``token_ids`` and ``decoded``, the text that those ids decode to.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  Null and empty texts have no ids and
    decode to an empty text.  Columns of these two names are replaced.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    documents = documents.drop("token_ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, known = _word_ids(shared.value)
        for batch in batches:
            for part in chunks(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                ids, offsets = known.ids(rows["text"])
                decoded = [bpe.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
                columns = [*rows.columns, lists, pa.array(decoded, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "token_ids", "decoded"])

    schema = T.StructType([*documents.schema.fields]).add("token_ids", T.ArrayType(T.IntegerType()))
    return documents.mapInArrow(encode, schema.add("decoded", T.StringType()))
