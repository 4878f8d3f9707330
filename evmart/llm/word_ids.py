"""Token ids of whole texts, for tokenizers that never join characters across white space.

Texts are cut at white space and, for tokenizers that lower-case and keep letters, digits and
punctuation apart, between those too: so "The," and "the" share their letters' ids.  Each
different piece of a chunk is encoded once and its ids are laid out for all its
occurrences by array operations.  Pieces stay in a bounded memory, sorted by hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from evmart.llm.words import CODES, Powers, Words, mix, split_words

REMEMBERED_PIECES = 1_000_000

LETTER, DIGIT, SIGN = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
"""Kinds of ASCII characters that a tokenizer may keep apart; an apostrophe may belong to letters, and < | > to special tokens."""
KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = LETTER
KINDS[ord("0") : ord("9") + 1] = DIGIT
KINDS[[ord(sign) for sign in '!"#$%&()*+,-./:;=?@[\\]^_`{}~']] = SIGN


def split_pieces(texts: pa.Array) -> Words:
    """The texts' words in lower case, cut between ASCII letters, signs and single digits.

    A letter before a non-ASCII character keeps its case, since the two may be one
    character in two parts.  Texts with "<|", which begins special tokens, are cut at white space only.
    """
    words = split_words(texts)
    data = words.data
    if not len(words.starts) or b"<|" in data.tobytes():
        return words
    capital = (data >= ord("A")) & (data <= ord("Z"))
    capital[:-1] &= data[1:] < 0x80
    data = data + 32 * capital.astype(np.uint8)
    kinds = KINDS[data]
    left, right = kinds[:-1], kinds[1:]
    cut = (left > 0) & (right > 0) & ((left != right) | (left == DIGIT))
    opens, closes = np.zeros(len(data), bool), np.zeros(len(data), bool)
    opens[words.starts], closes[words.ends - 1] = True, True
    opens[1:] |= cut
    closes[:-1] |= cut
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = Powers.of(len(data))
    hashes = mix(np.add.reduceat(CODES[data] * up, starts) * down[starts])
    offsets = np.searchsorted(starts, np.r_[words.starts, len(data)][words.offsets])
    return Words(data, starts, ends, hashes, offsets)


class WordIds:
    """Encodes texts with ``encode``, which takes a list of words and returns a list of ids for each."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.lengths, self.used = (np.zeros(0, np.int64) for _ in range(3))
        self.packed = np.zeros(0, np.uint32)
        self.chunk = 0
        # a tokenizer that keeps pieces apart gives the ids of the whole from those of the parts
        whole, parts = "It's 1a23,b.C-Dé x", ["it's", "1", "a", "2", "3", ",", "b", ".", "c", "-", "dé", "x"]
        self.split = split_pieces if encode([whole])[0] == [i for ids in encode(parts) for i in ids] else split_words

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Adds new words; beyond the limit, those unused for longest go, but none of the present chunk."""
        ids = self.encode(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        packed = np.fromiter((i for own in ids for i in own), np.uint32, lengths.sum())
        starts = len(self.packed) + np.cumsum(lengths) - lengths
        if len(self.keys) + len(keys) > REMEMBERED_PIECES:
            kept = (self.used > np.median(self.used)) | (self.used == self.chunk)
            places = self.places(self.starts[kept], self.lengths[kept])
            self.packed = self.packed[places]
            self.keys, self.lengths, self.used = self.keys[kept], self.lengths[kept], self.used[kept]
            self.starts = np.cumsum(self.lengths) - self.lengths
            starts = len(self.packed) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts, self.lengths = np.insert(self.starts, at, starts), np.insert(self.lengths, at, lengths)
        self.used = np.insert(self.used, at, self.chunk)
        self.packed = np.concatenate([self.packed, packed])

    @staticmethod
    def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The numbers from each start on, as many as its length, in a row."""
        ends = np.cumsum(lengths)
        return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end."""
        words = self.split(texts)
        keys, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.chunk += 1
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        self.used[at[known]] = self.chunk
        if not known.all():
            self.learn(keys[~known], [words.text(i).decode() for i in first[~known]])
            at = np.searchsorted(self.keys, keys)
        lengths, starts = self.lengths[at][number], self.starts[at][number]
        return self.packed[self.places(starts, lengths)], np.r_[0, np.cumsum(lengths)][words.offsets]
