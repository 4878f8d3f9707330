"""Words of many texts at once: their places and hashes, computed on the text column's own bytes.

A word is a longest run of bytes other than the ASCII white space characters.
Every byte has a random 64-bit code; a word's hash is the Rabin-Karp polynomial
of its codes modulo 2**64, and a window's hash is the polynomial of its words'
hashes.  Two different windows share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20
"""Texts are taken in chunks of about this size, so memory doesn't follow the Arrow batch."""


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values after which every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


IN_WORD = np.ones(256, bool)
IN_WORD[list(WHITE_SPACE)] = False
CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) * IN_WORD


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, extended on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            factors = np.full(max(size, CHUNK_BYTES), BASE, np.uint64)
            factors[0] = 1
            cls.up = np.cumprod(factors)
            factors[1:] = pow(BASE, -1, 1 << 64)
            cls.down = np.cumprod(factors)
        return cls.up[:size], cls.down[:size]


class Words(NamedTuple):
    """Words of consecutive texts; text i has the words offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of the column that hold about ``limit`` bytes of text each, whole texts always."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> Words:
    """Words of a column of strings; a null text has none."""
    spans = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[spans[0] : spans[-1]] if body else np.zeros(0, np.uint8)
    bounds = spans - spans[0]
    inside = IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    if len(starts):
        up, down = Powers.of(len(data))
        hashes = mix(np.add.reduceat(CODES[data] * up, starts) * down[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words within one text, and the number of its first word."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hashes[:count].copy()
    for step in range(1, length):
        total *= np.uint64(BASE)
        total += words.hashes[step : step + count]
    owner = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    first = np.flatnonzero(owner[:count] == owner[length - 1 :])
    return mix(total[first]), first
