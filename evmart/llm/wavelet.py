"""Wavelet matrix: a sequence of token ids as bit-planes that answer access, count and position queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_BITS = 512
"""A running count of ones is stored for every block of this many bits."""
ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class WaveletMatrix(NamedTuple):
    """Plane k holds each id's k-th highest bit, in the order that stable sorting by the planes before it gives."""

    size: int
    zeros: list[int]
    planes: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, counts = [], [], []
        for shift in range(int(ids.max(initial=1)).bit_length() - 1, -1, -1):
            bits = (ids >> ids.dtype.type(shift)) & 1 == 1
            packed = np.packbits(bits)
            blocks = np.add.reduceat(ONES[packed], np.arange(0, len(packed), BLOCK_BITS // 8), dtype=np.uint32)
            planes.append(packed)
            counts.append(np.cumsum(blocks, dtype=np.uint32) - blocks)
            high = ids[bits]
            zeros.append(len(ids) - len(high))
            ids = np.concatenate([ids[~bits], high])
        return cls(len(ids), zeros, planes, counts)

    def _ones_before(self, plane: int, place: int) -> int:
        """Ones among the first ``place`` bits of a plane (rank)."""
        block = min(place // BLOCK_BITS, len(self.counts[plane]) - 1)
        whole = self.planes[plane][block * BLOCK_BITS // 8 : place // 8]
        ones = int(self.counts[plane][block]) + int(ONES[whole].sum())
        return ones + (int(self.planes[plane][place // 8]) >> (8 - place % 8)).bit_count() if place % 8 else ones

    def _place_of(self, plane: int, bit: int, number: int) -> int:
        """Where the bit's occurrence of that number, from 0, stands in a plane (select)."""
        before = self.counts[plane].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = int(np.searchsorted(before, number, "right")) - 1
        part = np.unpackbits(self.planes[plane][block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8])
        return block * BLOCK_BITS + int(np.flatnonzero(part == bit)[number - before[block]])

    def access(self, place: int) -> int:
        """The id at a place."""
        token = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.planes[plane][place // 8]) >> (7 - place % 8) & 1
            ones = self._ones_before(plane, place)
            place = zeros + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range_of(self, token: int, stop: int) -> tuple[int, int]:
        """Where the id's occurrences before ``stop`` stand in the order below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            low, high = self._ones_before(plane, start), self._ones_before(plane, stop)
            if token >> (len(self.planes) - plane - 1) & 1:
                start, stop = zeros + low, zeros + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of an id among the first ``stop`` places, or all."""
        start, end = self._range_of(token, self.size if stop is None else stop)
        return end - start

    def occurrence(self, token: int, number: int) -> int:
        """The place of the id's occurrence of that number, from 0."""
        start, end = self._range_of(token, self.size)
        if not 0 <= number < end - start:
            raise IndexError(f"token {token} occurs {end - start} times")
        place = start + number
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - plane - 1) & 1
            place = self._place_of(plane, bit, place - self.zeros[plane] if bit else place)
        return place

    def all(self) -> np.ndarray:
        """Every id in order, by undoing the planes' sorting from the last to the first."""
        ids = np.zeros(self.size, np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[plane], count=self.size).view(bool)
            above = np.empty_like(ids)
            above[~bits] = ids[: self.zeros[plane]]
            above[bits] = ids[self.zeros[plane] :] | np.uint32(1 << (len(self.planes) - plane - 1))
            ids = above
        return ids
