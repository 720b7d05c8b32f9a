"""Words of whole batches of texts as numpy arrays: bounds, 64-bit hashes and word windows.

A word is a run of bytes other than ASCII white space (space, tab to
carriage return).  Every function works on a column of texts at once and
never joins words of two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in order, in parts of about ``most`` bytes; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, low = np.cumsum(sizes, dtype=np.int64), 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(low, high - low)
        low = high


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the offsets where each begins (one more than texts); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words:
    """Words of a column of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; text ``i`` has
    the words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.bounds = text_bytes(texts)
        self.data = LOWER[data] if lower else data
        inside = ~SPACE[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        filled = self.bounds[1:] > self.bounds[:-1]
        heads, tails = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        begins[heads], stops[tails] = inside[heads], inside[tails]
        self.inside = inside
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self._sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of each stretch; equal stretches have equal hashes wherever they stand."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            powers = np.cumprod(np.full(n, BASE), dtype=np.uint64)
            np.cumsum(BYTE_CODES[self.data] * powers, out=self._sums[1:])
            self._inverse = np.cumprod(np.full(n + 1, BASE_INVERSE), dtype=np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` words, by the run's first word, and where each text's runs end."""
        count = max(0, len(hashes) - size + 1)
        runs = np.zeros(count, np.uint64)
        for k in range(size):
            runs = runs * BASE + hashes[k:k + count]
        return mix(runs), np.maximum(self.first[:-1], self.first[1:] - size + 1)
