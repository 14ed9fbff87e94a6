"""Hashes of many spans of a byte array at once, with numpy."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20
LONG = 256


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and where each begins, with the end last; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Polynomial hashes modulo 2**64 of spans of 64-bit codes, all from one running sum."""

    def __init__(self, base: int = BASE):
        self.bases = [base, pow(base, -1, 1 << 64)]
        self.size = 0
        self._grow(BLOCK)
        self.codes = np.random.default_rng(base % 1000).integers(1, 1 << 63, 256, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if size > self.size:
            self.size = size
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in self.bases)

    def spans(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``codes[start:end]`` for each pair; equal spans get equal hashes wherever they lie."""
        self._grow(len(codes))
        sums = np.r_[np.uint64(0), np.cumsum(codes * self.up[:len(codes)])]
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def byte_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The same for ascending spans of bytes, in blocks so that memory stays small.

        Polynomials modulo a power of two are equal for some different texts of a thousand
        bytes, whatever the base, so spans over ``LONG`` bytes get a cryptographic hash.
        """
        out, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):
            low = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
            out[i:j] = self.spans(self.codes[data[low:ends[j - 1]]], starts[i:j] - low, ends[i:j] - low)
            i = j
        for i in np.flatnonzero(ends - starts > LONG):
            digest = blake2b(digest_size=8)
            for at in range(starts[i], ends[i], BLOCK):
                digest.update(self.codes[data[at:min(at + BLOCK, ends[i])]])
            out[i] = int.from_bytes(digest.digest(), "little")
        return out
