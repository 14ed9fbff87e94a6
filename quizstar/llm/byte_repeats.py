"""Repeated strings of bytes, found by anchors of least hash.

A window's anchor is the first of its 16-byte strings with the smallest hash, so equal
windows have it at the same offset; ``repeats`` does the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quizstar.llm.hashing import BASE, SpanHasher, text_bytes
from quizstar.llm.repeats import Parse, Tokens, remove_repeats

WINDOW = 200
BLOCK = 32
GRAM = 16


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima within blocks of that length."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


class HashedBytes(Parse):
    """Bytes with running sums of polynomial hashes."""

    def __init__(self, codes: np.ndarray, hashers: list[SpanHasher]) -> None:
        self.codes, self.hashers = codes, hashers

    def anchors(self, starts: np.ndarray, window: int) -> np.ndarray:
        if not len(starts):
            return starts
        grams, factor, width = self.codes, BASE, 1
        while width < GRAM:
            grams = grams[:-width] * np.uint64(factor) + grams[width:]
            factor, width = factor * factor % (1 << 64), 2 * width
        placed = ((grams ^ (grams >> np.uint64(31))) * np.uint64(BASE) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        return (sliding_minimum(placed, window - GRAM + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def names(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        return self.hashers[salt].spans(self.codes, starts, ends)


class Bytes(Tokens):
    """The UTF-8 bytes of a text."""

    def __init__(self) -> None:
        self.hashers = [SpanHasher(), SpanHasher(BASE - 2)]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        return self.hashers[0].codes[data], offsets

    def parse(self, codes: np.ndarray, bounds: np.ndarray) -> HashedBytes:
        return HashedBytes(codes, self.hashers)

    def kept(self, texts: pa.Array, removed: np.ndarray) -> list[bytes]:
        data, offsets = text_bytes(texts)
        left = data[~removed].tobytes()
        places = np.r_[0, np.cumsum(~removed)][offsets].tolist()
        return [left[a:b] for a, b in zip(places, places[1:], strict=False)]


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Remove every byte of a string of ``window`` bytes that starts anywhere else too; see ``repeats``."""
    return remove_repeats(docs, Bytes, window, block)
