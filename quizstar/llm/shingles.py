"""Words, word shingles and their hashes for whole batches of texts, with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quizstar.llm.hashing import SpanHasher, mixed, text_bytes


class WordReader:
    """Splits texts into words at ASCII white space and hashes the words."""

    def __init__(self, lower: bool = False):
        self.hasher = SpanHasher()
        byte = np.arange(256, dtype=np.uint8)
        if lower:
            self.hasher.codes[65:91] = self.hasher.codes[97:123]
        self.inside = ~np.isin(byte, [9, 10, 11, 12, 13, 32])

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each text the number of words before it."""
        inside = self.inside[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in a row, and where each text's words begin, with the end last."""
        data, offsets = text_bytes(texts)
        starts, ends, bounds = self.spans(data, offsets)
        return self.hasher.byte_spans(data, starts, ends), bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it is shorter, and none without words."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD1342543DE82EF95) + words[i:len(words) - size + 1 + i]
    return mixed(total)
