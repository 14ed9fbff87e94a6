"""Repeated word passages, found by recompression.

Recompression names runs of equal symbols, then pairs of neighbours, round after round. A
name is a hash of what it stands for, so all tasks give equal things the same name without
exchanging any. Whether a boundary between symbols outlives a round depends only on the
symbols beside it; equal passages are therefore cut alike, and carry equal symbols, in their
interior. Two things follow from the symbols:

* The boundary that outlives most rounds, judged by the words of a window alone, is the
  window's anchor.
* A passage is named by its symbols: the highest ones that lie in its interior, and towards
  both ends the ever lower ones that no word outside has a part in. Passages are equal if these
  are, so a few symbols reveal and verify a repeat, however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quizstar.llm.hashing import BASE, mixed, text_bytes
from quizstar.llm.repeats import Parse, Tokens, ranges, remove_repeats
from quizstar.llm.shingles import WordReader

WINDOW = 35
BLOCK = 12
ROUNDS = 7


@dataclass
class HalfRound:
    """The symbols before a half round and what it makes of the boundaries in front of them."""

    names: np.ndarray
    #: In a round of pairs, whether a symbol can only be a pair's first; else it can only be its second.
    first: np.ndarray | None
    #: The boundaries that stay, and how many of them lie before each place.
    stay: np.ndarray
    before: np.ndarray
    #: Where the boundaries that stay lie in the text, and the first and last place that decide it.
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(codes: np.ndarray, bounds: np.ndarray) -> tuple[list[HalfRound], np.ndarray]:
    """All half rounds over the codes of a batch of texts, and the symbols after the last.

    Before the first round every place is a boundary, decided by itself. Text ends stay one
    whatever stands there; from the first round on they count as decided by places outside
    the text, so that no window takes one, or one that hangs on it, for an anchor.
    """
    at, names = np.arange(len(codes), dtype=np.int32), codes
    edge = np.zeros(len(codes) + 1, dtype=bool)
    edge[bounds] = True
    edge = edge[:-1]
    low, high, rounds = at, at, []
    for r in range(2 * ROUNDS if len(codes) else 0):
        first = mixed(names + np.uint64(r)) & np.uint64(1) == 0 if r % 2 else None
        gone = np.zeros(len(at), dtype=bool)
        gone[1:] = names[1:] == names[:-1] if first is None else first[:-1] & ~first[1:]
        gone &= ~edge
        low = np.minimum(low - edge, np.append(low[:1], low[:-1]))
        high = np.maximum(high + edge, np.append(high[1:], np.int32(len(codes) + (r > 0))))
        stay = np.flatnonzero(~gone).astype(np.int32)
        joined = np.diff(np.append(stay, np.int32(len(at))))
        second = names[np.minimum(stay + 1, len(at) - 1)]
        merged = mixed(names[stay] * np.uint64(3) + (joined.astype(np.uint64) if first is None else second))
        at, low, high, edge = at[stay], low[stay], high[stay], edge[stay]
        before = np.append(np.int32(0), np.cumsum(~gone, dtype=np.int32))
        rounds.append(HalfRound(names, first, stay, before, at, low, high))
        names = np.where(joined > 1, merged, names[stay])
    return rounds, names


def _added(name: np.ndarray, symbol: np.ndarray, count: np.ndarray, kind: int) -> np.ndarray:
    """``name`` with ``count`` equal symbols added, where there are any; ``kind`` tells round and end."""
    part = mixed(symbol + count.astype(np.uint64) * np.uint64(BASE) + np.uint64(kind))
    return np.where(count > 0, mixed(name * np.uint64(3) + part), name)


class Symbols(Parse):
    """Words of a batch of texts as recompression sees them."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray) -> None:
        self.rounds, self.top = recompress(codes, bounds)

    def anchors(self, starts: np.ndarray, window: int) -> np.ndarray:
        """The first of the longest-lived boundaries in each window; the window's start if none outlives a round."""
        anchor, open_ = starts.copy(), np.arange(len(starts))
        for r in reversed(self.rounds):
            first = np.searchsorted(r.low, starts[open_])
            inside = first < len(r.at)
            inside[inside] = r.high[first[inside]] <= starts[open_[inside]] + window
            anchor[open_[inside]] = r.at[first[inside]]
            open_ = open_[~inside]
        return anchor

    def names(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        """Spans named by their symbols.

        Every half round takes off, at both ends, the symbols that words outside the span could
        join, and adds them to the name. The others go on to the next one as they do in every equal span.
        """
        name, out = np.full(len(starts), salt, np.uint64), np.empty(len(starts), np.uint64)
        open_, i, j = np.arange(len(starts)), starts, ends
        for kind, r in enumerate(self.rounds):
            if r.first is None:
                begin = np.minimum(np.append(r.stay, len(r.names))[r.before[i + 1]], j)
                end = np.maximum(r.stay[r.before[j] - 1], begin)
            else:
                begin = i + ~r.first[i]
                end = j - (r.first[j - 1] & (begin < j))
            name = _added(name, r.names[i], begin - i, 2 * kind)
            name = _added(name, r.names[j - 1], j - end, 2 * kind + 1)
            out[open_] = name
            left = begin < end
            open_, name, i, j = open_[left], name[left], r.before[begin[left]], r.before[end[left]]
        while len(open_):
            name = _added(name, self.top[i], np.ones(len(i), int), 2 * len(self.rounds))
            out[open_] = name
            left = i + 1 < j
            open_, name, i, j = open_[left], name[left], i[left] + 1, j[left]
        return out


class Words(Tokens):
    """Words between ASCII white space, unchanged."""

    def __init__(self) -> None:
        self.reader = WordReader()

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.reader.words(texts)

    def parse(self, codes: np.ndarray, bounds: np.ndarray) -> Symbols:
        return Symbols(codes, bounds)

    def kept(self, texts: pa.Array, removed: np.ndarray) -> list[bytes]:
        data, offsets = text_bytes(texts)
        starts, ends, bounds = self.reader.spans(data, offsets)
        left = ~removed
        sizes = (ends - starts + 1)[left]
        out = np.r_[data, np.uint8(32)][ranges(starts[left], sizes)]
        out[np.cumsum(sizes) - 1] = 32
        places = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(left)][bounds]]
        return [out[a:max(a, b - 1)].tobytes() for a, b in zip(places, places[1:], strict=False)]


def remove_repeated_words(docs: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Remove every word in a run of ``window`` words that starts anywhere else too; see ``repeats``."""
    return remove_repeats(docs, Words, window, block)
