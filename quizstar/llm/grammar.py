"""Re-Pair grammars over token ids: compression with random access.

The most frequent neighbouring pairs are replaced by new symbols, round after round, each
symbol standing for a pair of earlier ones. Pairs never span two documents, so every
document is a run of whole symbols and can be expanded alone; the stored expansion lengths
lead to any place inside it.

File format, all numbers little-endian: the eight bytes ``REPAIR01``; five 64-bit numbers:
the first symbol that is a rule, and how many rounds, rules, documents and symbols there
are; then per round the symbol after its last rule (64 bits); per rule its left and right
symbol (32 bits each) and its expansion length (32 bits); per document its id (64 bits,
with the smallest number for none) and the place after its last symbol (64 bits); and the
symbols: the low 16 bits of each, then its higher bits as planes of packed bits, lowest
plane first, as many as the last rule's symbol needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAGIC = b"REPAIR01"
ROUNDS = 8
LEAST = 8


def _replace(symbols: np.ndarray, joined: np.ndarray, next_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """One round: name all pairs at least a sixteenth as frequent as the most frequent one.

    ``joined`` tells which symbols may pair with the one after them. Where named pairs
    overlap, every second one of the run is replaced, from the left.
    """
    keys = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
    slots = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
    counts = np.bincount(slots[joined[:-1]], minlength=1 << 20)
    if counts.max() < LEAST:
        return None
    bound = max(LEAST, int(counts.max()) // 16)
    at = np.flatnonzero((counts >= bound)[slots] & joined[:-1])
    pairs, number, times = np.unique(keys[at], return_inverse=True, return_counts=True)
    frequent = times >= bound
    if not frequent.any():
        return None
    at, number = at[frequent[number]], (np.cumsum(frequent) - 1)[number[frequent[number]]]
    run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
    chosen = (np.arange(len(at)) - run_start) % 2 == 0
    at, number = at[chosen], number[chosen]
    symbols, joined = symbols.copy(), joined.copy()
    symbols[at] = next_symbol + number
    joined[at] = joined[at + 1]
    kept = np.ones(len(symbols), dtype=bool)
    kept[at + 1] = False
    return symbols[kept], joined[kept], pairs[frequent]


def _planes(first: int, rules: int) -> int:
    """Bits beyond the 16 lowest that the highest symbol has."""
    return max((first + rules - 1).bit_length() - 16, 0)


def compress(documents: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of the documents whose ids end at ``ends``; each has at least one id."""
    first = int(ids.max()) + 1
    symbols, joined = ids.astype(np.uint32), np.ones(len(ids), dtype=bool)
    joined[ends - 1] = False
    rules, tops = np.empty(0, np.uint64), []
    for _ in range(ROUNDS):
        done = _replace(symbols, joined, first + len(rules)) if len(symbols) > 1 else None
        if done is None:
            break
        symbols, joined, new = done
        rules = np.r_[rules, new]
        tops.append(first + len(rules))
    left, right = (rules >> np.uint64(32)).astype(np.int64), (rules & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.ones(first + len(rules), dtype=np.int64)
    for low, high in zip([first, *tops], tops, strict=False):
        lengths[low:high] = lengths[left[low - first:high - first]] + lengths[right[low - first:high - first]]
    head = np.array([first, len(tops), len(rules), len(documents), len(symbols)], dtype="<i8")
    names = np.array([np.iinfo(np.int64).min if d is None else d for d in documents], dtype="<i8")
    parts = [head, np.array(tops, "<i8"), left.astype("<u4"), right.astype("<u4"), lengths[first:].astype("<u4"),
             names, (np.flatnonzero(~joined) + 1).astype("<i8"), (symbols & 0xFFFF).astype("<u2"),
             *(np.packbits((symbols >> (16 + b)).astype(np.uint8) & 1) for b in range(_planes(first, len(rules))))]
    return MAGIC + b"".join(p.tobytes() for p in parts)


@dataclass
class Grammar:
    """An opened file."""

    first: int
    tops: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    documents: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> Grammar:
        if content[:8] != MAGIC:
            raise ValueError("not a file of grammar-compressed token ids")
        first, rounds, rules, documents, symbols = (int(x) for x in np.frombuffer(content, "<i8", 5, 8))
        at, parts = 48, []
        for kind, n in (("<i8", rounds), ("<u4", rules), ("<u4", rules), ("<u4", rules), ("<i8", documents), ("<i8", documents), ("<u2", symbols)):
            parts.append(np.frombuffer(content, kind, n, at))
            at += parts[-1].nbytes
        whole, plane = parts.pop().astype(np.uint32), (symbols + 7) // 8
        for b in range(_planes(first, rules)):
            bits = np.unpackbits(np.frombuffer(content, np.uint8, plane, at + b * plane), count=symbols)
            whole |= bits.astype(np.uint32) << np.uint32(16 + b)
        return cls(first, *parts, whole)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for; rules are undone a round at a time, latest first."""
        for low in [*self.tops[:-1][::-1], self.first] if len(self.tops) else []:
            rule = symbols >= low
            place = np.arange(len(symbols)) + np.cumsum(rule) - rule
            out = np.empty(len(symbols) + int(rule.sum()), dtype=np.uint32)
            out[place] = symbols
            which = symbols[rule] - self.first
            out[place[rule]], out[place[rule] + 1] = self.left[which], self.right[which]
            symbols = out
        return symbols

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        rule = symbols >= self.first
        lengths = np.ones(len(symbols), dtype=np.int64)
        lengths[rule] = self.lengths[symbols[rule] - self.first]
        return lengths

    def sizes(self) -> np.ndarray:
        """How many ids each document has."""
        return np.diff(np.r_[0, np.cumsum(self.symbol_lengths(self.symbols))][self.ends], prepend=0)

    def document(self, i: int) -> np.ndarray:
        return self.expand(self.symbols[self.ends[i - 1] if i else 0:self.ends[i]])

    def slice(self, i: int, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of document i, expanding only the symbols that hold them."""
        symbols = self.symbols[self.ends[i - 1] if i else 0:self.ends[i]]
        after = np.cumsum(self.symbol_lengths(symbols))
        low, high = np.searchsorted(after, start, "right"), np.searchsorted(after, stop, "left") + 1
        before = int(after[low - 1]) if low else 0
        return self.expand(symbols[low:high])[start - before:stop - before]
