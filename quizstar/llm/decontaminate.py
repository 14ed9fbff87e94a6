"""Finds benchmark passages in documents, also with small edits.

Benchmark texts are cut into overlapping probes. By the q-gram lemma, a place that matches
a probe of m characters with at most k edits shares at least m - q + 1 - k * q of its
q-grams, all on k + 1 neighbouring diagonals (place in the document minus place in the
probe). Shared q-grams are counted in overlapping bands of diagonals; bands that reach the
bound are verified by an alignment that stays within the band.

Texts are lower-cased and runs of white space count as one blank. Documents are only
mapped, never shuffled. The benchmark goes to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 8
PROBE = 80
EDITS = 0.06
BLOCK_CHARS = 2_000_000
SEGMENT = 1 << 17
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


def _characters(text: str | None) -> np.ndarray:
    plain = " ".join((text or "").lower().split())
    return np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _grams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q = 8 characters at each place, by joining hashes of halves."""
    grams, factor, width = chars.astype(np.uint64) + np.uint64(1), int(FACTOR), 1
    while width < Q:
        grams = grams[:-width] * np.uint64(factor) + grams[width:] if len(grams) > width else grams[:0]
        factor, width = factor * factor % (1 << 64), 2 * width
    return grams ^ (grams >> np.uint64(29))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * FACTOR) >> np.uint64(64 - FILTER_BITS)


@dataclass
class ProbeIndex:
    """Probes as rows of a table, and for each q-gram the probes and places that have it."""

    items: np.ndarray
    chars: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    probe: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def build_index(items: list[tuple[int, str]]) -> ProbeIndex | None:
    """Index the probes of (item id, text) pairs; texts under Q characters hold no passage."""
    probes = []
    for item, text in items:
        chars = _characters(text)
        if len(chars) >= Q:
            last = max(len(chars) - PROBE, 0)
            probes += [(item, chars[s:s + PROBE]) for s in sorted({*range(0, last, PROBE // 2), last})]
    if not probes:
        return None
    lengths = np.array([len(c) for _, c in probes])
    grams = [_grams(c) for _, c in probes]
    sizes = np.array([len(g) for g in grams])
    flat = np.concatenate(grams)
    order = np.argsort(flat, kind="stable")
    distinct, first = np.unique(flat[order], return_index=True)
    seen = np.zeros(1 << FILTER_BITS, dtype=bool)
    seen[_slot(distinct)] = True
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return ProbeIndex(
        np.array([i for i, _ in probes]), np.stack([np.pad(c, (0, PROBE - len(c))) for _, c in probes]), lengths,
        np.minimum((lengths * EDITS).astype(int), (lengths - Q) // Q), distinct, np.append(first, len(flat)),
        np.repeat(np.arange(len(probes)), sizes)[order], place[order], seen)


def _align(chars: np.ndarray, index: ProbeIndex, probe: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Fewest edits between each probe and the text on the band of diagonals that begins at ``diagonal``."""
    width = 2 * int(index.edits[probe].max()) + 2
    across = np.arange(width)
    cost, least = np.zeros((len(probe), width), dtype=int), np.full(len(probe), PROBE)
    for i in range(PROBE):
        at = diagonal[:, None] + i + across
        inside = (at >= 0) & (at < len(chars))
        same = inside & (chars[np.clip(at, 0, len(chars) - 1)] == index.chars[probe, i][:, None])
        skipped = np.hstack([cost[:, 1:] + 1, np.full((len(probe), 1), PROBE)])
        cost = np.minimum(cost + ~same, skipped)
        cost = np.minimum.accumulate(cost - across, axis=1) + across
        ended = index.lengths[probe] == i + 1
        least[ended] = cost[ended].min(axis=1)
    return least


def find_passages(text: str | None, index: ProbeIndex) -> list[tuple[int, int, int, int]]:
    """(item, start, end, edits) of every item found: the span its probes cover in the normalised text."""
    chars = _characters(text)
    spans: dict[int, tuple[int, int, int]] = {}
    for begin in range(0, max(len(chars) - Q + 1, 0), SEGMENT):
        piece = chars[begin:begin + SEGMENT + 2 * PROBE]
        grams = _grams(piece)
        at = np.flatnonzero(index.seen[_slot(grams)])
        known = np.searchsorted(index.grams, grams[at])
        true = index.grams[np.minimum(known, len(index.grams) - 1)] == grams[at]
        at, known = at[true], known[true]
        if not len(at):
            continue
        times = index.first[known + 1] - index.first[known]
        entry = np.repeat(index.first[known], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        probe = index.probe[entry]
        step = index.edits[probe] + 1
        band = (np.repeat(at, times) - index.place[entry]) // step + PROBE
        key, shared = np.unique(np.concatenate([probe * (1 << 32) + band, probe * (1 << 32) + band - 1]), return_counts=True)
        probe, band = key >> 32, (key & 0xFFFFFFFF) - PROBE
        edits = index.edits[probe]
        enough = shared >= index.lengths[probe] - Q + 1 - edits * Q
        probe, diagonal, edits = probe[enough], (band * (edits + 1))[enough], edits[enough]
        if not len(probe):
            continue
        needed = _align(piece, index, probe, diagonal)
        for p, d, n in zip(*(x[needed <= edits] for x in (probe, diagonal, needed)), strict=True):
            item, start = int(index.items[p]), max(int(d) + begin, 0)
            s, e, m = spans.get(item, (start, 0, PROBE))
            spans[item] = (min(s, start), max(e, min(start + int(index.lengths[p]), len(chars))), min(m, int(n)))
    return [(item, *span) for item, span in sorted(spans.items())]


def _indexes(benchmark: DataFrame) -> Iterator[ProbeIndex]:
    """Indexes of at most about ``BLOCK_CHARS`` characters each that together hold every item."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = 1 + int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        if index := build_index([(r.item_id, r.text) for r in rows]):
            yield index


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it; clean documents have none.

    start and end bound the passage in the normalised text, to within the edits. Null and
    empty texts on either side match nothing; repeated rows are searched alike.
    """
    schema = "doc_id bigint, item_id bigint, start int, end int, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):
        def search(frames: Iterator[pd.DataFrame], index: ProbeIndex = index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = [(i, *x) for i, t in zip(frame["doc_id"], frame["text"], strict=True) for x in find_passages(t, index)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage is found."""
    def clean(index: ProbeIndex) -> Column:
        return F.pandas_udf(lambda texts: texts.map(lambda t: not find_passages(t, index)), "boolean")("text")

    for index in _indexes(benchmark):
        docs = docs.where(clean(index))
    return docs
