"""Symbols of recompression: equal spans get equal names wherever they lie, different ones different names."""

from __future__ import annotations

import numpy as np
import pytest

from quizstar.llm.hashing import mixed
from quizstar.llm.recompression import Symbols


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 9])
def test_names_tell_all_spans_of_small_texts_apart(vocabulary):
    rng = np.random.default_rng(vocabulary)
    codes_of = mixed(np.arange(1, vocabulary + 1, dtype=np.uint64))
    seen: dict[int, tuple] = {}
    for _ in range(60):
        bounds = np.r_[0, np.cumsum(rng.integers(0, 50, 5))]
        words = rng.integers(0, vocabulary, bounds[-1])
        symbols = Symbols(codes_of[words], bounds)
        spans = [(a, b) for low, high in zip(bounds, bounds[1:], strict=False) for a in range(low, high) for b in range(a + 1, high + 1)]
        if spans:
            starts, ends = np.array(spans).T
            names, salted = symbols.names(starts, ends), symbols.names(starts, ends, 1)
            assert (names != salted).all()
            assert all(seen.setdefault(n, tuple(words[a:b])) == tuple(words[a:b]) for n, (a, b) in zip(names.tolist(), spans, strict=True))
    assert len(seen) == len(set(seen.values()))


def test_no_words():
    assert len(Symbols(np.empty(0, np.uint64), np.zeros(3, int)).names(np.empty(0, int), np.empty(0, int))) == 0
