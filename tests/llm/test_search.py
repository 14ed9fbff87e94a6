"""Ranked search compared with scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quizstar.llm import search
from quizstar.llm.search import ScoreTree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {capital: capital + 32 for capital in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _scores(texts, query):
    """Score of every text for a query, term by term as the ranking defines it."""
    counts = [Counter(_terms(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    documents, total = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(term for c in counts for term in c)
    scores = []
    for count, size in zip(counts, sizes):
        length = 75 + 25 * size * documents // max(total, 1)
        scores.append(sum(
            math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1)))
            * (10**9 * count[term] // (1000 * count[term] + 12 * length)) for term in _terms(query) if count[term]))
    return scores


def _documents(seed):
    """Random texts with ties, repeated rows, very long, empty and null ones."""
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4000)] + ["Éa", "éa", "ÉA", "x-y", "日本"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200]))) for _ in range(300)]
    rows = list(enumerate([*texts, None, "", " .,; ", "w1 " * 300_000, texts[0], texts[0]], start=5))
    return [*rows, (None, texts[1]), rows[3]]


@pytest.mark.parametrize("batch", [10_000, 50])
def test_ranking_matches_scoring_everything(spark, monkeypatch, batch):
    monkeypatch.setattr(search, "RANGES", 4)
    monkeypatch.setattr(search, "DOCUMENTS", batch)
    monkeypatch.setattr(search, "MAX_TERMS", 40)  # so that the queries take several passes
    docs = _documents(1)
    queries = [(i, " ".join((docs[i][1] or "").split()[:30]) + " W2 w2 ÉA") for i in range(0, 40, 3)]
    queries += [(100, None), (101, "no_such_term"), (102, "日本"), (None, "w1"), (3, None)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, rank int").repartition(4)
        rows = search.search(table, spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = defaultdict(list)
    for r in rows:
        found[r.item_id].append((r.rank, r.doc_id, r.score))
    for item, text in {i: t for i, t in queries if (i, t) != (3, None)}.items():
        scored = [(-score, -1 if d is None else d, d) for score, (d, _) in zip(_scores([t for _, t in docs], text), docs) if score]
        expected = [(i + 1, d, -score) for i, (score, _, d) in enumerate(sorted(scored, key=lambda s: s[:2])[:7])]
        assert sorted(found[item]) == expected, item


def test_tree_finds_the_highest_sums():
    rng = np.random.default_rng(2)
    for rows, columns in [(1, 1), (3, 90), (70, 5), (40, 200)]:
        grid = rng.integers(0, 50, (rows, columns)) * (rng.random((rows, columns)) < 0.3)
        grid[0, 0] = 7
        at = np.nonzero(grid)
        tree = ScoreTree(at[0], at[1], grid[at])
        asked, times = np.arange(0, rows, 2), rng.integers(1, 4, len(range(0, rows, 2)))
        sums = times @ grid[asked]
        column, found = tree.best(asked, times, 5, 1)
        assert (sums[column] == found).all()
        least = max(1, np.sort(sums)[::-1][:5][-1])
        assert sorted(column) == [c for c in range(columns) if sums[c] >= least]


def test_empty_tables_have_no_results(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(docs.limit(0), items).collect() == []
    assert search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert [r.doc_id for r in search.search(docs, items).collect()] == [1]
