"""Exact search for the largest inner products."""

from __future__ import annotations

import numpy as np

from quizstar.operators import products

VECTOR = "features array<float>"


def _vectors(spark, name, values):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], f"{name} int, {VECTOR}")


def _lists(found):
    rows = found.orderBy("query", "rank").collect()
    return {q: [(r["item"], r["score"]) for r in rows if r["query"] == q] for q in {r["query"] for r in rows}}


def test_products_are_those_of_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(products, "FIRST_BLOCK", 20)
    monkeypatch.setattr(products, "BLOCK", 64)
    rng = np.random.default_rng(3)
    items = rng.normal(size=(400, 6)) / np.arange(1, 401)[:, None] ** 0.5
    items[301] = items[300] = items[7]  # ties go to the smaller id
    items, queries = items.astype(np.float32), rng.normal(size=(40, 6)).astype(np.float32)
    queries[5] = 0
    scores = sum(queries[:, i, None] * items[:, i] for i in range(6))
    known = [(q, int(i)) for q in range(40) for i in rng.choice(400, q % 4, replace=False)]
    known += [(1, i) for i in range(398)] + [(2, int(i)) for i in np.argsort(-scores[2])[:150]] + [(3, 1000)]
    for q, i in known:
        if i < 400:
            scores[q, i] = -np.inf
    want = {q: [(int(i), float(s[i])) for i in np.lexsort((np.arange(400), -s))[:5] if s[i] > -np.inf] for q, s in enumerate(scores)}
    found = products.top_products(_vectors(spark, "query", queries), _vectors(spark, "item", items),
                                  spark.createDataFrame(known, "query int, item int"), 5)
    assert _lists(found) == want


def test_short_items_are_compared_only_with_queries_they_can_serve(spark):
    blocks = spark.createDataFrame([(0, 9.0), (1, 2.0), (1, 1.0), (2, 0.5)], "block int, length double")
    queries = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 1.0), (4, 4.0)], "query int, length double")
    found = spark.createDataFrame([(1, 8.0), (1, 2.5), (2, 8.0), (2, 2.0), (3, 8.0), (4, 9.0), (4, 1.0)], "query int, score float")
    open_ = products.blocks_in_reach(queries, found, blocks, 2).select("query", "block").orderBy("query", "block").collect()
    assert [tuple(r) for r in open_] == [(2, 1), (3, 1), (3, 2), (4, 1), (4, 2)]
