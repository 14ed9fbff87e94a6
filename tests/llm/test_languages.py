"""Language identification on held-out texts of the document table and on odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quizstar.llm import languages
from quizstar.llm.languages import family_of, features, fit_languages, identify


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    found = identify(docs, fit_languages(docs, ~held_out)).where(held_out & F.expr("lang is not null"))
    right, total, low, high = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 200 and right >= 0.98 * total and 0 <= low <= high <= 1


def _labelled(spark):
    """Made-up words for the test: two related languages, one of another family and one of an unknown code."""
    words = {"es": "el nino come pan con la nina", "pt": "o menino come pao com a menina", "de": "der junge isst brot mit dem kind", "xx": "zuk zak zik zoz"}
    rows = [(4 * i + k, " ".join(w for w in text.split() if (i + len(w)) % 5), lang) for i in range(20) for k, (lang, text) in enumerate(words.items())]
    rows += [rows[0]] * 500
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), words


def test_odd_texts(spark):
    docs, words = _labelled(spark)
    model = fit_languages(docs, F.lit(True))
    texts = [None, "", " 12 | 34 ", "日", "El Nino " * 200_000, *words.values()]
    odd = spark.createDataFrame([(i, t, "de", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, score string")
    rows = {r.doc_id: r for r in identify(odd, model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3 and rows[0].score == 0
    assert rows[3].lang_pred in words
    assert [rows[i].lang_pred for i in range(4, 9)] == ["es", *words]


def test_sample_is_bounded_and_counts_a_document_once(spark, monkeypatch):
    docs, _ = _labelled(spark)
    seen = []
    monkeypatch.setattr(languages, "LanguageModel", lambda rows, langs: seen.extend(langs))
    fit_languages(docs, F.lit(True), max_rows=1000)
    assert len(seen) == 80
    seen.clear()
    fit_languages(docs, F.lit(True), max_rows=30)
    assert len(seen) == 30 and set(seen) == {"es", "pt", "de", "xx"}


def test_nothing_to_learn_from(spark):
    docs, _ = _labelled(spark)
    assert fit_languages(docs, F.lit(False)) is None
    assert {(r.lang_pred, r.score) for r in identify(docs, None).collect()} == {("und", 0.0)}
    assert identify(docs.limit(0), fit_languages(docs, F.lit(True))).count() == 0


def test_features_don_t_depend_on_blocks(monkeypatch):
    text = "Über die Brücke 12 gehen " * 50
    whole = features(text)
    monkeypatch.setattr(languages, "BLOCK", 64)
    assert np.allclose(whole, features(text)) and np.isclose((whole**2).sum(), 1)


def test_families():
    assert family_of("de") == family_of("EN-gb") == "germanic" and family_of("xx") == "xx"
