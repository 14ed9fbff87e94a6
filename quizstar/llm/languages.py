"""Language identification in two steps: the language family first, then the language in it.

A text is its relative frequencies of one to four byte n-grams, hashed and square-rooted.
A softmax model tells families apart; within a family every pair of languages has a linear
support vector machine of its own, so closely related languages are compared directly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizstar.llm.text_model import minimise
from quizstar.session import materialize

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu",
    "indo-aryan": "hi ur bn mr ne pa gu si",
    "iranian": "fa ku ps tg",
    "semitic": "ar he mt am",
    "turkic": "tr az kk uz ky tk",
    "dravidian": "ta te kn ml",
    "austronesian": "id ms jv tl mg",
}
UNKNOWN = "und"

#: Most texts that a model is fitted on, shared equally among the languages that have enough.
MAX_SAMPLE = 4_000
WIDTH_BITS = 13
ORDERS = (1, 2, 3, 4)
BLOCK = 1 << 20

# Anything in ASCII but letters counts as a space, so numbers and signs say nothing.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language.lower()[:2] in codes.split()), language)


def features(text: str | None) -> np.ndarray:
    """Square roots of the relative n-gram frequencies of a whole text, of length 1; block by block."""
    data = f" {(text or '').lower()} ".encode("utf-8", "replace")
    counts = np.zeros(1 << WIDTH_BITS)
    for start in range(0, len(data), BLOCK):
        letters = _LETTERS[np.frombuffer(data, np.uint8)[start:start + BLOCK + max(ORDERS) - 1]]
        gram = np.zeros(len(letters), np.uint32)
        for n in ORDERS:
            if n <= len(letters):
                gram = (gram[:len(letters) - n + 1] << np.uint32(8)) | letters[n - 1:]
                places = ((gram ^ np.uint32(n * 0x3C6EF372)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - WIDTH_BITS)
                counts += np.bincount(places[:BLOCK], minlength=len(counts))
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Family and pair models fitted on feature rows and their languages."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray, penalty: float = 1e-4):
        self.languages = sorted(set(languages))
        self.families = sorted({family_of(x) for x in self.languages})
        self.members = [[x for x in self.languages if family_of(x) == f] for f in self.families]
        self.family_weights = self._fit_families(rows, languages, penalty)
        self.pairs = [pair for members in self.members for pair in combinations(members, 2)]
        self.pair_weights = np.array([self._fit_pair(rows, languages, *pair, penalty) for pair in self.pairs], np.float32)

    def _fit_families(self, rows: np.ndarray, languages: np.ndarray, penalty: float) -> np.ndarray:
        is_family = np.array([[family_of(x) == f for f in self.families] for x in languages], float)
        shape = (len(self.families), rows.shape[1])

        def gradient(flat: np.ndarray) -> np.ndarray:
            weights = flat.reshape(shape).astype(np.float32)
            error = (_softmax(rows @ weights.T) - is_family).astype(np.float32)
            return (error.T @ rows / len(rows) + penalty * weights).ravel()

        return minimise(gradient, np.zeros(shape[0] * shape[1])).reshape(shape).astype(np.float32)

    @staticmethod
    def _fit_pair(rows: np.ndarray, languages: np.ndarray, one: str, other: str, penalty: float) -> np.ndarray:
        """Squared-hinge support vector machine, positive for ``one``; both languages weigh the same."""
        chosen = np.isin(languages, [one, other])
        rows, sign = rows[chosen], np.where(languages[chosen] == one, 1.0, -1.0)
        weight = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1))

        def gradient(weights: np.ndarray) -> np.ndarray:
            short = np.maximum(0, 1 - sign * (rows @ weights.astype(np.float32)))
            return (-2 * weight * short * sign).astype(np.float32) @ rows + penalty * weights

        return minimise(gradient, np.zeros(rows.shape[1]))

    def predict(self, text: str) -> tuple[str, float]:
        """The language and how sure the family model and the language's closest contest are, 0 to 1."""
        row = features(text)
        families = _softmax(self.family_weights @ row)
        best = int(families.argmax())
        members = self.members[best]
        if len(members) == 1:
            return members[0], float(families[best])
        margins = {p: float(w @ row) for p, w in zip(self.pairs, self.pair_weights) if p[0] in members}
        contests = {x: [m if p[0] == x else -m for p, m in margins.items() if x in p] for x in members}
        winner = max(members, key=lambda x: (sum(m > 0 for m in contests[x]), sum(contests[x])))
        return winner, float(families[best] / (1 + np.exp(-4 * min(contests[winner]))))


def fit_languages(docs: DataFrame, learn: Column, max_rows: int = MAX_SAMPLE) -> LanguageModel | None:
    """A model of ``lang`` from at most ``max_rows`` texts where ``learn`` is true; None if there are none.

    Languages share the sample equally, as far as they have texts: a row comes in by its hashed
    id times its language's number of rows. A document counts once, however often it is repeated.
    """
    labelled = docs.where(learn & F.expr("lang is not null and text is not null and doc_id is not null"))
    ids = labelled.groupBy("doc_id").agg(F.max("lang").alias("lang"))
    sizes = ids.groupBy("lang").agg(F.count("*").alias("n"))
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) + 1) * F.col("n").cast("double")
    chosen = ids.join(sizes, "lang").orderBy(draw, "doc_id").limit(max_rows).select("doc_id", "lang")

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: features(text).astype(np.float16).tobytes())

    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    sample = materialize(texts.groupBy("doc_id", "lang").agg(F.max("text").alias("text")).select("lang", packed("text").alias("row")),
                         "language-sample").toArrow()
    if not len(sample):
        return None
    rows = np.frombuffer(b"".join(sample["row"].to_pylist()), np.float16).reshape(len(sample), -1).astype(np.float32)
    return LanguageModel(rows, np.array(sample["lang"].to_pylist(), dtype=object))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from the text alone.

    A text that is null or has no letter, and any text without a model, is ``und`` with score 0.
    Columns of these names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0) if text is None else model.predict(text) for text in texts]
        return pd.DataFrame(found, columns=["lang", "score"])

    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    found = docs.withColumn("lang_pred", predicted(readable))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})
