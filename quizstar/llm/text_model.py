"""Linear text models: a bounded labelled sample, its vocabulary and a small optimiser.

Features are the distinct tokens of a text (lower-cased letters and digits, or a run of
punctuation) that the vocabulary holds. Models are fitted on at most ``MAX_SAMPLE``
labelled rows, the ones whose hashed ids come first, and applied to every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizstar.session import materialize

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
MAX_SAMPLE = 20_000
MAX_VOCABULARY = 30_000
MIN_DOCUMENTS = 5


def tokens(text: str | None) -> set[str]:
    return set(TOKEN.findall(text.lower())) if text else set()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, max_rows: int = MAX_SAMPLE) -> DataFrame:
    """Distinct tokens and label of at most ``max_rows`` labelled documents.

    ``label`` is a whole number from 0; rows where it is null are left out, and the
    highest one counts where a document has several.
    """
    chosen = (
        labels.select("doc_id", label.cast("int").alias("label")).where("doc_id is not null and label >= 0")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "tokens": [sorted(tokens(t)) for t in frame["text"]]})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    return materialize(texts.mapInPandas(split, "label int, tokens array<string>"), "labelled-sample")


class SparseRows:
    """Rows of 0/1 features as one index array, with the products that fitting needs."""

    def __init__(self, sample: DataFrame, vocabulary: dict[str, int]):
        def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = [[vocabulary[t] for t in row if t in vocabulary] for row in frame["tokens"]]
                yield pd.DataFrame({"label": frame["label"], "ids": found})

        rows = sample.mapInPandas(index, "label int, ids array<int>").toArrow()
        self.labels = rows["label"].to_numpy()
        lists = rows["ids"].combine_chunks()
        self.columns = np.asarray(lists.flatten(), dtype=np.int64)
        self.rows = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
        self.width = len(vocabulary)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.labels))

    def transposed_dot(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.width)


def vocabulary_of(sample: DataFrame) -> dict[str, int]:
    """Numbers for the tokens that tell labels apart, the most telling first.

    A token counts by how far its documents with some label are from the number that chance
    would give, in standard deviations. It has to exceed sqrt(2 ln n), about the largest such
    value among n tokens unrelated to the labels; thousands of these would outweigh the few
    that matter. Tokens in fewer than ``MIN_DOCUMENTS`` sampled documents are left out.
    """
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    n, found = sum(sizes.values()), F.col("found")
    squares = []
    for label, size in sorted(sizes.items()):
        share = size / n
        variance = found * (1 - found / n) * (share * (1 - share))
        squares.append(F.pow(F.col(f"with_{label}") - found * share, 2) / F.when(variance > 0, variance))
    counted = (
        sample.select("label", F.explode("tokens").alias("token")).groupBy("token")
        .agg(F.count("*").alias("found"), *(F.count_if(F.col("label") == x).alias(f"with_{x}") for x in sizes))
        .where(found >= MIN_DOCUMENTS))
    scored = materialize(counted.select("token", F.array_max(F.array(*squares)).alias("square")), "token-scores")
    telling = scored.where(F.col("square") > 2 * np.log(max(scored.count(), 1)))
    return {row.token: i for i, row in enumerate(telling.orderBy(F.desc("square"), "token").limit(MAX_VOCABULARY).collect())}


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 150,
             rate: float = 0.1) -> np.ndarray:
    """Adam with a step length that falls to zero, so the result settles."""
    x, first, second = start.astype(float), np.zeros_like(start, float), np.zeros_like(start, float)
    for i in range(1, steps + 1):
        g = gradient(x)
        first = 0.9 * first + 0.1 * g
        second = 0.99 * second + 0.01 * g * g
        x = x - rate * (1 - i / (steps + 1)) * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-9)
    return x
