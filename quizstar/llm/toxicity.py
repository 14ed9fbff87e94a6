"""Severity of toxic language from a cumulative-link (proportional odds) regression.

A document's score is the sum of the weights of its tokens. Ordered thresholds cut the
score into grades, and all thresholds share the weights: P(grade > j) is the logistic
function of score - threshold j. The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizstar.llm.text_model import SparseRows, labelled_sample, minimise, tokens, vocabulary_of

PENALTY = 2e-4


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray


def fit_severity(docs: DataFrame, labels: DataFrame, grade: Column) -> SeverityModel:
    """Fit on a bounded sample (``text_model.MAX_SAMPLE``) of documents graded 0, 1, 2, ...

    Without labels, or with one grade only, the model has no thresholds and every severity is 0.
    """
    sample = labelled_sample(docs, labels, grade)
    vocabulary = vocabulary_of(sample)
    data = SparseRows(sample, vocabulary)
    grades = np.unique(data.labels)
    if len(grades) < 2:
        return SeverityModel({}, np.empty(0))
    n, cuts = len(data.labels), int(grades[-1])
    above = data.labels[:, None] > np.arange(cuts)

    def unpack(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights and thresholds; gaps between thresholds are exponentials, so they stay ordered."""
        return x[cuts:], np.concatenate([x[:1], x[0] + np.cumsum(np.exp(x[1:cuts]))])

    def gradient(x: np.ndarray) -> np.ndarray:
        weights, thresholds = unpack(x)
        passed = _logistic(data.dot(weights)[:, None] - thresholds)
        upper = np.hstack([np.ones((n, 1)), passed])
        lower = np.hstack([passed, np.zeros((n, 1))])
        row = np.arange(n)
        p = np.maximum(upper[row, data.labels] - lower[row, data.labels], 1e-12)
        slope = passed * (1 - passed)
        at_upper = np.where(data.labels > 0, slope[row, np.maximum(data.labels - 1, 0)], 0) / p
        at_lower = np.where(data.labels < cuts, slope[row, np.minimum(data.labels, cuts - 1)], 0) / p
        by_threshold = (np.bincount(np.maximum(data.labels - 1, 0), at_upper, cuts)
                        - np.bincount(np.minimum(data.labels, cuts - 1), at_lower, cuts)) / n
        tail = np.cumsum(by_threshold[::-1])[::-1]
        first = np.concatenate([tail[:1], tail[1:] * np.exp(x[1:cuts])])
        return np.concatenate([first, -data.transposed_dot(at_upper - at_lower) / n + PENALTY * weights])

    start = np.zeros(cuts + data.width)
    start[0] = -np.log(max(above[:, 0].mean(), 1e-6) / max(1 - above[:, 0].mean(), 1e-6))
    weights, thresholds = unpack(minimise(gradient, start))
    return SeverityModel({t: float(weights[i]) for t, i in vocabulary.items()}, thresholds)


def severity(model: SeverityModel, text: Column) -> Column:
    """Expected grade of a text; that of a text without known tokens if null or empty."""
    weights, thresholds = model.weights, model.thresholds

    @F.pandas_udf("double")
    def expected(texts: pd.Series) -> pd.Series:
        score = np.array([sum(weights[t] for t in weights.keys() & tokens(x)) for x in texts], dtype=float)
        return pd.Series(_logistic(score[:, None] - thresholds).sum(axis=1))

    return expected(text)


def grade_documents(docs: DataFrame, labels: DataFrame, grade: Column) -> DataFrame:
    """doc_id, expected severity and whether it is toxic (nearer to grade 1 than to 0), for every row."""
    model = fit_severity(docs, labels, grade)
    return docs.select("doc_id", severity(model, F.col("text")).alias("severity")).withColumn("toxic", F.col("severity") >= 0.5)
