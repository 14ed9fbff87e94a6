"""Mixes documents to target shares of domains that each belongs to only in part.

A softmax classifier, fitted on a labelled table, gives each document a probability for
every domain. Documents then get rates (expected numbers of copies), at least zero, such
that the expected tokens of each domain, summed over all documents, meet the targets.
Rates start at one and move by projected gradient steps on the squared gap. A step is the
same few numbers, one per domain, for all documents, so the whole fit is a list of steps:
each iteration is one aggregation in which every document's rate is worked out anew.
"""

from __future__ import annotations

import warnings
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizstar.llm.text_model import TOKEN, SparseRows, labelled_sample, minimise, vocabulary_of
from quizstar.session import materialize

PENALTY = 2e-4
MAX_STEPS = 60
TOLERANCE = 1e-6
#: A gap to the targets of more than this share of all tokens is reported.
MISSED = 1e-3
#: Most copies that a document may be used for.
MOST = 4.0


def fit_domains(docs: DataFrame, labels: DataFrame, domain: Column, domains: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Weights per token and offsets of a softmax classifier for domains 0 to ``domains`` - 1.

    It is fitted on a bounded sample (``text_model.MAX_SAMPLE``). Without labels every
    domain is as likely.
    """
    sample = labelled_sample(docs, labels, domain)
    vocabulary = vocabulary_of(sample)
    data = SparseRows(sample, vocabulary)
    n = max(len(data.labels), 1)
    truth = data.labels[:, None] == np.arange(domains)

    def gradient(x: np.ndarray) -> np.ndarray:
        table = x.reshape(domains, -1)
        scores = np.stack([data.dot(row[1:]) + row[0] for row in table], axis=1)
        scores -= scores.max(axis=1, keepdims=True) if len(scores) else 0
        p = np.exp(scores)
        miss = (p / p.sum(axis=1, keepdims=True) - truth) / n
        return np.concatenate([np.concatenate([[miss[:, d].sum()], data.transposed_dot(miss[:, d]) + PENALTY * row[1:]])
                               for d, row in enumerate(table)])

    table = minimise(gradient, np.zeros(domains * (data.width + 1))).reshape(domains, -1)
    return {t: table[:, i + 1].copy() for t, i in vocabulary.items()}, table[:, 0].copy()


def memberships(weights: dict[str, np.ndarray], offsets: np.ndarray, text: Column) -> Column:
    """``n_tokens`` of a text and ``p``, its probability for each domain.

    A null or blank text has no tokens, and the offsets alone decide its probabilities.
    """
    number = {t: i for i, t in enumerate(weights)}
    table = np.array(list(weights.values())).reshape(-1, len(offsets))

    @F.pandas_udf("n_tokens bigint, p array<double>")
    def posterior(texts: pd.Series) -> pd.DataFrame:
        sizes, out = [], []
        for text in texts:
            found = TOKEN.findall(text.lower()) if text else []
            known = sorted(number[t] for t in number.keys() & set(found))
            score = offsets + table[np.array(known, dtype=int)].sum(axis=0)
            p = np.exp(score - score.max())
            sizes.append(len(found))
            out.append(p / p.sum())
        return pd.DataFrame({"n_tokens": sizes, "p": out})

    return posterior(text)


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after all steps: each moves it along the memberships, then keeps it from zero to ``MOST``."""
    def move(rate: Column, step: np.ndarray) -> Column:
        change = reduce(lambda a, b: a + b, (F.col("p")[d] * float(c) for d, c in enumerate(step)))
        return F.least(F.lit(MOST), F.greatest(F.lit(0.0), rate - change))

    return reduce(move, steps, F.lit(1.0))


def fit_rates(members: DataFrame, targets: list[float], total: float | None = None,
              whole: int | None = None) -> list[np.ndarray]:
    """Steps whose rates bring the expected tokens per domain to ``targets`` (shares).

    ``members`` has n_tokens and the memberships p. The mix holds ``total`` tokens, by
    default as many as there are. With ``whole`` that domain keeps all of its tokens, and the
    other targets are upper limits: a domain below its share stays as it is. Targets out of
    reach (few documents belong to a domain, and none is used more than ``MOST`` times) are
    approached until the gap stops closing, and a warning tells the shares reached. Steps are
    scaled by the domains' overlap among documents with a positive rate, which takes a few
    rounds instead of thousands.
    """
    k = len(targets)
    shares = np.array(targets, dtype=float) / sum(targets)
    pairs = [(a, b) for a in range(k) for b in range(a, k)]

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rated = members.select("n_tokens", "p", _rate(steps).alias("rate"))
        n = F.col("n_tokens")
        row = rated.agg(
            *(F.sum(n * F.col("rate") * F.col("p")[d]) for d in range(k)),
            *(F.sum(F.when(F.col("rate") > 0, n * F.col("p")[a] * F.col("p")[b])) for a, b in pairs)).first()
        values = np.array([x or 0.0 for x in row])
        overlap = np.zeros((k, k))
        for (a, b), v in zip(pairs, values[k:], strict=True):
            overlap[a, b] = overlap[b, a] = v
        return values[:k], overlap

    steps: list[np.ndarray] = []
    now, overlap = totals(steps)
    if whole is None:
        wanted = shares * (total if total is not None else now.sum())
    else:
        wanted = np.minimum(now, shares * now[whole] / shares[whole])
    size, length = np.abs(now - wanted).sum(), 1.0
    for _ in range(MAX_STEPS):
        if size <= TOLERANCE * max(wanted.sum(), 1) or length < 1e-3:
            break
        step = length * np.linalg.lstsq(overlap, now - wanted, rcond=1e-9)[0]
        after, its_overlap = totals([*steps, step])
        if (left := np.abs(after - wanted).sum()) < size:
            steps, now, overlap, size, length = [*steps, step], after, its_overlap, left, min(1.0, 2 * length)
        else:
            length /= 4
    if size > MISSED * max(wanted.sum(), 1):
        warnings.warn(f"domains have shares {np.round(now / max(now.sum(), 1), 4)} instead of {np.round(wanted / wanted.sum(), 4)}", stacklevel=2)
    return steps


def mix_rates(docs: DataFrame, labels: DataFrame, domain: Column, targets: list[float], whole: int | None = None) -> DataFrame:
    """doc_id, n_tokens, memberships p and rate of every row; words and runs of signs are tokens."""
    weights, offsets = fit_domains(docs, labels, domain, len(targets))
    members = docs.select("doc_id", memberships(weights, offsets, F.col("text")).alias("found"))
    members = materialize(members.select("doc_id", "found.*"), "memberships")
    return members.withColumn("rate", _rate(fit_rates(members, targets, whole=whole)))


def thin_out(docs: DataFrame, labels: DataFrame, domain: Column, limits: list[float], whole: int, surplus: float = 1.0) -> DataFrame:
    """The rows of ``docs`` without those that put a domain over its share; none comes twice.

    Domain ``whole`` keeps its tokens and the others' shares are upper limits, so a table
    within them stays as it is. A row stays with a chance of its rate times ``surplus``, at
    most 1, settled by a hash of its id so that the choice is repeatable; rows that share an
    id, or have none, stay or go together.
    """
    weights, offsets = fit_domains(docs, labels, domain, len(limits))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    scored = materialize(docs.select(row, memberships(weights, offsets, F.col("text")).alias("found")), "memberships")
    steps = fit_rates(scored.select("found.*"), limits, whole=whole)
    part = F.pmod(F.xxhash64("doc.doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return scored.select("doc", "found.p").where(_rate(steps) * surplus > part).select("doc.*")
