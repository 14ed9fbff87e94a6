"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

Every document gets counts of symbols, repeated lines and repeated phrases. A fixed base
rule rejects very short and very repetitive texts. Beyond it, each signal gets a cutoff
per stratum (language): starting from the cutoff that rejects nothing, stricter ones are
tested in turn on labelled documents, and one is allowed only while an exact binomial
test shows that it rejects at most the permitted share of good documents. Testing in a
fixed order needs no correction within a stratum and signal; the error level is divided
by the number of strata times signals (Bonferroni), and the permitted share by the number
of signals, so the guarantee holds for all strata at once. Strata with too few labelled
documents get no cutoff, so nothing there is rejected beyond the base rule.

Everything is DataFrame functions; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizstar.llm.columns import WORD, tail, words_of
from quizstar.session import materialize

SYMBOLS = "#*$%&|<>"
STEPS = 100
SIGNALS = ("symbol_share", "repeat_share", "dup_line_share")


def _count_repeated(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and n_repeat_words: words in a three-word window found twice in ``words``.

    Windows are hashed and sorted with their positions, so equal ones become neighbours;
    each repeated window then adds the words it does not share with the next one. The
    cost is that of sorting, also for a text that is one long repetition. Each step is a
    column of its own, as Spark would otherwise compute a step again for each use, and
    carries no array that later steps don't need.
    """
    steps = {
        "pairs": F.zip_with("words", tail(F.col("words")), lambda a, b: F.xxhash64(a, b)),
        "triples": F.zip_with("pairs", tail(F.col("pairs")), lambda a, b: F.xxhash64(a, b)),
        "windows": F.slice("triples", F.lit(1), F.greatest(F.size("triples") - 2, F.lit(0))),
        "placed": F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
        "starts": F.sort_array(F.array_distinct(F.flatten(F.zip_with(
            "placed", tail(F.col("placed")),
            lambda x, after: F.when(x["h"] == after["h"], F.array(x["i"], after["i"])).otherwise(F.array().cast("array<int>")))))),
        "added": F.zip_with("starts", tail(F.col("starts")), lambda a, b: F.least(F.lit(3), b - a)),
        "n_repeat_words": F.coalesce(F.aggregate("added", F.lit(0), lambda total, n: total + n), F.lit(0)).cast("bigint"),
    }
    for name, step in steps.items():
        docs = docs.select(*keep, step.alias(name))
    return docs


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with counts over its whole text, zero for a null text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.select(*keep, text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    counted = split.select(*keep, "words", *(c.cast("bigint").alias(name) for name, c in counts.items()))
    return _count_repeated(counted, [*keep, *counts])


def _base_failed(s) -> Column:
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def _levels(s) -> Column:
    """Each signal as a whole step from 0 (absent) to STEPS."""
    shares = (
        s["n_symbols"] / F.greatest(s["word_chars"], F.lit(1)),
        s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
        20 * s["n_dup_lines"] / F.greatest(s["n_words"], F.lit(1)),
    )
    return F.array(*(F.ceil(F.least(x, F.lit(1.0)) * STEPS).cast("int") for x in shares))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed exactly in logarithms; null if k >= n * p."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    summed = F.aggregate(
        F.sequence(F.lit(0), k.cast("int")),
        F.struct(first.alias("term"), F.lit(float("-inf")).alias("total")),
        lambda s, i: F.struct(
            (s["term"] + F.log((n - i) / (i + 1)) + odds).alias("term"),
            (F.greatest(s["term"], s["total"])
             + F.log1p(F.exp(-F.abs(s["term"] - s["total"])))).alias("total")),
        lambda s: F.exp(s["total"]))
    return F.when(k < n * p, summed)


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.03,
                error: float = 0.05, clean_cost: int = 10) -> DataFrame:
    """One row per stratum: ``stratum`` and ``cutoffs``, the highest level kept per signal.

    ``measured`` has doc_id, stratum and the signals; ``labels`` has doc_id and quality
    (1 good, 0 poor, null ignored). Among the cutoffs that pass the test, the one that
    rejects most poor documents is taken, a rejected good one counting ``clean_cost``
    times, and the laxest on a tie. Rows that share an id are one trial, as the test takes
    trials for independent; a document with both labels is a poor one. Levels are counted
    before anything is compared, so at most ``STEPS`` + 1 rows of a stratum and signal remain.
    """
    judged = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    trials = (
        measured.where(~_base_failed(measured)).join(judged, "doc_id")
        .groupBy("doc_id").agg(F.min(F.struct("quality", "stratum", _levels(measured).alias("levels"))).alias("trial")))
    counted = (
        trials.select("trial.stratum", "trial.quality", F.posexplode("trial.levels").alias("signal", "level"))
        .groupBy("stratum", "signal", "level")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("poor")))
    grid = (
        counted.groupBy("stratum", "signal").agg(
            F.collect_list(F.struct("level", "good", "poor")).alias("bins"), F.sum("good").alias("n"))
        .select("stratum", "signal", "n", "bins", F.explode(F.sequence(F.lit(0), F.lit(STEPS))).alias("cutoff")))

    def above(name: str) -> Column:
        return F.aggregate("bins", F.lit(0).cast("bigint"),
                           lambda total, b: total + F.when(b["level"] > F.col("cutoff"), b[name]).otherwise(0))

    chains = counted.select("stratum").distinct().agg((F.count("*") * len(SIGNALS)).alias("chains"))
    allowed = max_false_rejection / len(SIGNALS)
    passed = (
        grid.select("stratum", "signal", "n", "cutoff", above("good").alias("lost"), above("poor").alias("caught"))
        .join(F.broadcast(chains))
        .where(binomial_tail(F.col("lost"), F.col("n"), allowed) <= error / F.col("chains")))
    best = passed.groupBy("stratum", "signal").agg(
        F.max(F.struct(F.col("caught") - clean_cost * F.col("lost"), "cutoff"))["cutoff"].alias("cutoff"))
    by_signal = F.map_from_entries(F.collect_list(F.struct("signal", "cutoff")))
    return best.groupBy("stratum").agg(by_signal.alias("m")).select(
        "stratum", F.array(*(F.coalesce(F.col("m")[i], F.lit(STEPS)) for i in range(len(SIGNALS)))).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add base_failed and kept to measured rows that carry ``stratum``.

    The cutoffs are written first, so Spark knows their size: it sends them to every task
    while they are small and shuffles otherwise.
    """
    rules = materialize(cutoffs, "quality-cutoffs").withColumnRenamed("stratum", "rule_stratum")
    joined = measured.join(rules, measured["stratum"].eqNullSafe(rules["rule_stratum"]), "left")
    strict = F.exists(F.zip_with(_levels(measured), F.col("cutoffs"), lambda x, c: x > c), lambda x: F.coalesce(x, F.lit(False)))
    return joined.select(
        *(measured[c] for c in measured.columns), _base_failed(measured).alias("base_failed"),
        (~_base_failed(measured) & ~F.coalesce(strict, F.lit(False))).alias("kept"))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Signals and verdict of every document: one row per row of ``docs``.

    A null or empty text has no words and fails the base rule. Repeated rows are judged
    alike; a null language is a stratum of its own; with no labels only the base rule acts.
    """
    measured = materialize(
        measure(docs.select("doc_id", "text", F.col("lang").alias("stratum")), ["doc_id", "stratum"]), "quality-signals")
    return judge(measured, fit_cutoffs(measured, labels)).drop("stratum")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep; rows that share an id stay if one of them is kept."""
    kept = quality_report(docs, labels).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
