"""Ranked lexical search over a grid of terms and documents, kept as quadtrees of score maxima.

Documents are scored in batches. A batch's grid has one row per search term and one column per
document, and each non-empty cell holds what the term adds to the document's score. The grid is
split in four again and again; a K2-tree's bitmap says which quarters hold anything, and each
has the highest score below it. A search follows its terms' rows down together: the sum of
their maxima bounds every document of a range of columns, and the most promising ranges are
split first, until no range left can reach the results.

All of a score is 64-bit integer arithmetic but a term's weight, the whole part of
1000 * ln((2 N + 2) / (2 df + 1)) over the N documents with a term.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizstar.session import materialize

# A term is a run of ASCII letters, digits and anything beyond ASCII; in UTF-8 bytes, lower-cased.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
BLOCK = 1 << 20

#: Distinct terms that are searched for at a time; more queries take further passes.
MAX_TERMS = 50_000
#: Documents in one grid, ranges split at a time, and most tasks that search.
DOCUMENTS = 10_000
RANGES = 256
MAX_TASKS = 10_000
NO_ID = -(1 << 63)


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """All terms of a text in order, in lists from about a megabyte of text each."""
    text, start = (text or b"").lower(), 0
    while start < len(text):
        gap = GAP.search(text, start + BLOCK)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text, start, end)
        start = end


class ScoreTree:
    """Quadtree over the cells of a grid, with the highest value below every node.

    Nodes are numbered level by level from the root, 0. Four bits for each inner node say which
    quarters exist, and the count of bits set up to a quarter's own is its node's number.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(rows.max()), int(columns.max()), 1).bit_length()
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            code |= ((rows >> bit & 1) << 2 * bit + 1) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(code)
        code, values = code[order], values[order]
        bits, highest = [], [values]
        for _ in range(self.height):
            parents = code >> 2
            new = np.r_[True, parents[1:] != parents[:-1]]
            quarters = np.zeros(4 * int(new.sum()), bool)
            quarters[4 * (np.cumsum(new) - 1) + (code & 3)] = True
            values, code = np.maximum.reduceat(values, np.flatnonzero(new)), parents[new]
            bits.append(quarters)
            highest.append(values)
        # The node -1 stands for an empty quarter: its own quarters and its value come last.
        self.exists = np.concatenate([*bits[::-1], np.zeros(4, bool)])
        self.number = np.cumsum(self.exists, dtype=np.int32)
        self.highest = np.concatenate([*highest[::-1], [0]])

    def best(self, rows: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and sums of ``times * value`` over ``rows``: all that may be among the ``k`` highest.

        Sums below ``least`` are left out, and ties with the last result are kept.
        """
        nodes = np.zeros((1, len(rows)), np.int32)
        column, left = np.zeros(1, np.int64), np.full(1, self.height)
        bound = self.highest[nodes] @ times
        found, sums = [], np.empty(0, np.int64)
        while len(bound):
            chosen = np.arange(len(bound)) if len(bound) <= RANGES else np.argpartition(-bound, RANGES)[:RANGES]
            bit = rows >> (left[chosen, None] - 1) & 1
            quarter = (4 * nodes[chosen] + 2 * bit)[:, None, :] + np.array([0, 1])[:, None]
            below = np.where(self.exists[quarter], self.number[quarter], -1).reshape(-1, len(rows)).astype(np.int32)
            reach = self.highest[below] @ times
            place, depth = (2 * column[chosen, None] + [0, 1]).ravel(), np.repeat(left[chosen] - 1, 2)
            done = (depth == 0) & (reach >= least)
            found.append(place[done])
            sums = np.r_[sums, reach[done]]
            if len(sums) >= k:
                least = max(least, int(np.partition(sums, len(sums) - k)[len(sums) - k]))
            rest, more = bound >= least, (depth > 0) & (reach >= least)
            rest[chosen] = False
            nodes, column = np.concatenate([nodes[rest], below[more]]), np.r_[column[rest], place[more]]
            left, bound = np.r_[left[rest], depth[more]], np.r_[bound[rest], reach[more]]
        return np.concatenate(found)[sums >= least], sums[sums >= least]


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of the vocabulary it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                held, size = Counter(), 0
                for words in terms_of(text.as_py()):
                    held.update(map(vocabulary.get, words))
                    size += len(words)
                held.pop(None, None)
                sizes.append(size)
                terms.append(list(held))
                counts.append(list(held.values()))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, lists), pa.array(counts, lists)],
                ["doc_id", "size", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialize(texts.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<int>"), "search-postings")


def _search_batches(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, total: int, k: int):
    """The search of one task: each query's best documents so far also bound its later batches."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = [np.empty(0, np.int64)] * len(queries), [np.empty(0, np.int64)] * len(queries)
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch["size"]))  # documents of like length score alike
            size = batch["size"].to_numpy()
            doc_id = batch["doc_id"].fill_null(NO_ID).to_numpy()
            columns = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
            rows = batch["terms"].flatten().to_numpy().astype(np.int64)
            often = batch["counts"].flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * size * documents // total
            tree = ScoreTree(rows, columns, weights[rows] * (1_000_000_000 * often // (1000 * often + 12 * length[columns])))
            for i, (terms, times) in enumerate(queries):
                least = int(scores[i][-1]) if len(scores[i]) == k else 1
                found, sums = tree.best(terms, times, k, least)
                ids[i], scores[i] = np.r_[ids[i], doc_id[found]], np.r_[scores[i], sums]
                first = np.lexsort((ids[i], -scores[i]))[:k]
                ids[i], scores[i] = ids[i][first], scores[i][first]
        number = np.repeat(np.arange(len(queries)), [len(x) for x in ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int64()), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))],
            ["query", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, texts: list[list[bytes]], vocabulary: dict[bytes, int], k: int) -> DataFrame:
    postings = _postings(docs, vocabulary)
    documents, total = postings.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    queries = []
    for words in texts:
        often = Counter(vocabulary[w] for w in words)
        queries.append((np.array(list(often), np.int64), np.array(list(often.values()), np.int64)))
    tasks = min(max(documents // DOCUMENTS, 1), MAX_TASKS)
    search = _search_batches(queries, weights, documents, total, k)
    return materialize(postings.where("size(terms) > 0").repartition(tasks).mapInArrow(search, "query long, doc_id long, score long"), "search-results")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for every query text.

    ``queries`` has ``item_id`` and ``text``; of several texts with one id the greatest counts.
    Equal scores rank by ascending id, a null id first. Documents that hold none of a query's
    terms aren't results, so null and empty texts never are, and a query may have fewer than
    ``k``. A repeated document row is a result of its own.
    """
    spark = docs.sparkSession
    id_type = queries.schema["item_id"].dataType.simpleString()
    results, ids, texts, vocabulary = [], [], [], {}

    def finish() -> None:
        if vocabulary:
            names = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {id_type}")
            results.append(_search_block(docs, texts, vocabulary, k).join(F.broadcast(names), "query").drop("query"))

    for item_id, text in queries.groupBy("item_id").agg(F.max("text").alias("text")).toLocalIterator():
        words = [w for part in terms_of((text or "").encode()) for w in part]
        if not words:
            continue
        if len(vocabulary) > MAX_TERMS:
            finish()
            ids, texts, vocabulary = [], [], {}
        ids.append(item_id)
        texts.append(words)
        for word in words:
            vocabulary.setdefault(word, len(vocabulary))
    finish()
    if not results:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID + 1} - 1)").alias("doc_id"), "score")
