"""The items with the largest inner products for each query vector, without scoring every pair.

An inner product is at most the product of both lengths. Every query is first compared with the
longest items; its list so far then rules out all blocks of items too short to enter it. What is
left is compared too, so the lists are exact. Where lengths differ as much as the popularity of
courses does, a query meets about the same number of items however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizstar.operators.keys import surrogate_keys
from quizstar.session import materialize, ship_code_by_value

ship_code_by_value()

#: Items in the first block, which every query is compared with, and in each later one.
FIRST_BLOCK, BLOCK = 1024, 16_384
#: Queries that one group compares with a block, and the scores that it holds at a time.
QUERIES, SCORES = 50_000, 1 << 19


def _length() -> Column:
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _vectors(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _compare(k: int):
    """The comparison of one group of queries with one block of items."""
    def compare(queries: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        query, item, offered = queries["query"].to_numpy(), items["item"].to_numpy(), _vectors(items).T
        found = [(query[:0], item[:0], np.empty(0, np.float32))]
        step = max(SCORES // max(len(item), 1), 1)
        for start in range(0, len(query), step):
            some = queries.slice(start, step)
            scores = np.zeros((len(some), len(item)), np.float32)
            for x, y in zip(_vectors(some).T, offered, strict=True):  # in one order, so that equal vectors tie in every block
                scores += x[:, None] * y
            known = some["known"].combine_chunks()
            row, taken = np.repeat(np.arange(len(some)), known.value_lengths().to_numpy()), known.flatten().to_numpy()
            column = np.minimum(np.searchsorted(item, taken), len(item) - 1)
            here = item[column] == taken
            scores[row[here], column[here]] = -np.inf
            last = max(len(item) - k, 0)
            row, column = np.nonzero((scores >= np.partition(scores, last, axis=1)[:, last:last + 1]) & (scores > -np.inf))
            score = scores[row, column]
            order = np.lexsort((column, -score, row))
            order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]  # items that tie for the last place
            found.append((query[start + row[order]], item[column[order]], score[order]))
        return pa.table([np.concatenate(part) for part in zip(*found, strict=True)], ["query", "item", "score"])

    return compare


def _best(asked: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best items in each block that it asks for."""
    groups = asked.select(F.col("block").alias("block"), F.col("share").alias("share")).distinct()
    wanted = blocks.join(groups, "block").select("item", "features", F.col("block").alias("block"), "share")
    found = asked.groupBy("block", "share").cogroup(wanted.groupBy("block", "share")).applyInArrow(
        _compare(k), "query int, item int, score float")
    return materialize(found, "best-products")


def blocks_in_reach(queries: DataFrame, found: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Each query with every later ``block`` that may still hold one of its ``k`` best items."""
    least = found.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    longest = blocks.where("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    # The margin covers the rounding of scores.
    open_ = F.col("least").isNull() | (F.col("length") * F.col("longest") * (1 + 1e-5) >= F.col("least"))
    return queries.join(least, "query", "left").join(F.broadcast(longest), open_).select(*queries.columns, "block")


def top_products(queries: DataFrame, items: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` items of largest inner product, without its ``known`` ones.

    ``queries`` (query, features) and ``items`` (item, features) have unique 32-bit ids and
    vectors of one size; ``known`` holds (query, item) pairs to leave out. Returns query, item,
    rank from 1 and score; items that tie rank by their id.
    """
    placed, n_items = surrogate_keys(
        items.select("item", "features", _length().alias("length")), "place", [F.desc("length"), "item"], start=0)
    block = F.when(F.col("place") < FIRST_BLOCK, 0).otherwise(F.floor(F.col("place") / BLOCK) + 1).cast("int")
    blocks = placed.select("item", "features", "length", block.alias("block"))
    shares = max(4 * queries.sparkSession.sparkContext.defaultParallelism, -(-queries.count() // QUERIES))
    left_out = known.groupBy("query").agg(F.collect_list("item").alias("known"))
    asked = materialize(queries.join(left_out, "query", "left").select(
        "query", "features", _length().alias("length"), F.pmod(F.hash("query"), F.lit(shares)).alias("share"),
        F.coalesce("known", F.array().cast("array<int>")).alias("known")), "product-queries")
    found = _best(asked.withColumn("block", F.lit(0)), blocks.where("block = 0"), k)
    if n_items > FIRST_BLOCK:
        found = found.unionByName(_best(blocks_in_reach(asked, found, blocks, k), blocks, k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query", "item", "rank", F.col("score").cast("double").alias("score"))
