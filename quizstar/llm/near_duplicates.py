"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document is its set of distinct word shingles. A sketch has ``COORDINATES`` places. In
each round every shingle falls into a hashed place, which keeps the smallest value of the
earliest round that reached it; later rounds, one place each, fill what is left, so every
place is filled and agreement between sketches is concentrated around the similarity.
Documents that agree on all places of a band share a bucket.

Equal sets are one node. In a bucket all nodes are first compared with its smallest one,
then, where the bucket still holds several components, nodes of different components with
each other. The comparison uses parity bits of the sets: their difference is never more
than the number of shingles that the sets don't share, so it only rules out pairs that are
surely not similar enough. What is left is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizstar.llm.graphs import connected_components
from quizstar.llm.hashing import mixed
from quizstar.llm.shingles import WordReader, shingles
from quizstar.session import materialize

SHINGLE_WORDS = 5
COORDINATES, BAND = 96, 4
PARITY_BITS = 2048
GROUP = 2048
SLICE = 500


def sketch(items: np.ndarray, places: int = COORDINATES) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes."""
    empty = np.uint64((1 << 64) - 1)
    out = np.full(places, empty, dtype=np.uint64)
    for r in range(2 * places):
        value = mixed(items + np.uint64((r + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = (value >> np.uint64(32)) % np.uint64(places) if r < places else np.full(len(value), r - places)
        np.minimum.at(out, place.astype(np.int64), (np.uint64(r) << np.uint64(56)) | (value >> np.uint64(8)))
        if (out != empty).all():
            break
    return out


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets, a slice of documents at a time."""
    reader = WordReader(lower=True)
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            words, bounds = reader.words(batch.column("text").slice(at, SLICE))
            yield batch.column("doc_id").slice(at, SLICE), [
                np.unique(shingles(words[a:b], SHINGLE_WORDS)) for a, b in zip(bounds, bounds[1:], strict=False)]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, bands and parity bits of every document's set."""
    for ids, sets in _sets(batches):
        bands, parity, prints = [], [], []
        for s in sets:
            if not len(s):
                bands.append(None), parity.append(None), prints.append(None)
                continue
            places = sketch(s).reshape(-1, BAND)
            keys = np.arange(len(places), dtype=np.uint64)
            for i in range(BAND):
                keys = mixed(keys * np.uint64(0xD1342543DE82EF95) + places[:, i])
            bands.append(keys.view(np.int64))
            parity.append(np.packbits(np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.int64))
            prints.append(np.array([mixed(s + np.uint64(1)).sum(), mixed(s + np.uint64(2)).sum()], np.uint64).tobytes())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "print", "bands", "parity"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "items"])


def _with_hubs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's smallest node and the others, as far as they may be similar enough."""
    hubs = members.groupBy("bucket").agg(F.min(F.struct("doc_id", "n_shingles", "parity")).alias("hub"))
    pairs = members.join(hubs, "bucket").where("doc_id <> hub.doc_id")
    differing = F.aggregate(F.zip_with("parity", "hub.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return pairs.where(differing * (100 + percent) <= (100 - percent) * (F.col("n_shingles") + F.col("hub.n_shingles"))).select(
        F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()


def _across_components(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a bucket's nodes in different components that may be similar enough.

    A bucket of more than ``GROUP`` nodes is dealt into parts, and every two parts meet in a
    group of their own, so that no task holds more than two parts.
    """
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    parts = F.ceil(F.col("n") / GROUP).cast("int")
    dealt = members.join(buckets.where("low < high"), "bucket").select(
        "bucket", "doc_id", "component", "n_shingles", "parity",
        F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, component, n = (rows[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
        bits, found = np.stack(rows["parity"]), [np.empty((0, 2), np.int64)]
        for i in range(len(rows) - 1):
            rest = i + 1 + np.flatnonzero(component[i + 1:] != component[i])
            differing = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = ids[rest[differing * (100 + percent) <= (100 - percent) * (n[rest] + n[i])]]
            found.append(np.stack([np.minimum(near, ids[i]), np.maximum(near, ids[i])], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    groups = dealt.groupBy("bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    return groups.applyInPandas(compare, "a bigint, b bigint").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    first, second = (sets.select(F.col("doc_id").alias(i), F.col("items").alias(f"items_{i}")) for i in "ab")
    both = F.size(F.array_intersect("items_a", "items_b"))
    union = F.size("items_a") + F.size("items_b") - both
    return materialize(pairs.join(first, "a").join(second, "b").where(100 * both >= percent * union).select("a", "b"), "similar-pairs")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked if their sets share at least ``percent`` percent of their union;
    component_id is the smallest id reachable over links, and that document is kept. Words are
    split at ASCII white space, with A to Z lowered. Texts of one to four words are one
    shingle; those without words, and rows without an id, are linked with nothing and kept.
    Repeated rows of one document count as that document. A linked pair is missed with a
    probability under one in 100,000 (all 24 bands differ).
    """
    texts = docs.select("doc_id", "text")
    described = materialize(texts.mapInArrow(
        _describe, "doc_id bigint, n_shingles bigint, print binary, bands array<bigint>, parity array<bigint>"), "sketches")
    nodes = described.where("doc_id is not null and n_shingles > 0")
    firsts = nodes.groupBy("print").agg(F.min("doc_id").alias("node"))
    bands = nodes.select("doc_id", "print", F.explode("bands").alias("bucket")).join(firsts, "print").where("doc_id = node")
    shared = bands.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("bucket")
    places = materialize(bands.join(shared, "bucket").select("bucket", "doc_id").distinct(), "shared-buckets")
    within = places.select("doc_id").distinct()
    traits = nodes.join(within, "doc_id").groupBy("doc_id").agg(F.max(F.struct("n_shingles", "parity")).alias("t")).select("doc_id", "t.*")
    members = places.join(traits, "doc_id")
    sets = materialize(texts.join(within, "doc_id").mapInArrow(_full_sets, "doc_id bigint, items array<bigint>"), "shingle-sets")
    links = _confirmed(_with_hubs(members, percent), sets, percent)
    component = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = members.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    more = _confirmed(_across_components(placed, percent), sets, percent)
    component = connected_components(links.union(more))
    of_print = firsts.join(component, "node", "left").select("print", F.coalesce("component", "node").alias("found"))
    return described.select("doc_id", "n_shingles", "print").join(of_print, "print", "left").select(
        "doc_id", "n_shingles", F.when(F.col("print").isNull() | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("found")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, and one row of each document."""
    dropped = near_duplicates(docs, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).dropDuplicates()
