"""Exact removal of long passages that occur more than once in a corpus.

A window is a fixed number of tokens (words or bytes). Every token in a window that also
starts anywhere else goes. Comparing all windows would take a row for each token, so
neighbouring windows are handled together:

1. Every window has an anchor, a place in it that depends on its content alone, so equal
   windows have it at the same offset. Windows with one anchor and offsets in one block of
   ``block`` make a node. The tokens that all its windows share are its core, the tokens in
   any of them its span. A node is one row.
2. A window can only repeat if the core of its node does. Nodes with a core of their own are done.
3. Nodes with equal spans at different places repeat as a whole. All nodes left are marked for
   removal, and marks of those with a span of their own are taken back, so that no node has to
   look its span up, however common that is. Where equal cores have different spans, or nodes of
   a short text share one span at one place, the windows of one node for each span are compared
   one by one.

Texts are read whole; two equal names of 64 bits each decide that windows are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizstar.session import materialize

SLICE_BYTES = 1 << 20
NODE = "core bigint, span bigint, doc_id bigint, start int, size int"


class Parse:
    """The tokens of a batch of texts, prepared to place windows and to compare spans."""

    def anchors(self, starts: np.ndarray, window: int) -> np.ndarray:
        """The anchor of each window that begins at one of ``starts``."""
        raise NotImplementedError

    def names(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        """64-bit names of non-empty spans, equal for equal spans; salts 0 and 1 give different ones."""
        raise NotImplementedError


class Tokens:
    """How texts are cut into tokens and put together again."""

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all tokens in a row, and where each text's tokens begin, with the end last."""
        raise NotImplementedError

    def parse(self, codes: np.ndarray, bounds: np.ndarray) -> Parse:
        raise NotImplementedError

    def kept(self, texts: pa.Array, removed: np.ndarray) -> list[bytes]:
        """What is left of each text."""
        raise NotImplementedError


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, in a row."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of about ``SLICE_BYTES`` of text at a time, one row at least."""
    for batch in batches:
        if len(batch):
            step = max(1, int(len(batch) * SLICE_BYTES // max(batch.column("text").nbytes, 1)))
            yield from (batch.slice(at, step) for at in range(0, len(batch), step))


def _nodes(make: Callable[[], Tokens], window: int, block: int, cores_only: bool) -> Callable:
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = make()
        for batch in _slices(batches):
            codes, bounds = tokens.read(batch.column("text"))
            fits = np.maximum(np.diff(bounds) - window + 1, 0)
            starts, doc = ranges(bounds[:-1], fits), np.repeat(np.arange(len(fits)), fits)
            parsed = tokens.parse(codes, bounds)
            anchor = parsed.anchors(starts, window)
            last = anchor - (anchor - starts) // block * block
            new = np.flatnonzero(np.diff(last, prepend=-1))
            last, one = np.unique(last[new], return_index=True)
            doc, first = doc[new[one]], last - block + 1
            core = parsed.names(last, first + window).view(np.int64)
            if cores_only:
                yield pa.RecordBatch.from_arrays([pa.array(core)], names=["core"])
                continue
            low, high = np.maximum(first, bounds[doc]), np.minimum(last, bounds[doc + 1] - window)
            span = parsed.names(low, high + window).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(core), pa.array(span), batch.column("doc_id").take(pa.array(doc)),
                 pa.array((low - bounds[doc]).astype(np.int32)), pa.array((high - low + 1).astype(np.int32))],
                names=["core", "span", "doc_id", "start", "size"])

    return nodes


def _windows(make: Callable[[], Tokens], window: int) -> Callable:
    """Two names of every window that begins in the listed ranges of a text."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = make()
        for batch in _slices(b.filter(b.column("starts").is_valid()) for b in batches):
            codes, bounds = tokens.read(batch.column("text"))
            lists = batch.column("starts")
            doc = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            starts, sizes = lists.flatten().to_numpy() + bounds[doc], batch.column("sizes").flatten().to_numpy()
            # A shorter text may share its id with the one that a range comes from.
            at = np.unique(ranges(starts, np.clip(bounds[doc + 1] - window + 1 - starts, 0, sizes)))
            of = np.searchsorted(bounds, at, "right") - 1
            parsed = tokens.parse(codes, bounds)
            one, two = (pa.array(parsed.names(at, at + window, salt).view(np.int64)) for salt in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [one, two, batch.column("doc_id").take(pa.array(of)), pa.array((at - bounds[of]).astype(np.int32))],
                names=["one", "two", "doc_id", "start"])

    return windows


def _removal(make: Callable[[], Tokens], window: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = make()
        for batch in _slices(batches):
            codes, bounds = tokens.read(batch.column("text"))
            lists = batch.column("starts")
            of = np.repeat(np.arange(len(batch)), np.asarray(lists.value_lengths().fill_null(0)))
            starts = lists.flatten().to_numpy() + bounds[of]
            ends = starts + batch.column("sizes").flatten().to_numpy() - 1 + window
            starts, ends = np.minimum(starts, bounds[of + 1]), np.minimum(ends, bounds[of + 1])
            marks = batch.column("marks").flatten().to_numpy()
            change = np.bincount(starts, marks, len(codes) + 1) - np.bincount(ends, marks, len(codes) + 1)
            removed = np.cumsum(change)[:-1] > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            edges = bounds[:-1][np.diff(bounds) > 0]
            begins[edges] = removed[edges]
            totals, runs = (np.r_[0, np.cumsum(x)][bounds] for x in (removed, begins))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(totals)), pa.array(np.diff(runs)),
                 pa.array([hashlib.sha256(t).hexdigest() for t in tokens.kept(batch.column("text"), removed)])],
                names=["doc_id", "n_tokens", "n_removed", "n_spans", "kept_sha256"])

    return remove


def _listed(places: DataFrame) -> DataFrame:
    """The ranges of each document, and other columns of theirs, as arrays of equal order."""
    names = [c for c in places.columns if c != "doc_id"]
    gathered = places.groupBy("doc_id").agg(F.collect_list(F.struct(*names)).alias("r"))
    return gathered.select("doc_id", *[F.col(f"r.{c}").alias(f"{c}s") for c in names])


def remove_repeats(docs: DataFrame, make: Callable[[], Tokens], window: int, block: int) -> DataFrame:
    """doc_id, n_tokens, n_removed, n_spans (runs removed) and kept_sha256 for every row.

    Null and empty texts have no tokens. Rows without an id are kept whole, and rows that
    share an id are taken for one document: what repeats in one of them goes from all.
    """
    texts = docs.select("doc_id", "text")
    cores = texts.where("doc_id is not null").mapInArrow(_nodes(make, window, block, True), "core bigint")
    repeated = materialize(cores.groupBy("core").count().where("count > 1").select("core"), "repeated-cores")
    nodes = texts.where("doc_id is not null").mapInArrow(_nodes(make, window, block, False), NODE)
    nodes = materialize(nodes.join(repeated, "core"), "repeated-nodes")
    place = F.struct("doc_id", "start", "size")
    spans = materialize(nodes.groupBy("core", "span").agg(
        F.min(place).alias("example"), F.max(place).alias("other"), F.count("*").cast("int").alias("nodes")), "repeated-spans")
    alone = spans.where("example = other")
    marked = nodes.select("doc_id", "start", "size", F.lit(1).alias("mark")).union(alone.select("example.*", -F.col("nodes")))
    # Where every span repeats as a whole, no window is left to compare.
    examples = spans.join(alone.select("core").distinct(), "core")

    def windows(of: DataFrame) -> DataFrame:
        listed = texts.join(_listed(of.select("example.*")), "doc_id", "left")
        return listed.mapInArrow(_windows(make, window), "one bigint, two bigint, doc_id bigint, start int")

    # Nodes that repeat as a whole are counted for the sake of the others, but need no answer.
    again = windows(examples).groupBy("one", "two").agg(*(f(c).alias(f"{n}_{c}") for c in ("doc_id", "start") for n, f in (("least", F.min), ("most", F.max))))
    again = again.where("least_doc_id < most_doc_id or least_start < most_start").select("one", "two")
    single = windows(examples.where("example = other")).join(again, ["one", "two"]).select("doc_id", "start", F.lit(1), F.lit(1))
    return texts.join(_listed(marked.union(single)), "doc_id", "left").mapInArrow(
        _removal(make, window), "doc_id bigint, n_tokens bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
