"""Writes documents as grammar-compressed token files, in id order, and reads them back.

Documents are sorted by id over the whole cluster; each task tokenizes its range and
writes files of bounded size. A table of the files, with the place of each one's first id
among all ids, completes the output.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizstar.llm.grammar import Grammar, compress
from quizstar.llm.hashing import SpanHasher, text_bytes
from quizstar.llm.storage import open_file, spread, write_file
from quizstar.session import fresh_location, materialize

FILE_IDS = 1 << 20
CACHED_WORDS = 1_000_000
JOINED_PIECES = 20_000


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text only once.

    Texts are cut where the tokenizer's own pattern cuts them too: before white space that
    follows other characters, and after an ASCII letter before an ASCII character that is
    none and in no added token. A piece's ids then don't depend on what stands around it. Pieces are told apart
    by their hashes and encoded by the tokenizers library.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.hasher = SpanHasher()
        byte = np.arange(256)
        self.space = np.isin(byte, [9, 10, 11, 12, 13, 32])
        self.letter = ((byte | 32) >= 97) & ((byte | 32) <= 122) & (byte < 128)
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.after_letter = (byte < 128) & ~self.letter & ~np.isin(byte, list(added.encode()))
        # Byte-level tokens write a white-space byte b as the character 256 + b.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins_blank = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.begins_blank[[i for t, i in vocabulary.items() if t and ord(t[0]) - 256 in (9, 10, 11, 12, 13, 32)]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.first, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin. A character that may be white space beyond ASCII (it begins
        with byte C2, E1, E2 or E3) is never cut off from a blank after it."""
        space, letter = self.space[data], self.letter[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | (letter[:-1] & self.after_letter[data[1:]])
        wide = np.flatnonzero(cut[:-1] & (np.r_[np.uint8(0), data[:-1]] >= 128))
        two, three = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
        cut[wide[(two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))]] = False
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces in a row and how many each has; few at a time, as the library's results are large."""
        flat, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at in range(0, len(pieces), 5000):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces[at:at + 5000], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(flat), np.concatenate(sizes)

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces whose only blank is their first character, as one text.

        Each then begins at a token that begins with a blank, which saves the library most of
        its work for every single result.
        """
        flat, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at in range(0, len(pieces), JOINED_PIECES):
            some = pieces[at:at + JOINED_PIECES]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            counts = np.diff(np.flatnonzero(self.begins_blank[ids]), append=len(ids))
            if len(counts) != len(some):  # an added token took a piece's blank
                ids, counts = self._encode_apart(some)
            flat.append(ids)
            sizes.append(counts)
        return np.concatenate(flat), np.concatenate(sizes)

    def _encode_new(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Remember the ids of new pieces, given in ascending order of their hashes."""
        plain = np.fromiter((p[0] in " \t\n\r\v\f" and p[1:].split() == [p[1:]] for p in pieces), bool, len(pieces))
        joined, one = self._encode_joined([p for p, x in zip(pieces, plain, strict=True) if x])
        apart, other = self._encode_apart([p for p, x in zip(pieces, plain, strict=True) if not x])
        sizes = np.r_[one, other]
        first = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, joined, apart])
        all_hashes = np.r_[self.hashes, hashes[plain], hashes[~plain]]
        order = np.argsort(all_hashes, kind="stable")  # quick, as it merges three sorted runs
        self.hashes, self.first, self.sizes = all_hashes[order], np.r_[self.first, first][order], np.r_[self.sizes, sizes][order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        starts = self._cuts(data, offsets)
        ends = np.r_[starts[1:], len(data)]
        distinct, example, piece = np.unique(self.hasher.byte_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        new = np.r_[self.hashes, np.uint64(0)][np.searchsorted(self.hashes, distinct)] != distinct
        raw, places = data.tobytes(), example[new]
        self._encode_new(distinct[new], [raw[s:e].decode() for s, e in zip(starts[places].tolist(), ends[places].tolist(), strict=True)])
        word = np.searchsorted(self.hashes, distinct)[piece]
        counts = self.sizes[word]
        total = np.r_[0, np.cumsum(counts)]
        return self.ids[_ranges(self.first[word], counts)], np.diff(total[np.searchsorted(starts, offsets)])


def _encoder(tokenizer_file: str) -> WordEncoder:
    """The process's encoder for a file. It is kept on the tokenizers module, since this
    module's own functions arrive anew with every task; each loading would cost memory."""
    import tokenizers

    kept = vars(tokenizers).setdefault("_word_encoders", {})
    if tokenizer_file not in kept:
        kept[tokenizer_file] = WordEncoder(tokenizer_file)
    return kept[tokenizer_file]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, in a row."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write all texts, ``end_id`` after each, and return the table of files in order.

    Null and empty texts hold only the end id. Rows without a doc_id come first; rows that
    share one follow each other. Columns other than doc_id and text are not written.
    """
    folder = fresh_location(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        written = shard = 0

        def flush() -> pa.RecordBatch:
            nonlocal written, shard, names, ids, sizes
            ends = np.cumsum(np.concatenate(sizes))
            path = write_file(folder, ".ids", compress(names, ends, np.concatenate(ids)))
            row = pa.RecordBatch.from_pylist([{"part": part, "shard": shard, "path": path, "before": written, "n_ids": int(ends[-1])}], schema=arrow)
            written, shard, names, ids, sizes = written + int(ends[-1]), shard + 1, [], [], []
            return row

        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(batch), 1000):
                found, counts = encoder.encode(texts.slice(at, 1000))
                names += batch.column("doc_id").slice(at, 1000).to_pylist()
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                if sum(map(len, ids)) >= FILE_IDS:
                    yield flush()
        if names:
            yield flush()

    arrow = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("before", pa.int64()), ("n_ids", pa.int64())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = materialize(ordered.mapInArrow(write, "part int, shard int, path string, before bigint, n_ids bigint"), "token-file-list")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return files.join(parts, "part").select("path", (F.col("base") + F.col("before")).alias("start"), "n_ids")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document: doc_id, start among all ids, n_tokens and the checksum of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with open_file(path) as f:
                    grammar = Grammar.parse(f.read())
                sizes, ids = grammar.sizes(), memoryview(grammar.expand(grammar.symbols).astype("<u4"))
                ends = np.cumsum(sizes).tolist()
                named = grammar.documents != np.iinfo(np.int64).min
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grammar.documents, mask=~named), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array([zlib.crc32(ids[s:e]) for s, e in zip([0, *ends], ends, strict=False)], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return spread(files).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
