"""Web archives as seekable bundles: WARC records in independent Zstandard frames.

Each frame holds whole records, about a megabyte of them. The last frame of a bundle is a
skippable one with a seek table in the public seekable format: the compressed and plain
size of every frame. A table of records maps each id to its bundle, frame and offset in
the frame, so one record is read by decoding one frame. Ordinary zstd and WARC tools read
a bundle from end to end.

Of pages with equal payloads the one with the largest id is stored; the others become
revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizstar.llm.storage import open_file, spread, write_file
from quizstar.session import fresh_location, materialize

FRAME = 1 << 20
BUNDLE = 1 << 26
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
DATE = "1970-01-01T00:00:00Z"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. White space in a URL, which would break the header, is escaped."""
    revisit = refers_to is not None
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        f"X-Payload-Length: {len(payload)}", "Content-Type: text/html",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        f"Content-Length: {0 if revisit else len(payload)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + (b"" if revisit else payload) + b"\r\n\r\n"


class BundleWriter:
    """Collects records into frames and frames into one bundle."""

    def __init__(self) -> None:
        self.zstd, self.done, self.sizes, self.frame = zstandard.ZstdCompressor(level=3), io.BytesIO(), [], bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in that frame."""
        if self.frame and len(self.frame) + len(record) > FRAME:
            self._end_frame()
        at = len(self.sizes), len(self.frame)
        self.frame += record
        return at

    def _end_frame(self) -> None:
        packed = self.zstd.compress(bytes(self.frame))
        self.done.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def finish(self) -> bytes:
        if self.frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        return self.done.getvalue() + struct.pack("<II", SKIPPABLE, len(table)) + table


def read_frames(file: NativeFile, wanted: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """Number and plain bytes of the frames of a bundle, all or those wanted, found by its seek table."""
    size = file.size()
    frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    table, at = file.read_at(8 * frames, size - 9 - 8 * frames), 0
    for i, (packed, plain) in enumerate(struct.iter_unpack("<II", table)):
        if wanted is None or i in wanted:
            yield i, zstandard.ZstdDecompressor().decompress(file.read_at(packed, at), max_output_size=plain)
        at += packed


def parse_record(frame: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, content and the place after the record that begins at ``at``."""
    end = frame.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in frame[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:])
    stop = end + 4 + int(headers["Content-Length"])
    return headers, frame[end + 4:stop], stop + 4


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def with_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html and refers_to, the largest id of a page with the same payload, where that is another.

    Payloads are compared by SHA-1 and length. Counting needs only these; tasks count
    before they exchange rows, and the join on a payload that very many pages share is split by
    adaptive execution. Pages go back to their rows by id and payload, as rows that share an
    id may differ in payload.
    """
    html = F.coalesce("html", F.lit(""))
    payload = [F.unhex(F.sha1(html)).alias("sha"), F.octet_length(html).alias("size")]
    keyed = pages.where("page_id is not null").select("page_id", *payload)
    shared = keyed.groupBy("sha", "size").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = keyed.join(shared, ["sha", "size"]).where("page_id < refers_to").select("page_id", "sha", "size", "refers_to").distinct()
    return pages.select("page_id", "url", "html", *payload).join(revisits, ["page_id", "sha", "size"], "left").drop("sha", "size")


def write_bundles(pages: DataFrame, date: str = DATE) -> DataFrame:
    """Write a record for every row and return the table of records: page_id, path, frame, offset.

    A null html is an empty payload and a null url an empty one. Rows with the same page_id and
    payload are all stored alike; a row without page_id is stored as a response.
    """
    folder = fresh_location(pages.sparkSession, "web-archive")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, index = BundleWriter(), []

        def flush() -> pd.DataFrame:
            nonlocal bundle, index
            path = write_file(folder, ".warc.zst", bundle.finish())
            rows = pd.DataFrame(index, columns=["page_id", "frame", "offset"]).astype({"page_id": "Int64"}).assign(path=path)
            bundle, index = BundleWriter(), []
            return rows

        for rows in frames:
            rows = rows.astype({"page_id": "Int64", "refers_to": "Int64"})
            for page_id, url, html, refers in zip(*(rows[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                page_id, refers = (None if x is pd.NA else int(x) for x in (page_id, refers))
                record = _record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers, date)
                index.append((page_id, *bundle.add(record)))
                if bundle.done.tell() >= BUNDLE:
                    yield flush()
        if index:
            yield flush()

    return materialize(with_revisits(pages).mapInPandas(write, "page_id bigint, path string, frame int, offset int"), "web-archive-index")


RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _row(headers: dict[str, str], content: bytes) -> tuple:
    """What a record says; the length and digest of a stored payload are taken from the payload."""
    kind, stored = headers["WARC-Type"], headers["WARC-Type"] == "response"
    return (
        _number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
        len(content) if stored else int(headers["X-Payload-Length"]),
        digest_of(content) if stored else headers["WARC-Payload-Digest"].removeprefix("sha1:"), kind,
        _number(headers.get("WARC-Refers-To")))


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, read from end to end, without payloads."""
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_file(path) as file:
                    for _, frame in read_frames(file):
                        at, rows = 0, []
                        while at < len(frame):
                            headers, content, at = parse_record(frame, at)
                            rows.append(_row(headers, content))
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return spread(index.select("path").distinct()).mapInPandas(read, RECORD)


def fetch_payloads(index: DataFrame, page_ids: DataFrame) -> DataFrame:
    """page_id and payload of chosen pages; only the frames that hold them are decoded.

    A revisit is looked up under the page it names, so its own payload is null.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, wanted in batch.groupby("path"):
                with open_file(path) as file:
                    for number, frame in read_frames(file, set(wanted["frame"])):
                        here = wanted[wanted["frame"] == number]
                        found = [parse_record(frame, at) for at in here["offset"]]
                        yield pd.DataFrame({"page_id": here["page_id"].to_numpy(),
                                            "payload": [c if h["WARC-Type"] == "response" else None for h, c, _ in found]})

    return index.join(page_ids.select("page_id").distinct(), "page_id").mapInPandas(read, "page_id bigint, payload binary")
