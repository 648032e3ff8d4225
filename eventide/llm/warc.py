"""Web archives as seekable Zstandard bundles.

Every task packs its pages into bundles. A bundle holds WARC records in independent frames of about
a megabyte and ends with a seek table, a skippable frame that lists every frame's compressed and
plain size, so any zstd tool unpacks it and a reader can start at any frame. An index maps each
record to its frame and its offset within, so one record costs one small read.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import chunks
from eventide.session import job_folder, stored

FRAME_BYTES = 1_000_000
BUNDLE_BYTES = 256_000_000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = ("page_id long, bundle string, frame_start long, frame_bytes long, record_start long, "
         "record_bytes long")


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a URI such as s3://, gs://, hdfs:// or file://, or of a plain path."""
    return fs.FileSystem.from_uri(uri)


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that refers to page ``first``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP + payload if first is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: {page_urn(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
             f"X-Payload-Length: {len(payload)}"]
    if first is None:
        lines.append("Content-Type: application/http; msgtype=response")
    else:
        lines += [f"WARC-Refers-To: {page_urn(first)}", "WARC-Profile: "
                  "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and payloads of the records in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        start = end + 4
        at = start + int(headers["Content-Length"]) + 4
        block = data[start:at - 4]
        yield headers, block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else block


class BundleWriter:
    """One bundle; ``add`` returns nothing, ``close`` the index rows of its records."""

    def __init__(self, folder: str):
        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{folder}/{os.urandom(12).hex()}.warc.zst"
        self.file = store.open_output_stream(file_system(self.name)[1], compression=None)
        self.zstd = zstandard.ZstdCompressor()
        self.held: list[tuple[int | None, bytes]] = []
        self.size, self.written = 0, 0
        self.frames: list[tuple[int, int]] = []
        self.rows: list[tuple] = []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.held.append((page_id, data))
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if not self.held:
            return
        frame = self.zstd.compress(b"".join(data for _, data in self.held))
        at = 0
        for page_id, data in self.held:
            self.rows.append((page_id, self.name, self.written, len(frame), at, len(data)))
            at += len(data)
        self.file.write(frame)
        self.frames.append((len(frame), at))
        self.written += len(frame)
        self.held, self.size = [], 0

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.file.close()
        kinds = [pa.int64(), pa.string()] + [pa.int64()] * 4
        return pa.record_batch([pa.array([r[i] for r in self.rows], k) for i, k in enumerate(kinds)],
                               [c.split()[0] for c in INDEX.split(", ")])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles below ``folder`` and return their index.

    Of pages with equal payloads, those of the smallest page_id are responses and the others
    revisits; a page without page_id is a revisit wherever the payload has a page with one. A null
    html is an empty payload. The index lists only bundles of tasks that succeeded; a bundle that a
    lost task left is in no index. Other columns are not archived. An empty table writes nothing.
    """
    same = [F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha"),
            F.octet_length(F.coalesce("html", F.lit(""))).alias("size")]
    first = (pages.select("page_id", *same).groupBy("sha", "size")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for part, payloads in chunks(source, "html"):
            ids, urls, firsts = (part.column(i).to_pylist() for i in range(3))
            for page_id, url, first_id, payload in zip(ids, urls, firsts, payloads):
                bundle = bundle or BundleWriter(folder)
                bundle.add(page_id, record(page_id, url, payload,
                                           None if first_id == page_id else first_id, date))
                if bundle.written >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    rows = pages.select("page_id", "url", "html", *same).join(first, ["sha", "size"], "left").select(
        F.col("page_id").cast("long"), "url", F.coalesce("first", "page_id").alias("first"), "html")
    return stored(rows.mapInArrow(batches, INDEX), "archive-index")


def read_record(bundle: str, frame_start: int, frame_bytes: int, record_start: int,
                record_bytes: int) -> tuple[dict[str, str], bytes]:
    """One record by its index row, from one read of its frame."""
    return next(parse(read_frame(bundle, frame_start, frame_bytes)
                      [record_start:record_start + record_bytes]))


def read_frame(bundle: str, start: int, size: int) -> bytes:
    store, path = file_system(bundle)
    with store.open_input_file(path) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, start))


def seek_table(bundle: str) -> list[tuple[int, int]]:
    """The compressed and plain size of each frame, as the end of the bundle lists them."""
    store, path = file_system(bundle)
    with store.open_input_file(path) as file:
        count, _, magic = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        table = file.read_at(8 * count, file.size() - 9 - 8 * count)
    return [*struct.iter_unpack("<II", table)]


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the indexed bundles: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload (null for revisits, or for all without ``payloads``)."""
    kinds = {"page_id": "long", "url": "string", "record_type": "string", "refers_to": "long",
             "payload_bytes": "long", "payload_digest": "string", "payload": "binary"}
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    number = lambda urn: int(n) if (n := urn[len("<urn:page:"):-1]) else None

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for frame in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for headers, payload in parse(read_frame(*frame)):
                    response = headers["WARC-Type"] == "response"
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{frame[0]}: damaged payload of {headers['WARC-Record-ID']}")
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                                 headers["WARC-Type"], number(headers.get("WARC-Refers-To", "<urn:page:>")),
                                 len(payload) if response else int(headers["X-Payload-Length"]), digest,
                                 payload if response and payloads else None))
                yield pa.record_batch([pa.array([r[i] for r in rows], types[k])
                                       for i, k in enumerate(kinds.values())], [*kinds])

    frames = index.select("bundle", "frame_start", "frame_bytes").distinct()
    return frames.mapInArrow(batches, ", ".join(f"{k} {v}" for k, v in kinds.items()))


def round_trip(pages: DataFrame) -> DataFrame:
    """``pages`` written to archives in the shared folder and read back, without payloads."""
    return read_archives(write_archives(pages, job_folder(pages.sparkSession, "archives")), False)
