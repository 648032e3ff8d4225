"""Blocks of documents that look up corpus-wide facts about the keys they hold.

Statistics such as "how often does this n-gram occur" or "which document has this passage first"
are too many to broadcast, and one row for each occurrence is too much to shuffle. Here documents
are packed into blocks of a few megabytes. Each block sends the *distinct* 64-bit keys it holds,
sorted and cut by their top bits, to hash buckets; a bucket combines the pieces it gets and answers
each with an array in the order of its keys; the answers return to the block. A key that is in a
third of all documents is sent once per block, so no bucket grows with a hot key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.words import chunks
from eventide.session import stored

BLOCK_BYTES = 6_000_000
PIECE = "bucket int, block long, keys binary, numbers binary"


def pack(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` as a stored table (block, packed), see ``packed``."""
    return stored(packed(docs, text, block_bytes), "blocks")


def packed(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` as rows (block, packed): whole rows, zstd-compressed, in blocks of about
    ``block_bytes`` of text. A longer document is a block of its own. Blocks get new numbers whenever
    this is computed, so store it before use."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part, texts in chunks(source, text, block_bytes):
            more = sum(map(len, texts))
            if held and size + more > block_bytes:
                yield row(held)
                held, size = [], 0
            held.append(part)
            size += more
        if held:
            yield row(held)

    def row(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, parts[0].schema, options=options) as writer:
            for part in parts:
                writer.write_batch(part)
        block = int.from_bytes(os.urandom(8), "little") >> 1
        return pa.record_batch({"block": pa.array([block], pa.int64()),
                                "packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return docs.mapInArrow(batches, "block long, packed binary")


def unpack(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def texts_of(rows: pa.Table, text: str = "text") -> list[bytes]:
    return [t or b"" for t in rows.column(text).cast(pa.large_binary()).to_pylist()]


def bucket_bits(blocks: int) -> int:
    """As many buckets as blocks, so that a bucket holds about as many keys as a block."""
    return max(1, int(blocks - 1).bit_length())


def squeeze(values: np.ndarray) -> bytes:
    """Numbers compressed by byte position, which suits small ones and the steps of sorted keys."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueeze(data: bytes, kind: np.dtype) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    rows = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.ascontiguousarray(rows).view(kind).reshape(-1)


def pieces(block: int, keys: np.ndarray, numbers: np.ndarray, bits: int,
           squeezed: bool = False) -> pa.RecordBatch:
    """Sorted ``keys`` cut by their top ``bits``, with the rows of ``numbers`` that go with them.
    ``squeezed`` pieces take less room and more time; ``combine`` and ``joined`` must be told."""
    steps = lambda own: squeeze(np.diff(own, prepend=np.uint64(0))) if squeezed else own.tobytes()
    plain = squeeze if squeezed else np.ndarray.tobytes
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.concatenate([[0], edges, [len(keys)]])
    full = np.flatnonzero(np.diff(edges))
    return pa.record_batch({
        "bucket": pa.array(full.astype(np.int32)),
        "block": pa.array(np.full(len(full), block, dtype=np.int64)),
        "keys": pa.array([steps(keys[edges[b]:edges[b + 1]]) for b in full], pa.binary()),
        "numbers": pa.array([plain(numbers[edges[b]:edges[b + 1]]) for b in full], pa.binary())})


def contents(rows: pa.Table, kind: np.dtype, squeezed: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """The keys of each piece and the numbers of all."""
    read = unsqueeze if squeezed else np.frombuffer
    keys = [read(k, np.uint64) for k in rows.column("keys").to_pylist()]
    if squeezed:
        keys = [np.cumsum(k, dtype=np.uint64) for k in keys]
    return keys, np.concatenate([read(n, kind) for n in rows.column("numbers").to_pylist()])


def combine(sent: DataFrame, kind: np.dtype,
            answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
            squeezed: bool = False, known: DataFrame | None = None) -> DataFrame:
    """Answers (block, bucket, answer) to ``sent`` pieces, and to those of ``known``, which are not
    shuffled if they are stored by bucket.

    ``answer(numbers, order, starts)`` gets the numbers of all pieces of a bucket, the order that
    sorts them by key and where each distinct key starts in that order; it returns one value for
    each row of ``numbers``.
    """

    def bucket(rows: pa.Table) -> pa.Table:
        keys, numbers = contents(rows, kind, squeezed)
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        ranked = every[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        values = answer(numbers, order, starts)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"),
                         "answer": pa.array([squeeze(v) if squeezed else v.tobytes()
                                             for v in np.split(values, cuts)], pa.binary())})

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        return bucket(pa.concat_tables([rows for rows in (left, right) if rows.num_rows]))

    answers = "block long, bucket int, answer binary"
    if known is None:
        return sent.groupBy("bucket").applyInArrow(bucket, answers)
    return known.groupBy("bucket").cogroup(sent.groupBy("bucket")).applyInArrow(both, answers)


def spread(per_key: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A value of each distinct key, given to all rows that hold the key."""
    result = np.empty(len(order), dtype=per_key.dtype)
    result[order] = np.repeat(per_key, np.diff(np.append(starts, len(order))))
    return result


def joined(answers: pa.Table, kind: np.dtype, column: str = "answer",
           squeezed: bool = False) -> np.ndarray:
    """A block's answers in the order of the keys it sent."""
    if not answers.num_rows:
        return np.empty(0, dtype=kind)
    parts = answers.sort_by("bucket").column(column).to_pylist()
    return np.concatenate([(unsqueeze if squeezed else np.frombuffer)(p, kind) for p in parts])
