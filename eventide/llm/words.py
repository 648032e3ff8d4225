"""Words, hashes and bounded chunks of documents inside Arrow tasks.

A word is a run of characters other than the ASCII white space U+0020 and U+0009 to U+000D, which
is what ``bytes.split()`` yields on UTF-8 text. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 4_000_000  # text held as Python objects at once; a longer document is a chunk alone
GROUP_BYTES = 500_000  # of words that are hashed in one step
LONG_WORD = 1000  # bytes; longer words are hashed one by one
WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(LONG_WORD, 0x9E3779B97F4A7C15, dtype=np.uint64))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about ``chunk_bytes`` of text each, and their texts as UTF-8."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(column), 0), dtype=np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + chunk_bytes, side="right")))
            part = column.slice(start, stop - start).to_pylist()
            yield batch.slice(start, stop - start), [t or b"" for t in part]
            start = stop


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def hash_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts and each text's number of words. Words are held one text at a
    time, as they take ten times the memory of their hashes."""
    hashes = [hash_words(t.split()) for t in texts]
    counts = np.fromiter(map(len, hashes), dtype=np.int64, count=len(hashes))
    return np.concatenate([np.empty(0, np.uint64), *hashes]), counts


def hash_texts_together(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_texts`` but with hashes of its own and faster, as no word becomes an object. A word's
    hash is a polynomial over a random number for each of its bytes."""
    whole = b" ".join(texts)
    white = np.concatenate([[True], WHITE[np.frombuffer(whole, dtype=np.uint8)], [True]])
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    sizes = np.minimum(ends - starts, LONG_WORD)
    groups = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), GROUP_BYTES))
    raw, hashes = np.frombuffer(whole, dtype=np.uint8), np.empty(len(starts), dtype=np.uint64)
    for a, b in zip(groups, [*groups[1:], len(starts)]):
        if a < b:
            first = offsets(sizes[a:b])
            at = np.arange(first[-1]) - np.repeat(first[:-1], sizes[a:b])
            values = _BYTES[raw[at + np.repeat(starts[a:b], sizes[a:b])]] * _POWERS[at]
            hashes[a:b] = np.add.reduceat(values, first[:-1])
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(whole[starts[i]:ends[i]])
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return hashes, np.diff(np.searchsorted(starts, offsets(lengths + 1)))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start of every segment and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
