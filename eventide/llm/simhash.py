"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles; documents whose fingerprints differ
in a few bits are linked, directly or through others, into one group.

Links are found in three steps. Fingerprints meet where some of their bit fields agree: cut into
``max_bits + 3`` fields, two fingerprints within ``max_bits`` agree in three at least, so one row
for each choice of three fields misses none. Of the pairs that meet, a table of distances to fixed
reference fingerprints discards those whose distances to any reference differ by more than
``max_bits`` (they cannot be closer to each other), and the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import chunks, offsets
from eventide.operators.graph import components
from eventide.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARED_FIELDS = 3
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
PAIR_ROWS = 1_000_000  # pairs compared at once
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``size`` lower-cased words; of all words where fewer."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = min(size, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist())
    return list(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in spans], repeat(42)))


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per segment of ``hashes``, the 64-bit value whose bits are set in over half of them."""
    result = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    n = counts[full]
    # Eight bits are counted at a time in the byte lanes of one word, which hold sums up to 255.
    parts = -(-n // 255)
    first = offsets(parts)[:-1]
    within = np.arange(parts.sum()) - np.repeat(first, parts)
    cuts = np.repeat(offsets(n)[:-1], parts) + within * 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        for lane in range(8):
            result[full] |= (2 * sums[:, lane] > n).astype(np.uint64) << np.uint64(8 * lane + bit)
    return result


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, print): the fingerprint of every document as a signed 64-bit integer, 0 for a text
    that is null or has no words."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(source):
            hashes = [shingle_hashes(t, shingle) for t in texts]
            counts = np.fromiter(map(len, hashes), dtype=np.int64, count=len(hashes))
            flat = np.fromiter((h for own in hashes for h in own), np.uint64, int(counts.sum()))
            yield pa.record_batch([part.column(0), pa.array(majority_bits(flat, counts)
                                                            .view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(batches, "doc_id long, print long")


def field_masks(max_bits: int) -> list[int]:
    """Masks of every choice of fields of which two close fingerprints share one choice."""
    edges = np.linspace(0, 64, max_bits + SHARED_FIELDS + 1).astype(int).tolist()
    fields = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(fields, SHARED_FIELDS)]


def close_pairs(keys: np.ndarray, prints: np.ndarray,
                max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``max_bits`` among rows of equal key; ``keys`` is sorted."""
    same = keys[1:] == keys[:-1]
    held = np.flatnonzero(np.append(same, False) | np.append(False, same))
    keys, prints = keys[held], prints[held]
    table = np.stack([np.bitwise_count(prints ^ r) for r in REFERENCES]).astype(np.int8)
    ends = np.searchsorted(keys, keys, side="right")
    left = np.arange(len(keys))
    step = 1
    while len(left := left[left + step < ends[left]]):
        for at in range(0, len(left), PAIR_ROWS):
            a = left[at:at + PAIR_ROWS]
            b = a + step
            for row in table:
                near = np.abs(row[a] - row[b]) <= max_bits
                a, b = a[near], b[near]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            yield prints[a[near]], prints[b[near]]
        step += 1


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (a, b) of one task as links from every node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) that join all fingerprints of ``prints`` (print, distinct) within ``max_bits``, as
    stars: a task links the members of a group it sees to one of them, not to each other."""
    masks = field_masks(max_bits)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), dtype=np.int64)
        for batch in source:
            held = np.concatenate([held, np.stack([batch.column(0), batch.column(1)])], axis=1)
            whole = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            yield from stars(held[:, :whole])  # the last key may go on in the next batch
            held = held[:, whole:]
        yield from stars(held)

    def stars(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] > 1:
            a = b = np.empty(0, dtype=np.int64)
            held = 0
            for more in close_pairs(rows[0], rows[1].view(np.uint64), max_bits):
                a, b = (np.concatenate([x, y.view(np.int64)]) for x, y in zip((a, b), more))
                if len(a) > 2 * held + PAIR_ROWS:  # many links of few fingerprints
                    a, b = local_stars(a, b)
                    held = len(a)
            if len(a):
                a, b = local_stars(a, b)
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    choices = F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(mask if mask < 2**63 else mask - 2**64)))
        for k, mask in enumerate(masks)])).alias("key")
    return (prints.select(choices, "print").repartition("key").sortWithinPartitions("key")
            .mapInArrow(batches, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id among the documents it is linked to, directly or through others.

    Texts without words share fingerprint zero and are linked like any other. Repeated rows give
    repeated rows. A null doc_id stays null and never names a group unless all its members are
    null. Other columns are not read. An empty table gives an empty table.
    """
    prints = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = components(links(distinct.select("print"), max_bits))
    own = (distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
           .withColumn("component", F.coalesce("component", "print")))
    first = own.groupBy("component").agg(F.min("first").alias("component_id"))
    named = own.join(first, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without those linked to a document of smaller doc_id. Rows that repeat a kept
    doc_id, and documents without doc_id, stay."""
    repeats = (near_duplicates(docs, shingle, max_bits).filter("doc_id <> component_id")
               .select("doc_id").distinct())
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
