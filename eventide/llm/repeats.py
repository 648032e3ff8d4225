"""Removal of passages that an earlier document already has.

A window is ``size`` consecutive words. Every word goes that lies in a window whose words also
start in a document of smaller doc_id.

1. *Which phrases recur.* Every window is marked by the phrase of ``PHRASE_WORDS`` words in it with
   the smallest hash. Equal windows have equal marks, and neighbouring windows mostly share theirs,
   so marks are some twenty times fewer than words. Each block of documents looks up corpus-wide
   which of its marks another document has too.
2. *Confirm recurring passages.* Windows with such a mark are looked up corpus-wide by hash: which
   document has them first?
3. *Locate every occurrence.* Each block of documents is a shard with its own Aho-Corasick
   automaton of the recurring phrases it holds. All its documents stream through the automaton, and
   the windows around each phrase found are checked against the confirmed ones.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.blocks import (PIECE, bucket_bits, combine, joined, pack, pieces, spread, texts_of,
                                 unpack)
from eventide.llm.words import hash_texts, offsets
from eventide.session import stored

WINDOW_WORDS = 50
PHRASE_WORDS = 10
NO_ID = np.iinfo(np.int64).max  # a document without doc_id comes after all others
UNIQUE = NO_ID  # no document comes before one that is alone
_FACTOR = 0x9E3779B97F4A7C15
_SURROGATES = 0xD800
_CODE_POINTS = 0x110000 - 0x800


def powers(base: int, n: int) -> np.ndarray:
    result = np.full(n, base, dtype=np.uint64)
    result[0] = 1
    return np.cumprod(result)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` word hashes from each position on, where so many follow."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_FACTOR, len(words)))])
    back = powers(pow(_FACTOR, -1, 2**64), len(words) - size + 1)
    return (sums[size:] - sums[:-size]) * back


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Windows:
    """The windows of a block's documents."""

    def __init__(self, rows: pa.Table, size: int, doc_id: str, text: str):
        self.rows, self.size = rows, size
        self.texts = texts_of(rows, text)
        self.hashes, self.counts = hash_texts(self.texts)
        self.ids = np.asarray(pa.compute.fill_null(rows.column(doc_id).cast(pa.int64()), NO_ID))
        self.edges = offsets(self.counts)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        n = max(0, len(self.hashes) - size + 1)
        self.whole = np.arange(n) + size <= self.edges[1:][self.doc[:n]]
        self.phrases = run_hashes(self.hashes, min(PHRASE_WORDS, size))
        # The least of many hashes starts with zeros; multiplied, it is in any bucket alike.
        self.marks = (sliding_min(self.phrases, size - min(PHRASE_WORDS, size) + 1) * np.uint64(_FACTOR)
                      if n else np.empty(0, np.uint64))

    def distinct(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct ``keys`` of the windows ``at``, sorted: the key, the smallest and largest
        doc_id that has it here, and a position of it."""
        if not len(at):
            return np.empty(0, np.uint64), np.empty((0, 2), np.int64), at
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], self.ids[self.doc[at[order]]]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        span = np.stack([np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)], axis=1)
        return keys[starts], span, at[order[starts]]

    def marked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct marks. Neighbours that share a mark and a document count once."""
        at = np.flatnonzero(self.whole)
        marks, doc = self.marks[at], self.doc[at]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (marks[1:] != marks[:-1]) | (doc[1:] != doc[:-1])
        return self.distinct(marks[new], at[new])

    def candidates(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct windows, by hash, whose mark another document has; ``first`` is what the
        corpus answers to ``marked``."""
        at = np.flatnonzero(self.whole)
        if len(first):
            shared = self.marked()[0][first != UNIQUE]
            at = at[np.isin(self.marks[at], shared)]
        return self.distinct(run_hashes(self.hashes, self.size)[at], at)

    def repeated(self, keys: np.ndarray, first: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which words lie in a window that ``first`` says an earlier document has. ``keys`` are
        recurring windows in order, ``at`` a position of each."""
        phrase = min(PHRASE_WORDS, self.size)
        width = self.size - phrase + 1
        gone = np.zeros(len(self.hashes) + 1, dtype=np.int64)
        if not len(keys):
            return gone[:-1].astype(bool)
        # One character for each distinct word: the automaton walks words, not letters.
        _, numbers = np.unique(self.hashes, return_inverse=True)
        numbers = numbers % _CODE_POINTS
        numbers = (numbers + 0x800 * (numbers >= _SURROGATES)).astype("<u4")
        _, one = np.unique(self.marks[at], return_index=True)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start in at[one].tolist():
            start += int(np.argmin(self.phrases[start:start + width]))
            automaton.add_word(numbers[start:start + phrase].tobytes().decode("utf-32-le"))
        automaton.make_automaton()
        found = automaton.iter(numbers.tobytes().decode("utf-32-le"))
        ends = np.fromiter((end for end, _ in found), dtype=np.int64)
        near = np.zeros(len(self.whole) + 1, dtype=np.int64)
        np.add.at(near, np.clip(ends - self.size + 1, 0, len(self.whole)), 1)
        np.add.at(near, np.clip(ends - phrase + 2, 0, len(self.whole)), -1)
        near = np.flatnonzero((np.cumsum(near[:-1]) > 0) & self.whole)
        windows = run_hashes(self.hashes, self.size)[near]
        place = np.minimum(np.searchsorted(keys, windows), len(keys) - 1)
        near = near[(keys[place] == windows) & (first[place] < self.ids[self.doc[near]])]
        gone[near] += 1
        gone[near + self.size] -= 1
        return np.cumsum(gone[:-1]) > 0


def first_holders(numbers: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest doc_id that has a key, or UNIQUE where only one document has it."""
    span = numbers.reshape(-1, 2)[order]
    low, high = np.minimum.reduceat(span[:, 0], starts), np.maximum.reduceat(span[:, 1], starts)
    return spread(np.where(low < high, low, UNIQUE), order, starts)


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS, doc_id: str = "doc_id",
                   text: str = "text", join_words: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the columns n_words and n_removed.

    A text that loses words becomes its other words joined by one space; with ``join_words`` all
    texts do, and a null text becomes empty. Otherwise texts that lose nothing stay as they are.
    Rows of equal doc_id are one document here: they take nothing from each other. Documents
    without doc_id come last and take nothing from each other. Other columns pass through; columns
    named n_words or n_removed are replaced. An empty table gives an empty table.
    """
    docs = docs.drop("n_words", "n_removed")
    blocks = pack(docs, text)
    bits = bucket_bits(blocks.count())
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])

    def windows(left: pa.Table) -> Windows:
        return Windows(unpack(left.column("packed")[0].as_py()), size, doc_id, text)

    def ask_marks(source):
        for batch in source:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns)):
                yield pieces(block, *Windows(unpack(packed), size, doc_id, text).marked()[:2], bits)

    def ask_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, span, _ = windows(left).candidates(joined(right, np.int64))
        return pa.Table.from_batches([pieces(left.column("block")[0].as_py(), keys, span, bits)])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        own, kind = windows(left), np.asarray(right.column("kind"))
        marks, first = (joined(right.filter(pa.array(kind == k)), np.int64) for k in (0, 1))
        gone = np.zeros(len(own.hashes), dtype=bool)
        if len(first):
            keys, _, at = own.candidates(marks)
            known = first != UNIQUE
            gone = own.repeated(keys[known], first[known], at[known])
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[own.edges])
        old, new = None if join_words else own.rows.column(text).to_pylist(), []
        for i, whole in enumerate(own.texts):
            if removed[i]:
                lost = gone[own.edges[i]:own.edges[i + 1]].tolist()
                new.append(b" ".join([w for w, x in zip(whole.split(), lost) if not x]).decode())
            else:
                new.append(b" ".join(whole.split()).decode() if join_words else old[i])
        place = own.rows.schema.get_field_index(text)
        rows = own.rows.set_column(place, text, pa.array(new, own.rows.column(text).type))
        return rows.append_column("n_words", pa.array(own.counts)).append_column(
            "n_removed", pa.array(removed))

    def answered(sent: DataFrame, name: str) -> DataFrame:
        return stored(combine(sent, np.dtype(np.int64), first_holders), name)

    by_block = blocks.groupBy("block")
    marks = answered(blocks.mapInArrow(ask_marks, PIECE), "marks")
    found = answered(by_block.cogroup(marks.groupBy("block")).applyInArrow(ask_windows, PIECE), "windows")
    answers = marks.withColumn("kind", F.lit(0)).union(found.withColumn("kind", F.lit(1)))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def without_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier one has. A document that loses all its words
    goes; where there is a column n_chars, it follows the text."""
    cut = remove_repeats(docs, size).filter("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return cut.select(docs.columns)
