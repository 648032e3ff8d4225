"""Exact token counts of texts and of all their prefixes.

The tokenizer never joins characters across white space, so the count of a text is the sum over its
space-separated chunks. A table of running sums at the chunk ends gives the exact count of every
prefix that ends there; for a cut inside a chunk, the chunk's own prefixes are counted once and
kept. Budgets and truncation points are then read from the tables without encoding a text again,
and the many repeats of a chunk are encoded once per task.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import chunks, offsets

KNOWN_CHUNKS = 1_000_000  # chunks remembered by a task


class PrefixCounter:
    """Token counts under a ``tokenizers`` file whose pre-tokenizer drops white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, int] = {}
        self.inside: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: list[str]) -> None:
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = [p for p in set(parts) if p not in self.known]
        self.known.update(zip(new, self.encode(new)))

    def tables(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's table starts in the two arrays that follow: the ends of its chunks in
        characters, and the token count up to each."""
        own = [t.split(" ") for t in texts]
        parts = [p for o in own for p in o]
        self.learn(parts)
        edges = offsets(np.fromiter(map(len, own), dtype=np.int64, count=len(own)))
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1
        counts = np.fromiter(map(self.known.__getitem__, parts), dtype=np.int64, count=len(parts))
        sums = lambda v: np.cumsum(v) - np.repeat(offsets(v)[edges[:-1]], np.diff(edges))
        return edges, sums(sizes) - 1, sums(counts)

    def table(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ends of the text's chunks in characters, and the token count up to each."""
        return self.tables([text])[1:]

    def within(self, part: str) -> list[int]:
        """The token count of every prefix of a chunk, the empty one first."""
        if part not in self.inside:
            if len(self.inside) > KNOWN_CHUNKS // 10:
                self.inside.clear()
            self.inside[part] = self.encode([part[:i] for i in range(len(part) + 1)])
        return self.inside[part]

    def count(self, text: str, table: tuple[np.ndarray, np.ndarray], chars: int) -> int:
        """The token count of the first ``chars`` characters."""
        ends, counts = table
        at = bisect_right(ends, min(chars, len(text)))
        done, start = (counts[at - 1], ends[at - 1] + 1) if at else (0, 0)
        return done + (self.within(text[start:ends[at]])[chars - start]
                       if at < len(ends) and chars > start else 0)

    def cut(self, text: str, table: tuple[np.ndarray, np.ndarray], budget: int) -> int:
        """The length in characters of the longest prefix with at most ``budget`` tokens."""
        ends, counts = table
        at = bisect_right(counts, budget)
        if at == len(ends):
            return len(text)
        done, start = (counts[at - 1], ends[at - 1] + 1) if at else (0, 0)
        fits = [i for i, n in enumerate(self.within(text[start:ends[at]])) if done + n <= budget]
        return start + fits[-1]


def token_counts(docs: DataFrame, tokenizer: str, budget: int, doc_id: str = "doc_id",
                 text: str = "text", with_cut: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than ``budget`` tokens) and
    the table of prefixes: prefix_chars and prefix_tokens hold, for each space-separated chunk, the
    characters and the tokens from the start of the text to the chunk's end.

    ``tokenizer`` is a file that every executor can open. With ``with_cut``, the column cut_chars
    holds the length of the longest prefix within the budget. A null text counts as empty; special
    tokens are added nowhere, and their strings inside a text count as the library reads them.
    Other columns are not read. An empty table gives an empty table.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer)
        for part, raw in chunks(source):
            texts = [t.decode() for t in raw]
            edges, ends, counts = counter.tables(texts)
            totals = counts[edges[1:] - 1]
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(v, pa.int32()))
                     for v in (ends, counts)]
            columns = [part.column(0), pa.array([len(t) for t in raw], pa.int64()), pa.array(totals),
                       pa.array(totals > budget), *lists]
            if with_cut:
                columns.append(pa.array([
                    counter.cut(t, (ends[a:b], counts[a:b]), budget)
                    for t, a, b in zip(texts, edges, edges[1:])], pa.int64()))
            yield pa.record_batch(columns, names)

    kinds = {"doc_id": "long", "n_bytes": "long", "n_tokens": "long", "over_limit": "boolean",
             "prefix_chars": "array<int>", "prefix_tokens": "array<int>"}
    kinds |= {"cut_chars": "long"} if with_cut else {}
    names = [*kinds]
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
                       ).mapInArrow(batches, ", ".join(f"{k} {v}" for k, v in kinds.items()))
