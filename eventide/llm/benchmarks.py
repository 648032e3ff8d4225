"""Training documents that hold benchmark questions with their answers.

The benchmark items form a BM25 inverted index. Documents are read as overlapping passages, each
passage is a query, and every item above a threshold is retrieved with block-max WAND: posting
lists are walked together, and items or whole blocks whose best possible score stays below the
threshold are skipped. The same bounds, kept for each word and each part of the index, tell for many
passages at once which parts need to be walked at all. Retrieved items count as leaked only if the
passage really holds most of the question's and the answer's word sequences.

The index is broadcast, so it takes at most ``INDEX_BYTES`` of item text; more items are searched
in several indexes one after the other, each against all documents.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import chunks

INDEX_BYTES = 16_000_000
LEAST_SCORE = 0.5  # share of the score that an item would get for itself
LEAST_OVERLAP = 0.5
SEQUENCE_WORDS = 3
ANSWER_WORDS = 10  # so that one changed word leaves half of the sequences
POSTINGS = 64  # in a block
PARTS = 64  # of an index, each with an upper bound of what a passage can score there
TABLE_WORDS = 30_000  # words of passages that are bounded at once
K1, B = 1.2, 0.75
_PLAIN = bytes.maketrans(b".,;:!?\"'()[]{}-", b" " * 15)


def plain_words(text: bytes) -> list[bytes]:
    """Words without punctuation and without regard to case, in any alphabet: É is é and SS is ß."""
    folded = text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")
    return folded.translate(_PLAIN).split()


def sequences(words: list[bytes]) -> set[tuple[bytes, ...]]:
    size = min(SEQUENCE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(size))))


def overlap(part: set[tuple[bytes, ...]], passage: list[bytes]) -> float:
    """The share of a question's or answer's word sequences that the passage holds; 1 for none."""
    if not part:
        return 1.0
    size = len(next(iter(part)))
    return len(part.intersection(zip(*(passage[i:] for i in range(size))))) / len(part)


class ItemIndex:
    """A BM25 index of items (item_id, question, answer) whose scores are shares of an item's score
    for its own text."""

    def __init__(self, items: list[tuple[int, bytes, bytes]]):
        split = [(i, plain_words(q), plain_words(a)) for i, q, a in items]
        split = sorted(((i, q, a) for i, q, a in split if q or a), key=lambda x: (len(x[1]), x))
        self.ids = [i for i, _, _ in split]
        self.parts = [(sequences(q), sequences(a)) for _, q, a in split]
        texts = [Counter(q + a) for _, q, a in split]
        lengths = [t.total() for t in texts]
        self.longest = max(lengths, default=1)
        mean = sum(lengths) / max(1, len(lengths))
        held = Counter(w for t in texts for w in t)
        lists = defaultdict(list)
        for place, (text, length) in enumerate(zip(texts, lengths)):
            own = {w: math.log(1 + (len(texts) - held[w] + 0.5) / (held[w] + 0.5)) * n * (K1 + 1)
                   / (n + K1 * (1 - B + B * length / mean)) for w, n in text.items()}
            most = sum(own.values())
            for word, score in own.items():
                lists[word].append((place, score / most))
        # Words are numbered from 1; 0 is any word that no item has.
        self.numbers = {word: n for n, word in enumerate(lists, 1)}
        self.lists: list[tuple[list[int], list[float], list[float]]] = [([], [], [])]
        self.part_items = -(-len(texts) // PARTS) or 1
        self.best = np.zeros((len(lists) + 1, PARTS), dtype=np.float32)
        for n, entries in enumerate(lists.values(), 1):
            places, scores = map(list, zip(*entries))
            self.lists.append((places, scores, [max(scores[i:i + POSTINGS])
                                                for i in range(0, len(scores), POSTINGS)]))
            np.maximum.at(self.best[n], np.array(places) // self.part_items, scores)

    def retrieve(self, words: list[int], least: float, part: int) -> list[tuple[int, float]]:
        """All items of a part of the index that score ``least`` or more for a passage of these
        words."""
        start, stop = part * self.part_items, (part + 1) * self.part_items
        # Each cursor: the current item, the place in the list, the list, its scores, the best of
        # each block and the best in this part.
        cursors = []
        for word in words:
            if best := float(self.best[word, part]):
                places, scores, blocks = self.lists[word]
                at = bisect_left(places, start)
                cursors.append([places[at], at, places, scores, blocks, best])
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for n, cursor in enumerate(cursors):
                bound += cursor[5]
                if bound >= least:
                    pivot = cursor[0]
                    break
            if pivot is None:
                break
            while n + 1 < len(cursors) and cursors[n + 1][0] == pivot:
                n += 1
            # Where each of these lists goes on from the pivot.
            ahead = [(c, bisect_left(c[2], pivot, c[1])) for c in cursors[: n + 1]]
            blocks = [(c, at // POSTINGS) for c, at in ahead if at < len(c[2])]
            after = pivot + 1
            if sum(c[4][block] for c, block in blocks) >= least:
                score = sum(c[3][at] for c, at in ahead if at < len(c[2]) and c[2][at] == pivot)
                if score >= least:
                    found.append((pivot, score))
            else:  # nor can any item score enough up to where the first of these blocks ends
                after = 1 + min(c[2][min((block + 1) * POSTINGS, len(c[2])) - 1] for c, block in blocks)
                if n + 1 < len(cursors):
                    after = min(after, cursors[n + 1][0])
            for c, at in ahead:
                c[1] = bisect_left(c[2], after, at)
                c[0] = c[2][c[1]] if c[1] < len(c[2]) else stop
            cursors = [c for c in cursors if c[0] < stop]
        return found

    def to_walk(self, numbers: np.ndarray, starts: np.ndarray,
                least: float) -> Iterator[tuple[int, list[int], int]]:
        """The passages from ``starts`` on that an item may match: the start, the distinct words and
        the part of the index to walk."""
        spans = starts[:, None] + np.arange(2 * self.longest)
        table = np.append(numbers, 0)[np.minimum(spans, len(numbers))]
        table.sort(axis=1)
        table[:, 1:][table[:, 1:] == table[:, :-1]] = 0
        rows, columns = np.nonzero(table)
        if len(rows):
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            sums = np.add.reduceat(self.best[table[rows, columns]], firsts)
            for row, part in np.argwhere(sums >= least).tolist():
                row = rows[firsts[row]]
                yield int(starts[row]), table[row][table[row] > 0].tolist(), part

    def search(self, words: list[bytes], least: float,
               least_overlap: float) -> dict[int, tuple[float, float, float]]:
        """The items that a document holds: place to score, question and answer overlap."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        step = TABLE_WORDS // (2 * self.longest) or 1
        leaks: dict[int, tuple[float, float, float]] = {}
        for i in range(0, len(starts), step):
            for at, kinds, part in self.to_walk(numbers, starts[i:i + step], least - 1e-5):
                passage = words[at:at + 2 * self.longest]
                for place, score in self.retrieve(kinds, least - 1e-9, part):
                    question, answer = (overlap(p, passage) for p in self.parts[place])
                    if min(question, answer) >= least_overlap:
                        leaks[place] = max(leaks.get(place, (0.0,)), (score, question, answer))
        return leaks


def question_and_answer(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``benchmark`` with question and answer columns from a single text: the answer is the last
    sentence, and the question all before it.

    A last sentence of a few words would make a leak hang on each of them, so the answer has the last
    ``ANSWER_WORDS`` words at least. A text of one sentence or of fewer words is all question.
    """
    whole = F.coalesce(text, F.lit(""))
    last = F.regexp_extract(whole, r"(?s)^(.*[.?!\n])\s*(\S[^.?!\n]*[.?!]*\s*)$", 2)
    ending = F.regexp_extract(whole, rf"(?:\S+\s+){{{ANSWER_WORDS - 1}}}\S+\s*$", 0)
    answer = F.when((last == "") | (ending == ""), "").when(
        F.length(ending) > F.length(last), ending).otherwise(last)
    return benchmark.withColumns({
        "question": F.left(whole, F.length(whole) - F.length(answer)), "answer": answer})


def leaked_items(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE,
                 least_overlap: float = LEAST_OVERLAP, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row for each document and benchmark item it holds: doc_id, item_id, score,
    question_overlap and answer_overlap.

    ``items`` has item_id, question and answer; items without words are never found, and an item
    without answer needs its question alone. Repeated documents and items give repeated rows. Null
    texts hold nothing. Other columns are not read. Empty tables give an empty table.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col("item_id").cast("long"), *(
        F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")))
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    shards = math.ceil(size / INDEX_BYTES) or 1
    found = None
    for shard in range(shards):
        own = items.filter(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == shard)
        index = ItemIndex([(i, q.encode(), a.encode()) for i, q, a in own.collect()])
        more = rows.mapInArrow(searcher(docs.sparkSession.sparkContext.broadcast(index), least_score,
                                        least_overlap),
                               "doc_id long, item_id long, score double, question_overlap double, "
                               "answer_overlap double")
        found = found.union(more) if found else more
    return found


def searcher(index, least_score: float, least_overlap: float):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(source):
            rows = [(i, index.value.ids[place], *leak)
                    for i, text in zip(part.column(0).to_pylist(), texts)
                    for place, leak in index.value.search(plain_words(text), least_score,
                                                          least_overlap).items()]
            kinds = [pa.int64()] * 2 + [pa.float64()] * 3
            yield pa.record_batch([pa.array([r[c] for r in rows], k) for c, k in enumerate(kinds)],
                                  ["doc_id", "item_id", "score", "question_overlap",
                                   "answer_overlap"])

    return batches


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Documents without doc_id stay."""
    return docs.join(leaked_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti"
                     ).select(docs.columns)
