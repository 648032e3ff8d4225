"""Phrases whose words stand together more often than chance.

Most runs of words are rare, and there are about as many different ones as words. So their counts are
not kept: every hash partition of the runs goes through a Misra-Gries summary, which keeps a limited
number of counters and takes the same amount from all when they run out. With more counters than
all occurrences divided by the least frequency, no frequent run can vanish. A second pass over the
texts counts the survivors exactly, by their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.words import chunks, hash_words
from eventide.session import stored

BREAK = b"\xff"  # stands for punctuation that ends a phrase; no UTF-8 text holds this byte
PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + b" ")
COUNTERS = 4_000_000  # of a summary, about 64 MB
FILTER_BITS = 30  # at most; 128 MB are broadcast then
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Runs:
    """The runs of 1 to ``longest`` words in a few texts, hashed together with their language."""

    def __init__(self, texts: list[bytes], langs: list[str], longest: int):
        split = [t.lower().translate(PLAIN).replace(BREAK, b" \xff ").split() + [BREAK] for t in texts]
        self.words = [word for words in split for word in words]
        kinds = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        self.langs, sizes = list(kinds), [len(words) for words in split]
        self.lang = np.repeat([kinds[lang] for lang in langs], sizes)
        seeds = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in kinds], dtype=np.uint64)
        inner = np.fromiter((word != BREAK for word in self.words), dtype=bool, count=len(self.words))
        hashes = hash_words(self.words)
        self.starts, self.keys = [], []
        at, key = np.flatnonzero(inner), seeds[self.lang] if len(texts) else hashes
        key = key[at]
        for length in range(1, longest + 1):
            key = (key ^ hashes[at + length - 1]) * _MIX
            key ^= key >> np.uint64(32)
            self.starts.append(at)
            self.keys.append(key)
            more = inner[at + length] if len(at) else np.zeros(0, dtype=bool)
            at, key = at[more], key[more]

    def text(self, start: int, length: int) -> str:
        return b" ".join(self.words[start:start + length]).decode()


def texts_and_langs(docs: DataFrame, text: str, lang: str) -> DataFrame:
    return docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))


class Summary:
    """A Misra-Gries summary of 64-bit keys. Summaries merge by adding one's keys to another."""

    def __init__(self, counters: int, least: int):
        self.counters, self.least = counters, least
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.lost = 0  # no key occurred more often than its count and this
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.counters:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.counters:
            # The first count too many is taken from all. Should the counters have been chosen too
            # few, more are kept instead, so that nothing frequent goes.
            over = len(keys) - self.counters - 1
            take = min(int(np.partition(counts, over)[over]), self.least - 1 - self.lost)
            keys, counts = keys[counts > take], counts[counts > take] - take
            self.lost += take
        self.keys, self.counts = keys, counts

    def frequent(self) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.least]


def frequent_keys(texts: DataFrame, longest: int, least: int, counters: int = COUNTERS) -> DataFrame:
    """The hashes of all runs of words that may occur ``least`` times."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, held in chunks(batches):
            found = Runs(held, part.column("lang").to_pylist(), longest)
            keys, counts = np.unique(np.concatenate(found.keys), return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts.astype(np.int32)})

    # Every second byte can end a word, and as many longer runs start there.
    most = (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) * longest / 2
    partitions = max(texts.sparkSession.sparkContext.defaultParallelism,
                     math.ceil(most / (least * counters / 2)))
    capacity = math.ceil(2 * most / partitions / least) + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(capacity, least)
        for batch in batches:
            summary.add(np.asarray(batch.column("key")).view(np.uint64),
                        np.asarray(batch.column("n")).astype(np.int64))
        yield pa.record_batch({"key": summary.frequent().view(np.int64)})

    return stored(texts.mapInArrow(runs, "key long, n int").repartition(partitions, "key")
                  .mapInArrow(summarise, "key long"), "frequent-runs")


def key_filter(keys: DataFrame, most_bits: int = FILTER_BITS) -> tuple[int, bytes]:
    """A bit for each value of the top bits of a key, set where ``keys`` has one. It holds 16 bits or
    more per key up to ``2**most_bits`` in all; beyond, it lets more other keys pass."""
    bits = min(most_bits, max(12, (16 * keys.count()).bit_length()))
    page = min(bits - 3, 17)  # of 2**page bytes, which tasks fill and the driver puts together

    def fill(rows: pa.Table) -> pa.Table:
        marks = np.zeros(8 << page, dtype=bool)
        marks[np.asarray(rows.column("place"))] = True
        return pa.table({"page": rows.column("page")[:1], "marks": [np.packbits(marks).tobytes()]})

    place = F.shiftrightunsigned("key", 64 - bits)
    pages = (keys.select(F.shiftright(place, page + 3).alias("page"), (place % (8 << page)).alias("place"))
             .distinct().groupBy("page").applyInArrow(fill, "page long, marks binary").collect())
    marks = bytearray(1 << (bits - 3))
    for row in pages:
        marks[row.page << page:(row.page + 1) << page] = row.marks
    return bits, bytes(marks)


def run_counts(docs: DataFrame, longest: int, least: int, text: str = "text", lang: str = "lang",
               counters: int = COUNTERS) -> DataFrame:
    """lang, phrase (words joined by spaces), length and f: how often every run of 1 to ``longest``
    words occurs within the pieces between punctuation, for all that occur ``least`` times."""
    texts = texts_and_langs(docs, text, lang)
    bits, marks = key_filter(frequent_keys(texts, longest, least, counters))
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(shared.value, np.uint8)
        for part, held in chunks(batches):
            runs = Runs(held, part.column("lang").to_pylist(), longest)
            for length, (starts, keys) in enumerate(zip(runs.starts, runs.keys), 1):
                place = keys >> np.uint64(64 - bits)
                passes = marks[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 128 > 0
                _, first, counts = np.unique(keys[passes], return_index=True, return_counts=True)
                at = starts[passes][first]
                yield pa.record_batch({
                    "lang": pa.array([runs.langs[i] for i in runs.lang[at]], pa.string()),
                    "phrase": pa.array([runs.text(i, length) for i in at.tolist()], pa.string()),
                    "length": pa.array(np.full(len(at), length, np.int32)), "f": counts.astype(np.int64)})

    found = texts.mapInArrow(count, "lang string, phrase string, length int, f long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def word_totals(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """lang and n, the number of words in its texts."""
    marked = F.translate(F.coalesce(F.col("text"), F.lit("")), ".,;:!?\n\x0b\x0c\r\t", " " * 11)
    words = F.size(F.filter(F.split(marked, " "), lambda word: word != ""))
    return texts_and_langs(docs, text, lang).groupBy("lang").agg(F.sum(words).alias("n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10,
                 covered_percent: int = 50, top: int = 2000, counters: int = COUNTERS) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: lang, rank, phrase, a, l, r, n, score.

    a is the phrase's number of occurrences, at least ``least``; l and r are those of its two parts,
    cut where a*a / (l*r) is least; the score is a million times that, rounded down. n counts all words
    of the language. A phrase goes if a longer one around it has ``covered_percent`` of its occurrences.
    Ties go to the earlier cut, then to the more frequent phrase, then to the first in byte order.

    Words are what spaces and tabs separate, with A to Z lower-cased; ``.,;:!?`` and line ends part
    phrases. Null texts are empty, a null language reads ``und``. Repeated rows count each time, and
    other columns are ignored. An empty table gives no phrases.
    """
    counts = stored(run_counts(docs, longest, least, text, lang, counters), "runs")
    phrases = counts.filter("length > 1").withColumnRenamed("f", "a")
    part = counts.select("lang", F.col("phrase").alias("part"), "f")
    words = F.split("phrase", " ")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("_l", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
            .withColumn("_r", F.array_join(F.slice(words, F.col("k") + 1, F.col("length") - F.col("k")), " ")))
    sized = (cuts.join(part.toDF("lang", "_l", "l"), ["lang", "_l"])
             .join(part.toDF("lang", "_r", "r"), ["lang", "_r"]))
    # Products of counts pass 64 bits. Counts have at most 15 digits.
    exact = "cast({0} as decimal(15,0))".format
    score = F.expr(f"cast(1000000 as decimal(7,0)) * ({exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    best = (sized.groupBy("lang", "phrase", "length", "a")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("*", "cut.*"))
    inner = F.expr("""flatten(transform(sequence(2, length - 1), size -> transform(
        sequence(1, length - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    around = (phrases.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    covered = 100 * F.coalesce("_longer", F.lit(0)) >= covered_percent * F.col("a")
    kept = best.join(around, ["lang", "phrase"], "left").filter(~covered)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Rank parts of a language first, so that no task sorts all of its phrases.
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    some = kept.withColumn("rank", F.row_number().over(spread)).filter(F.col("rank") <= top)
    first = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return (first.filter(F.col("rank") <= top).join(F.broadcast(word_totals(docs, text, lang)), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
