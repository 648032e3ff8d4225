"""Quality rules: word and repetition counts, and the perplexity of a language model.

The model mixes three levels: how often a word follows the one before, how often it occurs at all,
and how it is spelled. Words and pairs are counted over the whole corpus and never collected. Then,
in a few rounds, documents are packed into blocks, which look up the keys they hold (see ``blocks``);
a round needs disk for its own texts only. A text is
scored by the counts of other texts only. Documents are dealt into ``FOLDS`` by their smallest pair
hash, which copies and most near copies share, and each fold is scored by the others, so that copies
of a text don't vouch for each other.

Spelling is an interpolated modified Kneser-Ney model over ``ORDER`` letters. Text is read as bytes
mapped to 64 symbols, so its table has one size for any corpus and is broadcast.

A document passes if its mean log probability is not far below its language's median, by either the
whole model or spelling alone, and not far above it by spelling alone: text that no language model
expects, and text that repeats itself so much that it is no surprise at all, both go. Passages that
other documents share raise the whole model's score and are no reason to drop a text, so that has no
upper limit. Bands are several quartile distances wide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import (BLOCK_BYTES, PIECE, bucket_bits, combine, contents, joined, packed, pieces,
                                 spread, texts_of, unpack)
from eventide.llm.words import chunks, hash_words, offsets
from eventide.session import storage, stored

ORDER = 4
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows
BAND_WIDTH = 2.0  # quartile distances from the median
NOISE = 3.0  # nats that a text of one letter may lie outside; falls with the root of its length
SYMBOLS = b"#*$%&|<>"
WORD_NOISE = 5.0  # the same for the whole model, as words differ more than letters
FOLDS = 4  # a power of two
HASH = ~np.uint64(0xFFFF)  # 48 bits: of 10 billion keys, one in 28,000 meets another
LOWER = 0.1  # share that the next lower level of the model always has
LOWER_COUNT = 5  # occurrences that it counts for besides
TOTALS = np.arange(2 * FOLDS, dtype=np.uint64)  # keys of each fold's words and texts
COUNTS = -1  # stands for a block where counts are sent; blocks have numbers from 0
HELD_KEYS = 4_000_000  # words and pairs that a task holds before it counts them
BUCKET_BLOCKS = 4  # blocks of text whose keys a bucket takes
ROUNDS = 4
WIDE = re.compile(rb"[\xe0-\xef]..|[\xf0-\xff]...", re.DOTALL)  # characters from U+0800 on
_MIX = np.uint64(0x9E3779B97F4A7C15)


def symbol_table() -> np.ndarray:
    """The symbol of each byte: 0 white space, 1-26 and 27-52 letters, then classes of others."""
    table = np.full(256, 53, dtype=np.uint32)  # other ASCII characters
    table[list(b" \t\n\r\x0b\x0c")] = 0
    for i in range(26):
        table[ord("a") + i], table[ord("A") + i] = 1 + i, 27 + i
    table[list(b"0123456789")] = 54
    table[list(b".,")] = 55
    table[list(SYMBOLS)] = 56
    table[0x80:0xC0] = 57 + np.arange(64) % 6  # inside a character that is not ASCII
    table[0xC0:] = 63  # the start of one
    return table


TABLE = symbol_table()
SPREAD = np.log(np.maximum(np.bincount(TABLE, minlength=64), 1))  # bytes that share a symbol
WHITE = TABLE == 0


def codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, as a number of 6 bits a symbol, and the texts' lengths."""
    pad = b" " * (ORDER - 1)
    symbols = TABLE[np.frombuffer(pad + pad.join(texts), dtype=np.uint8)]
    grams = np.zeros(len(symbols) - ORDER + 1, dtype=np.uint32)
    for i in range(ORDER):
        grams = grams << np.uint32(6) | symbols[i:len(grams) + i]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    keep = np.ones(len(grams), dtype=bool)  # but not those that end in the padding between texts
    for i in range(ORDER - 1):
        keep[(offsets(lengths + ORDER - 1)[1:-1] - ORDER + 1 + i)] = False
    return grams[keep], lengths


class CharacterModel(NamedTuple):
    """``grams`` are the seen n-grams in order and ``own`` the discounted share of each among those
    of equal context; ``backoff`` is what each context leaves to ``lower``, the model of one letter
    less."""
    grams: np.ndarray
    own: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    def log_table(self) -> np.ndarray:
        """The log probability of every n-gram there can be."""
        lower = np.broadcast_to(self.lower.reshape(1, -1, 64), (64, self.lower.size // 64, 64))
        table = (self.backoff.reshape(64, -1, 1) * lower).astype(np.float32, copy=False).reshape(-1)
        table[self.grams] += self.own
        return np.log(table, out=table)


def discount(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off each count: one amount for 1, for 2 and for more."""
    n = [np.count_nonzero(counts == r) for r in range(5)]
    off = [0.5, 0.75, 0.9]
    if all(n[1:]):
        share = n[1] / (n[1] + 2 * n[2])
        given = [r - (r + 1) * share * n[r + 1] / n[r] for r in (1, 2, 3)]
        off = [g if 0 < g < r else o for r, g, o in zip((1, 2, 3), given, off)]
    return np.where(counts > 0, np.choose(np.clip(counts, 1, 3) - 1, off), 0.0)


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """The model of sorted distinct ``grams``. Shorter n-grams count in how many contexts they
    occur, not how often."""
    tables = []
    seen = grams
    for order in range(ORDER - 1, 0, -1):
        tables.append(np.bincount(seen & ((1 << 6 * order) - 1), minlength=64**order))
        seen = np.flatnonzero(tables[-1])
    lower = np.full(64, 1 / 64)
    for table in reversed(tables):
        own = table.reshape(-1, 64)
        off = discount(own)
        total = own.sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            left = np.where(total > 0, off.sum(axis=1, keepdims=True) / total, 1.0)
            share = np.where(total > 0, (own - off) / total, 0.0)
        below = lower.reshape(1, -1) if own.shape[0] == 1 else np.tile(lower.reshape(-1, 64), (64, 1))
        lower = (share + left * below).reshape(-1)
    context = grams >> 6
    total = np.bincount(context, counts, 64 ** (ORDER - 1))
    off = discount(counts)
    backoff = np.ones(len(total))
    np.divide(np.bincount(context, off, len(total)), total, out=backoff, where=total > 0)
    return CharacterModel(grams.astype(np.uint32), ((counts - off) / total[context]).astype(np.float32),
                          backoff.astype(np.float32), lower.astype(np.float32))


def train(docs: DataFrame, text: str = "text") -> CharacterModel:
    """Count the n-grams of all documents and fit the model."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)
        for _, texts in chunks(source):
            own, n = np.unique(codes(texts)[0], return_counts=True)
            grams, place = np.unique(np.concatenate([grams, own]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        yield pa.record_batch([pa.array(grams.astype(np.int64)), pa.array(counts)], ["gram", "n"])

    counted = (docs.select(F.col(text).alias("text")).mapInArrow(batches, "gram long, n long")
               .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    grams, counts = (counted.column(c).to_numpy() for c in ("gram", "n"))
    order = np.argsort(grams)
    return kneser_ney(grams[order], counts[order])


def repeated_words(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in three-word windows that the text has twice or more."""
    result = np.zeros(len(edges) - 1, dtype=np.int64)
    if len(hashes) < 3:
        return result
    doc = np.repeat(np.arange(len(result)), np.diff(edges))
    at = np.flatnonzero(doc[:-2] == doc[2:])
    keys = ((hashes[at] * _MIX + hashes[at + 1]) * _MIX + hashes[at + 2]) * _MIX
    keys = (keys ^ keys >> np.uint64(31)) + doc[at].astype(np.uint64) * _MIX
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.append(same, False) | np.append(False, same)]]
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(3):
        covered[twice + i] = True
    return np.bincount(doc[covered], minlength=len(result))


def word_spans(raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of the texts between ``edges``. Characters from U+0800 on are words
    of their own, as many of their scripts put no spaces between words."""
    white = WHITE[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[1:-1] = white[1:] != white[:-1]
    wide = np.flatnonzero(raw >= 0xE0)
    cut[wide] = cut[edges] = True
    cut[np.minimum(wide + 3 + (raw[wide] >= 0xF0), len(raw))] = True
    cuts = np.flatnonzero(cut)
    inner = ~white[cuts[:-1]]
    return cuts[:-1][inner], cuts[1:][inner]


def apart(texts: list[bytes]) -> list[bytes]:
    """The texts with spaces around the characters that are words of their own; others as they are."""
    edges = offsets(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))
    wide = np.flatnonzero(np.frombuffer(b"".join(texts), dtype=np.uint8) >= 0xE0)
    has = np.diff(np.searchsorted(wide, edges)) > 0
    return [WIDE.sub(rb" \g<0> ", t) if own else t for t, own in zip(texts, has.tolist())]


class WordPairs:
    """The words and word pairs of texts, given the hashes of each text's words.

    ``own`` are hashes of all words and then of the pairs that end with them; their lowest bits hold the
    text's fold. ``totals`` are each fold's number of words and then each fold's number of texts; the
    latter stand for what comes before a first word. They go with the keys ``TOTALS``.
    """

    def __init__(self, hashes: list[np.ndarray]):
        sizes = np.fromiter(map(len, hashes), dtype=np.int64, count=len(hashes))
        words = np.concatenate([np.empty(0, dtype=np.uint64), *hashes])
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.first = offsets(sizes)[:-1][sizes > 0]
        before = np.concatenate([[np.uint64(0)], words[:-1]])[:len(words)]
        before[self.first] = 0
        pairs = (before * _MIX ^ words) * _MIX
        pairs = (pairs ^ pairs >> np.uint64(29)) * _MIX
        folds = np.zeros(len(sizes), dtype=np.uint64)
        if len(words):
            folds[sizes > 0] = np.minimum.reduceat(pairs, self.first) * _MIX >> np.uint64(40)
        folds %= np.uint64(FOLDS)
        self.fold = folds[self.doc].astype(np.int64)
        self.own = (np.concatenate([words, pairs]) & HASH) + np.tile(folds[self.doc], 2)
        self.totals = np.concatenate([np.bincount(self.fold, minlength=FOLDS),
                                      np.bincount(folds.astype(np.int64), minlength=FOLDS)])

    def log_probs(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Each text's log probability, from the other folds' ``counts`` of ``TOTALS`` and the distinct
        ``own`` in order, and the log probability of each word by spelling."""
        texts = int(self.totals[FOLDS:].sum())
        if not len(self.doc):
            return np.zeros(texts)
        word, pair = np.split(np.unique(self.own, return_inverse=True)[1] + len(TOTALS), 2)
        context = np.concatenate([[0], counts[word[:-1]]])
        context[self.first] = counts[FOLDS + self.fold[self.first]]
        logs = mixed(counts[word], counts[self.fold], spelled)
        return np.bincount(self.doc, mixed(counts[pair], context, logs), texts)


def fold_pieces(block: int, own: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Pieces of sorted hashes that hold a fold, with their counts."""
    folds = own % np.uint64(FOLDS)
    return pieces(block, own - folds, counts * FOLDS + folds.astype(np.int64), bits, squeezed=True)


def shared_counts(docs: DataFrame, bits: int) -> DataFrame:
    """Pieces of block ``COUNTS``, one for each bucket: how often each fold has each word and word pair
    that two folds or more have. What a single fold has counts for no text."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = [], np.zeros(len(TOTALS), dtype=np.int64)
        for _, texts in chunks(source):
            found = WordPairs([hash_words(t.split()) for t in apart(texts)])
            held.append(found.own)
            totals += found.totals
            if sum(map(len, held)) >= HELD_KEYS:
                yield summed(held, totals)
                held, totals = [], np.zeros(len(TOTALS), dtype=np.int64)
        if held:
            yield summed(held, totals)

    def summed(held: list[np.ndarray], totals: np.ndarray) -> pa.RecordBatch:
        own, counts = np.unique(np.concatenate(held), return_counts=True)
        return fold_pieces(COUNTS, np.concatenate([TOTALS, own]), np.concatenate([totals, counts]), bits)

    def merge(rows: pa.Table) -> pa.Table:
        keys, numbers = contents(rows, np.dtype(np.int64), squeezed=True)
        own = np.concatenate(keys) + (numbers % FOLDS).astype(np.uint64)
        order = np.argsort(own)
        own = own[order]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        own, counts = own[starts], np.add.reduceat(numbers[order] // FOLDS, starts)
        key = own // np.uint64(FOLDS)
        same = key[1:] == key[:-1]
        shared = np.append(same, False) | np.append(False, same)
        return pa.Table.from_batches([fold_pieces(COUNTS, own[shared], counts[shared], bits)])

    return docs.select("text").mapInArrow(count, PIECE).groupBy("bucket").applyInArrow(merge, PIECE)


def mixed(count: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Log probability of what occurs ``count`` times in ``context`` cases, where the next lower level
    of the model gives it ``lower``."""
    with np.errstate(divide="ignore"):
        own = np.log((1 - LOWER) * count)
    return np.logaddexp(own, np.log(LOWER_COUNT + LOWER * context) + lower) - np.log(context + LOWER_COUNT)


def others(numbers: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each key occurs in the folds other than the row's own, in single precision but as whole
    numbers, which compress better."""
    folds, counts = numbers % FOLDS, numbers // FOLDS
    result = np.zeros(len(numbers))
    for fold in range(FOLDS):
        total = np.add.reduceat(np.where(folds == fold, 0, counts)[order], starts)
        result = np.where(folds == fold, spread(total, order, starts), result)
    return result.astype(np.float32).astype(np.int64)


def measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
             lang: str = "lang") -> DataFrame:
    """Per document its counts and mean log probability by spelling and by the whole model.

    Texts meet their counts in ``ROUNDS``, each with its share of the documents, so that only a part of
    the texts is on disk besides the input. ``docs`` is computed in every round and must stay the same.
    Texts and the corpus-wide counts are stored in the buckets in which they are needed; only the keys
    that texts ask for and the answers are shuffled.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train(docs, text))
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).alias("lang"),
                       F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = bucket_bits(1 + size // (BUCKET_BLOCKS * BLOCK_BYTES))
    counts = storage(spark, "pair-counts", "bucket", 1 << bits)(shared_counts(docs, bits))
    odd = np.zeros(256, dtype=bool)
    odd[list(SYMBOLS)] = True
    tables = []  # one for each task

    def ask(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for block, data in zip(*(c.to_pylist() for c in batch.columns)):
                found = WordPairs([hash_words(t.split()) for t in apart(texts_of(unpack(data)))])
                own = np.concatenate([TOTALS, np.unique(found.own)])
                yield fold_pieces(block, own, np.zeros(len(own), dtype=np.int64), bits)

    def measure(left: pa.Table, right: pa.Table) -> pa.Table:
        if not tables:
            tables.append(model.value.log_table())
        rows = unpack(left.column("packed")[0].as_py())
        texts = texts_of(rows)
        grams, lengths = codes(texts)
        edges = offsets(lengths)
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[edges])
        raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
        starts, _ = word_spans(raw, edges)
        logs = tables[0][grams].astype(np.float64)
        log_prob = sums(logs) / np.maximum(lengths, 1)
        logs -= SPREAD[grams & np.uint32(63)]
        spelled = np.add.reduceat(logs, starts) if len(starts) else logs[:0]
        del grams, logs  # they take twelve times the text's memory
        hashes = [hash_words(t.split()) for t in texts]
        pairs = WordPairs([own if t is s else hash_words(s.split())
                           for own, t, s in zip(hashes, texts, apart(texts))])
        whole = pairs.log_probs(joined(right, np.int64, squeezed=True).astype(np.float64), spelled)
        n_words = np.fromiter(map(len, hashes), dtype=np.int64, count=len(texts))
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
        repeated = repeated_words(np.concatenate(hashes), offsets(n_words))
        return pa.table({
            "doc_id": rows.column("doc_id"), "lang": rows.column("lang"), "n_words": n_words,
            "word_chars": sums(~WHITE[raw] & (raw & 0xC0 != 0x80)), "n_symbols": sums(odd[raw]),
            "n_dup_lines": pa.array([len(own) - len(set(own)) for own in lines], pa.int64()),
            "n_repeat_words": repeated, "log_prob": log_prob,
            "word_log_prob": whole / np.maximum(lengths, 1), "n_bytes": lengths})

    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rounds = min(ROUNDS, 1 + size // BLOCK_BYTES)
    store, found = storage(spark, "blocks", "block", 1 + size // (rounds * BLOCK_BYTES)), []
    for i in range(rounds):
        blocks = store(packed(docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == i)))
        answers = combine(blocks.mapInArrow(ask, PIECE), np.dtype(np.int64), others, squeezed=True,
                          known=counts).filter(F.col("block") != COUNTS)
        found.append(stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            measure, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long, log_prob double, word_log_prob double, n_bytes long"
            ).withColumn("base_failed", failed), "measures"))
    return reduce(DataFrame.unionAll, found)


def judge(docs: DataFrame, band_width: float = BAND_WIDTH, doc_id: str = "doc_id",
          text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, log_prob (by spelling) and the band of its language (low, high), word_log_prob (by
    the whole model) and the least its language allows (word_low), and kept.

    A text fails the base rules with under 50 words or with over half its words in repeated windows
    of three. Bands come from the texts that pass them. A null text has no words; null is a language
    of its own. Repeated rows count and return as often as they occur. Other columns are not read.
    An empty table gives an empty table.
    """
    found = measures(docs, doc_id, text, lang)
    middle = lambda name: F.percentile_approx(name, [0.25, 0.5, 0.75], 1000)
    bands = found.filter("not base_failed").groupBy(F.col("lang").alias("of")).agg(
        middle("log_prob").alias("q"), middle("word_log_prob").alias("w"))
    width = lambda side, q="q", noise=NOISE: (
        band_width * F.abs(F.col(q)[1] - F.col(q)[side])
        + noise / F.sqrt(F.greatest(F.col("n_bytes"), F.lit(1))))
    return (found.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumns({"low": F.col("q")[1] - width(0), "high": F.col("q")[1] + width(2),
                          "word_low": F.col("w")[1] - width(0, "w", WORD_NOISE)})
            .drop("lang", "of", "q", "w", "n_bytes")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(
                F.col("log_prob").between(F.col("low"), F.col("high"))
                & (F.col("word_log_prob") >= F.col("word_low")), F.lit(True))))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without those that ``judge`` rejects. Documents without doc_id stay."""
    rejected = judge(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
