"""A Katz back-off language model over words, trained and applied at corpus scale.

The probability of a word after two others is its discounted relative frequency where the three
occur in the training texts. Otherwise it is the back-off weight of the two words before times the
word's probability after the last of them, which is found in the same way, down to single words.
Words get their discounted relative frequency, and what the discounts set free goes to words that
training does not know. Discounts are Good-Turing's; the back-off weight of a context is what makes
its distribution sum to one. Half an occurrence of each context is set aside for new followers, so
that the weight is positive even where nothing is discounted.

Counts are never broadcast or collected. Documents are packed into blocks, which look up the
n-grams they hold (see ``blocks``): first the counts of words and pairs, then those of longer
n-grams, but for those whose pairs already tell them: what holds a pair that occurs once occurs
once. Since an n-gram's counts are known to the block that owns it, the back-off weights of the
contexts that held-out texts need are added up last.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import (PIECE, bucket_bits, combine, joined, pack, pieces, spread, texts_of,
                                 unpack, unsqueeze)
from eventide.llm.words import hash_texts_together, offsets
from eventide.session import stored

GOOD_COUNT = 5  # counts above it are reliable and not discounted
ORDER = 3  # words in the longest n-gram; the exchanges below are laid out for three
BLOCK_BYTES = 4_000_000
BUCKET_BLOCKS = 4  # blocks whose keys fill a bucket; they take less memory than a block's n-grams
KEY = ~np.uint64(0xFF)  # 56 bits: of 10 billion n-grams, one in 7 million meets another
END, START = np.uint64(1 << 8), np.uint64(2 << 8)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# A count travels with its n-gram's length less one, whether held-out texts have it, and whether the
# block that gets it is the n-gram's owner.
LENGTH_BIT = 56
COUNT = np.int64((1 << LENGTH_BIT) - 1)
HELD, OWNER = np.int64(1 << 60), np.int64(1 << 62)
# What a context's followers lose to discounts, in occurrences, and what they have without the context,
# in parts of ``UNIT``. The latter's highest bit tells that the block wants the context's weight.
SUMS = np.dtype([("freed", np.float32), ("lower", np.uint64)])
UNIT = float(1 << 44)
WANTED = np.uint64(1 << 63)


def held_out(doc_ids: list[int | None], folds: int, fold: int) -> np.ndarray:
    """Whether crc32 of the doc_id's digits, modulo ``folds``, is ``fold``; a null reads as empty."""
    crc = (zlib.crc32(b"" if i is None else str(i).encode()) for i in doc_ids)
    return np.fromiter((c % folds == fold for c in crc), dtype=bool, count=len(doc_ids))


def discounts(numbers_of: np.ndarray) -> np.ndarray:
    """Factors for counts 0 to ``GOOD_COUNT`` from how many keys have each count up to one more.

    Katz's form of Good-Turing, whose factors leave the mass of all single occurrences free. Where
    the numbers can't support it (small or odd inputs), a count loses half an occurrence instead.
    """
    n = numbers_of.astype(np.float64)
    r = np.arange(1, GOOD_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        top = (GOOD_COUNT + 1) * n[GOOD_COUNT + 1] / n[1]
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top)
    plain = (r - 0.5) / r
    good = np.isfinite(factor).all() and (factor > 0).all() and (factor < 1).all()
    return np.concatenate([[0.0], factor if good else plain])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(counts > GOOD_COUNT, 1.0, factors[np.minimum(counts, GOOD_COUNT)]) * counts


class Grams(NamedTuple):
    """The distinct n-grams of a block."""
    keys: np.ndarray
    counts: np.ndarray  # in the block's training texts
    context: np.ndarray  # place of the n-gram without its last word among those one word shorter
    shorter: np.ndarray  # and without its first
    place: np.ndarray  # of each token's n-gram; -1 where the text has too few words before it


class Tokens:
    """The tokens of a block, lower-cased words and an end for each text, and their n-grams."""

    def __init__(self, packed: bytes, folds: int, fold: int, order: int = ORDER):
        rows = unpack(packed)
        inner_hashes, inner_counts = hash_texts_together([t.lower() for t in texts_of(rows)])
        self.doc_ids = rows.column("doc_id").to_pylist()
        self.held = held_out(self.doc_ids, folds, fold)
        self.counts = inner_counts + 1
        self.edges = offsets(self.counts)
        hashes = np.full(self.edges[-1], END)
        ends = self.edges[1:] - 1
        inner = np.ones(len(hashes), dtype=bool)
        inner[ends] = False
        hashes[inner] = inner_hashes & KEY
        words, tokens = np.unique(np.append(hashes, START), return_inverse=True)
        self.tokens, self.start = tokens[:-1], tokens[-1]
        self.end = np.searchsorted(words, END)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        self.trains = ~self.held[self.doc]
        counts = np.bincount(self.tokens[self.trains], minlength=len(words))
        none = np.empty(0, dtype=np.int64)
        self.grams = [Grams(words, counts, none, none, self.tokens)]
        for _ in range(1, order):
            self.grams.append(self.longer(self.grams[-1]))

    def longer(self, grams: Grams) -> Grams:
        """The n-grams one word longer than ``grams``."""
        before = np.concatenate([[-1], grams.place[:-1]])
        before[self.edges[:-1]] = self.start if len(self.grams) == 1 else -1
        at = np.flatnonzero(before >= 0)
        size = len(grams.keys)
        codes, found = np.unique(before[at] * size + grams.place[at], return_inverse=True)
        place = np.full(len(before), -1)
        place[at] = found
        context, shorter = codes // size, codes % size
        keys = (grams.keys[context] * _MIX ^ grams.keys[shorter]) * _MIX
        keys ^= keys >> np.uint64(29)
        return Grams(keys * _MIX & KEY, np.bincount(found[self.trains[at]], minlength=len(codes)),
                     context, shorter, place)

    def numbers(self, n: int) -> np.ndarray:
        """What the block tells of its n-grams of length n + 1."""
        grams = self.grams[n]
        own = grams.counts.astype(np.int64) | np.int64(n << LENGTH_BIT)
        own[grams.place[~self.trains & (grams.place >= 0)]] |= HELD
        if n == 0:
            own[self.start] |= HELD
        return own

    def unsettled(self, n: int, shorter: np.ndarray) -> np.ndarray:
        """Which n-grams of length n + 1 other blocks may hold too, given the answers for those one
        word shorter. The others occur in training as often as in this block: once or never."""
        left, right = shorter[self.grams[n].context], shorter[self.grams[n].shorter]
        least = np.minimum(left & COUNT, right & COUNT)
        return (least > 1) | ((least == 1) & (left & right & HELD > 0))


def in_key_order(keys: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, numbers = np.concatenate(keys), np.concatenate(numbers)
    order = np.argsort(keys, kind="stable")
    return keys[order], numbers[order]


def answered(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The answers to ``keys``, which were sent in their order."""
    found = np.empty(len(keys), dtype=np.int64)
    found[np.argsort(keys, kind="stable")] = joined(answers, np.int64, squeezed=True)
    return found


def totals(numbers: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The corpus-wide count of each key; the first piece that holds a key is marked its owner."""
    ranked = numbers[order]
    total = np.add.reduceat(ranked & COUNT, starts) | np.bitwise_or.reduceat(ranked & ~COUNT, starts)
    result = spread(total, order, starts)
    result[order[starts]] |= OWNER
    return result


def back_off(sums: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The logarithm of each wanted context's back-off weight times its occurrences: what its known
    followers leave of them, and half an occurrence, by what they leave without the context."""
    freed = np.add.reduceat(sums["freed"][order].astype(np.float64), starts)
    lower = np.add.reduceat(sums["lower"][order] & ~WANTED, starts) / UNIT
    weights = spread(np.log10((0.5 + freed) / np.maximum(1 - lower, 1 / UNIT)), order, starts)
    return np.where(sums["lower"] >= WANTED, weights, 0).astype(np.float32)


def summary(answers: DataFrame) -> list[tuple[int, int, np.ndarray]]:
    """For each length of n-grams: occurrences, distinct ones, and how many have each small count."""
    names = ["total", "kinds", *(f"n{i}" for i in range(GOOD_COUNT + 2))]

    def batches(source):
        for batch in source:
            for answer in batch.column(batch.schema.get_field_index("answer")).to_pylist():
                found = unsqueeze(answer, np.int64)
                found = found[found >= OWNER]
                length, counts = found >> LENGTH_BIT & 3, found & COUNT
                rows = []
                for n in range(ORDER):
                    own = counts[length == n]
                    small = np.bincount(np.minimum(own, GOOD_COUNT + 2), minlength=GOOD_COUNT + 3)
                    rows.append([n, own.sum(), (own > 0).sum(), *small[:-1]])
                yield pa.record_batch([pa.array(c) for c in np.array(rows, dtype=np.int64).T],
                                      ["length", *names])

    rows = answers.mapInArrow(batches, ", ".join(f"{c} long" for c in ["length", *names])).groupBy(
        "length").agg(*(F.sum(c).alias(c) for c in names)).collect()
    found = {r.length: (r.total, r.kinds, np.array(r[3:])) for r in rows}
    return [found.get(n, (0, 0, np.zeros(GOOD_COUNT + 2, dtype=np.int64))) for n in range(ORDER)]


def stream(columns: dict[str, np.ndarray | pa.Array]) -> bytes:
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def score(docs: DataFrame, folds: int = 7, fold: int = 2, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from all documents but those held out: crc32 of the doc_id modulo ``folds``
    equals ``fold``. ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single words with one added to every count. A null text reads as empty and has its end token
    only. Repeated rows are counted and returned as often as they occur. Other columns are not read.
    An empty table gives an empty table; where nothing can be trained, all tokens are unknown.
    """
    blocks = pack(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
                  block_bytes=BLOCK_BYTES)
    bits = bucket_bits(-(-blocks.count() // BUCKET_BLOCKS))

    def send(source):
        for batch in source:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns)):
                own = Tokens(packed, folds, fold, 2)
                yield pieces(block, *in_key_order([g.keys for g in own.grams], [own.numbers(n) for n in (0, 1)]),
                             bits, squeezed=True)

    def send_longer(left: pa.Table, right: pa.Table) -> pa.Table:
        own = Tokens(left.column("packed")[0].as_py(), folds, fold)
        pairs = answered(np.concatenate([g.keys for g in own.grams[:2]]), right)[len(own.grams[0].keys):]
        asks = own.unsettled(2, pairs)
        return pa.Table.from_batches([pieces(left.column("block")[0].as_py(), *in_key_order(
            [own.grams[2].keys[asks]], [own.numbers(2)[asks]]), bits, squeezed=True)])

    def count(sent: DataFrame, name: str) -> DataFrame:
        return stored(combine(sent, np.dtype(np.int64), totals, squeezed=True), name)

    short = count(blocks.mapInArrow(send, PIECE), "pair-counts")
    long = count(blocks.groupBy("block").cogroup(short.groupBy("block")).applyInArrow(send_longer, PIECE),
                 "triple-counts")
    numbers_of = [*summary(short)[:2], summary(long)[2]]
    n, kinds, small = numbers_of[0]
    # Each word of a training text but its first ends three words; those not looked up occur once.
    digits = F.coalesce(F.col(doc_id).cast("long").cast("string"), F.lit("")).cast("binary")
    numbers_of[2][2][1] += n - docs.filter(F.crc32(digits) % folds != fold).count() - numbers_of[2][0]
    factors = [discounts(numbers) for _, _, numbers in numbers_of]
    # What discounts set free belongs to the one unknown word.
    freed = sum((1 - factors[0][r]) * r * int(small[r]) for r in range(1, GOOD_COUNT + 1))
    unknown = freed / n if freed else 0.5 / (n + 0.5)
    known = (1 - unknown) / (n - freed) if n else 0.0

    def tell(left: pa.Table, right: pa.Table) -> pa.Table:
        """Each document's sums without back-off weights, the contexts whose weights they need, and
        what the n-grams that the block owns take of their contexts."""
        own = Tokens(left.column("packed")[0].as_py(), folds, fold)
        keys = np.concatenate([g.keys for g in own.grams[:2]])
        starts = offsets(np.array([len(g.keys) for g in own.grams]))
        short = answered(keys, right.filter(pa.compute.equal(right.column("length"), 2)))
        triples = own.grams[2].counts.astype(np.int64) | OWNER
        asks = own.unsettled(2, short[starts[1]:])
        triples[asks] = answered(own.grams[2].keys[asks], right.filter(pa.compute.equal(right.column("length"), 3)))
        found = np.concatenate([short, triples])
        words = found[:starts[1]] & COUNT
        chance = np.where(words > 0, discounted(words, factors[0]) * known, unknown)
        logs = np.log10(chance)[own.tokens]
        # A word is followed once for each time it occurs, the start once for each training text.
        after = words.copy()
        after[own.start] = words[own.end]
        sums, wants = np.zeros(starts[-2], dtype=SUMS), []
        for length in range(1, ORDER):
            grams, told = own.grams[length], found[starts[length]:starts[length + 1]]
            total = told & COUNT
            here = np.zeros(len(total))
            seen = total > 0
            here[seen] = discounted(total[seen], factors[length]) / (after[grams.context[seen]] + 0.5)
            mine = seen & (told >= OWNER)
            contexts = slice(starts[length - 1], starts[length])
            for name, share in (("freed", total[mine] - discounted(total[mine], factors[length])),
                                ("lower", np.rint(chance[grams.shorter[mine]] * UNIT))):
                sums[name][contexts] = np.bincount(grams.context[mine], share, len(after))
            at = np.flatnonzero(grams.place >= 0)
            new = ~seen[grams.place[at]]
            logs[at[~new]] = np.log10(here[grams.place[at[~new]]])
            context = grams.context[grams.place[at[new]]]
            needs = after[context] > 0
            logs[at[new][needs]] -= np.log10(after[context[needs]] + 0.5)
            wants.append(own.doc[at[new][needs]] * len(sums) + starts[length - 1] + context[needs])
            chance, after = here, total
        wants, times = np.unique(np.concatenate(wants), return_counts=True)
        sends = (sums["lower"] > 0) & (short & HELD > 0)
        sends[wants % len(sums)] = True
        sums["lower"][wants % len(sums)] |= WANTED
        sends = np.flatnonzero(sends)
        sends = sends[np.argsort(keys[sends], kind="stable")]
        rank = np.zeros(len(sums), dtype=np.int32)
        rank[sends] = np.arange(len(sends))
        base = np.log10((words + 1) / (n + kinds + 1))
        per_doc = lambda values: np.add.reduceat(values, own.edges[:-1])
        block = left.column("block")[0].as_py()
        sent = pa.Table.from_batches([pieces(block, keys[sends], sums[sends], bits, squeezed=True)])
        row = pa.table({"block": pa.array([block], pa.int64()), "docs": [stream({
            "doc_id": pa.array(own.doc_ids, pa.int64()), "held_out": own.held, "n_tokens": own.counts,
            "n_known": per_doc((words > 0)[own.tokens].astype(np.int64)),
            "base_score": per_doc(base[own.tokens]), "score": per_doc(logs)})],
            "wants": [stream({"doc": wants // len(sums), "context": rank[wants % len(sums)], "times": times})]})
        return pa.concat_tables([sent, row], promote_options="default")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        docs, wants = (unpack(left.column(name)[0].as_py()) for name in ("docs", "wants"))
        doc, context, times = (np.asarray(c) for c in wants.columns)
        more = np.bincount(doc, joined(right, np.float32, squeezed=True)[context] * times, docs.num_rows)
        score = pa.array(np.asarray(docs.column("score")) + more)
        return docs.set_column(docs.schema.get_field_index("score"), "score", score)

    answers = short.withColumn("length", F.lit(2)).union(long.withColumn("length", F.lit(3)))
    told = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        tell, f"{PIECE}, docs binary, wants binary"), "sums")
    weights = combine(told.filter("docs is null").select("bucket", "block", "keys", "numbers"), SUMS, back_off,
                      squeezed=True)
    scored = (told.filter("docs is not null").select("block", "docs", "wants").groupBy("block")
              .cogroup(weights.groupBy("block")).applyInArrow(
                  finish, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                          "score double"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                         "base_score", "score")
