"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, one classifier tells the languages that have it set
from those that don't by the letter runs they use. A text gets the language whose codeword fits the
answers best. An answer counts more where training texts of that language got it right, so a few
wrong bits do not change the result; where a second codeword fits almost as well, the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import chunks, offsets

FEATURE_BITS = 15  # letter runs are hashed to this many bits
RUN = 4  # bytes of a run
AMBIGUOUS = 0.8  # a text with a lower score may well be of another language
# A to Z lower-cased and all other ASCII characters as spaces: bytes from 0x80 on belong to letters.
LETTERS = bytes(b if b >= 0x80 else b | 32 if chr(b).isalpha() else 32 for b in range(256))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the doc_id's digits, modulo ``folds``, is ``fold``; a null reads as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def codewords(languages: int, bits: int | None = None) -> np.ndarray:
    """Codewords of -1 and 1, one row per language, no two columns alike or opposite.

    Up to 5 languages get every way to part them; more get the best of many random codes, by the least
    distance between two codewords.
    """
    if languages <= 5:
        ways = np.arange(1 << max(0, languages - 1))[:-1] if languages > 1 else np.zeros(1, int)
        return np.array([[1] * len(ways)] + [[1 if w >> i & 1 else -1 for w in ways]
                                             for i in range(languages - 1)], dtype=np.int8)
    random = np.random.default_rng(0)
    bits = bits or 4 * int(languages).bit_length()
    best, distance = None, -1
    for _ in range(200):
        code = random.choice(np.array([-1, 1], dtype=np.int8), (languages, bits))
        apart = (bits - code.astype(int) @ code.T) // 2
        least = apart[~np.eye(languages, dtype=bool)].min()
        if least > distance and (np.abs(code.sum(axis=0)) < languages).all():
            best, distance = code, least
    return best


def letter_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter runs of all texts and where each text's start. Spaces in a row count as one."""
    spaced = [b" " + b" ".join(t.translate(LETTERS).split()) + b"   " for t in texts]
    edges = offsets(np.fromiter(map(len, spaced), dtype=np.int64, count=len(texts)))
    raw = np.frombuffer(b"".join(spaced) + b" " * RUN, dtype=np.uint8).astype(np.uint32)
    runs = np.zeros(edges[-1], dtype=np.uint32)
    for i in range(RUN):
        runs |= raw[i:i + len(runs)] << np.uint32(8 * i)
    return runs * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS), edges


@dataclass
class Model:
    """Languages, their codewords, a weight for every letter run and bit, and how often the classifier
    of each bit is right on texts of each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def answers(self, texts: list[bytes]) -> np.ndarray:
        """One row per text: for each bit, how strongly it is set (above 0) or not (below)."""
        runs, edges = letter_runs(texts)
        sums = np.empty((len(texts), self.weights.shape[1]))
        for bit, weights in enumerate(self.weights.T):
            sums[:, bit] = np.add.reduceat(weights[runs], edges[:-1], dtype=np.float64)
        # Neighbouring runs say much the same, so evidence grows with the root of their number.
        return sums / np.sqrt(np.diff(edges))[:, None]

    def decode(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each text's language and a score from 0 to 1: by logistic loss of the answers
        against every codeword, weighted by trust."""
        losses = np.stack([np.logaddexp(0, -answers * word) @ trust
                           for word, trust in zip(self.code, self.trust)], axis=1)
        best = losses.argmin(axis=1)
        shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return best, 1 / shares.sum(axis=1)


def train(texts: DataFrame) -> Model:
    """A model of all rows of ``texts`` (text, lang). Runs are counted and answers checked on Spark; a
    count for each language and hashed run reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for part, held in chunks(batches):
            runs, edges = letter_runs(held)
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            for lang in set(langs.tolist()):
                own = np.repeat(langs == lang, np.diff(edges))
                seen[lang] = seen.get(lang, 0) + np.bincount(runs[own], minlength=1 << FEATURE_BITS)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()),
                                   "run": used.astype(np.int32), "n": counts[used].astype(np.int64)})

    found = (texts.mapInArrow(count, "lang string, run int, n long").groupBy("lang", "run")
             .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), 1 << FEATURE_BITS))
    counts[np.searchsorted(languages, found["lang"]), found["run"]] = found["n"]
    code = codewords(len(languages))
    # Languages count alike, however much text there is of each.
    likely = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    share = [np.stack([likely[word == side].mean(axis=0) if (word == side).any() else likely.mean(axis=0)
                       for word in code.T]) for side in (1, -1)] if languages else [np.ones((1, 1 << FEATURE_BITS))] * 2
    model = Model(languages, code, np.log(share[0] / share[1]).T.astype(np.float32), np.ones(code.shape))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros((len(languages), code.shape[1] + 1), dtype=np.int64)
        for part, held in chunks(batches):
            place = np.searchsorted(languages, part.column("lang").to_pylist())
            np.add.at(right, place, np.hstack([model.answers(held) * code[place] > 0, np.ones((len(held), 1), bool)]))
        yield pa.record_batch({"place": np.arange(right.size), "n": right.ravel()})

    if len(languages) > 1:
        sums = (texts.mapInArrow(check, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
                .orderBy("place").toPandas()["n"].to_numpy().reshape(len(languages), -1))
        rate = (sums[:, :-1] + 1) / (sums[:, -1:] + 2)
        model.trust = rate / rate.sum(axis=1, keepdims=True) * code.shape[1]
    return model


def languages(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """doc_id, held_out, lang_pred, score (0 to 1) and ambiguous for every document.

    The model learns from the documents outside the fold that have a text and a language, and looks at
    nothing but the text of those it judges. A text that is null or has no letter is ``und`` with
    score 0, as is every text where there is nothing to learn from. Repeated rows count each time and
    each get their row; other columns are ignored.
    """
    held_out = in_fold(F.col("doc_id"), folds, fold)
    model = train(docs.filter(~held_out & F.col("text").isNotNull() & F.col("lang").isNotNull())
                  .select("text", "lang"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", held_out.alias("held_out"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for part, held in chunks(batches):
            known = np.asarray(part.column("letters")) & bool(model.languages)
            best, score = np.full(len(held), len(names) - 1), np.zeros(len(held))
            if known.any():
                best[known], score[known] = model.decode(
                    model.answers([t for t, k in zip(held, known) if k]))
            yield pa.record_batch([part.column("doc_id"), part.column("held_out"),
                                   pa.array(names[best].tolist(), pa.string()), pa.array(score),
                                   pa.array(score < AMBIGUOUS)],
                                  ["doc_id", "held_out", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {kind}, held_out boolean, lang_pred string, score double, "
                                  "ambiguous boolean")
