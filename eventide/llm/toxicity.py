"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the words that toxic text
has far more often. Every word of a document, padded to a window that zstandard can compress, is
compressed with each. A window that gets short with the toxic dictionary alone is evidence; how much
each pair of lengths counts is calibrated on labelled texts that the dictionaries have not seen.
Because only stems need to match, inflected or compounded insults are found too. Letters are
written two bytes wide: a match costs as much as a few bytes, so narrow short words would never get
shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import chunks

SAMPLE_TEXTS = 6_000  # labelled texts that the model is fitted on
DICTIONARY_BYTES = 65_536
WINDOW_WORDS = 100  # of ordinary text, as samples for its dictionary
MOST_OFTEN = 6  # times as often in toxic as in ordinary texts, for a word to count as toxic text
KNOWN_WORDS = 500_000  # words remembered by a task
LONG_WORD = 64  # bytes from which a word is not remembered
LEAST_WEIGHT = 1.5  # log odds from which a window is evidence
NEUTRAL_TEXTS = 3  # added to the texts of each pair of lengths, so that rare pairs prove little
LEVEL = 19
LENGTHS = 40


def wide(text: bytes) -> bytes:
    return text.decode("latin-1").encode("utf-16-le")


FRAME = wide(b"0123456789 ")


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray  # by word length and the two compressed lengths
    fit: np.ndarray

    def scorer(self) -> "Scorer":
        return Scorer(self)


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


class Scorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.ordinary, self.toxic = compressor(model.ordinary), compressor(model.toxic)
        self.known: dict[bytes, int] = {}
        self.least = len(self.ordinary.compress(FRAME))

    def cell(self, word: bytes) -> int:
        """The word's length and its window's two compressed lengths, as one number."""
        window = FRAME + wide(word + b" ")
        place = 0
        for n in (len(word), len(self.ordinary.compress(window)) - self.least,
                  len(self.toxic.compress(window)) - self.least):
            place = place * LENGTHS + min(max(n, 0), LENGTHS - 1)
        return place

    def cells(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in words:
            if word not in self.known and len(word) < LONG_WORD:
                self.known[word] = self.cell(word)
        return np.fromiter((self.known[w] if len(w) < LONG_WORD else self.cell(w) for w in words),
                           np.int64, len(words))

    def features(self, text: bytes) -> tuple[float, float, float]:
        words = text.lower().split()
        evidence = float(self.model.weights[self.cells(words)].sum())
        return 1.0, math.log1p(evidence), 10 * evidence / (len(words) + 20)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return probability(np.array([self.features(t) for t in texts]).reshape(-1, 3), self.model.fit)


def probability(features: np.ndarray, fit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))


def logistic(features: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a slight pull to zero."""
    fit = np.zeros(features.shape[1])
    for _ in range(30):
        p = probability(features, fit)
        slope = features.T @ (p - marks) + 0.1 * fit
        fit = fit - np.linalg.solve((features.T * (p * (1 - p))) @ features
                                    + 0.1 * np.eye(len(fit)), slope)
    return fit


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary's content; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-DICTIONARY_BYTES:]


def train(texts: list[bytes], toxic: list[bool]) -> ToxicityModel:
    """Dictionaries from the first half of the texts, weights from the second."""
    words = [t.lower().split() for t in texts]
    half = len(texts) // 2
    held = {mark: Counter(w for own, m in zip(words[:half], toxic) if m == mark for w in set(own))
            for mark in (True, False)}
    of = {mark: sum(m == mark for m in toxic[:half]) for mark in (True, False)}
    ratio = (of[False] + 1) / (of[True] + 1)
    marked = {w for w, n in held[True].items()
              if n > 2 + 0.01 * of[True] and n * ratio > MOST_OFTEN * (held[False][w] + 0.5)}
    model = ToxicityModel(
        dictionary([wide(b" " + b" ".join(own[i:i + WINDOW_WORDS]) + b" ")
                    for own, m in zip(words[:half], toxic) if not m for i in range(0, len(own), WINDOW_WORDS)]),
        dictionary([wide(b" " + w + b" ") for own, m in zip(words[:half], toxic) if m for w in own if w in marked]),
        np.zeros(LENGTHS**3), np.zeros(3))
    scorer = Scorer(model)
    share = (1 + sum(toxic[half:])) / (2 + len(texts) - half)
    share = {True: share, False: 1 - share}
    counts = {mark: np.full(LENGTHS**3, NEUTRAL_TEXTS * share[mark]) for mark in (True, False)}
    for own, mark in zip(words[half:], toxic[half:]):
        counts[mark] += np.bincount(np.unique(scorer.cells(own)), minlength=LENGTHS**3) > 0
    weights = np.log(counts[True] / share[True]) - np.log(counts[False] / share[False])
    scorer.model = model = model._replace(weights=np.where(weights > LEAST_WEIGHT, weights, 0.0))
    features = np.array([scorer.features(t) for t in texts[half:]]).reshape(-1, 3)
    return model._replace(fit=logistic(features, np.array(toxic[half:], dtype=float)))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether crc32 of the doc_id's digits is a multiple of ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic), from at most ``sample`` labelled texts that are not
    held out, chosen by hash."""
    chosen = (labels.filter("toxic is not null").filter(~held_out()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample).toArrow())
    return train([(t or "").encode() for t in rows.column("text").to_pylist()],
                 [t == 1 for t in rows.column("toxic").to_pylist()])


def toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    Scores depend on the text alone; null and empty texts get the same one. Repeated rows give
    repeated rows, and null labels are not learned from. Without any label all scores are 0.5. Other
    columns are not read. An empty table gives an empty table.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, sample))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.value.scorer()
        for part, texts in chunks(source):
            yield pa.record_batch([part.column(0), pa.array(scorer.scores(texts))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(batches, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
