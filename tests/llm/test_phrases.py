"""Phrases against a brute-force count, and the guarantee of the summaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm import phrases


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            words = phrase.split(" ")
            if len(words) < 2 or a < least:
                continue
            cuts = [(1_000_000 * a * a // (f[" ".join(words[:k])] * f[" ".join(words[k:])]), k)
                    for k in range(1, len(words))]
            score, k = min(cuts)
            if not any(f" {phrase} " in f" {other} " and 100 * b >= 50 * a for other, b in f.items()
                       if other.count(" ") == 2 and len(words) == 2 and b >= least):
                found.append((-score, -a, phrase.encode(), f[" ".join(words[:k])], f[" ".join(words[k:])]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("counters", [phrases.COUNTERS, 40])
def test_phrases_match_brute_force(spark, counters):
    rnd = random.Random(4)
    words = ["The", "of", "é", "New", "York", "city", "a b", "x\x1cy", "\x00", "zu", "É"]
    rows = []
    for i in range(300):  # texts invented for the test
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r\n"])
                       for _ in range(rnd.randint(0, 60)))
        rows.append((text + "new york city" * (i % 3), rnd.choice(["en", "de", None, ""])))
    rows += [(None, "en"), ("", None), ("...", "fr"), (" ".join(f"only{i} once{i}" for i in range(3000)), "en")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(4)
    got = phrases.collocations(df, top=15, counters=counters)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 15)
    assert phrases.collocations(df.filter("false")).count() == 0


def test_counts_beyond_64_bits(spark, monkeypatch):
    # Made-up counts as a very large corpus would give them.
    big = 900_000_000_000
    counts = spark.createDataFrame([("en", "a", 1, 3 * big), ("en", "b", 1, 2 * big + 1), ("en", "a b", 2, big)],
                                   "lang string, phrase string, length int, f long")
    monkeypatch.setattr(phrases, "run_counts", lambda *_: counts)
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    row = phrases.collocations(docs).first()
    assert row.score == 1_000_000 * big * big // (3 * big * (2 * big + 1)) == 166666


def test_summary_keeps_every_frequent_key():
    random_keys = np.random.default_rng(1)
    keys = np.concatenate([random_keys.integers(1 << 40, size=30_000), np.repeat(np.arange(50), 10)])
    random_keys.shuffle(keys)
    summary = phrases.Summary(counters=len(keys) // 10 + 1, least=10)
    for part in np.split(keys.astype(np.uint64), 100):
        summary.add(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.counters
    found = summary.frequent()
    assert set(range(50)) <= set(found.tolist()) and summary.lost < 10
