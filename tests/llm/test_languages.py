"""Languages of held-out texts, and the odd texts."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import languages


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    got = languages.languages(docs).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    assert len(got) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    held = [r for r in got if r.held_out and r.lang and len(r.text or "") > 40]
    right = [r.lang_pred == r.lang for r in held]
    by_language = {lang: np.mean([ok for ok, r in zip(right, held) if r.lang == lang]) for lang in {r.lang for r in held}}
    assert len(by_language) == 4 and min(by_language.values()) > 0.9 and np.mean(right) > 0.97


def test_odd_texts(spark):
    rows = [(1, "the house and the garden", "en"), (3, "das haus und der garten", "de"), (None, "the cat", "en"),
            (5, None, "en"), (6, "", "de"), (7, "12 + 3 = 15!", "en"), (7, "THE GARDEN", None), (8, "Ж", None)]
    df = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, score boolean")
    got = sorted(languages.languages(df).collect(), key=lambda r: (r.doc_id or 0, r.score))
    assert len(got) == len(rows)
    found = {(r.doc_id, r.lang_pred) for r in got}
    assert {(5, "und"), (6, "und"), (7, "und"), (7, "en"), (3, "de"), (1, "en")} <= found
    assert all(0 <= r.score <= 1 and (r.lang_pred != "und" or r.score == 0) for r in got)
    assert languages.languages(df.filter("false")).count() == 0
    assert {r.lang_pred for r in languages.languages(df.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    only = languages.languages(df.filter("lang = 'en' or lang is null")).collect()
    assert {r.lang_pred for r in only} == {"und", "en"}


@pytest.mark.parametrize("count", [1, 2, 4, 5, 9, 60])
def test_codewords_stay_apart(count):
    code = languages.codewords(count).astype(int)
    assert code.shape[0] == count and set(np.unique(code)) <= {-1, 1}
    apart = (code.shape[1] - code @ code.T) // 2 + code.shape[1] * np.eye(count, dtype=int)
    assert apart.min() >= min(1 << max(0, count - 2), 4)
