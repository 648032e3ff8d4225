"""Every operator on hand-made and odd rows, against plain Python that follows its definition."""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.llm import benchmarks, katz, mixture, quality, repeats, simhash, token_counts, toxicity, warc
from eventide.llm.preferences import preference_pairs
from eventide.llm.words import hash_texts, hash_texts_together
from eventide.session import checkpoint_root, job_folder

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                   StructField("lang", StringType()), StructField("source", StringType()),
                   StructField("n_chars", LongType()), StructField("size", StringType()),
                   StructField("n_words", StringType())])  # the last two clash with results


def made_up_texts() -> list[str | None]:
    """Random words, with copies, near copies, shared passages and odd texts, all made up."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 5)))
    common = [word() for _ in range(30)]
    text = lambda n: " ".join(rng.choice(common) if rng.random() < 0.5 else word() for _ in range(n))
    long, passage = text(3000), text(70)
    near = text(300)
    texts = [text(rng.randint(1, 200)) for _ in range(60)]
    texts += [long, long, f"{text(20)} {passage} {text(9)}", f"{passage}\n{text(60)}", f"{text(80)} {passage}"]
    texts += [near, near + " more", near.replace(" ", "  ", 5), near.upper(), text(49), "x " * 400]
    texts += [None, "", " \t\n", "one", "A\x1cb\x0bc d e", "\n".join(["same line", "other"] * 40)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}" if i % 5 else None, i, "?", "?")
            for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], rows[60]]  # repeated rows
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def rows(docs):
    return sorted(docs.collect(), key=lambda r: r.doc_id)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return (text or "").encode().split()


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_fingerprints_and_groups(docs, rows, empty):
    def fingerprint(text):
        own = [w.lower() for w in words(text)]
        runs = [own[i:i + 4] for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: fingerprint(r.text) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs)
    assert found.count() == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found.collect()} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash.keep_one(docs).count() == sum(group[r.doc_id] == r.doc_id for r in rows)
    assert simhash.near_duplicates(empty).count() == 0


def test_chained_fingerprints_form_one_group(spark):
    """A made-up chain whose ends are far apart, and a cloud around one value."""
    rng = random.Random(1)
    chain = [sum(1 << b for b in range(4 * i)) for i in range(16)]
    far = rng.getrandbits(64)
    cloud = [far ^ sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(300)]
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in {*chain, *cloud}]
    found = simhash.components(simhash.links(spark.createDataFrame(signed, "print long")))
    groups = defaultdict(set)
    for r in found.collect():
        groups[r.component].add(r.node % 2**64)
    assert sorted(map(len, groups.values())) == sorted([16, len({*cloud})])


def test_repeated_passages(docs, rows, empty):
    first = {}
    for r in rows:
        own = words(r.text)
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i:i + 50]), r.doc_id)
    want = {}
    for r in rows:
        own, gone = words(r.text), set()
        for i in range(len(own) - 49):
            if first[tuple(own[i:i + 50])] < r.doc_id:
                gone.update(range(i, i + 50))
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        want[r.doc_id] = (len(own), len(gone), kept.decode())
    found = repeats.remove_repeats(docs, join_words=True)
    assert found.count() == len(rows) and sum(n for _, n, _ in want.values()) > 3000
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == want
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not n or n < total for total, n, _ in (want[r.doc_id] for r in rows))
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("texts", [[], [b""], [b"", b"a"], [
    b"a b  a", b"", b" \t", b"x" * 5000 + b" y a", b"x" * 5001, b"ab\x0bba \x1c", b"ab " * 300_000]])
def test_words_hashed_together_are_told_apart_like_single_ones(texts):
    (one, counts), (other, others) = hash_texts(texts), hash_texts_together(texts)
    assert (counts == others).all() and len(one) == len(other)
    assert len(set(zip(one, other))) == len(set(one)) == len(set(other))


def test_katz_base_score_counts_and_normalisation(docs, rows, empty):
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = [(r.doc_id, [w.lower() for w in words(r.text)] + ["end"]) for r in rows]
    counts = Counter(t for i, own in tokens if not held(i) for t in own)
    n, kinds = counts.total(), len(counts)
    found = katz.score(docs)
    assert found.count() == len(rows)
    for r in found.collect():
        own = dict(tokens)[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held(r.doc_id), len(own), sum(t in counts for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in own))
        assert r.score < 0
    assert katz.score(empty).count() == 0


class PlainKatz:
    """Three-word Katz model in dictionaries, one recursion per token."""

    def __init__(self, texts):
        self.grams = [Counter(), Counter(), Counter()]
        self.after = Counter()
        for own in texts:
            own = ["<start>", *own]
            for i in range(1, len(own)):
                for n in range(3):
                    if i >= n:
                        gram = tuple(own[i - n:i + 1])
                        self.grams[n][gram] += 1
                        self.after[gram[:-1]] += 1
        self.n = self.grams[0].total()
        self.factors = [katz.discounts(np.bincount([min(c, 7) for c in g.values()], minlength=8)[:7])
                        for g in self.grams]
        left = self.n - sum(self.cut(g) for g in self.grams[0])
        self.unknown = left / self.n if left > 1e-9 else 0.5 / (self.n + 0.5)
        self.followers = defaultdict(list)
        for g in (g for n in (1, 2) for g in self.grams[n]):
            self.followers[g[:-1]].append(g)

    def cut(self, gram):
        count = self.grams[len(gram) - 1][gram]
        return count if count > 5 else count * self.factors[len(gram) - 1][count]

    def chance(self, gram):
        if len(gram) == 1:
            known = (1 - self.unknown) / sum(self.cut(g) for g in self.grams[0])
            return self.cut(gram) * known if self.grams[0][gram] else self.unknown
        if self.grams[len(gram) - 1][gram]:
            return self.cut(gram) / (self.after[gram[:-1]] + 0.5)
        return self.weight(gram[:-1]) * self.chance(gram[1:])

    @cache
    def weight(self, context):
        own = self.followers[context]
        return (1 - sum(map(self.chance, own))) / (1 - sum(self.chance(g[1:]) for g in own)) if own else 1.0


def test_katz_scores_equal_a_plain_model(spark):
    """Texts of a small made-up language, with repeated rows and held-out words that training lacks."""
    rng = random.Random(2)
    names = [f"w{i}" for i in range(40)]
    texts = [(i, " ".join(rng.choices(names, [1 / (k + 1) for k in range(40)], k=rng.randint(0, 30))))
             for i in range(300)]
    texts += [texts[0], texts[0], (9_000, "W1 w2 new w1 w2 w3"), (9_001, None)]
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = [(i, [*(t or "").lower().split(), "<end>"]) for i, t in texts]
    model = PlainKatz([own for i, own in tokens if not held(i)])
    want = {i: sum(math.log10(model.chance(tuple(["<start>", *own][max(0, k - 2):k + 1])))
                   for k in range(1, len(own) + 1)) for i, own in tokens}
    found = katz.score(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert len(found) == len(texts) and any(r.held_out for r in found)
    assert {r.doc_id: r.score for r in found} == pytest.approx(want)
    words = [g[0] for g in model.grams[0]] + ["unknown"]
    for context in [(), ("w1",), ("w39",), ("<start>",), ("w1", "w2"), ("w30", "w31"), ("<start>", "w1")]:
        assert math.fsum(model.chance((*context, w)) for w in words) == pytest.approx(1)


def test_quality_counts(docs, rows, empty):
    found = by_id(quality.judge(docs))
    for r in rows:
        text, own = (r.text or "").encode(), words(r.text)
        windows = Counter(zip(own, own[1:], own[2:]))
        inside = {i + k for i, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split(b"\n") if x.split()]
        f = found[r.doc_id]
        assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words) == (
            len(own), sum(len(w.decode()) for w in own), sum(text.count(c) for c in b"#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))
        assert f.base_failed == (len(own) < 50 or 100 * len(inside) > 50 * len(own))
        assert not (f.base_failed and f.kept)
    assert quality.judge(empty).count() == 0 and quality.keep_good(empty).count() == 0


def test_character_model_is_a_distribution_and_rejects_noise(spark, sf001):
    table = quality.train(spark.read.parquet(f"{sf001}/documents.parquet")).log_table()
    sums = pytest.approx(1, abs=1e-4)
    assert math.fsum(map(math.exp, table[64 * 77:64 * 78].tolist())) == sums
    judged = quality.judge(spark.read.parquet(f"{sf001}/documents.parquet")).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("not base_failed")
    kept = {r.quality: r.k for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.5


def test_word_order_and_other_alphabets_count(spark):
    """Made-up languages in which few words can follow each; nonsense comes in two copies."""
    rng = random.Random(4)
    rows, nonsense = [], set()
    for lang, letters in (("en", "abcdefghijklmno"), ("ru", "абвгдежзийклмно"), ("zh", "的一是不了人我在有他这中大来上")):
        gap = "" if lang == "zh" else " "
        names = list(letters) if lang == "zh" else ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(300)]
        after = {w: rng.sample(names, 3 if lang == "zh" else 20) for w in names}
        for n in range(150):
            own = [rng.choice(names)]
            while len(own) < 400:
                own.append(rng.choice(after[own[-1]]))
            if n >= 140:
                rng.shuffle(own)
            if n >= 145 and lang != "zh":
                own = ["".join(rng.choices(letters, k=len(w))) for w in own]
            text = " ".join(gap.join(own[i:i + 5]) for i in range(0, 400, 5))
            for _ in range(1 + (n >= 140)):
                nonsense |= {len(rows)} if n >= 140 else set()
                rows.append((len(rows), text, lang))
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in judged)
    assert not [r.doc_id for r in judged if r.kept and r.doc_id in nonsense]
    assert sum(r.kept for r in judged) > 0.95 * (len(rows) - len(nonsense))


def test_quality_keeps_only_a_part_of_the_texts_on_disk(spark, monkeypatch):
    """Random letters, so that texts don't compress; rounds change no result."""
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(names, k=300)), "en") for i in range(400)] + [(None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(2, "doc_id")
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "blocks"
    results, sizes = [], []
    for block_bytes in (10_000_000, 100_000):  # one round and several
        monkeypatch.setattr(quality, "BLOCK_BYTES", block_bytes)
        before = set(folder.rglob("*.parquet"))
        found = quality.judge(docs).collect()
        results.append({r.doc_id: (r.n_words, r.kept, round(r.word_log_prob, 9)) for r in found})
        sizes.append(sum(p.stat().st_size for p in set(folder.rglob("*.parquet")) - before))
        assert len(found) == len(rows)
    assert results[0] == results[1]
    assert 0 < sizes[1] < 0.4 * sizes[0]


def test_mixture_spends_each_budget(docs, rows, empty):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(words(r.text))
    names = sorted((s for s in sizes if s), key=str) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        level = left / sum(weight[s] for s in names if s not in capped)
        more = {s for s in names if s not in capped and weight[s] * level > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    found = mixture.mix(docs).collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        assert r["size"] == len(words(r.text)) and r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r["size"]
        assert r.target == pytest.approx(3 * sizes[r.source] if r.source in capped else weight[r.source] * level)
        taken[r.source] += r.taken
    for r in found:
        assert abs(taken[r.source] - r.target) <= 3
    again = {(r.doc_id, r.taken) for r in mixture.mix(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.taken) for r in found}
    assert mixture.mix(empty).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_of_every_prefix(docs, rows, empty, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    size = lambda t: len(plain.encode(t, add_special_tokens=False))
    for r in token_counts.token_counts(docs, tokenizer, 100, with_cut=True).collect():
        text = rows[[x.doc_id for x in rows].index(r.doc_id)].text or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), size(text), size(text) > 100)
        assert size(text[:r.cut_chars]) <= 100
        ends = [i for i, c in enumerate(text) if c == " "] + [len(text)]
        assert r.prefix_chars == ends
        assert r.prefix_tokens[-1] == r.n_tokens
        assert r.prefix_tokens[::50] == [size(text[:i]) for i in ends[::50]]
    counter = token_counts.PrefixCounter(tokenizer)
    odd = "It's  <|endoftext|>é x\n\tß漢字 12 don't<|startoftext|> !! "
    table = counter.table(odd)
    assert [counter.count(odd, table, i) for i in range(len(odd) + 1)] == [size(odd[:i]) for i in range(len(odd) + 1)]
    for budget in range(size(odd) + 2):
        assert counter.cut(odd, table, budget) == max(i for i in range(len(odd) + 1) if size(odd[:i]) <= budget)
    assert token_counts.token_counts(empty, tokenizer, 5).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "<p>é</p>", 0), (2, None, "<p>é</p>", 0), (3, "u", None, 0), (4, "u", "", 0),
             (5, "u", "x\r\n\r\ny" * 300_000, 0), (None, "n", "<p>é</p>", 0), (None, "n", "alone", 0), (1, "r", "<p>é</p>", 0)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, payload_bytes int")
    index = warc.write_archives(df, job_folder(spark, "archives"))
    found = warc.read_archives(index).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found) == Counter([
        (1, "response", None, 9), (1, "response", None, 9), (2, "revisit", 1, 9), (3, "response", None, 0),
        (4, "revisit", 3, 0), (5, "response", None, 1_800_000), (None, "revisit", 1, 9),
        (None, "response", None, 5)])
    payload = {r.page_id: bytes(r.payload) for r in found if r.record_type == "response" and r.page_id}
    assert payload == {1: "<p>é</p>".encode(), 3: b"", 5: pages[4][2].encode()}
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(payload[r.page_id]).digest()).decode()
               for r in found if r.page_id in payload)
    row = index.filter("page_id = 5").first()
    headers, data = warc.read_record(*row[1:])
    assert headers["WARC-Record-ID"] == "<urn:page:5>" and data == payload[5]
    frames = warc.seek_table(row.bundle)
    starts = {r.frame_start for r in index.collect() if r.bundle == row.bundle}
    assert starts == {sum(c for c, _ in frames[:i]) for i in range(len(frames))}
    assert warc.round_trip(df.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.toxicity(docs, labels)
    assert found.count() == docs.count()
    scored = found.filter("held_out").join(labels, "doc_id").filter("toxic is not null").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert len({r.score for r in toxicity.toxicity(odd, labels).collect()}) == 1
    assert {r.score for r in toxicity.toxicity(odd, labels.limit(0)).collect()} == {0.5}


def test_toxic_documents_are_found(spark):
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet"))
                    for t in ("documents", "labels"))
    scored = (toxicity.toxicity(docs.join(labels.select("doc_id"), "doc_id", "left_semi"), labels)
              .filter("held_out").join(labels, "doc_id").filter("toxic is not null"))
    found = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.78 and found[0] < 0.02


def test_short_words_are_evidence():
    """Made-up texts in which only two short words tell the toxic ones."""
    rng = random.Random(6)
    common = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts, marks = [], []
    for n in range(1200):
        own = rng.choices(common, k=60)
        if n % 5 == 0:
            own[rng.randrange(60)] = own[rng.randrange(60)] = rng.choice(["zonk", "wurx"])
        texts.append(" ".join(own).encode())
        marks.append(n % 5 == 0)
    scores = toxicity.train(texts[:1000], marks[:1000]).scorer().scores(texts[1000:] + [b"x" * 1_000_000])
    assert [s >= 0.5 for s in scores] == [*marks[1000:], False]


def test_benchmark_retrieval_equals_scoring_every_item():
    rng = random.Random(3)
    common, rare = [b"c%d" % i for i in range(12)], [b"r%d" % i for i in range(400)]
    text = lambda n: b" ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n))
    index = benchmarks.ItemIndex([(i, text(rng.randint(5, 30)), text(4)) for i in range(150)])
    for _ in range(200):
        own = {index.numbers[w] for w in text(rng.randint(1, 300)).split() if w in index.numbers}
        for least in (0.2, 0.5):
            scores = Counter()
            for w in own:
                for place, score in zip(*index.lists[w][:2]):
                    scores[place] += score
            found = [p for part in range(benchmarks.PARTS) for p, _ in index.retrieve([*own], least, part)]
            assert sorted(found) == sorted(p for p, s in scores.items() if s >= least)


def test_leaks(spark, sf001, empty):
    items = benchmarks.question_and_answer(spark.read.parquet(f"{sf001}/benchmark.parquet"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {(r.doc_id, r.item_id) for r in benchmarks.leaked_items(docs, items).collect()}
    texts = {r.item_id: r.text for r in items.collect()}
    planted = {(d.doc_id, i) for d in docs.collect() for i, t in texts.items() if t and t in (d.text or "")}
    assert planted and planted == found
    assert benchmarks.leaked_items(empty, items).count() == benchmarks.leaked_items(docs, items.limit(0)).count() == 0
    assert benchmarks.drop_leaks(docs, items).count() == docs.count() - len({d for d, _ in planted})


def test_leaks_in_capitals(spark):
    """Made-up items with accents, and documents that hold them in capitals."""
    items = [(1, "Où l'élève étudié à Évreux était-il né?", "À Orléans, près de l'église."),
             (2, "Wie heißt die größte Straße über dem Fluß?", "Die Äußere Weißgerberstraße."),
             (3, "¿Qué año nació el niño más pequeño?", "El último año del siglo.")]
    docs = [(i, f"{'x y z ' * 20}{q} {a}".upper()) for i, q, a in items]
    found = benchmarks.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted((r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in found.collect()) == [
        (i, i, 1.0, 1.0) for i in (1, 2, 3)]


def test_leaks_without_the_last_words(spark):
    """A made-up item that ends in a short sentence, which the documents lack or change."""
    question = "Which of the seven old harbours along the northern coast was closed by ice every winter until 1911?"
    items = benchmarks.question_and_answer(spark.createDataFrame(
        [(1, f"{question} Port Ellan."), (2, "One sentence only"), (3, None)], "item_id long, text string"))
    assert {r.item_id: r.question + r.answer for r in items.collect()} == {
        1: f"{question} Port Ellan.", 2: "One sentence only", 3: ""}
    docs = [(1, question), (2, f"{question} Port Allan."), (3, f"{question} Port Ellan."), (4, "Port Ellan.")]
    found = benchmarks.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 1)]


def test_preference_pairs(spark):
    """Made-up chats: shared first turns, then different answers."""
    chat = [(0, "user", "hi"), (1, "assistant", "yes?"), (2, "user", "why"), (3, "assistant", "so")]
    other = [*chat[:3], (3, "assistant", "no"), (4, None, None)]
    long = [(t, "user" if t % 2 == 0 else "assistant", f"t{t}") for t in range(200)]
    rows = [(1, True, *m, 0) for m in chat + chat[:1]] + [(1, False, *m, 0) for m in other]
    rows += [(2, s, *m, 0) for s in (True, False) for m in long] + [(3, True, None, "user", "x", 0)]
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string, prompt int")
    found = {(r.pair_id, r.part): r for r in preference_pairs(turns).collect()}
    one = found[1, 0]
    assert one.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nyes?<|end|>\n<|user|>\nwhy<|end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_spans] == ["so<|end|>\n"]
    assert one.rejected == "<|assistant|>\nno<|end|>\n<||>\n<|end|>\n"
    assert [one.rejected[s.start:s.end] for s in one.rejected_spans] == ["no<|end|>\n"]
    assert "".join(found[2, p].prompt for p in range(4)).count("<|end|>") == 200
    assert [r.chosen for k, r in found.items() if k[0] == 3] == ["<|user|>\nx<|end|>\n"]
    assert preference_pairs(turns.limit(0)).count() == 0
