"""Operators on small hand-built rows: boundaries, ties, hot keys split over many buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventide.functions.parse import decimal_text, digits_to_long, int_text, utc_timestamp
from eventide.operators import graph as G
from eventide.operators import rolling as R
from eventide.operators.batches import batch_groups
from eventide.operators.iterate import RoundCapExceeded, iterate_until
from eventide.operators.joins import keyed_join
from eventide.operators.ordering import with_positions
from eventide.operators.windows import session_windows, time_windows
from eventide.plans import fraud, shop

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_running_over_many_buckets_equals_one_bucket(spark):
    # One hot key with most rows, a few small keys, NULL values and a NULL key.
    rows = [(i, "hot" if i % 5 else ("k%d" % (i % 3) if i % 7 else None),
             None if i % 11 == 0 else (i * 37) % 101 - 50) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    aggs = {"s": R.rsum("v"), "c": R.rcount("v"), "n": R.rcount(), "lo": R.rmin("v"),
            "hi": R.rmax("v"),
            "arg": R.rmin(F.when(F.col("v").isNotNull(), F.struct("v", "seq")))}
    one = R.running(df, ["k"], "seq", aggs, bucket_rows=10_000)
    many = R.running(df, ["k"], "seq", aggs, bucket_rows=7)
    cols = ["seq", "k", "v", "s", "c", "n", "lo", "hi", "arg"]
    assert sorted(one.select(cols).collect()) == sorted(many.select(cols).collect())
    # Brute force for the hot key.
    got = {r.seq: (r.s, r.n) for r in many.filter("k = 'hot'").collect()}
    acc, cnt = None, 0
    for seq, k, v in rows:
        if k != "hot":
            continue
        cnt += 1
        acc = v if acc is None else (acc + v if v is not None else acc)
        assert got[seq] == (acc, cnt)


def test_sessions_join_rows_exactly_one_gap_apart_across_buckets(spark):
    # 0, 1, 2 (each exactly 1 s apart) form one session even across hour buckets; 3.5 starts
    # a new one; NULL times are left out.
    times = [3598.0, 3599.0, 3600.0, 3601.5, 7300.0, None]
    df = spark.createDataFrame([(ts(t) if t is not None else None, 1) for t in times],
                               "t timestamp, v int")
    out = session_windows(df, [], "t", 1.0, {"total": F.col("v")}, {"n": F.lit(1)},
                          bucket_seconds=3600).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.n) for r in out] == [
        (ts(3598), ts(3601), 3), (ts(3601.5), ts(3602.5), 1), (ts(7300), ts(7301), 1)]


def test_sessions_bucketing_does_not_change_result(spark):
    rows = [("a" if i % 3 else "b", ts((i * 7919) % 5000 / 3.0)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    a = session_windows(df, ["k"], "t", 1.0, {}, {"n": F.lit(1)}, bucket_seconds=10)
    b = session_windows(df, ["k"], "t", 1.0, {}, {"n": F.lit(1)}, bucket_seconds=100000)
    assert sorted(a.collect()) == sorted(b.collect())


def test_windows_are_half_open_and_epoch_aligned(spark):
    df = spark.createDataFrame([(ts(0),), (ts(9.999999),), (ts(10),)], "t timestamp")
    out = time_windows(df, "t", "10 seconds").orderBy("window_start").collect()
    assert [(r.window_start, r.window_end, r.n) for r in out] == [
        (ts(0), ts(10), 2), (ts(10), ts(20), 1)]
    sliding = time_windows(df, "t", "4 seconds", "2 seconds").collect()
    assert sum(r.n for r in sliding) == 6


def test_positions_are_gap_free_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        ((F.col("id") * 7919) % 5000).alias("k"), F.col("id"))
    out = with_positions(df, ["k", "id"], "pos")
    rows = out.collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    assert all(r.pos == r.k + 1 for r in rows)


def test_keyed_join_fills_unmatched_side(spark):
    left = spark.createDataFrame([("c1", 1), ("c2", 2), (None, 3)], "card string, seq long")
    right = spark.createDataFrame([("c1", "lost", None), ("c9", "blocked", "Ann")],
                                  "card string, status string, holder string")
    full = {(r.card, r.seq): r for r in keyed_join(left, right, "card", "full").collect()}
    assert full[("c1", 1)].status == "lost" and full[("c1", 1)].holder is None
    assert full[("c2", 2)].status == "NULL"
    assert full[(None, 3)].status == "NULL"
    assert full[("c9", None)].status == "blocked"
    real = keyed_join(left, right, "card", "left", fill=None).filter("seq = 2").first()
    assert real.status is None


def test_velocity_threshold_is_strict(spark):
    rows = [(i, "t%d" % i, "ten", ts(i * 0.5)) for i in range(10)]
    rows += [(100 + i, "u%d" % i, "eleven", ts(20 + i * 0.5)) for i in range(11)]
    df = spark.createDataFrame(rows, "seq long, txn_id string, customer_id string, event_ts timestamp")
    out = fraud.velocity_alerts(df).collect()
    assert [(r.customer_id, r.n, r.first_seq, r.first_txn_id) for r in out] == [
        ("eleven", 11, 100, "u0")]


def test_city_changes_follow_the_walk(spark):
    # A, B, A: the third row makes the second change. Case changes are no change;
    # an empty city after a city counts as a change, the next city after it does not.
    cities = ["Oslo", "Bergen", "OSLO", "", "Oslo", "Bergen "]
    rows = [(i, "t%d" % i, "c", ts(i * 0.1), city) for i, city in enumerate(cities)]
    df = spark.createDataFrame(rows, "seq long, txn_id string, customer_id string, "
                                     "event_ts timestamp, city string")
    out = {r.seq: r.changes for r in fraud.city_changes(df).collect()}
    assert out == {2: 2, 3: 3, 4: 3, 5: 4}


def test_parsers_are_strict(spark):
    df = spark.createDataFrame([("12",), (" 2",), ("two",), ("-3",), ("1.5",), ("N/A",), ("",)],
                               "s string")
    rows = df.select(digits_to_long("s"), int_text("s"), decimal_text("s")).collect()
    assert [tuple(r) for r in rows] == [(12, 12, 12.0), (None, None, None), (None, None, None),
                                        (None, -3, -3.0), (None, None, 1.5),
                                        (None, None, None), (None, None, None)]
    t = spark.createDataFrame([("01/03/2026 00:07:43",), ("2026-03-01 00:07:43",),
                               ("01/03/2026 25:61:00",)], "s string")
    got = [r[0] for r in t.select(utc_timestamp(F.col("s"), "dd/MM/yyyy HH:mm:ss")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 0, 7, 43), None, None]


def test_batches_cut_every_size_rows(spark):
    rows = [(i, "a", None if i == 3 else i) for i in range(1, 24)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = batch_groups(df, "k", "seq", "v", 10, digest=True, bucket_rows=4).orderBy(
        "batch_no").collect()
    assert [(r.batch_no, r.n, r.total, r.first_seq, r.last_seq) for r in out] == [
        (1, 10, 52, 1, 10), (2, 10, 155, 11, 20), (3, 3, 66, 21, 23)]
    assert out[0].digest == "12" + "45678910"


def test_shortest_paths_cycles_weights_and_cap(spark):
    edges = spark.createDataFrame(
        [("s", "a", 1.0), ("a", "b", 1.0), ("b", "s", 1.0), ("s", "b", 5.0), ("b", "c", 1.0),
         ("c", "d", 1.0), ("x", "y", 1.0), ("a", "a", 0.5)], "src string, dst string, weight double")
    full = {r.vertex: r.distance for r in G.shortest_paths(edges, "s", 10).collect()}
    assert full == {"s": 0.0, "a": 1.0, "b": 2.0, "c": 3.0, "d": 4.0, "x": None, "y": None}
    capped = {r.vertex: r.distance for r in G.shortest_paths(edges, "s", 2).collect()}
    assert capped["c"] == 6.0 and capped["b"] == 2.0 and capped["d"] is None
    two = {r.vertex for r in G.at_distance(G.shortest_paths(edges, "s", 2), 2.0).collect()}
    assert two == {"b"}


def test_iterate_until_raises_past_the_cap(spark):
    rows = spark.createDataFrame([(12, 12, 0)], "seed long, value long, steps long")
    with pytest.raises(RoundCapExceeded):
        iterate_until(rows, lambda: F.col("value") == 10,
                      lambda d: d.select("seed", (F.col("value") + 1).alias("value"),
                                         (F.col("steps") + 1).alias("steps")), 5)


def test_running_holder_ties_go_to_earliest(spark):
    rows = [(1, "m", "d1", "c", "p", None), (2, "m", "d2", "c", "p", 5), (3, "m", "d3", "c", "p", 5),
            (4, "m", "d4", "c", "p", 9), (5, "m", "d5", "c", "p", 9)]
    df = spark.createDataFrame(rows, "seq long, month string, sale_date string, category string, "
                                     "product string, profit int")
    hi = {r.seq: r.holder_seq for r in shop.running_holder_rows(df, "max", bucket_rows=2).collect()}
    lo = {r.seq: r.holder_seq for r in shop.running_holder_rows(df, "min", bucket_rows=2).collect()}
    assert hi == {1: None, 2: 2, 3: 2, 4: 4, 5: 4}
    assert lo == {1: None, 2: 2, 3: 2, 4: 2, 5: 2}
