"""Boundary rules, plan shape and properties checked against brute force."""

import datetime as dt
import re
import tempfile
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from eventide.operators.ordering import with_positions
from eventide.operators.windows import session_windows
from eventide.plans import  clicks, event_windows, fraud, shop
from eventide.sources.tables import SCHEMAS, read_stream
from eventide.streaming.runner import append_to_table

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def minute(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def test_window_extremes_tie_to_smaller_site(spark):
    w = dt.datetime(2026, 3, 1)
    counts = spark.createDataFrame([(w, w, "b.example", 3), (w, w, "a.example", 3),
                                    (w, w, "c.example", 1)],
                                   "window_start timestamp, window_end timestamp, website string, n long")
    got = {r.kind: (r.website, r.n) for r in clicks.window_extremes(counts).collect()}
    assert got == {"max": ("a.example", 3), "min": ("c.example", 1)}


def test_watermark_drops_rows_of_closed_windows(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def txn(seq, seconds):
        return (seq, T0, f"T{seq}", T0 + dt.timedelta(seconds=seconds), "x", "c", None, "k", 1)

    # Spark filters late rows with the watermark of the previous micro-batch, so the late row
    # (t=1) comes two batches after the row (t=100) that moved the watermark past its window.
    for part in ([txn(1, 0), txn(2, 3)], [txn(3, 100)], [txn(5, 101)], [txn(4, 1)]):
        spark.createDataFrame(part, SCHEMAS["card_txns"]).coalesce(1).write.mode("append").parquet(
            f"{landing}/card_txns.parquet")
        time.sleep(1.1)  # files are taken oldest first by modification time
    stream = read_stream(spark, landing, "card_txns", max_files_per_trigger=1)
    timed = stream.withWatermark("event_ts", "1 millisecond")
    query = append_to_table(event_windows.amount_windows(timed, "5 seconds"), f"{state}/out",
                            f"{state}/cp")
    assert sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators) == 1
    table = spark.createDataFrame([txn(1, 0), txn(2, 3), txn(3, 100), txn(4, 1), txn(5, 101)],
                                  SCHEMAS["card_txns"])
    late = {r.seq for r in event_windows.late_rows(table, "5 seconds").filter("late").collect()}
    assert late == {4}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_windows_are_split_by_bucket(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/shop_profits.parquet")
    plan = _plan(shop.running_sum_rows(sales, bucket_rows=500))
    assert "_bucket" in plan
    for line in plan.split("\n"):
        if re.search(r"\bWindow \[", line) and "_bucket" not in line:
            # Only the per-(key, bucket) carry, over bucket totals, is partitioned by key alone.
            assert "_total_" in line or "_carry_" in line, line


def java_split(text: str, sep_regex: str) -> list[str]:
    """Split like a regex split with limit 0: trailing empty tokens removed."""
    if text == "":
        return [""]
    parts = re.split(sep_regex, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40)), min_size=1,
                max_size=40), st.sampled_from([1, 5, 3600]))
def test_sessions_match_brute_force(spark, points, bucket_seconds):
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s / 2), 1) for k, s in points],
                               "k string, t timestamp, v int")
    got = sorted((r.k, r.session_start, r.session_end, r.n) for r in session_windows(
        df, ["k"], "t", 1.0, {}, {"n": F.lit(1)}, bucket_seconds=bucket_seconds).collect())
    want = []
    for key in sorted({k for k, _ in points}):
        ts = sorted(s / 2 for k, s in points if k == key)
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > 1.0:
                want.append((key, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((key, start, last, n))
    want = sorted((k, T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b + 1.0), n)
                  for k, a, b, n in want)
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=60), st.integers(1, 6))
def test_positions_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    got = sorted((r.pos, r.v, r.i) for r in with_positions(df, ["v", "i"]).collect())
    want = [(p + 1, v, i) for p, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))]
    assert got == want


def test_results_do_not_depend_on_partition_count(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/shop_profits.parquet")
    txns = spark.read.parquet(f"{sf001}/card_txns.parquet")
    jobs = [lambda: shop.running_holder_rows(sales, "max", bucket_rows=300),
            lambda: shop.profit_sessions(sales),
            lambda: fraud.city_changes(txns),
            lambda: with_positions(txns.select("seq", "customer_id"), ["customer_id", "seq"])]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(tuple(r) for r in job().collect()) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_mean_time_truncates_on_request(spark):
    w = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(w, "s", 3), (w, "s", 4), (w, "s", None), (w, "t", -1)],
                               "arrival_ts timestamp, website string, time_spent int")
    exact = {r.website: r.avg_time for r in clicks.mean_time(df).collect()}
    cut = {r.website: r.avg_time for r in clicks.mean_time(df, truncate=True).collect()}
    assert exact == {"s": 3.5, "t": -1.0} and cut == {"s": 3.0, "t": -1.0}
