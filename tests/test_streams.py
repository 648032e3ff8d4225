"""Stream jobs fed in increments: results equal one run over all input, restarts from the
checkpoint neither lose nor repeat output, and lookups that grow mid-stream are seen."""

import datetime as dt
import os
import random
import re
import tempfile
import threading
import time

from pyspark.sql import functions as F

from eventide.plans import cards, cases, clicks, counts, fraud, shop
from eventide.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def made_up_txns(n=230, seed=7):
    """Transactions invented for the test: one hot customer, re-sent rows, NULL amounts,
    NULL event times and cities in mixed case."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cust = "hot" if rnd.random() < 0.4 else f"c{rnd.randint(1, 6)}"
        amount = None if rnd.random() < 0.1 else rnd.randint(-20, 500)
        event = None if rnd.random() < 0.05 else T0 + dt.timedelta(seconds=i // 3)
        city = rnd.choice(["Oslo", "oslo", "Bergen", "", None, "Tromsø "])
        txn = f"T{i:05d}" if rnd.random() > 0.1 or i == 0 else f"T{i - 1:05d}"
        rows.append((1000 + i, T0 + dt.timedelta(seconds=i), txn, event, city, cust, None,
                     f"card{rnd.randint(1, 9)}", amount))
    return rows


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
        f"{folder}/{name}.parquet")


def expected_batches(rows, size=10):
    by = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by.setdefault(r[5], []).append(r)
    full, tails = set(), {}
    for cust, rs in by.items():
        for b in range(len(rs) // size):
            chunk = rs[b * size:(b + 1) * size]
            full.add((cust, b + 1, sum(r[8] or 0 for r in chunk), chunk[0][0], chunk[-1][0]))
        rest = rs[(len(rs) // size) * size:]
        if rest:
            tails[cust] = (len(rest), sum(r[8] or 0 for r in rest))
    return full, tails


def test_count_batches_resume_across_increments(spark):
    rows = made_up_txns()
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (rows[:77], rows[77:150], rows[150:]):
        land(spark, landing, "card_txns", part)
        out = counts.resumable_aggregation(spark, landing, checkpoint=f"{state}/cp",
                                           out=f"{state}/out")
    got = {tuple(r) for r in out.collect()}
    full, tails = expected_batches(rows)
    assert out.count() == len(got) == len(full)
    assert got == full
    stored = {r.customer_id: (r.pending_rows, r.pending_sum)
              for r in counts.stored_open_batches(spark, f"{state}/cp").collect()}
    assert stored == tails
    one = counts.stored_open_batches(spark, f"{state}/cp", ["c1"])
    assert [tuple(r) for r in one.collect()] == [("c1", *tails["c1"])]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+L? = ", plan), plan
    # The table form agrees with the stream.
    table = spark.createDataFrame(rows, SCHEMAS["card_txns"])
    batch = {(r.customer_id, r.batch_no, r.total, r.first_seq, r.last_seq)
             for r in counts.full_batches(table).collect()}
    assert batch == full


def test_dedup_merge_resumes_without_duplicates(spark):
    rows = made_up_txns(seed=11)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (rows[:100], rows[100:]):
        land(spark, landing, "card_txns", part)
        out = cards.txn_dedup_merge(spark, landing, path=f"{state}/table",
                                    checkpoint=f"{state}/cp")
    got = {r.txn_id: (r.seq, r.times_seen) for r in out.collect()}
    want = {}
    for r in rows:
        seq, seen = want.get(r[2], (r[0], 0))
        want[r[2]] = (min(seq, r[0]), seen + 1)
    assert got == want and out.count() == len(want)


def test_upsert_in_increments_equals_one_run(spark):
    # Listings invented for the test, with repeats, case variants and NULL accounts.
    listings = [(i, T0, cid, acct) for i, (cid, acct) in enumerate(
        [("id_1", "a"), ("ID_1", None), ("id_1", None), ("id_2", "b"), ("id_2 ", "c"),
         ("id_2", "d"), ("id_3", None)])]
    df = spark.createDataFrame(listings, SCHEMAS["watch_customers"])
    landing, path = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for part in (listings[:3], listings[3:]):
        land(spark, landing, "watch_customers", part)
        merged = cards.watchlist_upsert(spark, landing, path)
    once = cards.watchlist_rows(df)
    assert sorted(merged.collect()) == sorted(once.collect())
    assert {r.customer_id: r.account for r in merged.collect()}["id_1"] is None


def test_alert_job_restarts_and_sees_growing_lookups(spark):
    rows = made_up_txns(seed=3)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/alerts"
    land(spark, landing, "watch_customers", [(1, T0, "c1", None)])
    land(spark, landing, "lost_cards", [(2, T0, "card3", T0, None, "Lost")])
    land(spark, landing, "card_txns", rows[:120])
    fraud.fraud_alerts(spark, landing, checkpoint=state)
    # A listing lands while the job is stopped; earlier transactions count as well as later ones.
    land(spark, landing, "watch_customers", [(3, T0, "hot", "x")])
    land(spark, landing, "card_txns", rows[120:])
    out = fraud.fraud_alerts(spark, landing, checkpoint=state)
    got = sorted(tuple(r) for r in out.collect())
    assert len(got) == len(set(got))
    listed = [r for r in got if r[0] == "alarmed_customer"]
    assert {r[2] for r in listed if r[1] == "hot"} == {r[0] for r in rows if r[5] == "hot"}
    table = spark.createDataFrame(rows, SCHEMAS["card_txns"])
    velocity = fraud.velocity_alerts(table).count()
    assert len([r for r in got if r[0] == "velocity"]) == velocity
    cities = fraud.city_changes(table).count()
    assert len([r for r in got if r[0] == "city_change"]) == cities


def test_a_first_run_matches_listings_only_as_it_checks_transactions(spark):
    rows = made_up_txns(seed=3)
    landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    land(spark, landing, "watch_customers", [(1, T0, "hot", None), (3, T0, "hot", "x")])  # made-up listings
    land(spark, landing, "lost_cards", [(2, T0, None, T0, None, "Lost")])
    land(spark, landing, "card_txns", rows)
    found = fraud.fraud_alerts(spark, landing, checkpoint=state).filter("rule = 'alarmed_customer'")
    assert sorted(r.seq for r in found.collect()) == sorted(r[0] for r in rows if r[5] == "hot")
    by_feed = {r.feed: r["count"] for r in spark.read.parquet(f"{state}/alerts").groupBy("feed").count().collect()}
    assert set(by_feed) == {"card_txns"}


def test_a_first_run_looks_up_no_windows(spark, monkeypatch):
    """All made-up transactions count in the first batch; without event time, they count in no window."""
    rows = [t[:3] + (None if t[0] % 9 == 0 else t[3],) + t[4:] for t in made_up_txns(seed=6)]
    landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in ("watch_customers", "lost_cards"):
        land(spark, landing, name, [])
    plans, look_up = [], fraud.in_same_windows

    def watched(*args):
        found = look_up(*args)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        return found

    monkeypatch.setattr(fraud, "in_same_windows", watched)
    for n in (100, len(rows)):
        land(spark, landing, "card_txns", rows[:100] if n == 100 else rows[100:])
        got = fraud.fraud_alerts(spark, landing, checkpoint=state)
        table = spark.createDataFrame(rows[:n], SCHEMAS["card_txns"])
        want = [("velocity", r.first_seq, r.n) for r in fraud.velocity_alerts(table).collect()] + [
            ("city_change", r.seq, r.changes) for r in fraud.city_changes(table).collect()]
        assert sorted((r.rule, r.seq, r.measure) for r in got.collect()) == sorted(want) and want
    assert ["Join" in plan for plan in plans] == [False, True]


def test_listings_match_whichever_feed_is_ahead(spark):
    txns = [t[:5] + ("ab"[t[0] % 2],) + t[6:] for t in made_up_txns(60)]
    # Listings made up for the test; their seq falls between those of the transactions.
    watch = [(1010, T0, "a", "x"), (1030, T0, "a", None), (1031, T0, "b", "y"), (1040, T0, "b ", "z"), (1050, T0, "a", "w")]
    txns = [t for t in txns if t[0] not in {w[0] for w in watch}]
    want = []
    for t in txns:
        before = [w for w in watch if w[2] == t[5] and w[0] < t[0]]
        if before:
            want.append((t[0], t[2], t[5], before[-1][0], before[-1][3]))
    splits = ([(txns, watch)], [(txns, watch[:1]), ([], watch[1:])], [(txns[:20], watch), (txns[20:], [])],
              [(txns[:45], watch[:2]), (txns[45:], watch[2:4]), ([], watch[4:])])
    for parts in splits:
        landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
        for some_txns, some_watch in parts:
            land(spark, landing, "card_txns", some_txns)
            land(spark, landing, "watch_customers", some_watch)
            got = fraud.broadcast_refresh(spark, landing, checkpoint=state)
        assert sorted(tuple(r) for r in got.collect()) == want


def made_up_sales(n=160, seed=5):
    """Shop sales invented for the test: few months (hot keys), NULL and negative profits."""
    rnd = random.Random(seed)
    return [(500 + i, T0 + dt.timedelta(seconds=i), "01-01-2026",
             rnd.choice(["June", "June", "July", "june"]), "Category5", "Mug",
             None if rnd.random() < 0.15 else rnd.randint(-30, 90)) for i in range(n)]


def test_count_trigger_in_increments_equals_one_run(spark):
    rows = made_up_sales()
    landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for part in (rows[:50], rows[50:51], rows[51:]):
        land(spark, landing, "shop_profits", part)
        fired = shop.count_trigger_stream(spark, landing, checkpoint=state, bucket_rows=20)
    table = spark.createDataFrame(rows, SCHEMAS["shop_profits"])
    assert sorted(tuple(r) for r in fired.collect()) == sorted(
        tuple(r) for r in shop.count_trigger_rows(table, bucket_rows=20).collect())


def test_running_aggregates_go_on_from_earlier_micro_batches(spark):
    from eventide.operators import rolling as R
    from eventide.streaming.keyed import FOLD_EVERY, KeyedTable, running_on
    rows = [(r[0], r[3], r[6]) for r in made_up_sales()] + [(700, "once", None), (701, None, 4), (702, None, None)]
    table = spark.createDataFrame(rows, "seq long, month string, profit int")
    aggs = {"n": R.rcount(), "known": R.rcount("profit"), "low": R.rmin("profit"), "high": R.rmax("profit"),
            "total": R.rsum(F.col("profit").cast("long"))}
    columns = ["seq", "month", "profit", *aggs]
    want = sorted(map(str, R.running(table, ["month"], "seq", aggs).select(columns).collect()))
    # More micro-batches than are read back before the table is written whole again.
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = KeyedTable(spark, path, ["month"], "month string, n long, known long, low int, high int, total long", 2)
    got, step = [], 9
    for i, start in enumerate(range(0, len(rows), step)):
        batch = spark.createDataFrame(rows[start:start + step], table.schema)
        for _ in range(1 + (i == 3)):  # a micro-batch that is replayed gives the same rows again
            part = running_on(state, i, batch, "seq", aggs, bucket_rows=4 if i % 2 else 100).select(columns).collect()
        got += map(str, part)
    assert i > FOLD_EVERY and sorted(got) == want


def test_running_distinct_stream_resumes_exactly(spark):
    from eventide.plans import clicks
    rnd = random.Random(9)
    # Visits invented for the test: one hot site, repeat visitors, case variants of a site.
    rows = [(700 + i, T0 + dt.timedelta(seconds=i), f"u{rnd.randint(1, 25)}", "net", "1.1.1.1",
             "US", rnd.choice(["hot.example", "hot.example", "a.example", "A.EXAMPLE"]), 5)
            for i in range(150)]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (rows[:40], rows[40:41], rows[41:]):
        land(spark, landing, "site_visits", part)
        got = clicks.running_distinct_stream(spark, landing, state=state, bucket_rows=16)
    want, seen = {}, {}
    for r in rows:
        seen.setdefault(r[6], set()).add(r[2])
        want[r[0]] = (r[6], len(seen[r[6]]))
    assert {r.seq: (r.website, r.users) for r in got.collect()} == want
    assert got.count() == len(rows)


def test_requests_are_answered_as_of_their_place_in_the_feeds(spark):
    txns = [t for t in made_up_txns() if t[0] % 10]
    # Requests invented for the test, one of a customer without transactions, two after all of them.
    asked = [(1000 + 10 * i, T0, c, None) for i, c in enumerate(["hot", "c1", "nobody", "hot", "c2"] * 4)]
    asked += [(9000, T0, "hot", None), (9001, T0, "nobody", None)]
    want = []
    for seq, _, customer, _ in asked:
        before = [t[8] or 0 for t in txns if t[5] == customer and t[0] < seq]
        pending = before[len(before) // 10 * 10:]
        want.append((seq, customer, len(pending), sum(pending) if pending else None))
    for cuts in ([9999], [1060, 1061, 9999]):
        landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
        start = 0
        for end in cuts:
            land(spark, landing, "card_txns", [t for t in txns if start <= t[0] < end])
            land(spark, landing, "watch_customers", [w for w in asked if start <= w[0] < end])
            got, start = counts.state_on_request(spark, landing, checkpoint=state), end
        assert sorted(map(tuple, got.collect())) == want


def test_velocity_stream_with_end_of_input_close_equals_table(spark):
    # Bursts of a made-up customer in several windows, landed as three files.
    rows = []
    for w, burst in enumerate([12, 10, 11, 3, 15]):
        rows += [(2000 + w * 100 + i, T0, f"B{w}-{i}", T0 + dt.timedelta(seconds=w * 30 + i * 0.5),
                  "x", "burst", None, "k", 1) for i in range(burst)]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (rows[:20], rows[20:40], rows[40:]):
        land(spark, landing, "card_txns", part)
    got = sorted(tuple(r) for r in fraud.fraud_velocity(spark, landing).collect())
    table = spark.createDataFrame(rows, SCHEMAS["card_txns"])
    want = sorted(tuple(r) for r in fraud.velocity_alerts(table).collect())
    assert got == want and [r[3] for r in got] == [12, 11, 15]


def test_idle_stream_closes_its_sessions_by_the_clock(spark):
    # Sales invented for the test: arrivals exactly one gap apart, sub-second runs and long idles.
    offsets = [0, 1, 2, 2.5, 10, 10.2, 100, 101.0, 101.5, 400, 400.999, 402]
    rows = [(3000 + i, T0 + dt.timedelta(seconds=s), "01-01-2026", m, "Category1", "Pen",
             None if i == 3 else i) for i, s in enumerate(offsets) for m in ("June", "june")]
    landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for part in (rows[:8], rows[8:16], rows[16:]):
        land(spark, landing, "shop_profits", part)
    table = spark.createDataFrame(rows, SCHEMAS["shop_profits"])
    want = sorted(tuple(r) for r in shop.profit_sessions(table).collect())
    assert want[0][3] == 3
    got = shop.session_processing(spark, landing, checkpoint=state)
    assert sorted(tuple(r) for r in got.collect()) == want
    # A stream that runs on closes the last sessions without further input.
    again = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = threading.Thread(target=shop.session_processing, args=(spark, landing),
                           kwargs={"checkpoint": again, "stop_when_idle": False}, daemon=True)
    before = {q.id for q in spark.streams.active}
    job.start()
    closed, deadline = [], time.time() + 120
    while len(closed) < len(want) and time.time() < deadline:
        time.sleep(1)
        if os.path.exists(f"{again}/sessions/closed"):
            closed = (spark.read.schema("month string, session_start timestamp")
                      .parquet(f"{again}/sessions/closed").select("month", "session_start").collect())
    running = [q for q in spark.streams.active if q.id not in before]
    assert len(running) == 1
    running[0].stop()
    job.join(60)
    assert sorted(tuple(r) for r in closed) == [r[:2] for r in want]


def test_sessions_in_micro_batches_equal_one_run(spark):
    from eventide.streaming.sessions import SessionTable
    rnd = random.Random(2)
    # Times made up for the test: up to three seconds out of order, several sessions open at once.
    times = [i * 1.7 + rnd.choice([0, 0, 6]) + rnd.random() * 3 for i in range(120)]
    rows = [("ab"[i % 3 == 0], T0 + dt.timedelta(seconds=t), i) for i, t in enumerate(times)]
    table = spark.createDataFrame(rows, "k string, at timestamp, v long")
    for keys in ([], ["k"]):
        how = (keys, "at", 2.0, {"v": F.col("v")}, {"n": F.lit(1)})
        state = SessionTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), *how)
        for i in range(0, len(rows), 30):
            state.add(i, spark.createDataFrame(rows[i:i + 30], table.schema), delay_seconds=12)
        assert state.closed().count() > 10
        got = sorted(map(str, state.closed().unionByName(state.open()).collect()))
        from eventide.operators.windows import session_windows
        assert got == sorted(map(str, session_windows(table, *how).select(*state.open().columns).collect()))


def test_late_transaction_leaves_one_velocity_alert_per_window(spark):
    # Made-up burst of one customer; its first transaction lands after the others.
    burst = [(i, T0, f"T{i}", T0 + dt.timedelta(seconds=i * 0.5), "x", "c", None, "k", 1) for i in range(13)]
    landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in ("watch_customers", "lost_cards"):
        land(spark, landing, name, [])
    for part in (burst[1:], burst[:1]):
        land(spark, landing, "card_txns", part)
        alerts = fraud.fraud_alerts(spark, landing, checkpoint=state)
    assert [(r.rule, r.seq, r.txn_id, r.measure) for r in alerts.collect()] == [("velocity", 0, "T0", 13)]


def test_watermark_jobs_report_every_window_of_a_finished_feed(spark, sf001):
    from eventide.plans import event_windows as ew
    from eventide.sources.tables import read_table
    # One file per feed means one micro-batch: nothing is late, so the streams with their
    # end-of-input close equal the table forms.
    table = read_table(spark, sf001, "card_txns")
    asc = sorted(tuple(r) for r in ew.watermark_ascending(spark, sf001).collect())
    assert asc == sorted(tuple(r) for r in ew.amount_windows(table, "5 seconds").collect())
    bounded = sorted(tuple(r) for r in ew.watermark_bounded(spark, sf001).collect())
    assert bounded == sorted(tuple(r) for r in ew.amount_sessions(table, 10.0).collect())


def test_upsert_jobs_can_be_rerun_and_grow(spark):
    # Listings invented for the test; the second run has nothing new, the third one more row.
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    land(spark, landing, "watch_customers", [(1, T0, "a", "x"), (2, T0, "a", None), (3, T0, "b", "y")])
    for _ in range(2):
        got = cards.watchlist_upsert(spark, landing, path)
        assert sorted(tuple(r) for r in got.collect()) == [("a", None, 1, 2, 2), ("b", "y", 3, 3, 1)]
    land(spark, landing, "watch_customers", [(4, T0, "b", "z")])
    got = cards.watchlist_upsert(spark, landing, path)
    assert sorted(tuple(r) for r in got.collect()) == [("a", None, 1, 2, 2), ("b", "z", 3, 4, 2)]


def test_both_sizes_of_lookup_give_the_same_join(spark):
    from eventide.operators.joins import keyed_join
    left = spark.createDataFrame([("k", 1), ("k", 2), (None, 3), ("l", 4)], "card string, seq int")
    right = spark.createDataFrame([("k", "x"), ("m", "y"), (None, "z")], "card string, status string")
    for how in ("inner", "left", "right", "full"):
        small, large = (sorted(map(str, keyed_join(left, right, "card", how, row_limit=n).collect()))
                        for n in (10, 0))
        assert small == large


def test_only_a_single_json_object_is_valid(spark):
    from eventide.plans.posts import is_json_object
    from pyspark.sql import functions as F
    lines = ['{"id":1}', '{"id":1} xyz', '{"id":1},{"id":2}', "[1]", "3", '{"id":', ""]
    df = spark.createDataFrame([(x,) for x in lines], "value string").filter(is_json_object(F.col("value")))
    assert [r.value for r in df.collect()] == lines[:1]


def test_profit_records_in_increments_equal_one_run(spark):
    rows = made_up_sales()
    landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for part in (rows[:40], rows[40:41], rows[41:]):
        land(spark, landing, "shop_profits", part)
        found = shop.profit_records(spark, landing, checkpoint=state)
    sales = spark.createDataFrame(rows, SCHEMAS["shop_profits"])
    got = sorted(map(tuple, found.collect()))
    assert got == sorted(map(tuple, shop.record_rows(sales, bucket_rows=7).collect()))
    assert got == sorted(map(tuple, shop.record_rows(sales).collect()))


def test_lookback_does_not_depend_on_the_order_of_landing(spark):
    txns = made_up_txns()
    # Listings made up for the test; the earlier entry of c1 lands last.
    watch = [(1100, T0, "c1", None), (1030, T0, "c1", None), (1200, T0, "hot", None)]
    landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    land(spark, landing, "lost_cards", [(1050, T0, "card3", T0, None, None)])
    for i, entry in enumerate(watch):
        land(spark, landing, "watch_customers", [entry])
        land(spark, landing, "card_txns", txns[i * 80:(i + 1) * 80])
        found = cases.fraud_lookback(spark, landing, checkpoint=state)
    first = {"c1": 1030, "hot": 1200}
    want = [("alarmed_customer", t[0], first[t[5]]) for t in txns if t[0] <= first.get(t[5], 0)]
    want += [("lost_card", t[0], 1050) for t in txns if t[7] == "card3" and t[0] <= 1050]
    assert sorted((r.rule, r.seq, r.listed_seq) for r in found.collect()) == sorted(want)


def test_moves_of_a_user_split_over_buckets(spark):
    # Visits made up for the test.
    visits = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=i // 7), "u" if i % 5 else "v", "abcb"[i % 4])
                                    for i in range(60)],
                                   "seq long, arrival_ts timestamp, user_id string, website string")
    one, many = (sorted(map(tuple, clicks.site_moves(visits, bucket_rows=n).collect())) for n in (1000, 4))
    assert one == many and sum(r[2] for r in one) == 58


def test_moves_follow_arrival_before_seq(spark):
    # Two made-up visits whose seq runs against their arrival.
    visits = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=9), "u", "a"), (2, T0, "u", "b")],
                                   "seq long, arrival_ts timestamp, user_id string, website string")
    assert [tuple(r)[:2] for r in clicks.site_moves(visits).collect()] == [("b", "a")]


def test_rounds_of_a_path_search_do_not_shuffle_the_edges(spark):
    from eventide.operators import graph
    pairs = spark.range(5000).selectExpr("concat('a', id % 700) as a", "concat('b', id % 900) as b")
    edges = graph.bucketed(graph.edges_from_pairs(pairs, "a", "b"), bucket_edges=1000)
    frontier = spark.range(900).selectExpr("concat('b', id) as vertex").checkpoint()
    plan = (frontier.join(edges.hint("merge"), frontier["vertex"] == edges["src"])
            ._jdf.queryExecution().executedPlan().toString())
    scan = plan.index("Bucketed: true")
    assert "Exchange" in plan[:scan] and plan.count("Exchange") == 1


def test_staff_history_in_increments_equals_one_run(spark):
    from eventide.plans import staff
    # Records invented for the test: A, B, A again, a null department, and one employee without changes.
    contents = [("Ann", "dev", "IT"), ("Ann", "lead", "IT"), ("Ann", "lead", "IT"), ("Ann", "dev", "IT"), ("Ann", "dev", None)]
    rows = [(i, T0 + dt.timedelta(seconds=i), "e1", *contents[i % 5], "c") for i in range(12)]
    rows += [(100 + i, T0 + dt.timedelta(seconds=100 + i), "e2", "Bo", "dev", None, "c") for i in range(4)]
    whole, parted, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    land(spark, whole, "staff_roster", rows)
    for part in (rows[:2], rows[2:3], rows[3:14], rows[14:]):
        land(spark, parted, "staff_roster", part)
        got = staff.staff_history(spark, parted, checkpoint=state)
    want = sorted(map(str, staff.staff_history(spark, whole).collect()))
    assert sorted(map(str, got.collect())) == want and len(want) == 11
    assert got.filter("valid_to is null").count() == 2
