"""Card fraud rules over the transaction feed, and the alert job that runs them together.

Rules:

* alarmed_customer: the transaction's customer is on the watch list (exact id).
* lost_card: the transaction's card was reported lost (any status, any time).
* velocity: a customer makes more than 10 transactions in one 10 s event-time window.
* city_change: inside a customer's 10 s window, the transaction making the second city change
  and every later one.

List rules are semi-joins in both directions: new transactions against the lists, and new listings
against earlier transactions. Window rules are grouped aggregates keyed by (customer, window); a hot
customer's rows are split by window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import bounded_broadcast, semi_lookup
from eventide.operators.windows import interval_ms, time_windows
from eventide.session import job_folder
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.runner import await_all, foreach_batch, has_started

TXNS, WATCH, LOST = "card_txns", "watch_customers", "lost_cards"


# ---------------------------------------------------------------- rules on a DataFrame

def alarmed_customer_alerts(txns: DataFrame, watch: DataFrame) -> DataFrame:
    """Transactions whose customer_id equals a watch-list customer_id exactly."""
    return semi_lookup(txns, watch, "customer_id").select(
        "seq", "txn_id", "customer_id", "event_ts", "amount")


def lost_card_alerts(txns: DataFrame, lost: DataFrame) -> DataFrame:
    """Transactions whose card equals a reported card exactly (NULL cards never match)."""
    return semi_lookup(txns.filter(F.col("card").isNotNull()), lost, "card").select(
        "seq", "txn_id", "customer_id", "card", "event_ts")


def velocity_counts(txns: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Per customer and event-time window: n, and seq/txn_id/event_ts of the smallest-seq row."""
    return time_windows(txns, "event_ts", size, keys=["customer_id"], aggs=[
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("first_seq"),
        F.min_by("txn_id", "seq").alias("first_txn_id"),
        F.min_by("event_ts", "seq").alias("first_event_ts")])


def velocity_alerts(txns: DataFrame, size: str = "10 seconds", threshold: int = 10) -> DataFrame:
    """Customers with more than ``threshold`` transactions in one event-time window."""
    return (velocity_counts(txns, size).filter(F.col("n") > threshold)
            .select("customer_id", "window_start", "window_end", "n", "first_seq",
                    "first_txn_id"))


def city_changes(txns: DataFrame, size: str = "10 seconds", min_changes: int = 2) -> DataFrame:
    """Transactions at or after the ``min_changes``-th city change in a customer's window.

    Cities compare lower-cased, NULL as ''. A change is a row whose city differs from the
    previous row's city when that previous city is not ''. The scan is partitioned by
    (customer, window), so each task holds at most one customer's 10 seconds.
    """
    rows = (txns.filter(F.col("event_ts").isNotNull())
            .withColumn("window_start", F.window("event_ts", size).start)
            .withColumn("_c", F.lower(F.coalesce(F.col("city"), F.lit("")))))
    w = Window.partitionBy("customer_id", "window_start").orderBy("seq")
    prev = F.lag("_c").over(w)
    rows = rows.withColumn("_flag", (prev.isNotNull() & (prev != "") & (F.col("_c") != prev))
                           .cast("int"))
    rows = rows.withColumn("changes", F.sum("_flag").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return rows.filter(F.col("changes") >= min_changes).select(
        "seq", "txn_id", "customer_id", "window_start", "city", "changes", "event_ts")


# ---------------------------------------------------------------- jobs on the whole feeds

def fraud_alarmed_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on every transaction by a watch-listed customer, as a stream into an alert table."""
    return _list_rule_stream(spark, folder, "fraud_alarmed_customer", WATCH,
                             alarmed_customer_alerts)


def fraud_lost_card(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on every transaction made with a card reported lost, as a stream."""
    return _list_rule_stream(spark, folder, "fraud_lost_card", LOST, lost_card_alerts)


def _list_rule_stream(spark, folder, job, lookup_name, rule) -> DataFrame:
    base = job_folder(spark, job)
    return run_rules(spark, folder, base, lambda batch: rule(batch, read_table(spark, folder, lookup_name)),
                     {lookup_name: rule}).dropDuplicates(["seq"])


def run_rules(spark: SparkSession, folder: str, base: str, on_txns: Callable[[DataFrame], DataFrame],
              on_lists: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] | None = None) -> DataFrame:
    """All alerts so far of a job that follows the transactions and, with ``on_lists``, lists.

    New transactions are checked by ``on_txns``, which sees the lists as they stand then. New
    listings are matched against the transactions that have landed. So a pair is found whichever
    came first, and may be found twice. Each micro-batch writes a folder of its own, which a replay
    rewrites; ``base`` holds the checkpoints, so a later run goes on where this one ends.

    In a first run all transactions are still to be checked. The lists then go first and are matched
    with none, as every transaction meets them afterwards.
    """
    first_run = not has_started(spark, f"{base}/checkpoint/{TXNS}")

    def writer(feed: str, rule: Callable[[DataFrame], DataFrame]):
        return lambda batch, i: rule(batch).write.mode("overwrite").parquet(
            f"{base}/alerts/feed={feed}/batch_id={i}")

    def start(feed: str, rule: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
        return foreach_batch(read_stream(spark, folder, feed), writer(feed, rule),
                             f"{base}/checkpoint/{feed}", wait=False)

    def checked() -> DataFrame:
        txns = read_table(spark, folder, TXNS)
        return txns.limit(0) if first_run else txns

    lists = [start(name, lambda listings, rule=rule: rule(checked(), listings))
             for name, rule in (on_lists or {}).items()]
    if first_run:
        await_all(lists)
    await_all([*lists, start(TXNS, on_txns)])
    return spark.read.parquet(f"{base}/alerts").drop("feed", "batch_id")


def in_same_windows(txns: DataFrame, batch: DataFrame, size: str = "10 seconds",
                    first: bool = False) -> DataFrame:
    """The ``txns`` that share a customer's event-time window with a row of ``batch``.

    A window is counted anew from all its transactions whenever one arrives, however late. The
    ``first`` batch of a job holds the whole backlog, or its first part, so no window is looked up
    for it: all ``txns`` count.
    """
    if first:
        return txns
    start = F.window("event_ts", size).start
    touched = batch.filter(F.col("event_ts").isNotNull()).select("customer_id", start.alias("_start")).distinct()
    first, last = touched.agg(F.min("_start"), F.max("_start") + F.expr(f"interval {size}")).first()
    # The range reaches the scan, so a batch of recent transactions reads recent ones.
    return (txns.filter(F.col("event_ts").between(F.lit(first), F.lit(last))).withColumn("_start", start)
            .join(touched, ["customer_id", "_start"], "left_semi").drop("_start"))


def fraud_velocity(spark: SparkSession, folder: str, size: str = "10 seconds", threshold: int = 10,
                   checkpoint: str | None = None) -> DataFrame:
    """Customers with more than 10 transactions in one 10 s event-time window, as a stream.

    Late transactions count however late they are. Pass the same ``checkpoint`` folder again to
    resume a stopped job.
    """
    found = run_rules(spark, folder, checkpoint or job_folder(spark, "fraud_velocity"), lambda batch:
                      velocity_alerts(in_same_windows(read_table(spark, folder, TXNS), batch, size),
                                      size, threshold))
    latest = F.max_by(F.struct("n", "first_seq", "first_txn_id"), "n").alias("_row")
    return (found.groupBy("customer_id", "window_start", "window_end").agg(latest)
            .select("customer_id", "window_start", "window_end", "_row.*"))


def fraud_city_change(spark: SparkSession, folder: str, size: str = "10 seconds") -> DataFrame:
    """Transactions making or following the second city change in a customer's window."""
    return city_changes(read_table(spark, folder, TXNS), size).drop("event_ts")


ALERT_COLUMNS = ["rule", "customer_id", "seq", "txn_id", "event_ts", "measure"]


def fraud_alerts(spark: SparkSession, folder: str, checkpoint: str | None = None,
                 size: str = "10 seconds", threshold: int = 10) -> DataFrame:
    """All four rules as one streaming job with one typed alert feed.

    Transactions and both lists are streams (see ``run_rules``): a listing that lands later alerts
    on earlier transactions too, and a late transaction has its window counted anew. No state is
    held between micro-batches, and a hot customer's rows are split by window. Pass the same
    ``checkpoint`` folder again to resume a stopped job; any split of the input into runs gives the
    same alerts.
    """
    def alerts(rows: DataFrame, rule: str, measure: str = "null", seq: str = "seq",
               txn_id: str = "txn_id", event_ts: str = "event_ts") -> DataFrame:
        return rows.selectExpr(f"'{rule}' as rule", "customer_id", f"{seq} as seq", f"{txn_id} as txn_id",
                               f"{event_ts} as event_ts", f"cast({measure} as bigint) as measure")

    def alarmed(txns: DataFrame, watch: DataFrame) -> DataFrame:
        return alerts(alarmed_customer_alerts(txns, watch), "alarmed_customer")

    def lost(txns: DataFrame, reports: DataFrame) -> DataFrame:
        return alerts(lost_card_alerts(txns, reports), "lost_card")

    base = checkpoint or job_folder(spark, "fraud_alerts")
    first = not has_started(spark, f"{base}/checkpoint/{TXNS}")

    def on_txns(batch: DataFrame) -> DataFrame:
        nonlocal first
        rows = in_same_windows(read_table(spark, folder, TXNS), batch, size, first)
        first = False
        fast = velocity_counts(rows, size).filter(F.col("n") > threshold)
        return (alarmed(batch, read_table(spark, folder, WATCH))
                .unionByName(lost(batch, read_table(spark, folder, LOST)))
                .unionByName(alerts(fast, "velocity", "n", "first_seq", "first_txn_id", "first_event_ts"))
                .unionByName(alerts(city_changes(rows, size), "city_change", "changes")))

    found = run_rules(spark, folder, base, on_txns, {WATCH: alarmed, LOST: lost})
    # Windows only gain transactions, so of an alert found again the largest measure holds. A window
    # has one velocity alert, whose first transaction may change when an earlier one lands late.
    one = F.when(F.col("rule") == "velocity", F.floor(F.unix_millis("event_ts") / interval_ms(size))).otherwise(
        F.col("seq"))
    newest = F.max_by(F.struct(*ALERT_COLUMNS[2:]), F.coalesce("measure", F.lit(0))).alias("_a")
    return found.groupBy("rule", "customer_id", one).agg(newest).select("rule", "customer_id", "_a.*")


# ---------------------------------------------------------------- watch list as of arrival

def listing_spans(watch: DataFrame) -> DataFrame:
    """customer_id, listed_seq, account, until_seq: each listing and when the customer's next replaces
    it (NULL if none does)."""
    by_customer = Window.partitionBy("customer_id").orderBy("seq")
    return watch.select("customer_id", F.col("seq").alias("listed_seq"), "account",
                        F.lead("seq").over(by_customer).alias("until_seq"))


def as_of_listing(txns: DataFrame, spans: DataFrame) -> DataFrame:
    """For each transaction, the customer's latest listing that arrived before it (smaller seq).

    At most one span of a customer holds a transaction, so each joins once and none is shuffled
    while the list is small enough to broadcast.
    """
    listed = bounded_broadcast(spans)
    txns = txns.select("seq", "txn_id", "customer_id")
    holds = ((listed["customer_id"] == txns["customer_id"]) & (F.col("seq") > F.col("listed_seq"))
             & (F.col("until_seq").isNull() | (F.col("seq") < F.col("until_seq"))))
    return txns.join(listed, holds).select("seq", "txn_id", txns["customer_id"], "listed_seq", "account")


def broadcast_refresh(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Match each transaction against the watch list as it stood when the transaction arrived.

    Both feeds run as streams side by side. Each micro-batch of transactions takes the list as it
    is then, so the lookup is refreshed while the job runs. A listing that lands after transactions
    that it precedes in the feeds' common order is matched with those, read from the first such
    transaction on. So any split of the feeds gives the same matches. Pass the same ``checkpoint``
    folder to resume.
    """
    def on_txns(batch: DataFrame) -> DataFrame:
        return as_of_listing(batch, listing_spans(read_table(spark, folder, WATCH)))

    def on_listings(txns: DataFrame, listings: DataFrame) -> DataFrame:
        spans = listing_spans(read_table(spark, folder, WATCH)).join(
            listings.select(F.col("seq").alias("listed_seq")), "listed_seq", "left_semi")
        first = listings.agg(F.min("seq")).first()[0]
        return as_of_listing(txns.filter(F.col("seq") > F.lit(first)), spans)

    found = run_rules(spark, folder, checkpoint or job_folder(spark, "broadcast_refresh"), on_txns,
                      {WATCH: on_listings})
    # A match found before a later listing had landed gives way to that listing's.
    latest = F.max_by(F.struct("txn_id", "customer_id", "listed_seq", "account"), "listed_seq")
    return found.groupBy("seq").agg(latest.alias("_m")).select("seq", "_m.*")


FRAUD_ALARMED_CUSTOMER_SQL = """
SELECT seq, txn_id, customer_id, event_ts, amount FROM card_txns t
WHERE customer_id IN (SELECT customer_id FROM watch_customers)
"""

FRAUD_LOST_CARD_SQL = """
SELECT seq, txn_id, customer_id, card, event_ts FROM card_txns t
WHERE card IN (SELECT card FROM lost_cards)
"""

FRAUD_VELOCITY_SQL = """
WITH w AS (SELECT *, (floor(epoch_us(event_ts) / 10000000) * 10)::BIGINT AS ws
           FROM card_txns WHERE event_ts IS NOT NULL)
SELECT customer_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       COUNT(*) AS n, MIN(seq) AS first_seq, arg_min(txn_id, seq) AS first_txn_id
FROM w GROUP BY customer_id, ws HAVING COUNT(*) > 10
"""

FRAUD_CITY_CHANGE_SQL = """
WITH w AS (SELECT *, (floor(epoch_us(event_ts) / 10000000) * 10)::BIGINT AS ws,
                  lower(coalesce(city, '')) AS c
           FROM card_txns WHERE event_ts IS NOT NULL),
f AS (SELECT *, LAG(c) OVER (PARTITION BY customer_id, ws ORDER BY seq) AS p FROM w),
g AS (SELECT *, SUM(CASE WHEN p IS NOT NULL AND p <> '' AND c <> p THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id, ws ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS changes FROM f)
SELECT seq, txn_id, customer_id, to_timestamp(ws) AS window_start, city, CAST(changes AS INTEGER) AS changes
FROM g WHERE changes >= 2
"""

FRAUD_ALERTS_SQL = f"""
SELECT 'alarmed_customer' AS rule, customer_id, seq, txn_id, event_ts, CAST(NULL AS BIGINT) AS measure
FROM card_txns WHERE customer_id IN (SELECT customer_id FROM watch_customers)
UNION ALL
SELECT 'lost_card', customer_id, seq, txn_id, event_ts, CAST(NULL AS BIGINT)
FROM card_txns WHERE card IN (SELECT card FROM lost_cards)
UNION ALL
SELECT 'velocity', customer_id, first_seq, first_txn_id, first_ts, n FROM (
  SELECT customer_id, COUNT(*) AS n, MIN(seq) AS first_seq, arg_min(txn_id, seq) AS first_txn_id,
         arg_min(event_ts, seq) AS first_ts
  FROM card_txns WHERE event_ts IS NOT NULL
  GROUP BY customer_id, floor(epoch_us(event_ts) / 10000000) HAVING COUNT(*) > 10)
UNION ALL
SELECT 'city_change', c.customer_id, c.seq, c.txn_id, t.event_ts, CAST(c.changes AS BIGINT)
FROM ({FRAUD_CITY_CHANGE_SQL}) c JOIN card_txns t ON t.seq = c.seq
"""

BROADCAST_REFRESH_SQL = """
SELECT t.seq, t.txn_id, t.customer_id, MAX(w.seq) AS listed_seq, arg_max({'a': w.account}, w.seq).a AS account
FROM card_txns t JOIN watch_customers w ON t.customer_id = w.customer_id AND w.seq < t.seq
GROUP BY t.seq, t.txn_id, t.customer_id
"""
