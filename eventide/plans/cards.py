"""Card tables: transactions joined to lost-card reports, and current tables kept by upsert
(watch list, lost-card status, deduplicated transactions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import keyed_join
from eventide.operators.latest import current_rows
from eventide.session import job_folder
from eventide.sources.current import merge_feed
from eventide.sources.tables import read_stream, read_table

TXNS, WATCH, LOST = "card_txns", "watch_customers", "lost_cards"


# ---------------------------------------------------------------- transactions x reports

def txn_report_join(txns: DataFrame, lost: DataFrame, how: str, fill: str | None = "NULL"):
    """card, seq, txn_id, report_seq, status, holder for each matching (transaction, report).

    A shuffle join on card; both sides are projected to the needed columns before it.
    """
    left = txns.select("card", "seq", "txn_id")
    right = lost.select("card", F.col("seq").alias("report_seq"), "status", "holder")
    return keyed_join(left, right, "card", how, fill).select(
        "card", "seq", "txn_id", "report_seq", "status", "holder")


def _join(spark, folder, how, fill):
    return txn_report_join(read_table(spark, folder, TXNS), read_table(spark, folder, LOST),
                           how, fill)


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction paired with every report of its card."""
    return _join(spark, folder, "inner", None)


def join_left(spark: SparkSession, folder: str, fill: str | None = "NULL") -> DataFrame:
    """Every transaction, with its card's reports where they exist."""
    return _join(spark, folder, "left", fill)


def join_right(spark: SparkSession, folder: str, fill: str | None = "NULL") -> DataFrame:
    """Every lost-card report, with the transactions on its card where they exist."""
    return _join(spark, folder, "right", fill)


def join_full(spark: SparkSession, folder: str, fill: str | None = "NULL") -> DataFrame:
    """All transactions and all reports, matched by card where possible."""
    return _join(spark, folder, "full", fill)


def _join_sql(kind: str) -> str:
    fill_l = "CASE WHEN t.card IS NULL AND t.seq IS NULL THEN 'NULL' ELSE {c} END"
    fill_r = "CASE WHEN l.card IS NULL THEN 'NULL' ELSE {c} END"
    if kind == "INNER":
        fl = fr = "{c}"
    else:
        fl = fill_l if kind in ("RIGHT", "FULL") else "{c}"
        fr = fill_r if kind in ("LEFT", "FULL") else "{c}"
    return f"""
SELECT coalesce(t.card, l.card) AS card, t.seq, {fl.format(c='t.txn_id')} AS txn_id,
       l.seq AS report_seq, {fr.format(c='l.status')} AS status, {fr.format(c='l.holder')} AS holder
FROM card_txns t {kind} JOIN lost_cards l ON t.card = l.card
"""


JOIN_INNER_SQL = _join_sql("INNER")
JOIN_LEFT_SQL = _join_sql("LEFT")
JOIN_RIGHT_SQL = _join_sql("RIGHT")
JOIN_FULL_SQL = _join_sql("FULL")


# ---------------------------------------------------------------- current tables

WATCH_KEEP = ["account", "last_seq"]


def watchlist_rows(watch: DataFrame) -> DataFrame:
    """customer_id, account (of the latest listing), first_seq, last_seq, times_listed."""
    return current_rows(watch.withColumn("last_seq", F.col("seq")), "customer_id", "seq",
                        ["account"], latest=True, count_as="times_listed",
                        first_as="first_seq", last_as="last_seq").select(
        "customer_id", "account", "first_seq", "last_seq", "times_listed")


def watchlist_upsert(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Maintain the current watch list (one row per exact customer id) by upserting listings.

    A rerun with the same ``path`` merges only listings that have landed since.
    """
    return merge_feed(spark, path or job_folder(spark, "watchlist"), read_stream(spark, folder, WATCH),
                      "customer_id", "seq", ["account"], latest=True, count_as="times_listed",
                      first_as="first_seq", last_as="last_seq").select(
        "customer_id", "account", "first_seq", "last_seq", "times_listed")


def lost_card_status(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Keep the latest report per lost card; a rerun with the same ``path`` merges new reports."""
    return merge_feed(spark, path or job_folder(spark, "lost_card_status"),
                      read_stream(spark, folder, LOST), "card", "seq",
                      ["status", "holder", "reported_at"], latest=True, count_as="reports",
                      last_as="last_seq").select(
        "card", "status", "holder", "reported_at", "last_seq", "reports")


TXN_KEEP = ["seq", "event_ts", "city", "customer_id", "account", "card", "amount"]


def txn_dedup_merge(spark: SparkSession, folder: str, path: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Clean transaction table, one row per txn_id from its earliest row, kept by upserting
    the transaction stream by txn_id.

    Each micro-batch folds its rows by txn_id and writes them as its own delta (cost grows with
    the batch, not the table); when the available input is drained the deltas are compacted
    into the next version of the clean table. Rerun with the same ``path`` (and
    ``checkpoint``, if given) to resume after a stop; a replayed batch rewrites its own delta, so no id appears twice.
    """
    return merge_feed(spark, path or job_folder(spark, "txn_dedup_merge"),
                      read_stream(spark, folder, TXNS), "txn_id", "seq", TXN_KEEP, checkpoint,
                      latest=False, count_as="times_seen").select("txn_id", *TXN_KEEP, "times_seen")


WATCHLIST_UPSERT_SQL = """
SELECT customer_id, arg_max({'a': account}, seq).a AS account, MIN(seq) AS first_seq, MAX(seq) AS last_seq,
       COUNT(*) AS times_listed
FROM watch_customers GROUP BY customer_id
"""

LOST_CARD_STATUS_SQL = """
SELECT card, arg_max({'s': status}, seq).s AS status, arg_max({'h': holder}, seq).h AS holder,
       arg_max({'r': reported_at}, seq).r AS reported_at, MAX(seq) AS last_seq, COUNT(*) AS reports
FROM lost_cards GROUP BY card
"""

TXN_DEDUP_MERGE_SQL = """
SELECT txn_id, MIN(seq) AS seq, r.e AS event_ts, r.c AS city, r.u AS customer_id, r.a AS account,
       r.k AS card, r.m AS amount, COUNT(*) AS times_seen
FROM (SELECT *, arg_min({'e': event_ts, 'c': city, 'u': customer_id, 'a': account, 'k': card, 'm': amount}, seq)
                OVER (PARTITION BY txn_id) AS r FROM card_txns)
GROUP BY txn_id, r
"""
