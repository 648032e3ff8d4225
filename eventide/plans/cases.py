"""What fraud analysts work with: cases per customer, alerts on transactions that came before a
listing, and rings of customers who share cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.graph import components
from eventide.operators.joins import bounded_broadcast
from eventide.plans.fraud import LOST, TXNS, WATCH, fraud_alerts, run_rules, FRAUD_ALERTS_SQL
from eventide.session import job_folder
from eventide.sources.tables import read_table

RULES = ("alarmed_customer", "lost_card", "velocity", "city_change")


def case_report(alerts: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per customer with alerts: alerts by rule, and the number, total amount and time span
    of the transactions they name. A transaction's amount counts once, as it first arrived among
    the alerts."""
    amounts = txns.select("seq", F.coalesce("amount", F.lit(0)).cast("long").alias("amount"))
    each = alerts.join(amounts, "seq").groupBy("customer_id", "txn_id").agg(
        *(F.count_if(F.col("rule") == rule).alias(rule) for rule in RULES),
        F.min_by("amount", "seq").alias("amount"), F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"))
    return each.groupBy("customer_id").agg(
        *(F.sum(rule).alias(rule) for rule in RULES), F.count("*").alias("txns"),
        F.sum("amount").alias("amount"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def fraud_case_report(spark: SparkSession, folder: str) -> DataFrame:
    """One case per customer that any fraud rule flags."""
    return case_report(fraud_alerts(spark, folder), read_table(spark, folder, TXNS))


def first_listed(txns: DataFrame, entries: DataFrame, key: str, rule: str) -> DataFrame:
    """The transactions whose ``key`` is listed, with the seq of its first entry."""
    first = entries.groupBy(key).agg(F.min("seq").alias("listed_seq"))
    return txns.join(bounded_broadcast(first), key).select(
        F.lit(rule).alias("rule"), "seq", "txn_id", "customer_id", "event_ts", "amount", "listed_seq")


def fraud_lookback(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Transactions that came before their customer was listed or their card reported lost.

    Transactions and lists are streams. Every match is logged with the first entry known by then, and
    judged by the earliest, so the order in which the feeds land changes nothing. Pass the same
    ``checkpoint`` folder again to resume a stopped job.
    """
    def alarmed(txns: DataFrame, entries: DataFrame) -> DataFrame:
        return first_listed(txns, entries, "customer_id", "alarmed_customer")

    def lost(txns: DataFrame, entries: DataFrame) -> DataFrame:
        return first_listed(txns, entries, "card", "lost_card")

    found = run_rules(spark, folder, checkpoint or job_folder(spark, "fraud_lookback"), lambda batch:
                      alarmed(batch, read_table(spark, folder, WATCH))
                      .union(lost(batch, read_table(spark, folder, LOST))), {WATCH: alarmed, LOST: lost})
    return (found.groupBy("rule", "seq", "txn_id", "customer_id", "event_ts", "amount")
            .agg(F.min("listed_seq").alias("listed_seq")).filter("listed_seq >= seq"))


def rings(txns: DataFrame, watch: DataFrame, lost: DataFrame) -> DataFrame:
    """Groups of two or more customers linked through shared cards, directly or over others.

    Columns: ring (its smallest customer_id), customers, cards, txns (rows of its customers), listed
    (customers on the watch list) and lost (cards reported lost).
    """
    customer, card = F.concat(F.lit("u"), "customer_id"), F.concat(F.lit("c"), "card")
    groups = components(txns.filter("card is not null").select(customer.alias("a"), card.alias("b")).distinct())
    counts = txns.groupBy(customer.alias("node")).agg(F.count("*").alias("txns"))
    marked = (watch.select(customer.alias("node")).union(lost.select(card)).distinct()
              .withColumn("marked", F.lit(True)))
    nodes = groups.join(counts, "node", "left").join(marked, "node", "left").withColumn(
        "person", F.col("node").startswith("u"))
    return nodes.groupBy("component").agg(
        F.min(F.when(F.col("person"), F.substring("node", 2, 2**31 - 1))).alias("ring"),
        F.count_if("person").alias("customers"), F.count_if(~F.col("person")).alias("cards"),
        F.sum("txns").alias("txns"), F.count_if(F.col("person") & F.col("marked")).alias("listed"),
        F.count_if(~F.col("person") & F.col("marked")).alias("lost")).filter("customers > 1").drop("component")


def fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of customers who share cards, with their listed customers and lost cards."""
    return rings(*(read_table(spark, folder, feed) for feed in (TXNS, WATCH, LOST)))


FRAUD_CASE_REPORT_SQL = f"""
WITH a AS ({FRAUD_ALERTS_SQL}),
m AS (SELECT a.customer_id, a.txn_id, arg_min(coalesce(t.amount, 0), a.seq) AS amount
      FROM a JOIN card_txns t ON t.seq = a.seq GROUP BY ALL),
s AS (SELECT customer_id, COUNT(*) AS txns, SUM(amount)::BIGINT AS amount FROM m GROUP BY customer_id)
SELECT a.customer_id, {', '.join(f"COUNT(*) FILTER (rule = '{r}') AS {r}" for r in RULES)},
       any_value(s.txns) AS txns, any_value(s.amount) AS amount, MIN(event_ts) AS first_ts, MAX(event_ts) AS last_ts
FROM a JOIN s ON s.customer_id = a.customer_id GROUP BY a.customer_id
"""

FRAUD_LOOKBACK_SQL = """
SELECT 'alarmed_customer' AS rule, t.seq, txn_id, t.customer_id, event_ts, amount, l.seq AS listed_seq
FROM card_txns t JOIN (SELECT customer_id, MIN(seq) AS seq FROM watch_customers GROUP BY ALL) l
  ON l.customer_id = t.customer_id AND l.seq >= t.seq
UNION ALL
SELECT 'lost_card', t.seq, txn_id, t.customer_id, event_ts, amount, l.seq
FROM card_txns t JOIN (SELECT card, MIN(seq) AS seq FROM lost_cards GROUP BY ALL) l
  ON l.card = t.card AND l.seq >= t.seq
"""

FRAUD_RINGS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT customer_id, card FROM card_txns WHERE card IS NOT NULL),
p AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM e x JOIN e y USING (card)),
reach AS (SELECT a, b FROM p UNION SELECT r.a, p.b FROM reach r JOIN p ON p.a = r.b),
g AS (SELECT a AS customer_id, MIN(b) AS ring FROM reach GROUP BY a),
c AS (SELECT ring, COUNT(DISTINCT card) AS cards,
             COUNT(DISTINCT card) FILTER (card IN (SELECT card FROM lost_cards)) AS lost
      FROM e JOIN g USING (customer_id) GROUP BY ring)
SELECT g.ring, COUNT(DISTINCT customer_id) AS customers, any_value(c.cards) AS cards, COUNT(*) AS txns,
       COUNT(DISTINCT customer_id) FILTER (customer_id IN (SELECT customer_id FROM watch_customers)) AS listed,
       any_value(c.lost) AS lost
FROM card_txns JOIN g USING (customer_id) JOIN c ON c.ring = g.ring
GROUP BY g.ring HAVING COUNT(DISTINCT customer_id) > 1
"""
