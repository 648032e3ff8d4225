"""Health of the feeds themselves: what arrived each day, what was sent twice, and the silences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import rolling as R
from eventide.sources.tables import SCHEMAS, read_table

ARRIVING = ["card_txns", "watch_customers", "lost_cards", "trades", "post_lines", "site_visits", "shop_profits",
            "staff_roster", "staff_exclusions"]


def feed_days(feed: DataFrame, bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """day, n, resent, longest_gap: rows that arrived, those that repeat an earlier row, and the longest
    silence in seconds that ended that day."""
    day = F.to_date("arrival_ts").alias("day")
    content = [c for c in feed.columns if c not in ("seq", "arrival_ts")]
    # One row per content and day, so a row sent very often is counted before it is moved.
    sent = feed.groupBy(*content, day).agg(F.count("*").alias("n"), F.min("seq").alias("_first"))
    original = F.col("_first") == F.min("_first").over(Window.partitionBy(*content))
    counted = sent.select("day", "n", (F.col("n") - original.cast("int")).alias("resent"))
    moments = feed.groupBy(F.unix_micros("arrival_ts").alias("_at"), day).agg(F.count("*").alias("_n"))
    after = R.running(moments, [], "_at", {"_last": R.rmax("_at")}, bucket_rows, before=True)
    gap = F.greatest((F.col("_at") - F.col("_last")) / 1e6, F.when(F.col("_n") > 1, 0.0))
    gaps = after.groupBy("day").agg(F.max(gap).alias("longest_gap"))
    return (counted.groupBy("day").agg(F.sum("n").alias("n"), F.sum("resent").alias("resent"))
            .join(gaps, "day"))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's days: rows, rows sent again, and the longest silence."""
    days = (feed_days(read_table(spark, folder, name)).select(F.lit(name).alias("feed"), "day", "n", "resent",
                                                              "longest_gap") for name in ARRIVING)
    return reduce(DataFrame.union, days)


def _feed_sql(name: str) -> str:
    content = ", ".join(c for c in SCHEMAS[name].names if c not in ("seq", "arrival_ts"))
    return f"""
SELECT '{name}' AS feed, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE nth > 1) AS resent, MAX(gap) / 1e6 AS longest_gap
FROM (SELECT arrival_ts, ROW_NUMBER() OVER (PARTITION BY {content} ORDER BY seq) AS nth,
             epoch_us(arrival_ts) - LAG(epoch_us(arrival_ts)) OVER (ORDER BY arrival_ts, seq) AS gap FROM {name})
GROUP BY 2
"""


FEED_HEALTH_SQL = " UNION ALL ".join(map(_feed_sql, ARRIVING))
