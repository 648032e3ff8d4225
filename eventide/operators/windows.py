"""Time windows: tumbling, sliding and session windows over a timestamp column.

Tumbling and sliding windows are epoch-aligned and half-open, ``[start, end)``; empty windows
produce no row. They are grouped aggregates, so partial aggregation runs before the shuffle and
a global (unkeyed) window still aggregates in parallel. The same functions run on tables and on
streaming DataFrames.

Sessions are maximal runs of rows in which each next time is at most ``gap`` after the previous
one. On tables they are found without a single-task scan: time is cut into buckets, each
(key, bucket) is scanned on its own, and a small per-bucket summary carries the session that is
open at a bucket's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_windows(df: DataFrame, ts: str, size: str, slide: str | None = None,
                 keys: list[str] | None = None, aggs: list[Column] | None = None) -> DataFrame:
    """Group by ``keys`` and the tumbling (or sliding) window of ``ts``; rows with NULL time drop.

    Output columns: window_start, window_end, keys..., aggs...
    """
    keys = keys or []
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = df.groupBy(win.alias("_w"), *keys).agg(*(aggs or [F.count(F.lit(1)).alias("n")]))
    rest = [c for c in grouped.columns if c != "_w"]
    return grouped.select(F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *rest)


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def assign_sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: float,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Add ``session_start``: the first time of the session each row belongs to.

    Rows with NULL ``ts`` are dropped. Rows exactly ``gap`` apart share a session. Pre-aggregate
    rows that share (keys, ts) before calling, since equal times always share a session.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    bucket_us = int(bucket_seconds) * 1_000_000
    rows = (df.filter(F.col(ts).isNotNull())
            .withColumn("_b", F.floor(_micros(ts) / F.lit(bucket_us)).cast("long")))
    w = Window.partitionBy(*keys, "_b").orderBy(ts)
    rows = rows.withColumn("_prev", F.lag(ts).over(w))
    rows = rows.withColumn(
        "_inner_start",
        F.col("_prev").isNotNull() & ((_micros(ts) - _micros("_prev")) > F.lit(gap_us)))

    summary = rows.groupBy(*keys, "_b").agg(
        F.min(ts).alias("_bmin"), F.max(ts).alias("_bmax"),
        F.max(F.when(F.col("_inner_start"), F.col(ts))).alias("_inner_last"))
    kw = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.withColumn("_prev_bmax", F.lag("_bmax").over(kw))
    summary = summary.withColumn(
        "_first_start",
        F.col("_prev_bmax").isNull()
        | ((_micros("_bmin") - _micros("_prev_bmax")) > F.lit(gap_us)))
    summary = summary.withColumn(
        "_last_start", F.coalesce("_inner_last", F.when(F.col("_first_start"), F.col("_bmin"))))
    summary = summary.withColumn(
        "_carry", F.max("_last_start").over(kw.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(*keys, "_b", "_first_start", "_carry")

    cond = [rows[k].eqNullSafe(summary[k]) for k in keys] + [rows["_b"] == summary["_b"]]
    joined = rows.join(summary, cond, "inner").select(
        rows["*"], summary["_first_start"], summary["_carry"])
    is_start = F.when(F.col("_prev").isNull(), F.col("_first_start")).otherwise(
        F.col("_inner_start"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = joined.withColumn("_local_start", F.max(F.when(is_start, F.col(ts))).over(run))
    return (joined.withColumn("session_start", F.coalesce("_local_start", "_carry"))
            .drop("_b", "_prev", "_inner_start", "_first_start", "_carry", "_local_start"))


def session_windows(df: DataFrame, keys: list[str], ts: str, gap_seconds: float,
                    sums: dict[str, Column], counts: dict[str, Column],
                    bucket_seconds: int = 3600) -> DataFrame:
    """Aggregate per key and session: session_start, session_end (last time + gap), sums, counts.

    ``sums`` are summed (NULL when every value is NULL); ``counts`` count non-NULL values, use
    ``F.lit(1)`` to count rows. Rows sharing (keys, ts) are combined first.
    """
    pre_aggs = ([F.sum(c).alias(n) for n, c in sums.items()]
                + [F.count(c).alias(n) for n, c in counts.items()])
    points = df.filter(F.col(ts).isNotNull()).groupBy(*keys, ts).agg(*pre_aggs)
    tagged = assign_sessions(points, keys, ts, gap_seconds, bucket_seconds)
    gap_us = int(round(gap_seconds * 1_000_000))
    out = tagged.groupBy(*keys, "session_start").agg(
        F.max(ts).alias("_last"),
        *[F.sum(n).alias(n) for n in sums], *[F.sum(n).alias(n) for n in counts])
    return (out.withColumn("session_end",
                           F.timestamp_micros(_micros("_last") + F.lit(gap_us)))
            .select(*keys, "session_start", "session_end", *sums, *counts))


def interval_ms(size: str) -> int:
    """Milliseconds of a duration text such as '10 seconds' or '5 minutes'."""
    number, unit = size.split()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000,
             "day": 86_400_000}
    return int(float(number) * scale[unit.lower().rstrip("s")])


def open_windows(rule, rows: DataFrame, ts: str, size: str, watermark, **params) -> DataFrame:
    """``rule(rows, size, **params)`` restricted to windows ending after ``watermark``: the
    windows a drained stream has not closed yet.

    Only rows later than ``watermark - size`` can fall in those windows, so the scan is filtered
    first (the filter reaches the Parquet scan). ``rule`` must return ``window_end``.
    """
    if watermark is None:
        return rule(rows, size, **params)
    recent = rows.filter(F.col(ts) > F.lit(watermark) - F.expr(f"INTERVAL {size}"))
    return rule(recent, size, **params).filter(F.col("window_end") > F.lit(watermark))
