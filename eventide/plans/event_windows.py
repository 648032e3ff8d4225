"""Event-time windows over card transactions: tumbling, sliding and session sums, watermarks,
and the rows a watermark drops.

Table forms aggregate all rows with an event time. Stream forms assign the watermark and run
the same aggregates; Spark drops a row whose window already closed behind the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import rolling as R
from eventide.operators.windows import open_windows, session_windows, time_windows
from eventide.session import job_folder
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.runner import append_to_table, final_watermark, foreach_batch
from eventide.streaming.sessions import SessionTable

TXNS = "card_txns"


def amount_windows(txns: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Global event-time windows: window_start, window_end, total (of non-null amount), n."""
    return time_windows(txns, "event_ts", size, slide, aggs=[
        F.sum(F.col("amount").cast("long")).alias("total"), F.count(F.lit(1)).alias("n")])


def amount_sessions(txns: DataFrame, gap_seconds: float) -> DataFrame:
    """Global event-time sessions: session_start, session_end (last + gap), total, n."""
    return session_windows(txns, [], "event_ts", gap_seconds,
                           sums={"total": F.col("amount").cast("long")},
                           counts={"n": F.lit(1)})


def tumbling_event(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Amount totals over all customers in tumbling event-time windows."""
    return amount_windows(read_table(spark, folder, TXNS), size)


def sliding_event(spark: SparkSession, folder: str, size: str = "4 seconds",
                  slide: str = "2 seconds") -> DataFrame:
    """Amount totals in sliding event-time windows."""
    return amount_windows(read_table(spark, folder, TXNS), size, slide)


def session_event(spark: SparkSession, folder: str, gap_seconds: float = 1.0) -> DataFrame:
    """Amount totals over global event-time sessions."""
    return amount_sessions(read_table(spark, folder, TXNS), gap_seconds)


def watermark_ascending(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Event-time windows read as a stream behind an ascending-time watermark (1 ms delay).

    Append mode: a window is written once the watermark passes its end, and rows whose window
    already closed are dropped. The windows still open when the input is drained are closed from
    a scan of only their rows.
    """
    base = job_folder(spark, "watermark_ascending")
    timed = (read_stream(spark, folder, TXNS).filter(F.col("event_ts").isNotNull())
             .withWatermark("event_ts", "1 millisecond"))
    query = append_to_table(amount_windows(timed, size), f"{base}/out", f"{base}/checkpoint")
    closed = spark.read.parquet(f"{base}/out")
    return closed.unionByName(open_windows(amount_windows, read_table(spark, folder, TXNS),
                                           "event_ts", size, final_watermark(query)))


def watermark_bounded(spark: SparkSession, folder: str, gap_seconds: float = 10.0,
                      delay_seconds: float = 3.5, checkpoint: str | None = None) -> DataFrame:
    """Global event-time sessions (10 s gap) read as a stream behind a watermark 3.5 s below the
    largest event time seen; those still open when the input is drained come last. Pass the same
    ``checkpoint`` folder to resume."""
    base = checkpoint or job_folder(spark, "watermark_bounded")
    sessions = SessionTable(spark, f"{base}/sessions", [], "event_ts", gap_seconds,
                            {"total": F.col("amount").cast("long")}, {"n": F.lit(1)})
    foreach_batch(read_stream(spark, folder, TXNS).select("event_ts", "amount"),
                  lambda rows, batch_id: sessions.add(batch_id, rows, delay_seconds), f"{base}/checkpoint")
    return sessions.closed().unionByName(sessions.open())


def late_rows(txns: DataFrame, size: str = "5 seconds", delay_ms: int = 1,
              bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Mark each timed row ``late`` if its window had closed when it arrived.

    The watermark a row meets is the largest event time among rows that arrived up to it (in
    seq order) minus ``delay_ms``; a row is late when its window end is at or below it. The
    running maximum is the bucketed scan of ``rolling.running``, so no task holds the whole feed.
    """
    timed = (txns.filter(F.col("event_ts").isNotNull())
             .withColumn("_w", F.window("event_ts", size))
             .select("seq", "amount", F.col("_w.start").alias("window_start"),
                     F.col("_w.end").alias("window_end"), F.unix_micros("event_ts").alias("_us")))
    marked = R.running(timed, [], "seq", {"_max_us": R.rmax("_us")}, bucket_rows,
                       stats_from=txns.select("seq"))
    return marked.withColumn(
        "late", F.unix_micros("window_end") <= F.col("_max_us") - F.lit(delay_ms * 1000))


def late_data_drop(spark: SparkSession, folder: str, size: str = "5 seconds",
                   delay_ms: int = 1) -> DataFrame:
    """Event-time window sums without the rows that arrived after their window closed.

    One row per window that received rows: window_start, window_end, total and n over the kept
    rows (NULL total / 0 when all were late), and dropped, the number of late rows it refused.
    """
    marked = late_rows(read_table(spark, folder, TXNS), size, delay_ms)
    kept = ~F.col("late")
    return marked.groupBy("window_start", "window_end").agg(
        F.sum(F.when(kept, F.col("amount").cast("long"))).alias("total"),
        F.count(F.when(kept, F.lit(1))).alias("n"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("dropped"))


def _tumble(size_s: int, slide_s: int | None = None) -> str:
    slide_s = slide_s or size_s
    return f"""
WITH r AS (SELECT amount, epoch_us(event_ts) AS us,
                  (floor(epoch_us(event_ts) / {slide_s * 1000000}) * {slide_s})::BIGINT AS last_start
           FROM card_txns WHERE event_ts IS NOT NULL),
w AS (SELECT amount, last_start - k * {slide_s} AS ws FROM r, range(0, {size_s // slide_s}) t(k)
      WHERE (last_start - k * {slide_s}) * 1000000 + {size_s * 1000000} > us)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + {size_s}) AS window_end,
       CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS n
FROM w GROUP BY ws
"""


TUMBLING_EVENT_SQL = _tumble(5)
SLIDING_EVENT_SQL = _tumble(4, 2)

SESSION_EVENT_SQL = """
WITH p AS (SELECT event_ts, LAG(event_ts) OVER (ORDER BY event_ts) AS prev, amount
           FROM card_txns WHERE event_ts IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1000000 THEN 1 ELSE 0 END)
               OVER (ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT MIN(event_ts) AS session_start, MAX(event_ts) + INTERVAL 1 SECOND AS session_end,
       CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS n
FROM s GROUP BY sid
"""

LATE_DATA_DROP_SQL = """
WITH r AS (SELECT seq, amount, (floor(epoch_us(event_ts) / 5000000) * 5)::BIGINT AS ws,
                  MAX(epoch_us(event_ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx
           FROM card_txns WHERE event_ts IS NOT NULL),
m AS (SELECT *, (ws + 5) * 1000000 <= mx - 1000 AS late FROM r)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end,
       CAST(SUM(CASE WHEN NOT late THEN amount END) AS BIGINT) AS total,
       COUNT(CASE WHEN NOT late THEN 1 END) AS n, COUNT(CASE WHEN late THEN 1 END) AS dropped
FROM m GROUP BY ws
"""
