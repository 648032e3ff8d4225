"""Sessions of a stream: maximal runs of rows whose times are at most a gap apart.

A micro-batch's own sessions are found in parallel (``windows.session_windows`` scans by time bucket,
so one key, or none, can hold all rows). They are then joined up with the few sessions that earlier
micro-batches left open, and those that nothing can extend any more are written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.windows import session_windows
from eventide.streaming.keyed import newest_batch


class SessionTable:
    """Sessions per ``keys`` in two tables below ``path``: ``closed``, and ``open`` after each
    micro-batch. See ``session_windows`` for ``sums`` and ``counts``.

    A replayed micro-batch reads what it read before and rewrites its own folders.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], ts: str, gap_seconds: float,
                 sums: dict[str, Column], counts: dict[str, Column]):
        self.spark, self.path, self.keys, self.ts = spark, path, keys, ts
        self.gap_seconds, self.gap_us = gap_seconds, round(gap_seconds * 1_000_000)
        self.sums, self.counts = sums, counts

    def open(self, before: int | None = None) -> DataFrame | None:
        """The sessions still open, or those before micro-batch ``before``."""
        last = newest_batch(self.spark, f"{self.path}/open", before)
        return None if last is None else self.spark.read.parquet(f"{self.path}/open/batch_id={last}")

    def add(self, batch_id: int, rows: DataFrame, delay_seconds: float = 0.0) -> None:
        """Add a micro-batch's rows. The watermark is ``delay_seconds`` behind the latest time seen:
        rows that can only belong to sessions closed before are dropped, sessions that end before it
        close."""
        delay_us = round(delay_seconds * 1_000_000)
        time, still_open = F.unix_micros(self.ts), self.open(batch_id)
        reach = None if still_open is None else _latest_end(still_open)
        if reach is not None:
            # The session of the latest time is always open, so it tells the watermark.
            rows = rows.filter(time + self.gap_us >= reach - self.gap_us - delay_us)
        found = session_windows(rows, self.keys, self.ts, self.gap_seconds, self.sums, self.counts).persist()
        latest = max((t for t in (reach, _latest_end(found)) if t is not None), default=0)
        if reach is not None:
            # Only what starts before the last open end can touch an open session. It lies within
            # the delay and two gaps, so it is little even where all rows share one key.
            near = F.unix_micros("session_start") <= reach
            joined = self._join_up(still_open.unionByName(found.filter(near)))
            sessions = joined.unionByName(found.filter(~near))
        else:
            sessions = found
        self._write(batch_id, sessions, latest - self.gap_us - delay_us)
        found.unpersist()

    def close_until(self, batch_id: int, clock_us: int) -> bool:
        """Close the sessions whose gap had passed at ``clock_us`` while no rows came in. Returns
        whether none is left open."""
        still_open = self.open(batch_id)
        if still_open is None:
            return True
        first, last = still_open.agg(F.min(F.unix_micros("session_end")),
                                     F.max(F.unix_micros("session_end"))).first()
        if first is not None and first < clock_us:
            self._write(batch_id, still_open, clock_us)
        return last is None or last < clock_us

    def _write(self, batch_id: int, sessions: DataFrame, until_us: int) -> None:
        closed = F.unix_micros("session_end") < until_us
        sessions.filter(closed).write.mode("overwrite").parquet(f"{self.path}/closed/batch_id={batch_id}")
        sessions.filter(~closed).write.mode("overwrite").parquet(f"{self.path}/open/batch_id={batch_id}")

    def _join_up(self, sessions: DataFrame) -> DataFrame:
        """``sessions`` with those at most a gap apart made one."""
        earlier = (Window.partitionBy(*self.keys).orderBy("session_start", "session_end")
                   .rowsBetween(Window.unboundedPreceding, -1))
        starts = sessions.withColumn("_new", F.coalesce(
            F.col("session_start") > F.max("session_end").over(earlier), F.lit(True)))
        upto = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        tagged = starts.withColumn("_start", F.max(F.when(F.col("_new"), F.col("session_start"))).over(upto))
        return (tagged.groupBy(*self.keys, "_start")
                .agg(F.max("session_end").alias("session_end"),
                     *(F.sum(c).alias(c) for c in [*self.sums, *self.counts]))
                .withColumnRenamed("_start", "session_start"))

    def closed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/closed").drop("batch_id")


def _latest_end(sessions: DataFrame) -> int | None:
    return sessions.agg(F.max(F.unix_micros("session_end"))).first()[0]
