"""Run a streaming query over all input available now, into a table that can be read back.

Two sinks cover the jobs:

* ``append_to_table`` writes new rows (stateless jobs, stream-static joins, closed windows) to a
  Parquet folder with Spark's file sink, which commits exactly once per micro-batch.
* ``updates_to_table`` writes the rows an aggregation changed in each micro-batch (update mode)
  to ``<path>/batch_id=<id>``. Rewriting a batch's folder on replay keeps it idempotent, and
  ``latest_by_key`` folds the change log into the current value of each key.

Both keep offsets and state in a checkpoint folder, so a stopped job restarts where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def await_done(query: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, however long its input takes. With a
    ``timeout_s``, stop it and fail if it does not finish in time."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def append_to_table(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                    partition_by: list[str] | None = None, fmt: str = "parquet",
                    options: dict[str, str] | None = None,
                    timeout_s: int | None = None, wait: bool = True) -> StreamingQuery:
    """Stream ``df`` in append mode into files at ``path`` and wait until input is drained."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path)
              .trigger(availableNow=True))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    return await_done(query, timeout_s) if wait else query


def updates_to_table(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                     mode: str = "update", timeout_s: int | None = None,
                     wait: bool = True) -> StreamingQuery:
    """Stream an aggregation in update mode, logging each micro-batch's changed rows at ``path``.

    With ``wait=False`` the started query is returned at once (see ``await_all``).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (df.writeStream.outputMode(mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    # An update-mode change log emits nothing when the watermark alone moves, so the query
    # runs no idle micro-batches; expired state is evicted by the next batch with data.
    query = _start_without_idle_batches(writer)
    return await_done(query, timeout_s) if wait else query


def _start_without_idle_batches(writer) -> StreamingQuery:
    spark = SparkSession.getActiveSession()
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, mode: str = "append",
                  timeout_s: int | None = None, wait: bool = True) -> StreamingQuery:
    """Run ``fn`` on every micro-batch of ``df`` until the available input is drained."""
    writer = (df.writeStream.outputMode(mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    return await_done(query, timeout_s) if wait else query


def parts_to_table(df: DataFrame, part: Callable[[DataFrame], DataFrame], base: str) -> DataFrame:
    """All that ``part`` gives for each micro-batch of ``df``, kept below ``base``.

    For aggregates whose parts add up, such as counts per window: folding them gives the same result
    however the input is cut, rows that land late count like any other, and no state is held. A
    micro-batch that is replayed rewrites its part.
    """
    foreach_batch(df, lambda batch, i: part(batch).write.mode("overwrite").parquet(
        f"{base}/parts/batch_id={i}"), f"{base}/checkpoint")
    return df.sparkSession.read.parquet(f"{base}/parts").drop("batch_id")


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming query has run with this checkpoint folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def await_all(queries: list[StreamingQuery], timeout_s: int | None = None) -> None:
    """Wait for several concurrently running ``availableNow`` queries; stop all on a failure."""
    try:
        for q in queries:
            await_done(q, timeout_s)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def final_watermark(query: StreamingQuery):
    """The event-time watermark a finished query ended with (a UTC datetime), or None."""
    import datetime as dt
    for progress in reversed(query.recentProgress):
        mark = (progress.eventTime or {}).get("watermark")
        if mark:
            return dt.datetime.strptime(mark, "%Y-%m-%dT%H:%M:%S.%fZ").replace(
                tzinfo=dt.timezone.utc)
    return None


def latest_by_key(spark: SparkSession, path: str, keys: list[str],
                  schema_of: DataFrame | None = None) -> DataFrame:
    """Current row per key from a change log written by ``updates_to_table``.

    A grouped ``max_by`` on the batch id: partial aggregation first, no single-task step.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]))
    if schema_of is not None:
        latest = latest.select(*schema_of.columns)
    return latest
