"""Current tables kept as numbered versions in a folder, merged by key on each run.

A stream does not rewrite the table per micro-batch: each writes only its own folded rows as a delta
(``<path>/deltas/batch_id=<n>``, rewritten if the batch is replayed), and ``compact`` folds the
deltas newer than the current version into the next version once per run. The version number is
recorded in ``<path>/_versions`` only after the data is written, so a crashed merge leaves the
previous version current.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.latest import combine_current, current_rows, rank_column
from eventide.streaming.runner import foreach_batch


def write_delta(increment: DataFrame, path: str, batch_id: int, key: str, order: str,
                keep: list[str], **how) -> None:
    """Fold one micro-batch by key and write it as the delta of ``batch_id``."""
    current_rows(increment, key, order, keep, **how).write.mode("overwrite").parquet(
        f"{path}/deltas/batch_id={batch_id}")


def merge_feed(spark: SparkSession, path: str, feed: DataFrame, key: str, order: str,
               keep: list[str], checkpoint: str | None = None, **how) -> DataFrame:
    """Upsert what is new in the streamed ``feed`` into the current table at ``path``.

    The checkpoint (below ``path`` unless given) remembers which input has been merged, so a rerun
    merges nothing twice and a grown feed gives the table that one run over all of it would.
    """
    foreach_batch(feed, lambda batch, i: write_delta(batch, path, i, key, order, keep, **how),
                  checkpoint or f"{path}/_checkpoint")
    return compact(spark, path, key, order, keep, **how)


def compact(spark: SparkSession, path: str, key: str, order: str, keep: list[str],
            **how) -> DataFrame | None:
    """Fold the deltas written since the current version into a new version and return it."""
    try:
        log = spark.read.parquet(f"{path}/_versions")
        row = log.agg(F.max("version").alias("v")).first()
        version = row["v"]
        upto = log.filter(F.col("version") == version).agg(F.max("upto_batch")).first()[0]
    except AnalysisException:
        version, upto = None, None
    current = None if version is None else spark.read.parquet(f"{path}/version={version}")
    try:
        deltas = spark.read.parquet(f"{path}/deltas")
    except AnalysisException:
        return current
    if upto is not None:
        deltas = deltas.filter(F.col("batch_id") > upto)
    newest = deltas.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return current
    tables = deltas.drop("batch_id")
    if current is not None:
        tables = current.unionByName(tables)
    latest = how.get("latest", True)
    merged = combine_current(tables, key, keep, latest,
                             rank_column(order, latest, how.get("first_as"), how.get("last_as")),
                             how.get("count_as"), how.get("first_as"), how.get("last_as"))
    nxt = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(f"{path}/version={nxt}")
    spark.createDataFrame([(nxt, newest)], "version bigint, upto_batch bigint").write.mode(
        "append").parquet(f"{path}/_versions")
    return spark.read.parquet(f"{path}/version={nxt}")
