"""State per key for streams whose micro-batches are ordinary DataFrames.

A keyed state function gets all rows of a key in one task, so a customer with a third of the feed
is one task's work. The jobs here run each micro-batch as a table instead (``foreachBatch``), where
a hot key is split by order buckets, and carry only one small row per key to the next micro-batch.
``KeyedTable`` keeps those rows; ``running_on`` continues running aggregates from them.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventide.operators.rolling import DEFAULT_BUCKET_ROWS, Agg, running, totals

FOLD_EVERY = 16


class KeyedTable:
    """The newest row of every key, kept as Parquet in hash buckets below ``path``.

    Micro-batch n writes the rows it changed to ``batch_id=n``, every 16th the whole table. So the
    rows that held before a micro-batch lie in at most 16 folders, which follow from its number,
    and a few keys are found by opening their buckets alone. A replayed micro-batch reads what it
    read before and rewrites its own folder. Folders older than the newest whole table are no
    longer read and can be deleted. A large bucket is written and read by many tasks. More
    ``buckets`` make looking up a few keys cheaper and small micro-batches dearer; their number stays
    as it is for the life of a table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str,
                 buckets: int = 16):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets
        self.schema = StructType.fromDDL(schema)

    def bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))

    def before(self, batch_id: int, wanted: DataFrame | None = None) -> DataFrame:
        """The rows as they were before micro-batch ``batch_id``; with ``wanted``, at least those
        of its keys."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        whole = (batch_id - 1) // FOLD_EVERY * FOLD_EVERY
        stored = StructType(self.schema.fields).add("batch_id", LongType()).add("bucket", LongType())
        rows = (self.spark.read.schema(stored).option("basePath", self.path)
                .parquet(*(f"{self.path}/batch_id={i}" for i in range(whole, batch_id))))
        if wanted is not None:
            # At most one number per bucket reaches the driver, to prune the scan.
            touched = wanted.select(self.bucket().alias("bucket")).distinct().collect()
            rows = rows.filter(F.col("bucket").isin([r.bucket for r in touched]))
        return self._newest(rows).select(*self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*(c for c in self.schema.names if c not in self.keys), "batch_id")
        return (rows.groupBy(*self.keys).agg(F.max_by(values, "batch_id").alias("_row"))
                .select(*self.keys, "_row.*"))

    def write(self, batch_id: int, changed: DataFrame) -> None:
        """Keep the rows of ``changed``, one per key, as the newest of their keys."""
        rows = changed.select(*self.schema.names)
        if batch_id and batch_id % FOLD_EVERY == 0:
            rows = self._newest(self.before(batch_id).withColumn("batch_id", F.lit(0))
                                .union(rows.withColumn("batch_id", F.lit(1)))).drop("batch_id")
        (rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch_id={batch_id}"))

    def now(self, wanted: DataFrame | None = None) -> DataFrame:
        """The rows after the last finished micro-batch (see ``before`` for ``wanted``)."""
        last = newest_batch(self.spark, self.path)
        return self.before(0 if last is None else last + 1, wanted)


def newest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last micro-batch, or the last before ``before``, that wrote files below ``path``."""
    try:
        files = spark.read.schema("batch_id long").parquet(path).inputFiles()
    except AnalysisException:  # nothing has been written yet
        return None
    ids = {int(re.search(r"/batch_id=(\d+)/", f)[1]) for f in files}
    return max((i for i in ids if before is None or i < before), default=None)


def running_on(state: KeyedTable, batch_id: int, batch: DataFrame, order: str, aggs: dict[str, Agg],
               bucket_rows: int = DEFAULT_BUCKET_ROWS, before: bool = False) -> DataFrame:
    """``rolling.running`` over a micro-batch, going on from the totals of all earlier ones.

    ``state`` is keyed by the aggregates' keys, with one column per aggregate; its totals are
    brought up to date first. Micro-batches must arrive in the order of ``order``.
    """
    earlier = state.before(batch_id, batch)
    state.write(batch_id, totals(batch, state.keys, aggs, earlier))
    return running(batch, state.keys, order, aggs, bucket_rows, before=before, start=earlier)
