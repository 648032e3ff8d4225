"""Count batches: cut each key's rows, in order, into consecutive batches of ``size`` rows.

Positions come from the bucketed running count (``rolling.running``), so a hot key is numbered
by many tasks. Batches are then a grouped aggregate on (key, batch_no), each group holding at
most ``size`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.rolling import DEFAULT_BUCKET_ROWS, rcount, running


def numbered_batches(df: DataFrame, key: str, order: str, size: int,
                     bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``batch_no`` (1-based) and ``batch_pos`` (1..size) to every row."""
    ranked = running(df, [key], order, {"_rn": rcount()}, bucket_rows)
    return (ranked.withColumn("batch_no", F.floor((F.col("_rn") - 1) / size).cast("long") + 1)
            .withColumn("batch_pos", ((F.col("_rn") - 1) % size + 1).cast("long"))
            .drop("_rn"))


def batch_groups(df: DataFrame, key: str, order: str, value: str, size: int,
                 digest: bool = False, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One row per (key, batch_no): rows, total (NULL value adds 0), first/last order, digest.

    The digest joins the batch's values as decimal text in order with no separator (NULL as '').
    The last batch of a key may be incomplete (rows < size); callers keep or drop it.
    """
    numbered = numbered_batches(df, key, order, size, bucket_rows)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum(F.coalesce(F.col(value), F.lit(0))).cast("long").alias("total"),
            F.min(order).alias("first_seq"), F.max(order).alias("last_seq")]
    if digest:
        aggs.append(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                 F.coalesce(F.col(value).cast("string"),
                                                            F.lit("")).alias("t")))),
            lambda x: x["t"]), "").alias("digest"))
    return numbered.groupBy(key, "batch_no").agg(*aggs)
