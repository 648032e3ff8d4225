"""Global order: gap-free positions over a total sort, without a single-task window.

``orderBy`` range-partitions and sorts in parallel. Inside a sorted partition,
``monotonically_increasing_id`` counts rows consecutively, so a row's position is the number of
rows in earlier partitions plus its index in its own partition. The per-partition counts form a
table with one row per partition (its size is bounded by the partition count), which is
broadcast back. The sorted rows are checkpointed first, so the counts and the rows come from
one materialisation even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order`` (which should be a total order) and add a 1-based position.

    The result's partitions stay in sorted order, so writing it keeps the order in its files.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_index") + 1).cast("long"))
            .drop("_part", "_index", "_offset"))
