"""Grouped aggregates: sums and counts, averages, and the whole row with the largest value.

All are grouped aggregations, so Spark combines partial results inside each task before the
shuffle; a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: list[str], value: str, count_as: str = "n",
              sum_as: str | None = None) -> DataFrame:
    """keys, sum of ``value`` and row count per group."""
    return df.groupBy(*keys).agg(F.sum(value).alias(sum_as or f"sum_{value}"),
                                 F.count(F.lit(1)).alias(count_as))


def group_avg(df: DataFrame, keys: list[str], value: str, name: str | None = None,
              truncate: bool = False) -> DataFrame:
    """keys and the mean of non-null ``value`` per group (integer division with ``truncate``)."""
    avg = F.expr(f"sum(`{value}`) div count(`{value}`)") if truncate else F.avg(value)
    return df.groupBy(*keys).agg(avg.alias(name or f"avg_{value}"))


def top_row(df: DataFrame, value: Column | str, tie: Column | str) -> DataFrame:
    """The single row with the largest ``value``, ties to the smallest ``tie``.

    ``orderBy(...).limit(1)`` plans as a per-task top-1 merged once (no full sort).
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(tie) if isinstance(tie, str) else tie
    return df.orderBy(v.desc_nulls_last(), t.asc()).limit(1)
