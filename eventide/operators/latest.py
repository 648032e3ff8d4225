"""Last-write-wins tables: one row per key from its row with the largest (or smallest) order.

``current_rows`` is a grouped ``max_by`` over a struct of the kept columns, so it partially
aggregates before the shuffle and a hot key never gathers its rows in one place.
``combine_current`` folds such tables into one by the same rule, so adding each new increment equals
one run over all input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_rows(df: DataFrame, key: str, order: str, keep: list[str], latest: bool = True,
                 count_as: str | None = None, first_as: str | None = None,
                 last_as: str | None = None) -> DataFrame:
    """One row per ``key``: ``keep`` columns from its row of largest (``latest``) or smallest ``order``.

    Optional outputs: ``count_as`` (rows of the key), ``first_as``/``last_as`` (min/max order).
    """
    pick = F.max_by if latest else F.min_by
    aggs = [pick(F.struct(*keep), F.col(order)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if first_as:
        aggs.append(F.min(order).alias(first_as))
    if last_as:
        aggs.append(F.max(order).alias(last_as))
    extra = [a for a in (count_as, first_as, last_as) if a]
    return df.groupBy(key).agg(*aggs).select(key, *[F.col(f"_row.{c}").alias(c) for c in keep],
                                             *extra)


def combine_current(tables: DataFrame, key: str, keep: list[str], latest: bool = True,
                    rank_col: str | None = None, count_as: str | None = None,
                    first_as: str | None = None, last_as: str | None = None) -> DataFrame:
    """Fold several current tables (stacked in ``tables``) into one by the same rule."""
    pick = F.max_by if latest else F.min_by
    aggs = [pick(F.struct(*keep), F.col(rank_col)).alias("_row")]
    if count_as:
        aggs.append(F.sum(count_as).alias(count_as))
    if first_as:
        aggs.append(F.min(first_as).alias(first_as))
    if last_as:
        aggs.append(F.max(last_as).alias(last_as))
    extra = [a for a in (count_as, first_as, last_as) if a]
    return tables.groupBy(key).agg(*aggs).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in keep], *extra)


def rank_column(order: str, latest: bool, first_as: str | None, last_as: str | None) -> str:
    """The column that orders rows of two current tables against each other."""
    if latest and last_as:
        return last_as
    if not latest and first_as:
        return first_as
    return order
