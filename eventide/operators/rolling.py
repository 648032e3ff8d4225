"""Rolling ("after every row") aggregates per key, in the order of a unique order column.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one task, which
breaks down when one key holds a large share of the data (a month, a hot customer). Here the
order column is cut into ranges ("buckets"). Each (key, bucket) is scanned on its own, the
bucket totals are folded into a carry per key, and the carry is added back. Every task then
holds at most one bucket of one key, and the carry table has one row per (key, bucket).

Supported aggregates are those whose partial results combine: sum, count, min, max, and
min/max over structs (for "the row holding the minimum" style outputs).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 4_000_000


@dataclass(frozen=True)
class Agg:
    kind: str          # "sum", "count", "min" or "max"
    expr: Column


def rsum(c: Column | str) -> Agg:
    return Agg("sum", F.col(c) if isinstance(c, str) else c)


def rcount(c: Column | str | None = None) -> Agg:
    """Running count of non-null ``c``; of rows when ``c`` is omitted."""
    if c is None:
        return Agg("count", F.lit(1))
    return Agg("count", F.col(c) if isinstance(c, str) else c)


def rmin(c: Column | str) -> Agg:
    return Agg("min", F.col(c) if isinstance(c, str) else c)


def rmax(c: Column | str) -> Agg:
    return Agg("max", F.col(c) if isinstance(c, str) else c)


def _window_fn(a: Agg) -> Column:
    return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[a.kind](a.expr)


def _carry_fn(a: Agg, c: Column) -> Column:
    # How bucket totals fold together: counts and sums add up, extremes take the extreme.
    return {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[a.kind](c)


def _combine(a: Agg, carry: Column, local: Column) -> Column:
    if a.kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if a.kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if a.kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def order_buckets(df: DataFrame, order: str,
                  bucket_rows: int = DEFAULT_BUCKET_ROWS) -> tuple[Column, bool]:
    """A bucket number over ``order`` such that a bucket holds about ``bucket_rows`` rows.

    Buckets are equal-width ranges of the order column between its minimum and maximum, found
    by one aggregate over that single column. Returns the bucket column and whether there is
    more than one bucket.
    """
    stats = df.agg(F.count(order).alias("n"), F.min(order).alias("lo"),
                   F.max(order).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n or n <= bucket_rows:
        return F.lit(0).cast("long"), False
    buckets = math.ceil(n / bucket_rows)
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    # Integer division keeps bucket edges exact for large order values.
    return F.expr(f"(`{order}` - {int(lo)}) div {int(width)}").cast("long"), True


def totals(df: DataFrame, keys: list[str], aggs: dict[str, Agg],
           start: DataFrame | None = None) -> DataFrame:
    """One row per key of ``df`` with the aggregates over all its rows, added to those of ``start``."""
    new = df.groupBy(*keys).agg(*(_window_fn(a).alias(name) for name, a in aggs.items()))
    if start is None:
        return new
    old = _renamed(start, keys, aggs)
    return new.join(old, [new[k].eqNullSafe(F.col(f"_ck{i}")) for i, k in enumerate(keys)], "left").select(
        *keys, *(_combine(a, F.col(f"_carry_{name}"), F.col(name)).alias(name) for name, a in aggs.items()))


def _renamed(start: DataFrame, keys: list[str], aggs: dict[str, Agg]) -> DataFrame:
    return start.select(*(F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)),
                        *(F.col(name).alias(f"_carry_{name}") for name in aggs))


def running(df: DataFrame, keys: list[str], order: str, aggs: dict[str, Agg],
            bucket_rows: int = DEFAULT_BUCKET_ROWS, stats_from: DataFrame | None = None,
            before: bool = False, start: DataFrame | None = None,
            ties: str | None = None) -> DataFrame:
    """Add one column per aggregate, holding its value over the key's rows up to this one, or with
    ``before`` over those before it.

    ``order`` must be unique within a key, or ``ties`` name a column that orders equal rows. Rows keep their other columns. NULL keys form their
    own group. ``stats_from`` may name a cheaper frame whose ``order`` values cover ``df``'s
    (the raw table before a join or filter) for sizing the buckets; a superset only adds buckets.
    ``start`` holds the aggregates over rows of the keys that came before ``df`` (see ``totals``).
    """
    bucket, multi = order_buckets(stats_from if stats_from is not None else df, order,
                                  bucket_rows)
    staged = df.withColumn("_bucket", bucket)
    local_w = (Window.partitionBy(*keys, "_bucket").orderBy(order, *([ties] if ties else []))
               .rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow))
    local = staged
    for name, a in aggs.items():
        local = local.withColumn(f"_local_{name}", _window_fn(a).over(local_w))
    if not multi and start is None:
        out = local
        for name in aggs:
            out = out.withColumnRenamed(f"_local_{name}", name)
        return out.drop("_bucket")

    if multi:
        # Bucket totals aggregate partially before their shuffle, so only one row per
        # (key, bucket, task) moves; the second scan reads just the needed columns.
        sums = staged.groupBy(*keys, "_bucket").agg(
            *[_window_fn(a).alias(f"_total_{name}") for name, a in aggs.items()])
        if start is not None:  # what came before ``df`` is one more bucket, before all others
            sums = sums.union(start.select(*keys, F.lit(-1), *aggs))
        prior_w = (Window.partitionBy(*keys).orderBy("_bucket")
                   .rowsBetween(Window.unboundedPreceding, -1))
        # The carry's key columns get their own names, so the join never confuses the two sides.
        carry = sums.select(*[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)],
                            F.col("_bucket").alias("_cb"), *[
            _carry_fn(a, F.col(f"_total_{name}")).over(prior_w).alias(f"_carry_{name}")
            for name, a in aggs.items()])
    else:
        carry = _renamed(start, keys, aggs).withColumn("_cb", F.lit(0))
    cond = [local[k].eqNullSafe(F.col(f"_ck{i}")) for i, k in enumerate(keys)] + [
        local["_bucket"] == F.col("_cb")]
    joined = local.join(carry, cond, "left")
    out = joined.select(
        *[local[c] for c in df.columns],
        *[_combine(a, F.col(f"_carry_{name}"), local[f"_local_{name}"]).alias(name)
          for name, a in aggs.items()])
    return out
