"""Equi-joins and lookups against small tables.

Lookups (watch lists, exclusion lists, country codes) are broadcast only after their size has
been checked against a limit; beyond it the same join runs as a shuffle join, so a lookup that
outgrows memory degrades to a slower plan instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 200_000_000


def bounded_broadcast(lookup: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``lookup`` marked for broadcast if it has at most ``row_limit`` rows and takes at most
    ``BROADCAST_BYTE_LIMIT`` bytes, else unchanged.

    Measuring is one parallel pass over the lookup; it is skipped for streaming lookups.
    """
    if lookup.isStreaming:
        return lookup
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in lookup.dtypes if kind == "string"]
    rows, text_bytes = lookup.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)))).first()
    size = (text_bytes or 0) + 16 * rows * len(lookup.columns)
    return F.broadcast(lookup) if rows <= row_limit and size <= BROADCAST_BYTE_LIMIT else lookup


def semi_lookup(df: DataFrame, lookup: DataFrame, on: str, lookup_on: str | None = None,
                row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``on`` equals some ``lookup`` key, each once, however often listed."""
    keys = lookup.select(F.col(lookup_on or on).alias(on)).filter(F.col(on).isNotNull()).distinct()
    return df.join(bounded_broadcast(keys, row_limit), on, "left_semi")


def anti_lookup(df: DataFrame, lookup: DataFrame, on: str, lookup_on: str | None = None,
                row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``on`` matches no ``lookup`` key."""
    keys = lookup.select(F.col(lookup_on or on).alias(on)).filter(F.col(on).isNotNull()).distinct()
    return df.join(bounded_broadcast(keys, row_limit), on, "left_anti")


def enrich(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str,
           row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner join of every row to each lookup row with an equal key (a key listed twice gives two)."""
    small = bounded_broadcast(lookup, row_limit)
    return df.join(small, df[left_on] == small[right_on], "inner")


def keyed_join(left: DataFrame, right: DataFrame, on: str, how: str,
               fill: str | None = "NULL", row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Equi-join on ``on`` with the key merged from whichever side has it.

    NULL keys never match. On the side without a match, string columns read ``fill`` (the text
    'NULL' by default, pass None for real NULLs); other columns stay NULL.

    Right and full joins become an inner or left join plus the right rows whose key never occurs
    on the left, found by semi-joining the left keys against the right keys. When ``right`` is
    small (see ``bounded_broadcast``) all of these broadcast it and none shuffles ``left``. Beyond
    that they are shuffle joins of kinds whose hot keys adaptive execution can split, which it
    cannot do for a full outer join.
    """
    small = bounded_broadcast(right, row_limit) if not right.isStreaming else right
    if how in ("inner", "left"):
        return _project_join(left, small, on, how, fill)
    base = _project_join(left, small, on, "left" if how == "full" else "inner", fill)
    # Both key sets are no larger than ``right``, so its size check holds for them.
    sized = F.broadcast if small is not right else lambda keys: keys
    right_keys = right.select(on).filter(F.col(on).isNotNull()).distinct()
    seen = left.select(on).join(sized(right_keys), on, "left_semi").distinct()
    lonely = right.join(sized(seen), on, "left_anti")
    filler = []
    for field in left.schema.fields:
        if field.name == on:
            continue
        value = F.lit(fill) if fill is not None and field.dataType.simpleString() == "string" \
            else F.lit(None).cast(field.dataType)
        filler.append(value.alias(field.name))
    unmatched = lonely.select(on, *filler, *[c for c in right.columns if c != on])
    return base.unionByName(unmatched)


def _project_join(left: DataFrame, right: DataFrame, on: str, how: str,
                  fill: str | None) -> DataFrame:
    l = left.withColumn("_present", F.lit(True)).alias("_l")
    r = right.withColumn("_present", F.lit(True)).alias("_r")
    joined = l.join(r, F.col(f"_l.{on}") == F.col(f"_r.{on}"), how)
    key = F.coalesce(F.col(f"_l.{on}"), F.col(f"_r.{on}")).alias(on)
    cols = [key]
    for side, frame in (("_l", left), ("_r", right)):
        present = F.col(f"{side}._present").isNotNull()
        for field in frame.schema.fields:
            if field.name == on:
                continue
            c = F.col(f"{side}.{field.name}")
            if fill is not None and field.dataType.simpleString() == "string" and how != "inner":
                c = F.when(present, c).otherwise(F.lit(fill))
            cols.append(c.alias(field.name))
    return joined.select(*cols)
