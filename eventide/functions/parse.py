"""Strict parsers for text fields. All return NULL instead of failing on a bad value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(c: Column | str) -> Column:
    """BIGINT of a text made of digits only, NULL otherwise (or on overflow)."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def int_text(c: Column | str) -> Column:
    """INT of an optionally signed integer text, NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def decimal_text(c: Column | str) -> Column:
    """DOUBLE of a plain decimal text ('-73.99', '2', '.5'), NULL for 'N/A', 'abc' or ''."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), c.try_cast("double"))


def utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse ``text`` strictly with ``pattern`` as a UTC wall-clock time, whatever the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def strip_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return (lines of CRLF files)."""
    c = _col(c)
    return F.regexp_replace(c, "\r\\z", "")


def is_null_text(c: Column | str) -> Column:
    """True where a field holds the text null, bare or in single quotes."""
    c = _col(c)
    return c.isin("null", "'null'")


def null_sentinel(c: Column | str) -> Column:
    """The field as SQL NULL where it holds the text null (bare or quoted), else unchanged."""
    c = _col(c)
    return F.when(is_null_text(c), F.lit(None).cast("string")).otherwise(c)


def split_fields(line: Column | str, names: list[str], sep: str = ",",
                 casts: dict[str, str] | None = None) -> list[Column]:
    """Columns for the positional fields of a delimited line (no quoting), missing ones NULL.

    ``casts`` maps field names to types; a value that does not convert is NULL, so callers can
    route such rows aside by testing the typed columns.
    """
    parts = F.split(_col(line), sep, -1)
    out = []
    for i, name in enumerate(names):
        value = F.get(parts, i)
        if casts and name in casts:
            value = value.try_cast(casts[name])
        out.append(value.alias(name))
    return out
