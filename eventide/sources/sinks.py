"""Writers for job outputs: delimited text, one-record-per-line text, labelled result tables,
and one folder per route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = " ", mode: str = "errorifexists",
                    single_file: bool = False) -> None:
    """Write rows as delimited text without a header, blanks inside values kept.

    ``single_file`` funnels all rows through one task; use it only for small results.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("sep", sep).option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def tuple_text(*cols: Column | str) -> Column:
    """A record as '(a,b,...)' text, the usual rendering of a tuple."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null"))
             for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one record per line, each rendered as tuple text."""
    df.select(tuple_text(*df.columns).alias("value")).write.mode(mode).text(path)


def labelled(df: DataFrame, label: str, column: str = "label") -> DataFrame:
    """``df`` with a constant label column in front, for results of several jobs in one table."""
    return df.select(F.lit(label).alias(column), *df.columns)


def write_routes(df: DataFrame, path: str, route: str = "route", mode: str = "errorifexists") -> None:
    """Write each value of ``route`` to its own folder (``<path>/<route>=<value>``) in one pass."""
    df.write.mode(mode).partitionBy(route).parquet(path)
