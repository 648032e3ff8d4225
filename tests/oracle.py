"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("card_txns", "watch_customers", "lost_cards", "trades", "post_lines", "landed_lines",
          "cab_trips", "site_visits", "country_codes", "shop_profits", "staff_roster",
          "staff_exclusions")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.date)):  # DuckDB's dates come back as timestamps
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str) -> int:
    """Rows of ``spark_df`` equal the DuckDB result as multisets (columns in order)."""
    expected = duckdb_frame(folder, sql)
    assert list(expected.columns) == spark_df.columns, (list(expected.columns), spark_df.columns)
    got = sorted(spark_rows(spark_df), key=_key)
    want = sorted(rows_of(expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
