"""Helpers that compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp,)) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if isinstance(v, np.datetime64):
        return None if pd.isna(v) else pd.Timestamp(v).to_datetime64()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).to_datetime64()
    if hasattr(v, "__float__") and not isinstance(v, (bool, int, str)):
        return float(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-6)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    cols = list(pdf.columns)
    rows = _rows(pdf, cols)
    # Integer columns holding nulls come back as float NaN; restore the nulls.
    exact = [f.dataType.typeName() not in ("float", "double") for f in df.schema.fields]
    rows = [tuple(None if (e and v == "NaN") else v for v, e in zip(r, exact)) for r in rows]
    return cols, rows


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-6,
            float_cols_rounding: int | None = None) -> tuple[bool, str]:
    """Compare as bags of rows, floats within `rel`. Returns (ok, message)."""
    cols, got = spark_rows(spark_df)
    ref = con.execute(sql).fetchdf()
    if list(ref.columns) != cols:
        return False, f"columns differ: spark {cols} vs sql {list(ref.columns)}"
    want = _rows(ref, cols)
    if len(got) != len(want):
        return False, f"row count differs: spark {len(got)} vs sql {len(want)}"
    def key(row):
        return tuple((0, "") if v is None else
                     (1, round(v, 3) if isinstance(v, float) else str(v)) for v in row)
    got_s = sorted(got, key=lambda r: str(key(r)))
    want_s = sorted(want, key=lambda r: str(key(r)))
    for g, w in zip(got_s, want_s):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            return False, f"first differing row: spark {g} vs sql {w}"
    return True, f"{len(got)} rows equal"
