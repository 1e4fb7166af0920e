"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[col] = s.astype("datetime64[us]")
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same multiset of rows."""
    left = _normalise(spark_df.toPandas())
    right = _normalise(duckdb_frame(root, sql))
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    def cell(v):
        if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        if isinstance(v, datetime.datetime):
            return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if isinstance(v, datetime.date):
            return datetime.datetime(v.year, v.month, v.day)
        if hasattr(v, "item") and not isinstance(v, (str, bytes)):
            return v.item()
        return v

    def rows(df):
        recs = [tuple(cell(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
        return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))
    lrows, rrows = rows(left), rows(right)
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs: spark {a} vs reference {b}")
    return len(lrows)
