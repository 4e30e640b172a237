"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

FEED_TABLES = (
    "patient_records",
    "visit_records",
    "lab_results",
    "icd_codes",
    "patient_amendments",
    "sheet_cells",
    "audit_lines",
)


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT or (not isinstance(v, (str, bytes, list, tuple, dict)) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
        return _canon(v)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    return v


def rows_of(df: pd.DataFrame, date_cols: frozenset = frozenset()) -> Counter:
    cols = list(df.columns)

    def canon(c, v):
        out = _canon(v)
        return out[:10] if c in date_cols and isinstance(out, str) else out

    return Counter(tuple(canon(c, r[c]) for c in cols) for r in df.to_dict("records"))


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    """True when both results hold the same columns and the same multiset of rows."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, data_dir)
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    dates = frozenset(f.name for f in spark_df.schema if f.dataType.typeName() == "date")
    a, b = rows_of(left, dates), rows_of(right, dates)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; only spark: {only_a}; only duckdb: {only_b}"
