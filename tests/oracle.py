"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("purchases", "basket_lines", "order_payments", "shoppers", "merchants", "product_catalog",
          "geo_points", "category_names", "prediction_log", "ledger_records", "approval_replies",
          "scoring_requests")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def same_rows(left: pd.DataFrame, right: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Assert equal row sets by key; floats within tolerance. Returns the number of rows compared."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    if keys:
        left = left.sort_values(keys, kind="mergesort").reset_index(drop=True)
        right = right.sort_values(keys, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in left.columns:
        for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = a == b
            if not ok:
                bad.append((c, i, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(left)


def check(spark_df, tables_dir: str, sql: str, keys: list[str], **tol) -> int:
    left = spark_df.toPandas()
    right = duck(tables_dir, sql)
    right.columns = list(left.columns) if len(right.columns) == len(left.columns) else right.columns
    return same_rows(left, right, keys, **tol)
