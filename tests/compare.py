"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "scoring_extract", "score_fact", "score_segment", "profit_factors", "product_keys", "score_models", "campaign_responses",
    "reactor_readings", "cohort_subjects",
]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False)), key=repr)


def close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, digits: int = 9) -> str | None:
    """None when equal as multisets of rows (floats within ``rel``); else a short explanation."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return f"reference lacks columns {missing}"
    if len(got) != len(duck_df):
        return f"row count {len(got)} != {len(duck_df)}"
    a, b = rows_of(got, cols, digits), rows_of(duck_df, cols, digits)
    for x, y in zip(a, b):
        if not all(close(p, q, rel) for p, q in zip(x, y)):
            return f"first difference: {x} vs {y}"
    return None
