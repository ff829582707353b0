"""Comparison helpers shared by the tests."""

import math
import os

import duckdb
import pandas as pd

TABLES = ("offer_events", "customer_profiles", "offer_catalog")


def rows(df):
    """Collected rows as sorted tuples, NaN as None."""
    out = []
    for r in df.collect():
        out.append(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def duck(sf_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{sf_dir}/{t}.parquet"
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return v.tolist()
    if hasattr(v, "item"):
        return v.item()
    return v


def frame_rows(pdf):
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def same_rows(a, b, tol=1e-7):
    """None when the two row lists are equal as multisets (floats within tolerance)."""
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(sorted(a, key=_sort_key), sorted(b, key=_sort_key)):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(float(u), float(v), rel_tol=tol, abs_tol=1e-6):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
