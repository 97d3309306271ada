"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("track_records", "track_exports", "export_lines")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in t)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, key=None, rel=1e-9, abs_=1e-9,
                tie_digits: int | None = None, ignore=()):
    """Rows equal as multisets; floats within tolerance.

    With ``tie_digits``, a rounded float may also differ by one unit in its last kept
    digit, which happens when two summation orders land on either side of a tie.
    """
    got = spark_df.toPandas()
    got = got.drop(columns=[c for c in ignore if c in got.columns])
    want = duck(sql, tables_dir)
    want = want.drop(columns=[c for c in ignore if c in want.columns])
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    if key is not None:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda t: _key([t[i] for i in idx]))
        w.sort(key=lambda t: _key([t[i] for i in idx]))
    else:
        g.sort(key=_key)
        w.sort(key=_key)
    bad = []
    unit = 10.0 ** -tie_digits if tie_digits is not None else 0.0
    for a, b in zip(g, w):
        for ca, x, y in zip(cols, a, b):
            if _close(x, y, rel, abs_):
                continue
            if unit and x is not None and y is not None and abs(float(x) - float(y)) <= unit * 1.0001:
                continue
            bad.append((ca, a, b))
            break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
