"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("goodsale", "goodsdaily", "goodsinfo", "goods_sku_relation", "forecast_targets")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:030.9f}") for v in row)


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, sql: str, data_dir: str, key: list[str] | None = None, rel: float = 1e-9) -> None:
    """Assert the Spark DataFrame and the SQL give the same rows.

    Rows are matched by ``key`` when given (and the key must be unique),
    otherwise as multisets sorted on every column. Floats match to ``rel``.
    """
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = _rows(got, cols)
    w = _rows(want, cols)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    if key:
        idx = [cols.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in g}
        wk = {tuple(r[i] for i in idx): r for r in w}
        assert len(gk) == len(g), "key not unique in Spark result"
        assert gk.keys() == wk.keys(), f"keys differ: {list(gk.keys() - wk.keys())[:3]} / {list(wk.keys() - gk.keys())[:3]}"
        pairs = [(gk[k], wk[k]) for k in gk]
    else:
        pairs = list(zip(sorted(g, key=_key), sorted(w, key=_key)))
    bad = [(a, b) for a, b in pairs if not all(same(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]} (columns {cols})"
