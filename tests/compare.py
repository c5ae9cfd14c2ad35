"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

VIEWS = ("wind_samples", "ice_daily", "exceed_delivery", "reanalysis_stats", "areas", "limit_rules", "source_aliases")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return ("", 0)
    if isinstance(v, float):
        if math.isnan(v):
            return ("", 0)
        return ("f", v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("f", float(v))
    if pd.isna(v):
        return ("", 0)
    return ("s", str(v))


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    out.sort(key=lambda r: tuple((k, round(x, 6) if k == "f" else x) for k, x in r))
    return out


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, tol: float = 1e-9) -> str | None:
    """None when both hold the same rows (floats within ``tol``), else a
    short description of the first difference."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return f"columns missing from SQL result: {missing}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: spark {len(spark_pdf)} sql {len(duck_pdf)}"
    a, b = _rows(spark_pdf, cols), _rows(duck_pdf, cols)
    for ra, rb in zip(a, b):
        for c, (x, y) in zip(cols, zip(ra, rb)):
            if x[0] != y[0]:
                return f"column {c}: {x} vs {y} in rows {ra} / {rb}"
            if x[0] == "f":
                if not math.isclose(x[1], y[1], rel_tol=tol, abs_tol=tol):
                    return f"column {c}: {x[1]} vs {y[1]} in rows {ra} / {rb}"
            elif x != y:
                return f"column {c}: {x} vs {y}"
    return None
