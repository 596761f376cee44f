"""Compare a Spark result with the DuckDB statement of what it should be."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

VIEWS = ("sensor_readings", "replica_forecasts", "sensors", "sites", "forecast_models", "reading_lines", "events")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables_dir}/{v}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None if v is None else "NaN"
    if isinstance(v, (np.floating,)):
        return "NaN" if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    return v


def _close(a, b, tol):
    # pandas turns a null double into NaN, so the two cannot be told apart here.
    if a in (None, "NaN") and b in (None, "NaN"):
        return True
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str, key: list[str] | None = None, tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duck(sql, tables_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if key:
        order = key + [c for c in cols if c not in key]
        g = {r[: len(key)]: r for r in rows(got, order)}
        w = {r[: len(key)]: r for r in rows(want, order)}
        assert len(g) == len(got), "key not unique in result"
        assert g.keys() == w.keys(), "keys differ"
        bad = [k for k in g if not _close(g[k], w[k], tol)]
        assert not bad, f"{len(bad)} rows differ, e.g. {g[bad[0]]} vs {w[bad[0]]}"
    else:
        g, w = rows(got, cols), rows(want, cols)
        bad = [i for i, (a, b) in enumerate(zip(g, w)) if not _close(a, b, tol)]
        assert not bad, f"{len(bad)} rows differ, e.g. {g[bad[0]]} vs {w[bad[0]]}"
