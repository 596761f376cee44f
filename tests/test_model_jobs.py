"""Model-backed jobs against a plain NumPy loop over the same readings."""

import numpy as np
import pandas as pd
import pytest

from gaugewatch import expected_sql as X
from gaugewatch import queries as Q
from gaugewatch.schema import FEATURES
from tests.compare import duck

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/{SCALE}"


@pytest.fixture(scope="module")
def clean(tables):
    r = duck(X.FLAGGED_READINGS, tables)
    r = r[~r.is_outlier].sort_values(["sensor_id", "data_id"])
    return {s: g.reset_index(drop=True) for s, g in r.groupby("sensor_id")}


@pytest.fixture(scope="module")
def registry(tables):
    return {int(r.model_id): r for r in duck("SELECT * FROM forecast_models", tables).itertuples()}


def _mean(w):
    return (w.astype(np.float64).sum(axis=1) / w.shape[1]).astype(np.float32)


def _last(w):
    return w[:, -1]


def _ramp(w):
    t = np.arange(1, w.shape[1] + 1, dtype=np.float64)
    return ((w.astype(np.float64) * t).sum(axis=1) / t.sum()).astype(np.float32)


def _dense(m):
    size, hidden = int(m.window_size), int(m.hidden)
    w1 = np.asarray(m.w1, dtype=np.float32).reshape(hidden, 5 * size)
    w2 = np.asarray(m.w2, dtype=np.float32).reshape(5, hidden)
    b1, b2 = np.asarray(m.b1, dtype=np.float32), np.asarray(m.b2, dtype=np.float32)

    def f(w):  # w: (5, W), feature-major
        h = np.maximum(w1 @ w.reshape(-1) + b1, np.float32(0))
        return (w2 @ h + b2).astype(np.float32)

    return f


def _brute(clean, sensors, size, fn, horizon=3000):
    out = {}
    for s in sensors:
        g = clean.get(s)
        if g is None:
            continue
        x = g[list(FEATURES)].to_numpy(dtype=np.float32)
        for end in range(size, len(g) + 1):
            w = x[end - size:end].T
            out[(s, int(g.data_id[end - 1]))] = (int(g.ts_ms[end - 1]) + horizon, fn(w).astype(np.float64))
    return out


def _compare(df, want, tol=1e-5):
    got = {(r.sensor_id, r.data_id): (r.ts_ms, np.array([r[f] for f in FEATURES])) for r in df.collect()}
    assert got.keys() == want.keys()
    for k, (ts, v) in got.items():
        assert ts == want[k][0]
        np.testing.assert_allclose(v, want[k][1], rtol=tol, atol=tol)


def test_saved_model(spark, tables, clean, registry):
    m = registry[501]
    _compare(Q.forecast_saved_model(spark, tables), _brute(clean, clean, 100, _dense(m)))


def test_versioned_model(spark, tables, clean, registry):
    m = registry[503]
    df = Q.forecast_versioned_model(spark, tables)
    assert {r.model_id for r in df.select("model_id").distinct().collect()} == {503}
    _compare(df, _brute(clean, clean, 100, _dense(m)))


def test_python_model(spark, tables, clean):
    _compare(Q.forecast_python_model(spark, tables), _brute(clean, clean, 100, _ramp), tol=1e-6)


def test_model_list(spark, tables, clean):
    a, b, c = (_brute(clean, clean, 100, f) for f in (_mean, _last, _ramp))
    want = {k: (a[k][0], (a[k][1] + b[k][1] + c[k][1]) / 3) for k in a}
    _compare(Q.ensemble_model_list(spark, tables), want, tol=1e-6)
