"""Batch (NumPy) models agree with native ones and with a plain loop."""

import numpy as np
import pytest

from gaugewatch.models.arrays import BatchModel, DenseWeights, ramp_batch, window_mean_batch
from gaugewatch.operators import windows
from gaugewatch.operators.forecast import forecast
from gaugewatch.schema import FEATURES
from tests.fixtures import READING_DDL


def _series(spark, n=40, sensors=2):
    rng = np.random.default_rng(7)
    rows = []
    for s in range(1, sensors + 1):
        for i in range(1, n + 1):
            rows.append((s, i, 100 * i, *[float(x) for x in np.round(rng.uniform(1, 46, 5), 2)]))
    return spark.createDataFrame(rows, READING_DDL), rows


def test_dense_network_matches_loop(spark):
    size, hidden = 4, 3
    rng = np.random.default_rng(3)
    w1 = rng.normal(size=hidden * 5 * size).astype(np.float32)
    b1 = rng.normal(size=hidden).astype(np.float32)
    w2 = rng.normal(size=5 * hidden).astype(np.float32)
    b2 = rng.normal(size=5).astype(np.float32)
    weights = DenseWeights.from_lists(w1, b1, w2, b2, hidden, 5, size)
    df, rows = _series(spark, n=12, sensors=1)
    got = {r.data_id: [r[f] for f in FEATURES]
           for r in forecast(df, ["sensor_id"], BatchModel(load=lambda: weights, window_size=size)).collect()}
    feats = np.array([r[3:] for r in rows], dtype=np.float32)
    for end in range(size, 13):
        win = feats[end - size:end]
        x = win.T.reshape(-1)  # feature-major: x[f * W + t]
        h = np.maximum(w1.reshape(hidden, -1) @ x + b1, 0)
        want = w2.reshape(5, hidden) @ h + b2
        assert got[end] == pytest.approx(want.astype(np.float64).tolist(), rel=1e-5, abs=1e-5)


def test_saved_model_file_round_trip(spark, scratch):
    from gaugewatch.models.arrays import saved_dense_model

    rng = np.random.default_rng(11)
    size, hidden = 3, 2
    weights = DenseWeights.from_lists(
        rng.normal(size=hidden * 5 * size), rng.normal(size=hidden), rng.normal(size=5 * hidden), rng.normal(size=5),
        hidden, 5, size,
    )
    path = f"{scratch}/dense.npz"
    weights.save(path)
    df, _ = _series(spark, n=10, sensors=1)
    a = {r.data_id: [r[f] for f in FEATURES] for r in forecast(df, ["sensor_id"], saved_dense_model(path, size)).collect()}
    b = {r.data_id: [r[f] for f in FEATURES]
         for r in forecast(df, ["sensor_id"], BatchModel(load=lambda: weights, window_size=size)).collect()}
    assert a == b and len(a) == 8
