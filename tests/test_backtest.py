"""Backtested models against a plain loop over the same readings."""

import math

import numpy as np
import pytest

from gaugewatch import queries as Q
from gaugewatch.plans.backtest import backtest_models
from gaugewatch.schema import FEATURES, MODELS_SCHEMA
from gaugewatch.sources.readings import read_models
from tests.fixtures import READING_DDL
from tests.test_model_jobs import _last, _mean, _ramp

PLAIN = {"window_mean": _mean, "last_value": _last, "ramp": _ramp}


def _dense(m):
    """The stored network with every sum taken in double and rounded once."""
    w1, w2 = np.array(m.w1).reshape(m.hidden, -1), np.array(m.w2).reshape(5, m.hidden)

    def run(w):
        hidden = np.maximum((w1 @ w.reshape(-1).astype(np.float64) + m.b1).astype(np.float32), 0)
        return (w2 @ hidden.astype(np.float64) + m.b2).astype(np.float32)

    return run


def expected(readings, models, assigned):
    """``readings`` per sensor in order: (data_id, ts_ms, five features)."""
    out = {}
    for sensor, rows in readings.items():
        at = {}
        for r in rows:
            at.setdefault(r[1], []).append(np.array(r[2:], dtype=np.float64))
        trials = []
        for i, r in enumerate(rows):
            for target in at.get(r[1] + 3000, []):
                trial = []
                for m in models:
                    size = m.window_size
                    w = np.array([x[2:] for x in rows[max(0, i + 1 - size) : i + 1]], dtype=np.float32).T
                    run = _dense(m) if m.kind == "dense" else PLAIN[m.kind]
                    trial.append(np.sqrt(((run(w) - target) ** 2).sum()) if i + 1 >= size else math.nan)
                trials.append(trial)
        d = np.array(trials).reshape(-1, len(models))
        common = d[~np.isnan(d).any(axis=1)]
        ranks = {models[j].model_id: k + 1 for k, j in enumerate(np.argsort(common.mean(axis=0), kind="stable"))} if len(common) else {}
        for j, m in enumerate(models):
            stats = (common[:, j].mean(), (common[:, j] > 41).mean()) if len(common) else (None, None)
            out[sensor, m.model_id] = (
                (~np.isnan(d[:, j])).sum(), len(common), *stats, ranks.get(m.model_id), assigned.get(sensor) == m.model_id
            )
    return out


def check(result, want):
    got = {(r.sensor_id, r.model_id): tuple(r)[2:] for r in result.collect()}
    assert got.keys() == want.keys()
    for k, (usable, common, mean, rate, rank, assigned) in want.items():
        assert (got[k][0], got[k][1], got[k][4], got[k][5]) == (usable, common, rank, assigned), k
        assert got[k][2] == (None if mean is None else pytest.approx(mean, rel=1e-6))
        assert got[k][3] == (None if rate is None else pytest.approx(rate))


def test_hand_made_sensors(spark):
    rng = np.random.default_rng(3)

    def series(count, step=100):
        return [(i + 1, i * step, *map(float, rng.integers(0, 60, 5))) for i in range(count)]

    readings = {1: series(90), 2: series(31), 3: series(5000), 4: series(40)}
    readings[1][45] = (46, 4500, 1.0, math.nan, 1.0, 1.0, 1.0)
    readings[4][39] = (40, 3800, 1.0, 2.0, 3.0, 4.0, 5.0)  # two readings of one time: two trials

    def model(model_id, kind, size):
        row = dict.fromkeys(MODELS_SCHEMA.names) | {
            "model_id": model_id, "model_name": kind, "version": 1, "backend": "JEP", "kind": kind, "n_features": 5,
            "window_size": size, "horizon_ms": 3000,
        }
        return tuple(row.values())

    # 7 and 8 forecast alike; 9 has no weights and is left out.
    models = spark.createDataFrame(
        [model(8, "ramp", 7), model(7, "ramp", 7), model(3, "window_mean", 20), model(5, "last_value", 1), model(9, "dense", 5)],
        MODELS_SCHEMA,
    )
    clean = spark.createDataFrame([(s, *r) for s, rows in readings.items() for r in rows], READING_DDL)
    sensors = spark.createDataFrame([(1, 5), (1, 5), (2, None), (3, 9)], "sensor_id long, model_id long")
    plain = sorted((m for m in models.collect() if m.kind != "dense"), key=lambda m: m.model_id)
    check(backtest_models(clean, sensors, models), expected(readings, plain, {1: 5}))
    assert backtest_models(clean.limit(0), sensors, models).count() == 0
    assert backtest_models(clean, sensors, models.filter("kind = 'dense'")).count() == 0


def test_stored_models(spark, data_root):
    tables = f"{data_root}/sf0.001"
    models = sorted(read_models(spark, f"{tables}/forecast_models.parquet").collect(), key=lambda m: m.model_id)
    readings = {}
    for r in Q._clean(spark, tables).orderBy("sensor_id", "data_id").collect():
        readings.setdefault(r.sensor_id, []).append((r.data_id, r.ts_ms, *[r[f] for f in FEATURES]))
    assigned = {r.sensor_id: r.model_id for r in spark.read.parquet(f"{tables}/sensors.parquet").collect()}
    check(Q.backtest_models(spark, tables), expected(readings, models, assigned))
