"""Incidents and blind spots that run over the edges of blocks, against plain Python."""

import random

from gaugewatch.plans import incidents
from gaugewatch.schema import FEATURES

ALERT = "sensor_id long, ts_ms long, distance double, " + ", ".join(f"{f} double, pred_{f} double" for f in FEATURES)


def test_incidents_over_block_edges(spark, monkeypatch):
    monkeypatch.setattr(incidents, "BLOCK_MS", 5000)
    rng, rows = random.Random(1), []
    for sensor in (1, 2):
        at = -20_000
        for _ in range(400):
            at += rng.choice([0, 100, 2900, 3000, 3000, 3001, 40_000] if sensor != 2 else [3000])
            errors = [float(rng.randint(0, 60)) for _ in FEATURES]
            rows.append((sensor, at, float(rng.randint(42, 50)), *[x for e in errors for x in (e, 0.0)]))
    want = {}
    for sensor in (1, 2):
        last = None
        for r in sorted((r for r in rows if r[0] == sensor), key=lambda r: r[1]):
            if last is None or r[1] - last > 3000:
                start = r[1]
            last = r[1]
            want.setdefault((sensor, start), []).append(r)
    found = {(r.sensor_id, r.start_ms): tuple(r[2:]) for r in incidents.alert_incidents(spark.createDataFrame(rows, ALERT).repartition(5)).collect()}
    assert len([k for k in want if k[0] == 2]) == 1
    for key, group in want.items():
        high = max(r[2] for r in group)
        sums = [sum(r[3 + 2 * k] ** 2 for r in group) for k in range(5)]
        peak = min(r[1] for r in group if r[2] == high)
        assert found.pop(key) == (max(r[1] for r in group), len(group), high, peak, FEATURES[sums.index(max(sums))])
    assert not found


def test_blind_spots_add_up_over_block_edges(spark, monkeypatch):
    monkeypatch.setattr(incidents, "BLOCK_IDS", 7)
    rng = random.Random(2)
    clean = [(s, i, i * 100) for s in (1, 2) for i in range(1, 300) if rng.random() < 0.9]
    # Sensor 2 is never judged; some readings are scored twice.
    nan = float("nan")
    scores = [(s, i, d) for s, i, _ in clean for d in rng.choice([[], [], [nan], [nan, 1.0], [1.0]]) if s == 1 and not 50 < i < 120]
    judged = {(s, i) for s, i, d in scores if d == d}
    want, run = [], []
    for s, i, t in [*clean, (3, 0, 0)]:
        if run and (run[0][0] != s or (s, i) in judged):
            want.append((*run[0][:2], run[-1][1], run[0][2], run[-1][2], len(run), len([1 for r in run if r[:2] not in {x[:2] for x in scores}])))
            run = []
        if (s, i) not in judged:
            run.append((s, i, t))
    found = incidents.blind_spots(spark.createDataFrame(clean, "sensor_id long, data_id long, ts_ms long"), spark.createDataFrame(scores, "sensor_id long, data_id long, distance double"))
    found = found.collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted(want)
    assert sum(r.n_readings for r in found) + len(judged) == len(clean) and all(r.n_no_forecast + r.n_missing_value == r.n_readings for r in found)


def test_no_alerts(spark):
    assert incidents.alert_incidents(spark.createDataFrame([], ALERT)).count() == 0
