"""Drift of model errors against plain cumulative shares."""

import math
import random

import pytest

from gaugewatch import expected_sql as X
from gaugewatch import queries as Q
from gaugewatch.plans.drift import excess_errors, greatest_gaps, model_drift
from tests.compare import duck

HOUR = 3_600_000


def expected(rows):
    """``rows``: (model, hour, deployed, baseline)."""
    by_hour = {}
    for model, hour, deployed, baseline in rows:
        by_hour.setdefault((model, hour), []).append((deployed, baseline))
    out = {}
    for (model, hour), now in by_hour.items():
        before = [d - b for (m, h), rows in by_hour.items() if m == model and h < hour for d, b in rows]
        excess = [d - b for d, b in now]
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        gap = max(abs(share(excess, x) - share(before, x)) for x in {*excess, *before}) if before else None
        means = [sum(v) / len(now) for v in zip(*now)]
        out[model, hour] = (len(now), *means, len(before), gap)
    return out


def check(result, want):
    got = {(r.model_id, r.hour_ms): tuple(r)[2:] for r in result.collect()}
    assert got.keys() == want.keys()
    for k, values in want.items():
        assert got[k] == tuple(v if v is None else pytest.approx(v, abs=1e-9) for v in values), k


@pytest.fixture(scope="module")
def rows():
    """Model 1 drifts slowly, 2 has one hour only, 3 jumps between hours far apart."""
    rng = random.Random(7)
    out = [(1, h * HOUR, round(rng.gauss(10 + h / 4, 2), 1), 10.0) for h in range(5) for _ in range(60 + h)]
    out += [(2, 0, 3.0, 1.0)] * 4
    return out + [(3, 0, 1.0, 2.0)] * 3 + [(3, 900 * HOUR, 5.0, 2.0)] * 2


def test_made_up_errors(spark, rows):
    errors = spark.createDataFrame(rows, "model_id long, hour_ms long, deployed double, baseline double")
    want = expected(rows)
    assert want[3, 900 * HOUR][-1] == 1
    check(model_drift(errors), want)
    assert model_drift(errors.limit(0)).count() == 0


def test_values_spread_over_many_stretches(spark, rows):
    errors = spark.createDataFrame(rows, "model_id long, hour_ms long, deployed double, baseline double")
    counted = errors.selectExpr("model_id", "hour_ms", "deployed - baseline AS value").groupBy("model_id", "hour_ms", "value").count()
    want = expected(rows)
    hours = spark.createDataFrame([(*k, v[0], v[3]) for k, v in want.items()], "model_id long, hour_ms long, n_readings long, n_before long")
    got = {(r.model_id, r.hour_ms): r.drift for r in greatest_gaps(counted, hours, cells=15).collect()}
    assert got == {k: pytest.approx(v[-1]) for k, v in want.items() if v[-1] is not None}


def test_which_readings_count(spark):
    scores = "sensor_id long, data_id long, ts_ms long, distance double"
    deployed = spark.createDataFrame([(1, 1, HOUR + 5, 2.0), (1, 2, 9, math.nan), (1, 3, 9, 1.0), (2, 1, 9, 1.0)], scores)
    baseline = spark.createDataFrame([(1, 1, HOUR + 5, 3.0), (1, 2, 9, 1.0), (2, 1, 9, 1.0)], scores)
    sensors = spark.createDataFrame([(1, 7), (2, None)], "sensor_id long, model_id long")
    assert [tuple(r) for r in excess_errors(deployed, baseline, sensors).collect()] == [(7, HOUR, 2.0, 3.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    both = duck(X.REPLICA_SCORES, tables).merge(duck(X.SCORES, tables), on=["sensor_id", "data_id"]).merge(duck("SELECT sensor_id, model_id FROM sensors", tables), on="sensor_id")
    both = both.dropna(subset=["distance_x", "distance_y", "model_id"])
    rows = [(int(r.model_id), r.ts_ms_x // HOUR * HOUR, r.distance_x, r.distance_y) for r in both.itertuples()]
    result = {(r.model_id, r.hour_ms): r for r in Q.deployed_model_drift(spark, tables).collect()}
    want = expected(rows)
    assert result.keys() == want.keys()
    for k, (readings, deployed, baseline, before, gap) in want.items():
        r = result[k]
        assert (r.n_readings, r.n_before) == (readings, before)
        assert (r.mean_deployed, r.mean_baseline) == pytest.approx((deployed, baseline))
        # Excesses that are equal but for rounding may be told apart by one of the two.
        assert (r.drift is None) == (gap is None) and (gap is None or r.drift == pytest.approx(gap, abs=2 / min(readings, before)))
