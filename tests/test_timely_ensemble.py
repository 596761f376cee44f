"""Forecasts averaged in the order of their emission, against a plain loop, under several cuts of the stream."""

import math
import random

import numpy as np
import pytest

from gaugewatch import queries as Q
from gaugewatch.schema import FEATURES
from gaugewatch.streaming.timely import TimelyEnsemble
from tests.test_lateness import forecast, land


def expected(rows):
    """(sensor, bucket) -> what the bucket's first three timely forecasts give."""
    rows = [r for r in rows if all(r[f] is not None for f in FEATURES)]
    nan_high = lambda v: (math.isnan(v), 0.0 if math.isnan(v) else v)
    rows.sort(key=lambda r: (r["emitted_ts"], r["ts_ms"], r["data_id"], r["replica"], [nan_high(r[f]) for f in FEATURES]))
    marks, waiting, buckets = {}, {}, {}
    for r in rows:
        sensor, start = r["sensor_id"], r["ts_ms"] // 100 * 100
        seen = waiting.setdefault(sensor, [])
        if seen and seen[0]["emitted_ts"] < r["emitted_ts"]:
            marks[sensor] = max([marks.get(sensor, -math.inf), *[s["ts_ms"] for s in seen]])
            seen.clear()
        seen.append(r)
        if marks.get(sensor, -math.inf) < start + 299:
            buckets.setdefault((sensor, start), []).append(r)
    out = {}
    for key, members in buckets.items():
        if len(members) >= 3:
            third = members[2]
            means = np.mean([[m[f] for f in FEATURES] for m in members[:3]], axis=0)
            out[key] = (third["data_id"], third["ts_ms"], third["emitted_ts"], means)
    return out


def check(result, want):
    got = {(r.sensor_id, r.bucket_start_ms): r for r in result.collect()}
    assert got.keys() == want.keys()
    for k, (data_id, ts_ms, emitted, means) in want.items():
        assert (got[k].data_id, got[k].ts_ms, got[k].emitted_ts) == (data_id, ts_ms, emitted), k
        np.testing.assert_allclose([got[k][f] for f in FEATURES], means, rtol=1e-12)


@pytest.fixture(scope="module")
def rows():
    """Two sensors with ties in emission, late forecasts, repeats, NaN and failed calls, made up for the test."""
    rng = random.Random(5)
    out = []
    for i in range(400):
        emitted = i // 3 * 40_000  # up to three forecasts at one instant, over several blocks of emission time
        lag = rng.choice([0, 0, 0, 100, 250, 300, 900])
        row = forecast(1_000 + i * 12 - lag, emitted, rng.randrange(3), rng.choice([1, 1, 2])) | {"data_id": i}
        row["moisture"] = rng.choice([1.0, 2.5, 4.0, 4.0, math.nan, None]) if i % 5 == 0 else float(i)
        out.append(row)
    return out + [dict(r) for r in out[100:103]]


@pytest.mark.parametrize("cuts", [[], [200], [50, 101, 260, 261]])
def test_result_does_not_depend_on_cuts(spark, scratch, rows, cuts):
    ordered = sorted(rows, key=lambda r: r["emitted_ts"])  # 50, 101, 200 and 260 lie between equal times
    job = TimelyEnsemble(f"{scratch}/out")
    for start, stop in zip([0, *cuts], [*cuts, None]):
        land(spark, f"{scratch}/in", ordered[start:stop])
        job.run(spark, f"{scratch}/in")  # resumes from its checkpoint
    want = expected(rows)
    assert len(want) > 10
    check(job.averaged(spark), want)


def test_repeated_batch_changes_nothing(spark, scratch, rows):
    job = TimelyEnsemble(f"{scratch}/out")
    land(spark, f"{scratch}/in", rows)
    batch = spark.read.parquet(f"{scratch}/in").dropna(subset=list(FEATURES)).union(spark.read.parquet(f"{scratch}/in").where("isnan(moisture)"))
    for batch_id, part in ((0, "emitted_ts < '2026-03-02 00:40'"), (1, "emitted_ts >= '2026-03-02 00:40'"), (1, "emitted_ts >= '2026-03-02 00:40'")):
        job.step(batch.where(part), batch_id)
    check(job.averaged(spark), expected(rows))


def test_stored_forecasts(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = [r.asDict() for r in spark.read.parquet(f"{tables}/replica_forecasts.parquet").collect()]
    check(Q.stream_ensemble_by_emission(spark, tables), expected(rows))
