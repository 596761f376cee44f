"""The detector on small inputs whose answers are worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F
from gaugewatch.operators import ensemble, scoring, windows
from gaugewatch.plans.detect import detect_anomalies
from gaugewatch.schema import FEATURES, DetectorParams
from tests.fixtures import READING_DDL, tiny

TINY_PARAMS = DetectorParams(window_size=3, horizon_ms=200)


def test_tiny_pipeline_scores(spark):
    det = detect_anomalies(tiny(spark), ["sensor_id"], TINY_PARAMS)
    scores = {r.data_id: r for r in det.scores.collect()}
    assert sorted(scores) == [5, 7, 8, 9]
    assert scores[5].pred_data_id == 3 and scores[5].distance == pytest.approx(5.0)
    assert scores[7].distance == pytest.approx(36.854066, abs=1e-6)
    assert scores[8].distance == pytest.approx(41.0, abs=1e-9) and not scores[8].is_alert
    assert scores[9].distance == pytest.approx(78.032045, abs=1e-6) and scores[9].is_alert
    assert [r.data_id for r in det.alerts.collect()] == [9]
    assert sorted(r.data_id for r in det.outliers.collect()) == [4, 10]


def test_tiny_forecasts(spark):
    det = detect_anomalies(tiny(spark), ["sensor_id"], TINY_PARAMS)
    fc = {r.data_id: r for r in det.forecasts.collect()}
    assert sorted(fc) == [3, 5, 6, 7, 8, 9]
    assert fc[3].ts_ms == 500 and [fc[3][f] for f in FEATURES] == [2, 3, 4, 5, 6]
    assert fc[5].temperature == pytest.approx(10 / 3, rel=1e-6)


def test_tiny_stride_two(spark):
    det = detect_anomalies(tiny(spark), ["sensor_id"], DetectorParams(window_size=3, horizon_ms=200, stride=2))
    assert sorted(r.data_id for r in det.forecasts.collect()) == [5, 7, 9]
    assert sorted(r.data_id for r in det.scores.collect()) == [7, 9]


def test_nan_pressure_is_clean_and_never_alerts(spark):
    rows = [(1, i, 100 * i, 1.0, 1.0, 1.0, 1.0, float("nan") if i == 5 else 1.0) for i in range(1, 9)]
    det = detect_anomalies(spark.createDataFrame(rows, READING_DDL), ["sensor_id"],
                           DetectorParams(window_size=2, horizon_ms=200))
    assert det.outliers.count() == 0
    nan_scores = [r for r in det.scores.collect() if math.isnan(r.distance)]
    assert nan_scores and not any(r.is_alert for r in nan_scores)


def _brute_windows(rows, size):
    out = {}
    by_key = {}
    for key, data_id in rows:
        by_key.setdefault(key, []).append(data_id)
    for key, ids in by_key.items():
        ids = sorted(ids)
        for i, d in enumerate(ids):
            out[(key, d)] = (i + 1, ids[max(0, i + 1 - size): i + 1])
    return out


@pytest.mark.parametrize(
    "block_ids,group_blocks,chunk_rows", [(3, 2, 4), (7, 3, 5), (1000, 4096, 2), (2, 100, 100), (1, 5, 3)]
)
def test_chunked_windows_match_brute_force(spark, block_ids, group_blocks, chunk_rows):
    # Gaps in data_id stand for outliers and lost samples; one sensor is much longer.
    rows = [(1, i) for i in range(1, 60) if i % 7 != 3] + [(2, i) for i in (5, 9, 10, 30)] + [(3, 1)]
    df = spark.createDataFrame(rows, "sensor_id bigint, data_id bigint")
    numbered = windows.number_series(df, ["sensor_id"], block_ids=block_ids, group_blocks=group_blocks)
    got = windows.count_windows(numbered, ["sensor_id"], size=3, numbered=True, chunk_rows=chunk_rows)
    got = {(r.sensor_id, r.data_id): (r.n, list(r.data_ids)) for r in got.collect()}
    want = _brute_windows(rows, 3)
    assert got == {k: (n, ids) for k, (n, ids) in want.items()}


QUORUM_DDL = ("sensor_id bigint, model_id bigint, replica int, data_id bigint, ts_ms bigint, "
              + ", ".join(f"{f} double" for f in FEATURES) + ", emitted_ts timestamp")


def _replica_rows(values, ts=1050):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    return [(1, 505, i % 3, 10 + i, ts, *[float(v)] * 5, t0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]


@pytest.mark.parametrize("values,expected", [([1, 2, 6], 3.0), ([1, 2], None), ([1, 2, 6, 100], 3.0)])
def test_quorum(spark, values, expected):
    df = spark.createDataFrame(_replica_rows(values), QUORUM_DDL)
    mean = ensemble.ensemble_mean(ensemble.ensemble_quorum(df, ["sensor_id"], 3), ["sensor_id"], 3).collect()
    if expected is None:
        assert mean == []
    else:
        assert len(mean) == 1 and mean[0].temperature == expected and mean[0].ts_ms == 1050


def test_quorum_ignores_failed_calls(spark):
    rows = _replica_rows([1, 2, 6])
    rows.append((1, 505, 0, 99, 1050, *[None] * 5, rows[0][-1]))
    df = spark.createDataFrame(rows, QUORUM_DDL)
    missed = ensemble.missed_quorum_buckets(df, ["sensor_id"], 3).collect()
    assert missed == []
    two = spark.createDataFrame(_replica_rows([1, 2]) + [rows[-1]], QUORUM_DDL)
    m = ensemble.missed_quorum_buckets(two, ["sensor_id"], 3).collect()
    assert [(r.n_usable, r.n_failed) for r in m] == [(2, 1)]


def test_join_needs_equal_time_and_pairs_duplicates(spark):
    readings = spark.createDataFrame(
        [(1, 1, 1010, *[1.0] * 5), (1, 2, 2000, *[1.0] * 5), (1, 3, 2000, *[2.0] * 5)], READING_DDL
    )
    preds = spark.createDataFrame(
        [(1, 7, 1020, *[1.0] * 5), (1, 8, 2000, *[1.0] * 5), (1, 9, 2000, *[3.0] * 5)], READING_DDL
    )
    s = scoring.score(readings, preds, ["sensor_id"]).collect()
    assert len(s) == 4 and all(r.ts_ms == 2000 for r in s)


def test_replicas_are_copies(spark):
    df = tiny(spark).filter(F.col("data_id") <= 3)
    reps = ensemble.replicate(df, 3)
    assert reps.count() == 9
    assert sorted({r.replica for r in reps.collect()}) == [0, 1, 2]


def test_vector_helpers_agree_with_columns(spark):
    from gaugewatch.functions.vectors import feature_vector, unpack_prediction, vector_distance
    from gaugewatch.schema import PRED_FEATURES

    row = (1.0, 2.0, 3.0, 4.0, 5.0, 2.0, 2.0, 5.0, 4.0, 1.0)
    df = spark.createDataFrame([row], ", ".join(f"{c} double" for c in (*FEATURES, *PRED_FEATURES)))
    out = df.select(
        vector_distance(feature_vector(), feature_vector("pred_")).alias("v"), scoring.distance().alias("c"),
        *unpack_prediction(feature_vector()),
    ).first()
    assert out.v == out.c == pytest.approx((1 + 0 + 4 + 0 + 16) ** 0.5)
    assert [out[f] for f in FEATURES] == [1.0, 2.0, 3.0, 4.0, 5.0]
