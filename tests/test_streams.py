"""Streaming jobs give the batch answer, also when the input lands in pieces and
the job is stopped and started again between them."""

import datetime as dt

from pyspark.sql import functions as F

from gaugewatch.models.arrays import ramp_batch
from gaugewatch.operators import windows
from gaugewatch.plans.detect import detect_anomalies
from gaugewatch.schema import RAW_READINGS_SCHEMA, DetectorParams
from gaugewatch.sinks import text
from gaugewatch.streaming import jobs
from tests.fixtures import TINY, tiny

PARAMS = DetectorParams(window_size=3, horizon_ms=200)
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _raw_rows(rows):
    return [(1, 101, r[0], r[1], *[float(x) for x in r[2:]], T0 + dt.timedelta(milliseconds=r[1] + 50)) for r in rows]


def _land(spark, folder, rows, part):
    spark.createDataFrame(_raw_rows(rows), RAW_READINGS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/part={part}"
    )


def _source_glob(folder):
    return f"{folder}/part=*/*.parquet"


def test_stream_windows_restart_equals_batch(spark, scratch):
    src, out, chk = f"{scratch}/src", f"{scratch}/out", f"{scratch}/chk"
    for part, (lo, hi) in enumerate([(0, 2), (2, 6), (6, 10)]):
        _land(spark, src, TINY[lo:hi], part)
        jobs.windows_stream(spark, _source_glob(src), out, chk, "windows", params=PARAMS)
    got = {(r.n, r.data_id, tuple(r.data_ids)) for r in spark.read.parquet(out).collect()}
    clean = tiny(spark).filter(F.col("pressure") <= 42)
    want = {(r.n, r.data_id, tuple(r.data_ids)) for r in windows.count_windows(clean, ["sensor_id"], 3).collect()}
    assert got == want


def test_stream_detector_restart_equals_batch(spark, scratch):
    src, base = f"{scratch}/src", f"{scratch}/run"
    for part, (lo, hi) in enumerate([(0, 2), (2, 6), (6, 10)]):
        _land(spark, src, TINY[lo:hi], part)
        jobs.detect_stream(spark, _source_glob(src), base, params=PARAMS)
    got = {(r.data_id, r.pred_data_id, round(r.distance, 6)) for r in spark.read.parquet(f"{base}/scores").collect()}
    want = {(r.data_id, r.pred_data_id, round(r.distance, 6))
            for r in detect_anomalies(tiny(spark), ["sensor_id"], PARAMS).scores.collect()}
    assert got == want


def test_stream_detector_publishes_each_line_once(spark, scratch):
    src, base = f"{scratch}/src", f"{scratch}/run"
    for part, (lo, hi) in enumerate([(0, 2), (2, 6), (6, 10)]):
        _land(spark, src, TINY[lo:hi], part)
        jobs.detect_stream(spark, _source_glob(src), base, params=PARAMS)
        assert text.read_lines(spark, f"{base}/text/clean").count() == sum(r[6] <= 42 for r in TINY[:hi])
        text.read_alert_lines(spark, f"{base}/text/alerts").collect()
    jobs.detect_stream(spark, _source_glob(src), base, params=PARAMS)
    batch = detect_anomalies(tiny(spark), ["sensor_id"], PARAMS)
    want = {
        "clean": text.reading_lines(batch.clean),
        "outliers": text.reading_lines(batch.outliers),
        "predictions": text.reading_lines(batch.forecasts),
        "scores": text.score_lines(batch.scores),
        "alerts": text.alert_records(batch.alerts),
    }
    for name, lines in want.items():
        got = [r.line for r in text.read_lines(spark, f"{base}/text/{name}").collect()]
        assert got and sorted(got) == sorted(part for r in lines.collect() for part in r.line.split("\n")), name


def test_stream_split_is_exactly_once(spark, scratch):
    src, out, chk = f"{scratch}/src", f"{scratch}/out", f"{scratch}/chk"
    _land(spark, src, TINY[:5], 0)
    jobs.split_stream(spark, _source_glob(src), out, chk)
    jobs.split_stream(spark, _source_glob(src), out, chk)
    _land(spark, src, TINY[5:], 1)
    jobs.split_stream(spark, _source_glob(src), out, chk)
    df = spark.read.parquet(out)
    assert df.count() == 10
    assert sorted(r.data_id for r in df.filter("is_outlier = 'true'").collect()) == [4, 10]


def test_stream_ensemble_emits_on_quorum(spark, scratch):
    from tests.test_pipeline_edges import QUORUM_DDL, _replica_rows

    src, out, chk = f"{scratch}/src", f"{scratch}/out", f"{scratch}/chk"
    spark.createDataFrame(_replica_rows([1, 2, 6, 100]), QUORUM_DDL).write.parquet(f"{src}/part=0")
    spark.createDataFrame(_replica_rows([5, 5], ts=2050), QUORUM_DDL).write.parquet(f"{src}/part=1")
    jobs.replica_ensemble_stage(spark, _source_glob(src), out, chk)
    rows = spark.read.parquet(out).collect()
    assert [(r.bucket_start_ms, r.temperature) for r in rows] == [(1000, 3.0)]


def test_buckets_of_a_sensor_share_one_state(spark, scratch):
    from tests.test_lateness import forecast, land

    for replicas in ((0, 1), (2, 3)):
        rows = [forecast(100 * b, r, r) | {"temperature": float(b + r)} for b in range(300) for r in replicas]
        land(spark, f"{scratch}/in", rows)
    query = jobs.replica_ensemble_stage(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk", max_files=1)
    got = {r.bucket_start_ms: r.temperature for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {100 * b: b + 1.0 for b in range(300)}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
