"""Readings and forecasts that arrive in different micro-batches."""

import datetime

from gaugewatch.schema import FEATURES, RAW_READINGS_SCHEMA
from gaugewatch.streaming import jobs
from tests.test_lateness import forecast, land

MINUTE = 60_000
DAY = datetime.datetime(2026, 3, 2)


def land_readings(spark, path, times):
    rows = [(1, 1, t, t, *[2.0] * len(FEATURES), DAY) for t in times]
    spark.createDataFrame(rows, RAW_READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_pairs_across_batches_until_the_watermark_passes(spark, scratch):
    readings, forecasts = f"{scratch}/readings", f"{scratch}/forecasts"
    landings = [
        ([1 * MINUTE, 2 * MINUTE], [2 * MINUTE, 3 * MINUTE]),
        ([3 * MINUTE, 30 * MINUTE], [1 * MINUTE, 29 * MINUTE]),
        # The further stream stands at 29 minutes, so what is older than 14 comes too late.
        ([29 * MINUTE, 14 * MINUTE], [30 * MINUTE, 14 * MINUTE, 1 * MINUTE]),
    ]
    for times, targets in landings:
        land_readings(spark, readings, times)
        land(spark, forecasts, [forecast(t, 1) for t in targets])
        query = jobs.replica_join_stage(spark, readings, forecasts, f"{scratch}/out", f"{scratch}/chk")
        assert not query.lastProgress["stateOperators"]
    paired = sorted(r.ts_ms // MINUTE for r in spark.read.parquet(f"{scratch}/out").collect())
    assert paired == [1, 2, 3, 29, 30]


def test_a_sensor_gets_one_text_file_a_batch(spark, scratch):
    for t in range(8):
        land_readings(spark, f"{scratch}/in", [t])
    jobs.detect_stream(spark, f"{scratch}/in", f"{scratch}/run")
    lines = spark.read.text(f"{scratch}/run/text/clean")
    assert lines.count() == 8
    assert len(lines.inputFiles()) == 1
