"""Late replica forecasts over several micro-batches, and after a restart."""

import datetime
import math

from gaugewatch.queries import stream_lateness
from gaugewatch.schema import FEATURES, REPLICA_FORECASTS_SCHEMA
from gaugewatch.streaming import jobs

DAY = datetime.datetime(2026, 3, 2)


def forecast(ts_ms, emitted_ms, replica=0, sensor=1):
    row = {"sensor_id": sensor, "model_id": 1, "replica": replica, "data_id": 1, "ts_ms": ts_ms}
    return {**row, **dict.fromkeys(FEATURES, 1.0), "emitted_ts": DAY + datetime.timedelta(milliseconds=emitted_ms)}


def land(spark, path, rows):
    values = [tuple(r[c] for c in REPLICA_FORECASTS_SCHEMA.names) for r in rows]
    spark.createDataFrame(values, REPLICA_FORECASTS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_replica_ensemble_survives_late_forecasts(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    for rows in ([forecast(0, 1)], [forecast(10**9, 2)], [forecast(10**9 + 10, 3)], [forecast(0, 4, 1), forecast(0, 5, 2)]):
        land(spark, source, rows)
    jobs.replica_ensemble_stage(spark, source, f"{out}/averaged", f"{out}/_chk", max_files=1)
    assert spark.read.parquet(f"{out}/averaged").count() == 0


def test_no_sensor_is_held_to_the_progress_of_others(spark, scratch):
    hours = [0, 5, 10]
    rows = [forecast(h * 3_600_000, h * 3_600_000 + r, r, sensor) for sensor in range(40) for h in hours for r in range(3)]
    rows = spark.createDataFrame([tuple(r[c] for c in REPLICA_FORECASTS_SCHEMA.names) for r in rows], REPLICA_FORECASTS_SCHEMA)
    rows.coalesce(1).toPandas().to_parquet(f"{scratch}/replica_forecasts.parquet", coerce_timestamps="us")
    assert stream_lateness(spark, scratch).count() == 40 * len(hours)
