"""Plan shape of the detector: native, parallel, pruned."""

from gaugewatch import queries as Q
from gaugewatch.plans.detect import detect_anomalies, ensemble_forecast
from gaugewatch.sources.readings import ingest_readings, read_sensor_readings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_detector_runs_numpy_per_chunk_and_no_single_partition(spark, data_root):
    raw = read_sensor_readings(spark, f"{data_root}/sf0.01/sensor_readings.parquet")
    plan = _plan(detect_anomalies(ingest_readings(raw)).scores)
    assert "FlatMapGroupsInPandas" in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_neighbours_of_a_series_are_shuffled_together_and_models_read_float32(spark, data_root):
    raw = read_sensor_readings(spark, f"{data_root}/sf0.001/sensor_readings.parquet")
    plan = _plan(detect_anomalies(ingest_readings(raw)).forecasts)
    keys = [line.split("hashpartitioning(", 1)[1].split(")")[0] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert keys and not any("data_id" in k or "ts_ms" in k for k in keys)
    assert "as float) AS pressure" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(Q.rejected_readings(spark, f"{data_root}/sf0.01").select("sensor_id", "reason"))
    assert "ReadSchema: struct<sensor_id:bigint,data_id:bigint,ts_ms:bigint>" in plan
    plan = _plan(Q.tumbling_buckets(spark, f"{data_root}/sf0.01").filter("replica = 1").select("sensor_id", "bucket_start_ms"))
    assert "PushedFilters: [IsNotNull(replica), EqualTo(replica,1)]" in plan


def test_batch_models_use_grouped_pandas_not_row_udfs(spark, data_root):
    plan = _plan(Q.forecast_python_model(spark, f"{data_root}/sf0.001"))
    assert "FlatMapGroupsInPandas" in plan and "BatchEvalPython" not in plan
