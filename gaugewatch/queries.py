"""The detector's jobs over a folder of tables, one function per job.

Each function takes a Spark session and the folder that holds the tables
(``sensor_readings.parquet``, ``replica_forecasts.parquet``, ``sensors.parquet``,
``sites.parquet``, ``forecast_models.parquet``, ``reading_lines.parquet``,
``events.parquet``) and returns a DataFrame.  Jobs that write outputs write them
to a new folder under ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.functions.formats import alert_header, alert_line, reading_line, score_line
from gaugewatch.models import training
from gaugewatch.models.arrays import BatchModel, last_value_batch, mean_of, ramp_batch, window_mean_batch
from gaugewatch.models.registry import find_model
from gaugewatch.operators import ensemble as ens
from gaugewatch.operators import filters, scoring, windows
from gaugewatch.operators.forecast import forecast as run_forecast
from gaugewatch.plans import audit, backtest
from gaugewatch.plans import detect as det
from gaugewatch.plans import drift
from gaugewatch.plans import incidents
from gaugewatch.plans import incremental
from gaugewatch.plans import limits
from gaugewatch.schema import DEFAULTS, FEATURES, MODELS_SCHEMA, PRED_FEATURES, DetectorParams
from gaugewatch.session import run_dir
from gaugewatch.sinks import text
from gaugewatch.sources import legacy
from gaugewatch.sources import readings as src
from gaugewatch.streaming import jobs as streams
from gaugewatch.streaming.timely import TimelyEnsemble

KEYS = ["sensor_id"]
# Replica count of the ensemble jobs.
REPLICAS = 3
# Stride of the strided-window job.
STRIDE = 3
# Landings in which the ensemble by emission takes its forecasts.
LANDINGS = 3
# Sensors whose id is divisible by this only test a trained network.
TEST_SENSORS = 5
TRAINED_SCHEMA = (
    "hidden int, w1 array<float>, b1 array<float>, w2 array<float>, b2 array<float>, n_train long, n_test long, "
    "train_rmse double, test_rmse double, base_train_rmse double, base_test_rmse double"
)
# Batches of the incremental detector job.
INCREMENTAL_RUNS = 3


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stream_path(tables_dir: str, name: str) -> str:
    """A stream source watches a folder or a glob; this glob matches exactly the table's file."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return src.read_sensor_readings(spark, _path(d, "sensor_readings"))


def _readings(spark: SparkSession, d: str) -> DataFrame:
    return src.ingest_readings(_raw(spark, d))


def _staged(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Rows computed once, written to the shared folder and read back.

    As Parquet they take a fraction of a checkpoint's size, and each branch reads only
    the columns it needs.
    """
    path = run_dir(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _staged_readings(spark: SparkSession, d: str) -> DataFrame:
    """Ingested readings, staged for jobs that branch (windows, join, outliers), with the columns that those use."""
    return _staged(spark, _readings(spark, d).select(*KEYS, "data_id", "ts_ms", *FEATURES), "staged_readings")


def _clean(spark: SparkSession, d: str) -> DataFrame:
    return filters.clean_readings(_staged_readings(spark, d))


def _replica_forecasts(spark: SparkSession, d: str) -> DataFrame:
    return src.read_replica_forecasts(spark, _path(d, "replica_forecasts"))


def _models(spark: SparkSession, d: str) -> DataFrame:
    return src.read_models(spark, _path(d, "forecast_models"))


def _sensors(spark: SparkSession, d: str) -> DataFrame:
    return src.read_sensors(spark, _path(d, "sensors"))


def _forecast_cols(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(*KEYS, "data_id", "ts_ms", *FEATURES, *extra)


# Ingest and split ------------------------------------------------------------


def ingest_readings(spark: SparkSession, d: str) -> DataFrame:
    """Read raw readings with their declared schema, quarantine rows without id or time,
    keep the latest copy of each reading and write the readings table."""
    out = run_dir(spark, "ingest_readings")
    raw = _raw(spark, d)
    src.rejected_readings(raw).write.mode("overwrite").parquet(f"{out}/rejected")
    src.ingest_readings(raw).write.mode("overwrite").parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def to_readings(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows shaped into readings; rows without id or time are left out, repeats kept."""
    return src.to_readings(_raw(spark, d), KEYS)


def rejected_readings(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows that cannot be readings, with the reason."""
    return src.rejected_readings(_raw(spark, d))


def clean_readings(spark: SparkSession, d: str) -> DataFrame:
    """Readings (repeats kept) whose pressure is not above the outlier threshold."""
    return filters.clean_readings(src.to_readings(_raw(spark, d), KEYS))


def outlier_readings(spark: SparkSession, d: str) -> DataFrame:
    """Readings (repeats kept) whose pressure is above the outlier threshold."""
    return filters.outlier_readings(src.to_readings(_raw(spark, d), KEYS))


# Windows and tensors ----------------------------------------------------------


def count_windows(spark: SparkSession, d: str) -> DataFrame:
    """For every clean reading, the data_ids of its sensor's last 100 clean readings."""
    return windows.count_windows(_clean(spark, d), KEYS, DEFAULTS.window_size)


def full_windows(spark: SparkSession, d: str) -> DataFrame:
    """Count windows that hold a full 100 clean readings."""
    return windows.full_windows(count_windows(spark, d), DEFAULTS.window_size)


def strided_windows(spark: SparkSession, d: str) -> DataFrame:
    """Full windows on every third clean reading, counted from the first."""
    return windows.strided_windows(count_windows(spark, d), DEFAULTS.window_size, STRIDE)


# Forecasts ---------------------------------------------------------------------


def forecast_readings(spark: SparkSession, d: str) -> DataFrame:
    """Forecast each sensor 3 s ahead with the window-mean model, one per bucket, and write the forecasts."""
    out = run_dir(spark, "forecast_readings")
    fc = det.ensemble_forecast(_clean(spark, d), KEYS, params=DEFAULTS)
    _forecast_cols(fc).write.mode("overwrite").parquet(f"{out}/forecast_table")
    written = spark.read.parquet(f"{out}/forecast_table")
    text.write_lines(text.reading_lines(written), f"{out}/predictions", gathered=True)
    return written


def forecast_saved_model(spark: SparkSession, d: str) -> DataFrame:
    """Every full window through the stored dense network DNN version 1."""
    m = find_model(_models(spark, d), "DNN", 1, "serving_default")
    fc = run_forecast(_clean(spark, d), KEYS, m.batch_model(), horizon_ms=m.horizon_ms)
    return _forecast_cols(fc)


def forecast_python_model(spark: SparkSession, d: str) -> DataFrame:
    """Full windows through a user's NumPy batch function; here the ramp model."""
    model = BatchModel(load=lambda: ramp_batch, window_size=DEFAULTS.window_size)
    return _forecast_cols(run_forecast(_clean(spark, d), KEYS, model))


def forecast_versioned_model(spark: SparkSession, d: str) -> DataFrame:
    """Full windows through the model chosen by name, version and signature."""
    m = find_model(_models(spark, d), "DNN", 2, "predict_v2")
    fc = run_forecast(_clean(spark, d), KEYS, m.batch_model(), horizon_ms=m.horizon_ms)
    return _forecast_cols(fc.withColumn("model_id", F.lit(m.model_id).cast("long")), "model_id")


def ensemble_model_list(spark: SparkSession, d: str) -> DataFrame:
    """Window mean, last value and ramp run as three replicas and averaged per window."""
    model = BatchModel(
        load=lambda: mean_of(window_mean_batch, last_value_batch, ramp_batch), window_size=DEFAULTS.window_size
    )
    return _forecast_cols(run_forecast(_clean(spark, d), KEYS, model))


def replicate(spark: SparkSession, d: str) -> DataFrame:
    """Every clean reading copied to replicas 0..2."""
    return ens.replicate(_clean(spark, d).select(*KEYS, "data_id", "ts_ms", *FEATURES), REPLICAS)


def replicated_ensemble_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Three replicas of the window-mean model, each with its own windows, averaged per forecast."""
    params = DetectorParams(replicas=REPLICAS)
    return _forecast_cols(det.ensemble_forecast(_clean(spark, d), KEYS, params=params, one_per_bucket=False))


# Replica forecasts ---------------------------------------------------------------


def tumbling_buckets(spark: SparkSession, d: str) -> DataFrame:
    """Each replica forecast with the start of its 100 ms bucket."""
    return ens.tumbling_buckets(_replica_forecasts(spark, d))


def ensemble_quorum(spark: SparkSession, d: str) -> DataFrame:
    """The first three usable replica forecasts of each sensor bucket that has three."""
    return ens.ensemble_quorum(_replica_forecasts(spark, d), KEYS, REPLICAS)


def ensemble_mean(spark: SparkSession, d: str) -> DataFrame:
    """The quorum of each sensor bucket averaged into one forecast."""
    return ens.ensemble_mean(ensemble_quorum(spark, d), KEYS, REPLICAS)


def missed_quorum_buckets(spark: SparkSession, d: str) -> DataFrame:
    """Sensor buckets with too few usable replica forecasts to average."""
    return ens.missed_quorum_buckets(_replica_forecasts(spark, d), KEYS, REPLICAS)


def join_forecasts(spark: SparkSession, d: str) -> DataFrame:
    """Clean readings joined to replica forecasts on sensor and exactly equal time."""
    rf = _replica_forecasts(spark, d)
    return scoring.join_forecasts(_clean(spark, d), rf, KEYS, extra=["replica", "emitted_ts"]).select(
        *KEYS, "data_id", "ts_ms", *FEATURES, "pred_data_id", "replica", *PRED_FEATURES, "emitted_ts"
    )


def distance_score(spark: SparkSession, d: str) -> DataFrame:
    """Every reading paired with the replica forecasts for its time, and their distance."""
    rf = _replica_forecasts(spark, d)
    return scoring.join_forecasts(_readings(spark, d), rf, KEYS, extra=["replica"]).withColumn(
        "distance", scoring.distance()
    )


# Scores and the whole detector ------------------------------------------------------


def alerts(spark: SparkSession, d: str) -> DataFrame:
    """Scores whose distance is above the alert threshold."""
    return det.detect_anomalies(_staged_readings(spark, d), KEYS).alerts


def alert_incidents(spark: SparkSession, d: str) -> DataFrame:
    """Alerts of a sensor that follow each other closely, as one incident each: how long, how bad and by which feature."""
    return incidents.alert_incidents(det.detect_anomalies(_staged_readings(spark, d), KEYS).alerts, KEYS)


def calibrate_alert_limits(spark: SparkSession, d: str) -> DataFrame:
    """For each sensor the distance above which to alert, learned from its earlier scores and tried on the later ones."""
    scores = det.detect_anomalies(_staged_readings(spark, d), KEYS).scores.select(*limits.SCORE_COLUMNS)
    rows = limits.calibration_rows(_staged(spark, scores, "staged_scores"))
    return limits.alert_limits(_staged(spark, rows, "calibration_rows"))


def deployed_model_drift(spark: SparkSession, d: str) -> DataFrame:
    """Hour by hour, whether each deployed model still beats the window mean and whether its errors have changed."""
    readings = _staged_readings(spark, d)
    deployed = scoring.score(filters.clean_readings(readings), ensemble_mean(spark, d), KEYS)
    errors = drift.excess_errors(deployed, det.detect_anomalies(readings, KEYS).scores, _sensors(spark, d))
    return drift.model_drift(_staged(spark, errors, "excess_errors"))


def detector_blind_spots(spark: SparkSession, d: str) -> DataFrame:
    """Stretches of clean readings that got no score or only NaN, where the detector could not have raised an alert."""
    result = det.detect_anomalies(_staged_readings(spark, d), KEYS)
    return incidents.blind_spots(result.clean, result.scores, KEYS)


def unscored_forecasts(spark: SparkSession, d: str) -> DataFrame:
    """Forecasts that found no clean reading at their target, and why."""
    readings = _staged_readings(spark, d)
    result = det.detect_anomalies(readings, KEYS)
    return scoring.unscored_forecasts(result.forecasts, result.clean, result.outliers, KEYS)


def backtest_models(spark: SparkSession, d: str) -> DataFrame:
    """Every registered model tried on every sensor's stored readings, ranked per sensor by how far it misses."""
    return backtest.backtest_models(_clean(spark, d), _sensors(spark, d), _models(spark, d))


def train_forecast_model(spark: SparkSession, d: str) -> DataFrame:
    """A dense network learned from all sensors' readings, stored as a registry table that the detector can load."""
    base = run_dir(spark, "train_forecast_model")
    size = DEFAULTS.window_size
    training.example_chunks(_clean(spark, d), size, DEFAULTS.horizon_ms, TEST_SENSORS).write.parquet(f"{base}/examples")
    trained = training.train_dense(spark.read.parquet(f"{base}/examples"), size)
    if trained is None:
        return spark.createDataFrame([], TRAINED_SCHEMA)
    row = training.registry_row(trained.weights, 1, "trained_dense", 1, datetime.now(timezone.utc))
    spark.createDataFrame([row], MODELS_SCHEMA).write.parquet(f"{base}/forecast_models")
    return spark.createDataFrame([trained.summary()], TRAINED_SCHEMA)


# Line formats and text outputs -------------------------------------------------------


def format_reading(spark: SparkSession, d: str) -> DataFrame:
    """Each reading as the project's reading line."""
    return _readings(spark, d).select(*KEYS, "data_id", reading_line().alias("line"))


def format_score(spark: SparkSession, d: str) -> DataFrame:
    """Each score as the project's score line."""
    s = det.detect_anomalies(_staged_readings(spark, d), KEYS).scores
    return s.select(*KEYS, "data_id", "pred_data_id", score_line().alias("line"))


def format_alert(spark: SparkSession, d: str) -> DataFrame:
    """Each alert as the warning header and the compact alert line."""
    a = det.detect_anomalies(_staged_readings(spark, d), KEYS).alerts
    return a.select(
        *KEYS, "data_id", "pred_data_id", alert_header().alias("header"), alert_line().alias("line")
    )


def _detection_run(spark: SparkSession, d: str) -> str:
    out = run_dir(spark, "detection")
    det.run_detection(spark, _path(d, "sensor_readings"), out)
    return out


def sink_clean(spark: SparkSession, d: str) -> DataFrame:
    """Clean readings written as text under one folder per sensor, read back."""
    return text.read_lines(spark, f"{_detection_run(spark, d)}/clean")


def sink_outliers(spark: SparkSession, d: str) -> DataFrame:
    """Outlier readings written as text under one folder per sensor, read back."""
    return text.read_lines(spark, f"{_detection_run(spark, d)}/outliers")


def sink_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Every forecast, scored or not, written as text, read back."""
    return text.read_lines(spark, f"{_detection_run(spark, d)}/predictions")


def sink_scores(spark: SparkSession, d: str) -> DataFrame:
    """Every score written as text, read back."""
    return text.read_lines(spark, f"{_detection_run(spark, d)}/scores")


def sink_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Each alert written as its header and line, read back with their order."""
    return text.read_alert_lines(spark, f"{_detection_run(spark, d)}/alerts")


def read_run_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """All five text outputs of a run folder: output name, sensor_id and line."""
    parts = []
    for name in text.OUTPUTS:
        path = f"{out_dir.rstrip('/')}/{name}"
        if name == "alerts":
            df = text.read_alert_lines(spark, path).select(*KEYS, "line")
        else:
            df = text.read_lines(spark, path)
        parts.append(df.select(F.lit(name).alias("output"), *KEYS, "line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Events and old run folders -------------------------------------------------------------


def readings_from_events(spark: SparkSession, d: str) -> DataFrame:
    """A regular single-series reading table derived from the events table."""
    return src.readings_from_events(spark.read.parquet(_path(d, "events")))


def detect_anomalies_events(spark: SparkSession, d: str) -> DataFrame:
    """The single-series detector over readings derived from the events table."""
    r = src.readings_from_events(spark.read.parquet(_path(d, "events")))
    r = r.select("data_id", "ts_ms", *[src.nan_if_null(f) for f in FEATURES])
    return det.detect_anomalies(r, keys=[], one_per_bucket=False).scores


def ingest_legacy_lines(spark: SparkSession, d: str) -> DataFrame:
    """Reading, outlier and prediction lines of old outputs parsed back into rows; bad lines quarantined."""
    out = run_dir(spark, "ingest_legacy_lines")
    lines = src.read_reading_lines(spark, _path(d, "reading_lines"))
    parsed, bad = legacy.parse_reading_lines(lines)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    parsed.write.mode("overwrite").parquet(f"{out}/legacy_readings")
    return spark.read.parquet(f"{out}/legacy_readings")


def ingest_legacy_scores(spark: SparkSession, d: str) -> DataFrame:
    """Score lines and console alert lines of old outputs parsed into score rows."""
    return legacy.parse_score_lines(src.read_reading_lines(spark, _path(d, "reading_lines")))


def audit_legacy_runs(spark: SparkSession, d: str) -> DataFrame:
    """Per old run the scores and alerts that don't fit its readings, its forecasts or one another."""
    return audit.audit_runs(ingest_legacy_lines(spark, d), _staged(spark, ingest_legacy_scores(spark, d), "legacy_scores"))


def rescore_legacy_runs(spark: SparkSession, d: str) -> DataFrame:
    """The window-mean detector re-run over readings recovered from old run folders."""
    parsed, _ = legacy.parse_reading_lines(src.read_reading_lines(spark, _path(d, "reading_lines")))
    readings = legacy.recovered_readings(parsed)
    s = det.detect_anomalies(readings, keys=["run"], one_per_bucket=False).scores
    return s.select(
        "run", "data_id", "pred_data_id", "ts_ms", *FEATURES, *PRED_FEATURES, "distance", "is_alert"
    )


# Streams ------------------------------------------------------------------------------
# Each job drains the files that have landed (trigger availableNow) through a
# checkpointed streaming query and returns its output table, read back.


def stream_ingest_readings(spark: SparkSession, d: str) -> DataFrame:
    """Reading files ingested as a stream: validated, landed once per batch, merged on read."""
    base = run_dir(spark, "stream_ingest_readings")
    streams.ingest_stream(spark, _stream_path(d, "sensor_readings"), f"{base}/table", f"{base}/_chk")
    return streams.read_ingested(spark, f"{base}/table")


def stream_count_windows(spark: SparkSession, d: str) -> DataFrame:
    """Each sensor's last 100 clean readings kept across micro-batches; a window per arrival."""
    base = run_dir(spark, "stream_count_windows")
    streams.windows_stream(spark, _stream_path(d, "sensor_readings"), f"{base}/windows", f"{base}/_chk", "windows")
    return spark.read.parquet(f"{base}/windows").select(*KEYS, "n", "data_id", "size", "data_ids")


def stream_forecast_readings(spark: SparkSession, d: str) -> DataFrame:
    """A window-mean forecast on every arrival of a clean reading, appended to a forecast table."""
    base = run_dir(spark, "stream_forecast_readings")
    streams.windows_stream(spark, _stream_path(d, "sensor_readings"), f"{base}/forecasts", f"{base}/_chk", "forecasts")
    return spark.read.parquet(f"{base}/forecasts").select(*KEYS, "n", "data_id", "ts_ms", *FEATURES)


def stream_detect_anomalies(spark: SparkSession, d: str) -> DataFrame:
    """The whole detector over the reading stream, feeding all five text outputs."""
    base = run_dir(spark, "stream_detect_anomalies")
    streams.detect_stream(spark, _stream_path(d, "sensor_readings"), base)
    out = None
    for name in text.OUTPUTS:
        read = text.read_alert_lines if name == "alerts" else text.read_lines
        lines = read(spark, f"{base}/text/{name}").select(F.lit(name).alias("output"), *KEYS, "line")
        out = out.unionByName(lines) if out else lines
    return out


def stream_ensemble(spark: SparkSession, d: str) -> DataFrame:
    """Each bucket's replica average, emitted as soon as three forecasts arrived."""
    base = run_dir(spark, "stream_ensemble")
    streams.replica_ensemble_stage(spark, _stream_path(d, "replica_forecasts"), f"{base}/averaged", f"{base}/_chk")
    return spark.read.parquet(f"{base}/averaged")


def stream_lateness(spark: SparkSession, d: str) -> DataFrame:
    """The streamed ensemble of forecasts that came within 200 ms after their bucket's end."""
    base = run_dir(spark, "stream_lateness")
    streams.lateness_stage(spark, _stream_path(d, "replica_forecasts"), f"{base}/judged", f"{base}/_chk/judged")
    streams.timely_ensemble_stage(spark, f"{base}/judged", f"{base}/averaged", f"{base}/_chk/averaged")
    return spark.read.parquet(f"{base}/averaged")


def stream_ensemble_by_emission(spark: SparkSession, d: str) -> DataFrame:
    """Replica forecasts averaged in the order of their emission, late ones dropped; the stream resumes for each landing."""
    base = run_dir(spark, "stream_ensemble_by_emission")
    forecasts = _replica_forecasts(spark, d)
    cuts = [i / LANDINGS for i in range(1, LANDINGS)]
    emitted = F.unix_micros("emitted_ts")
    bounds = forecasts.agg(F.percentile_approx(emitted, cuts)).first()[0] or []
    job = TimelyEnsemble(f"{base}/ensemble", REPLICAS)
    # How many of the bounds lie before a forecast's emission is the landing that it comes in.
    landing = sum(((emitted > b).cast("int") for b in bounds), F.lit(0))
    for i in range(len(bounds) + 1):
        forecasts.where(landing == i).write.mode("append").parquet(f"{base}/landed")
        job.run(spark, f"{base}/landed")
    return job.averaged(spark)


def stream_join_forecasts(spark: SparkSession, d: str) -> DataFrame:
    """The clean-reading stream joined to the replica-forecast stream on equal time per sensor."""
    base = run_dir(spark, "stream_join_forecasts")
    streams.replica_join_stage(spark, _stream_path(d, "sensor_readings"), _stream_path(d, "replica_forecasts"),
                               f"{base}/pairs", f"{base}/_chk")
    return spark.read.parquet(f"{base}/pairs").drop("batch_id")
