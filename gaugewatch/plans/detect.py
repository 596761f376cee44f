"""The whole detector over stored readings.

readings ─┬─ pressure > 42 ─────────────────────────────────────► outliers
          └─ clean ─┬───────────────────────────────────────────► clean
                    ├─ last W rows ─ model ─ +horizon ─ 1/bucket ─┬► predictions
                    └──────── join on equal time ◄─────────────────┘
                                   └─ distance ─┬───────────────► scores
                                                └─ > 41 ────────► alerts

``detect_anomalies`` composes the lazy plan.  ``run_detection`` is the job: it
quarantines bad rows, stages the readings and the forecasts as Parquet tables
(which cuts lineage, so a lost executor recomputes one stage and not the whole
job) and writes the five text outputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.models.arrays import window_mean_model
from gaugewatch.operators.ensemble import first_per_bucket
from gaugewatch.operators.filters import is_outlier
from gaugewatch.operators.forecast import forecast
from gaugewatch.operators.scoring import score
from gaugewatch.schema import DEFAULTS, FEATURES, DetectorParams
from gaugewatch.sinks import tables, text
from gaugewatch.sources.readings import ingest_readings, read_sensor_readings, rejected_readings

_READING_COLUMNS = ("data_id", "ts_ms", *FEATURES)


@dataclass
class Detection:
    """The detector's outputs as DataFrames."""

    clean: DataFrame
    outliers: DataFrame
    forecasts: DataFrame
    scores: DataFrame

    @property
    def alerts(self) -> DataFrame:
        return self.scores.filter(F.col("is_alert")).drop("is_alert")


def ensemble_forecast(
    clean: DataFrame,
    keys: Sequence[str],
    model=None,
    params: DetectorParams = DEFAULTS,
    one_per_bucket: bool = True,
) -> DataFrame:
    """Forecasts of P replicas of the model, averaged per reading they start from.

    With one replica each forecast passes through.  With P > 1 every replica gets
    every clean reading and keeps its own windows.  ``one_per_bucket`` then keeps
    one forecast per series and bucket.
    """
    keys = list(keys)
    model = model or window_mean_model(params.window_size)
    size = getattr(model, "window_size", params.window_size)
    fc = forecast(
        clean, keys, model, size=size, stride=params.stride, horizon_ms=params.horizon_ms, replicas=params.replicas
    ).drop("n")
    if params.replicas > 1:
        # Several forecasts may share a bucket, so the replicas of each are told apart by its reading.
        fc = fc.groupBy(*keys, "data_id", "ts_ms").agg(*[F.avg(f).alias(f) for f in FEATURES])
    return first_per_bucket(fc, keys, params.interval_ms) if one_per_bucket else fc


def detect_anomalies(
    readings: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    params: DetectorParams = DEFAULTS,
    model=None,
    one_per_bucket: bool = True,
) -> Detection:
    """The detector over valid readings (one row per series key and data_id).

    ``one_per_bucket`` keeps one forecast per series and bucket, as the
    ensemble stage does; without it every window's forecast is scored.
    """
    keys = list(keys)
    flagged = readings.select(*keys, "data_id", "ts_ms", *FEATURES).withColumn(
        "is_outlier", is_outlier(params.outlier_threshold)
    )
    clean = flagged.filter(~F.col("is_outlier")).drop("is_outlier")
    outliers = flagged.filter(F.col("is_outlier")).drop("is_outlier")
    forecasts = ensemble_forecast(clean, keys, model, params, one_per_bucket)
    scores = score(clean, forecasts, keys, params.alert_threshold).select(
        *keys, *_READING_COLUMNS, "pred_data_id", *[f"pred_{f}" for f in FEATURES], "distance", "is_alert"
    )
    return Detection(clean, outliers, forecasts, scores)


def start_run(spark: SparkSession, out_dir: str) -> None:
    """Replace the previous run's five outputs; leave every other file alone."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in text.OUTPUTS:
        p = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{name}")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)


def run_detection(
    spark: SparkSession,
    readings_path: str,
    out_dir: str,
    keys: Sequence[str] = ("sensor_id",),
    params: DetectorParams = DEFAULTS,
    model=None,
) -> Detection:
    """The detector as a job: raw readings in, quarantine, stages and five text outputs out.

    Layout under ``out_dir``: ``rejected`` and the staged ``readings``,
    ``forecast_table`` and ``score_table`` (Parquet), and the text outputs
    ``clean``, ``outliers``, ``predictions``, ``scores`` and ``alerts``.
    """
    keys = list(keys)
    base = out_dir.rstrip("/")
    raw = read_sensor_readings(spark, readings_path)
    start_run(spark, base)
    rejected_readings(raw).write.mode("overwrite").parquet(f"{base}/rejected")

    flagged = ingest_readings(raw).withColumn("is_outlier", is_outlier(params.outlier_threshold))
    tables.write_flagged(flagged, f"{base}/readings", "is_outlier")
    staged = tables.read_flagged(spark, f"{base}/readings", "is_outlier")
    det = detect_anomalies(staged.drop("is_outlier"), keys, params, model)
    clean = staged.filter(~F.col("is_outlier")).drop("is_outlier")
    outliers = staged.filter(F.col("is_outlier")).drop("is_outlier")
    text.write_lines(text.reading_lines(clean, keys), f"{base}/clean", keys, gathered=True)
    text.write_lines(text.reading_lines(outliers, keys), f"{base}/outliers", keys, gathered=True)

    det.forecasts.write.mode("overwrite").option("compression", "zstd").parquet(f"{base}/forecast_table")
    forecasts = spark.read.parquet(f"{base}/forecast_table")
    text.write_lines(text.reading_lines(forecasts, keys), f"{base}/predictions", keys, gathered=True)

    scores = score(clean, forecasts, keys, params.alert_threshold).select(
        *keys, *_READING_COLUMNS, "pred_data_id", *[f"pred_{f}" for f in FEATURES], "distance", "is_alert"
    )
    tables.write_flagged(scores, f"{base}/score_table", "is_alert")
    scores = tables.read_flagged(spark, f"{base}/score_table", "is_alert")
    text.write_lines(text.score_lines(scores, keys), f"{base}/scores", keys)
    result = Detection(clean, outliers, forecasts, scores)
    text.write_lines(text.alert_records(result.alerts, keys), f"{base}/alerts", keys)
    return result
