"""Column names, declared schemas and default parameters of the detector.

A reading is one sample of a five-feature sensor.  The feature order below is
the order of every feature vector, tensor row and text line the library makes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Feature columns, in vector order.
FEATURES: tuple[str, ...] = ("temperature", "humidity", "moisture", "vibration", "pressure")
PRED_FEATURES: tuple[str, ...] = tuple(f"pred_{f}" for f in FEATURES)

READING_COLUMNS: tuple[str, ...] = ("data_id", "ts_ms", *FEATURES)

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("data_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

REPLICA_FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("replica", T.IntegerType()),
        T.StructField("data_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
        T.StructField("emitted_ts", T.TimestampType()),
    ]
)

SENSORS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("interval_ms", T.IntegerType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("installed_ts", T.TimestampType()),
        T.StructField("label", T.StringType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("opened_ts", T.TimestampType()),
    ]
)

MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("signature", T.StringType()),
        T.StructField("backend", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("window_size", T.IntegerType()),
        T.StructField("horizon_ms", T.LongType()),
        T.StructField("input_name", T.StringType()),
        T.StructField("output_name", T.StringType()),
        T.StructField("hidden", T.IntegerType()),
        T.StructField("w1", T.ArrayType(T.FloatType())),
        T.StructField("b1", T.ArrayType(T.FloatType())),
        T.StructField("w2", T.ArrayType(T.FloatType())),
        T.StructField("b2", T.ArrayType(T.FloatType())),
        T.StructField("registered_ts", T.TimestampType()),
    ]
)

READING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class DetectorParams:
    """Settings of one detector run.

    window_size: clean readings per model window (W).
    stride: evaluate the model on every stride-th clean reading, counted from the first.
    horizon_ms: a forecast is stamped with its newest reading's time plus this.
    interval_ms: sampling step; also the width of the ensemble and join buckets.
    lateness_ms: how long after its bucket ends a streamed forecast is still accepted.
    alert_threshold: a score alerts when its distance is strictly above this.
    outlier_threshold: a reading is an outlier when its pressure is strictly above this.
    replicas: number of model replicas whose forecasts are averaged.
    """

    window_size: int = 100
    stride: int = 1
    horizon_ms: int = 3000
    interval_ms: int = 100
    lateness_ms: int = 200
    alert_threshold: float = 41.0
    outlier_threshold: float = 42.0
    replicas: int = 1


DEFAULTS = DetectorParams()

# Header line printed before each alert line.
ALERT_HEADER = "[WARNING] Distance between two feature vectors is outside the allowable range."
