"""Readers for the stored tables, and the reading-shaping steps that follow them.

Every reader declares its schema, so a file with a drifted schema fails fast
instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugewatch.operators.windows import BLOCK_IDS
from gaugewatch.schema import (
    FEATURES,
    MODELS_SCHEMA,
    RAW_READINGS_SCHEMA,
    READING_LINES_SCHEMA,
    REPLICA_FORECASTS_SCHEMA,
    SENSORS_SCHEMA,
    SITES_SCHEMA,
)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_sensor_readings(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RAW_READINGS_SCHEMA)


def read_replica_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, REPLICA_FORECASTS_SCHEMA)


def read_sensors(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SENSORS_SCHEMA)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SITES_SCHEMA)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MODELS_SCHEMA)


def read_reading_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, READING_LINES_SCHEMA)


def nan_if_null(c: str) -> Column:
    """A missing feature is carried as NaN, so it never alerts and never vanishes."""
    return F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c)


def is_valid_reading() -> Column:
    return F.col("data_id").isNotNull() & F.col("ts_ms").isNotNull()


def to_readings(raw: DataFrame, keys: list[str] | tuple[str, ...] = ("sensor_id",)) -> DataFrame:
    """Shape raw rows into readings: keys, id, time and the five features in order.

    Rows without an id or a time cannot be placed in a series and are left out
    (see ``rejected_readings``); null features become NaN.  Repeats are kept.
    """
    return raw.filter(is_valid_reading()).select(
        *keys, "data_id", "ts_ms", *[nan_if_null(f) for f in FEATURES]
    )


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be readings, unchanged, with the reason."""
    return raw.filter(~is_valid_reading()).withColumn(
        "reason", F.when(F.col("data_id").isNull(), F.lit("no_data_id")).otherwise(F.lit("no_ts"))
    )


def ingest_readings(raw: DataFrame) -> DataFrame:
    """One row per (sensor_id, data_id): the latest delivered copy wins.

    A sensor re-sends readings and sometimes corrects them; the copy with the
    latest ``arrival_ts`` is kept, then the greatest ``ts_ms``, then the greatest
    features in order (NaN sorts highest).  The choice is a ``max`` over a struct,
    so it needs no copy of a group, and the shuffle key, a sensor and a block of its
    ids, spreads even a very hot sensor over many tasks while neighbours stay together.
    """
    ordered = F.struct(
        F.col("arrival_ts"),
        F.col("ts_ms"),
        *[F.col(f) for f in FEATURES],
        F.col("site_id"),
    ).alias("best")
    return (
        raw.filter(is_valid_reading())
        .select("sensor_id", "site_id", "data_id", "ts_ms", *[nan_if_null(f) for f in FEATURES], "arrival_ts")
        .withColumn("_block", F.floor(F.col("data_id") / BLOCK_IDS))
        .repartition("sensor_id", "_block")
        .groupBy("sensor_id", "_block", "data_id")
        .agg(F.max(ordered).alias("best"))
        .select(
            "sensor_id",
            F.col("best.site_id").alias("site_id"),
            "data_id",
            F.col("best.ts_ms").alias("ts_ms"),
            *[F.col(f"best.{f}").alias(f) for f in FEATURES],
            F.col("best.arrival_ts").alias("arrival_ts"),
        )
    )


def readings_from_events(events: DataFrame) -> DataFrame:
    """A regular single-series reading table derived from a generic event log.

    Each event becomes one reading on a 100 ms grid; its five features are a
    deterministic hash of the event, quantised to quarters in [1, 46) so that
    float32 holds them exactly.  Used for checks with known answers.
    """
    # Multipliers of the seed and the per-feature offsets, in feature order.
    seed_mul_event, seed_mul_user, modulus = 7919, 104729, 1000003
    feature_offsets = (15013, 224737, 350377, 611953, 882377)
    start_ms = 1704067200000

    s = (
        F.col("event_id") * seed_mul_event
        + F.col("user_id") * seed_mul_user
        + F.round(F.col("value") * 100).cast("long")
    ) % modulus
    data_id = F.col("event_id") + 1
    cols = [data_id.alias("data_id"), (F.lit(start_ms) + data_id * 100).alias("ts_ms")]
    for name, c in zip(FEATURES, feature_offsets):
        cols.append((F.lit(1.0) + ((F.col("s") * (F.col("s") + c)) % modulus % 180).cast("double") / 4).alias(name))
    return events.withColumn("s", s).select(*cols, "event_type")
