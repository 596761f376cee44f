"""The detector run in successive batches as readings land.

Each run reads only the rows that landed in its arrival period (the filter on
``arrival_ts`` reaches the Parquet scan), appends them to a landed log under
its own run folder, and re-scores every sensor that received rows.  A sensor's
scores are replaced as a whole by those of the latest run that touched it, so
a late reading or a correction that changes earlier windows leaves no stale
score behind.  Re-running a run overwrites its own folders: a run may be
stopped and started again without repeating rows.

Layout under the table folder: ``log/run=K`` (landed rows), ``touched/run=K``
(sensors re-scored by run K) and ``scores/run=K``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.plans.detect import detect_anomalies
from gaugewatch.schema import DEFAULTS, RAW_READINGS_SCHEMA, DetectorParams
from gaugewatch.sources.readings import ingest_readings, is_valid_reading, read_sensor_readings


def run_increment(
    spark: SparkSession,
    readings_path: str,
    table_dir: str,
    run: int,
    after=None,
    until=None,
    params: DetectorParams = DEFAULTS,
) -> None:
    """Land the rows with ``after < arrival_ts <= until`` and re-score the sensors they touch."""
    base = table_dir.rstrip("/")
    raw = read_sensor_readings(spark, readings_path)
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("arrival_ts") > F.lit(after))
    if until is not None:
        cond = cond & (F.col("arrival_ts") <= F.lit(until))
    raw.filter(cond).write.mode("overwrite").parquet(f"{base}/log/run={run}")

    landed = spark.read.schema(RAW_READINGS_SCHEMA).parquet(f"{base}/log/run={run}")
    landed.filter(is_valid_reading()).select("sensor_id").distinct().write.mode("overwrite").parquet(
        f"{base}/touched/run={run}"
    )
    touched = spark.read.parquet(f"{base}/touched/run={run}")
    log = spark.read.schema(RAW_READINGS_SCHEMA).parquet(*_runs_upto(spark, base, run))
    readings = ingest_readings(log.join(touched, "sensor_id", "left_semi"))
    scores = detect_anomalies(readings, ["sensor_id"], params).scores
    scores.write.mode("overwrite").parquet(f"{base}/scores/run={run}")


def _runs_upto(spark: SparkSession, base: str, run: int) -> list[str]:
    """Folders of the landed log for runs 0..run (a re-run must not see later runs)."""
    return [f"{base}/log/run={k}" for k in range(run + 1)]


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current score table: for each sensor, the scores of the latest run that touched it."""
    base = table_dir.rstrip("/")
    latest = spark.read.parquet(f"{base}/touched").groupBy("sensor_id").agg(F.max("run").alias("run"))
    scores = spark.read.parquet(f"{base}/scores")
    return scores.join(latest, ["sensor_id", "run"]).drop("run")
