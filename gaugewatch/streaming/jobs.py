"""The detector as Structured Streaming jobs.

Every job reads files as a stream with a declared schema, writes through a
sink that is exactly-once across restarts (the Parquet file sink's commit log,
or ``foreachBatch`` overwriting one folder per batch id), and keeps its
progress and state in a checkpoint folder.  ``trigger`` is passed through:
``{"availableNow": True}`` drains what has landed and stops, ``{"processingTime":
"10 seconds"}`` runs continuously.

The whole detector is chained jobs, since a streaming query has one sink
and Spark limits what may follow custom state:

1. split: readings -> clean and outlier tables;
2. forecast: clean table -> per-sensor windows (state) -> forecast table;
3. score: clean table joined with the forecast table (open rows freed by a
   watermark) -> score table, and its lines of text;
4. publish: each new reading and forecast -> one line of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugewatch.models.arrays import BatchModel
from gaugewatch.operators.filters import is_alert, is_outlier
from gaugewatch.operators.scoring import distance
from gaugewatch.schema import (
    DEFAULTS,
    FEATURES,
    RAW_READINGS_SCHEMA,
    REPLICA_FORECASTS_SCHEMA,
    DetectorParams,
)
from gaugewatch.sinks import text
from gaugewatch.sources.readings import ingest_readings, is_valid_reading, nan_if_null
from gaugewatch.streaming.ensemble import stream_ensemble
from gaugewatch.streaming.lateness import JUDGED_SCHEMA, is_late, judged_forecasts
from gaugewatch.streaming.pairs import StreamPairs
from gaugewatch.streaming.windows import FORECAST_SCHEMA, stream_windows

AVAILABLE_NOW = {"availableNow": True}
# How late a reading or forecast may arrive and still be joined.
JOIN_DELAY = "15 minutes"


def read_stream(spark: SparkSession, path: str, schema=RAW_READINGS_SCHEMA, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def valid_stream(raw: DataFrame) -> DataFrame:
    """Rows with an id and a time, null features as NaN; repeats kept."""
    return raw.filter(is_valid_reading()).select(
        "sensor_id", "site_id", "data_id", "ts_ms", *[nan_if_null(f) for f in FEATURES], "arrival_ts"
    )


def _run(df: DataFrame, path: str, checkpoint: str, trigger: dict, partition_by: str | None = None, fmt="parquet"):
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    q = w.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        q.awaitTermination()
    return q


def split_stream(spark, source: str, out_dir: str, checkpoint: str, trigger=AVAILABLE_NOW, max_files=None,
                 params: DetectorParams = DEFAULTS):
    """Stage 1: every valid reading once, flagged, in a table partitioned by ``is_outlier``."""
    rows = valid_stream(read_stream(spark, source, max_files=max_files)).withColumn(
        "is_outlier", is_outlier(params.outlier_threshold)
    )
    return _run(rows, out_dir, checkpoint, trigger, partition_by="is_outlier")


def ingest_stream(spark, source: str, table_dir: str, checkpoint: str, trigger=AVAILABLE_NOW, max_files=None):
    """Land valid rows in a batch-keyed log and quarantine the rest.

    Each micro-batch overwrites its own ``batch_id`` folder, so a batch replayed
    after a failure replaces itself instead of repeating.  The readings table is
    the log merged on read: the latest copy of each (sensor_id, data_id).
    """
    raw = read_stream(spark, source, max_files=max_files)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.filter(~is_valid_reading()).write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch_id={batch_id}")
        batch.filter(is_valid_reading()).write.mode("overwrite").parquet(f"{table_dir}/log/batch_id={batch_id}")

    q = raw.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow"):
        q.awaitTermination()
    return q


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The readings table: latest copy of each reading in the landed log."""
    log = spark.read.schema(RAW_READINGS_SCHEMA).parquet(f"{table_dir}/log")
    return ingest_readings(log)


# Stage 1's table; its partition column comes back from folder names as text.
SPLIT_SCHEMA = T.StructType(
    [f for f in RAW_READINGS_SCHEMA.fields] + [T.StructField("is_outlier", T.StringType())]
)


def clean_stream(spark, split_dir: str) -> DataFrame:
    """The clean side of stage 1's table, as a stream."""
    df = read_stream(spark, split_dir, SPLIT_SCHEMA)
    return df.filter(~F.col("is_outlier").cast("boolean")).drop("is_outlier")


def windows_stream(spark, source: str, out_dir: str, checkpoint: str, emit: str = "windows",
                   trigger=AVAILABLE_NOW, max_files=None, params: DetectorParams = DEFAULTS):
    """Count windows (or window-mean forecasts) of each sensor's clean readings, kept across batches."""
    clean = valid_stream(read_stream(spark, source, max_files=max_files)).filter(
        ~is_outlier(params.outlier_threshold)
    )
    out = stream_windows(clean, ["sensor_id"], params.window_size, emit, params.horizon_ms, stride=params.stride)
    return _run(out, out_dir, checkpoint, trigger)


def forecast_stage(spark, split_dir: str, out_dir: str, checkpoint: str, trigger=AVAILABLE_NOW,
                   params: DetectorParams = DEFAULTS, model: BatchModel | None = None):
    """Stage 2: forecasts from the clean table's stream."""
    out = stream_windows(clean_stream(spark, split_dir), ["sensor_id"], params.window_size, "forecasts",
                         params.horizon_ms, model, params.stride)
    return _run(out, out_dir, checkpoint, trigger)


def _run_pairs(spark, readings: DataFrame, forecasts: DataFrame, write, checkpoint: str, trigger: dict, delay: str, extra=()):
    """Pair clean readings with forecasts as both arrive; ``write`` gets each batch's pairs and number."""
    pairs = StreamPairs(f"{checkpoint}/open", write, delay, extra)
    stream = pairs.rows(readings, forecasts).writeStream.foreachBatch(pairs.step)
    q = stream.option("checkpointLocation", f"{checkpoint}/progress").trigger(**trigger).start()
    if trigger.get("availableNow"):
        q.awaitTermination()
    return q


def score_stage(spark, split_dir: str, forecast_dir: str, out_dir: str, checkpoint: str, trigger=AVAILABLE_NOW,
                params: DetectorParams = DEFAULTS, delay: str = JOIN_DELAY, text_dir: str | None = None):
    """Stage 3: scores of the clean stream against the forecast stream, flagged for alerts.

    With ``text_dir`` each batch's scores and alerts are also published there as text.
    """
    def write(pairs: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        scores = pairs.withColumn("distance", distance()).withColumn("is_alert", is_alert(params.alert_threshold))
        scores.write.mode("overwrite").parquet(f"{out_dir}/{folder}")
        if text_dir:
            written = pairs.sparkSession.read.schema(scores.schema).parquet(f"{out_dir}/{folder}")
            text.write_lines(text.score_lines(written), f"{text_dir}/scores/{folder}", mode="overwrite")
            text.write_lines(text.alert_records(written.filter("is_alert")), f"{text_dir}/alerts/{folder}", mode="overwrite")

    forecasts = spark.readStream.schema(FORECAST_SCHEMA).parquet(forecast_dir)
    return _run_pairs(spark, clean_stream(spark, split_dir), forecasts, write, checkpoint, trigger, delay)


def replica_ensemble_stage(spark, source: str, out_dir: str, checkpoint: str, trigger=AVAILABLE_NOW,
                           replicas: int = 3, params: DetectorParams = DEFAULTS, max_files=None):
    """Averaged replica forecasts, emitted as each bucket reaches its quorum."""
    rf = read_stream(spark, source, REPLICA_FORECASTS_SCHEMA, max_files)
    return _run(stream_ensemble(rf, ["sensor_id"], replicas, params.interval_ms), out_dir, checkpoint, trigger)


def lateness_stage(spark, source: str, out_dir: str, checkpoint: str, trigger=AVAILABLE_NOW,
                   params: DetectorParams = DEFAULTS, max_files=None):
    """Replica forecasts split by whether they came too late, in a table partitioned on ``is_late``."""
    judged = judged_forecasts(read_stream(spark, source, REPLICA_FORECASTS_SCHEMA, max_files), params.interval_ms)
    return _run(judged.withColumn("is_late", is_late(params.lateness_ms)), out_dir, checkpoint, trigger, partition_by="is_late")


def timely_ensemble_stage(spark, judged_dir: str, out_dir: str, checkpoint: str, trigger=AVAILABLE_NOW,
                          replicas: int = 3, params: DetectorParams = DEFAULTS, max_files=None):
    """Averaged replica forecasts of the timely side of ``lateness_stage``'s table."""
    reader = spark.readStream.schema(T.StructType([*JUDGED_SCHEMA.fields, T.StructField("is_late", T.StringType())]))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    timely = reader.parquet(judged_dir).filter(~F.col("is_late").cast("boolean"))
    return _run(stream_ensemble(timely, ["sensor_id"], replicas, params.interval_ms), out_dir, checkpoint, trigger)


def replica_join_stage(spark, readings_source: str, forecasts_source: str, out_dir: str, checkpoint: str,
                       trigger=AVAILABLE_NOW, delay: str = JOIN_DELAY, params: DetectorParams = DEFAULTS):
    """Clean readings joined with raw replica forecasts as two streams."""
    clean = valid_stream(read_stream(spark, readings_source)).filter(~is_outlier(params.outlier_threshold))
    rf = read_stream(spark, forecasts_source, REPLICA_FORECASTS_SCHEMA)
    write = lambda pairs, batch_id: pairs.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return _run_pairs(spark, clean, rf, write, checkpoint, trigger, delay, ("replica",))


def publish_stage(spark, base: str, trigger=AVAILABLE_NOW) -> list:
    """Stage 4: readings and forecasts as text under ``base``/text, one streaming query for each output.

    Each batch replaces its own folder.  Its lines are gathered by sensor first, so a sensor
    gets few files, however many tasks read the stage tables.
    """
    split = read_stream(spark, f"{base}/split", SPLIT_SCHEMA)
    outlier = F.col("is_outlier").cast("boolean")
    lines = {
        "clean": text.reading_lines(split.filter(~outlier)),
        "outliers": text.reading_lines(split.filter(outlier)),
        "predictions": text.reading_lines(read_stream(spark, f"{base}/forecasts", FORECAST_SCHEMA)),
    }

    def publish(name: str):
        def land(batch: DataFrame, batch_id: int) -> None:
            text.write_lines(batch, f"{base}/text/{name}/batch_id={batch_id}", mode="overwrite")

        q = lines[name].writeStream.foreachBatch(land).option("checkpointLocation", f"{base}/_chk/text_{name}")
        return q.trigger(**trigger).start()

    queries = [publish(name) for name in lines]
    if trigger.get("availableNow"):
        for q in queries:
            q.awaitTermination()
    return queries


def _ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, so a downstream stream can start before the upstream one wrote."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)


def detect_stream(spark, source: str, base: str, trigger=AVAILABLE_NOW, max_files=None,
                  params: DetectorParams = DEFAULTS, model: BatchModel | None = None, delay: str = JOIN_DELAY) -> list:
    """The streamed detector with its text outputs, each stage with its own checkpoint under ``base``.

    A reading or forecast that comes more than ``delay`` behind the newest event time is
    not scored.  Copies of one model forecast alike, so ``params.replicas`` must be 1;
    ``replica_ensemble_stage`` averages forecasts that come from several models.
    """
    if params.replicas != 1:
        raise ValueError("the streamed detector runs one replica of its model")
    for stage in ("split", "forecasts", "scores"):
        _ensure_dir(spark, f"{base}/{stage}")
    return [
        split_stream(spark, source, f"{base}/split", f"{base}/_chk/split", trigger, max_files, params),
        forecast_stage(spark, f"{base}/split", f"{base}/forecasts", f"{base}/_chk/forecasts", trigger, params, model),
        score_stage(spark, f"{base}/split", f"{base}/forecasts", f"{base}/scores", f"{base}/_chk/scores", trigger,
                    params, delay, f"{base}/text"),
        *publish_stage(spark, base, trigger),
    ]
