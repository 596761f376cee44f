"""Average replica forecasts by quorum in the order of their emission, without those that come too late.

Each micro-batch runs the batch operators over what has arrived.  A sensor's watermark is a
running maximum, taken within blocks of emission time and over the few block maxima, so a
busy sensor is spread over many tasks.  Later batches need only the newest batch's tables:

- ``clocks``: where each sensor's watermark stands;
- ``quorums``: the first forecasts of each bucket that may still change.

A batch replaces its own folders, so one repeated after a failure changes nothing.  The
result doesn't depend on where batches are cut: forecasts emitted at one instant may come in
two of them.  A bucket that such a forecast changes is written again, and the newest counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugewatch.operators.ensemble import tumbling_buckets, usable
from gaugewatch.schema import DEFAULTS, FEATURES, REPLICA_FORECASTS_SCHEMA, DetectorParams
from gaugewatch.streaming.jobs import AVAILABLE_NOW, read_stream
from gaugewatch.streaming.lateness import is_late

_FEATURES = ", ".join(f"{f} double" for f in FEATURES)
_AVERAGED = f"sensor_id long, bucket_start_ms long, data_id long, ts_ms long, {_FEATURES}, emitted_ts timestamp"
SCHEMAS = {
    "clocks": "sensor_id long, emitted_ts timestamp, ts_ms long, is_newest boolean",
    "quorums": f"{_AVERAGED}, replica int, rank int, is_new boolean",
    "averaged": _AVERAGED,
}
# Emission time of one sensor that is put in order by one task.
BLOCK_SECONDS = 1800


def with_watermarks(rows: DataFrame) -> DataFrame:
    """Add ``watermark_ms``, the latest target time among a sensor's forecasts emitted strictly earlier."""
    rows = rows.withColumn("block", F.floor(F.unix_seconds("emitted_ts") / BLOCK_SECONDS))
    blocks = rows.groupBy("sensor_id", "block").agg(F.max("ts_ms").alias("highest"))
    before = Window.partitionBy("sensor_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("sensor_id", "block", F.max("highest").over(before).alias("before"))
    emitted = F.unix_micros("emitted_ts")
    in_block = Window.partitionBy("sensor_id", "block").orderBy(emitted).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("in_block", F.max("ts_ms").over(in_block)).join(blocks, ["sensor_id", "block"])
    return rows.withColumn("watermark_ms", F.greatest("in_block", "before")).drop("block", "in_block", "before")


@dataclass
class TimelyEnsemble:
    """The job's folder and settings; ``replicas`` forecasts complete a bucket."""

    base: str
    replicas: int = 3
    params: DetectorParams = DEFAULTS

    def run(self, spark: SparkSession, source: str, trigger=AVAILABLE_NOW, max_files: int | None = None):
        """Start or resume the stream over the files of ``source``, which arrive in order of ``emitted_ts``."""
        forecasts = read_stream(spark, source, REPLICA_FORECASTS_SCHEMA, max_files)
        stream = forecasts.filter(usable(forecasts)).writeStream.foreachBatch(self.step)
        query = stream.option("checkpointLocation", f"{self.base}/_checkpoint").trigger(**trigger).start()
        if trigger.get("availableNow"):
            query.awaitTermination()
        return query

    def averaged(self, spark: SparkSession) -> DataFrame:
        """One row per completed bucket: the mean forecast, with ids and times of the one that completed it."""
        written = spark.read.schema(f"{_AVERAGED}, batch_id long").parquet(f"{self.base}/averaged")
        values = [c for c in written.columns if c not in ("sensor_id", "bucket_start_ms", "batch_id")]
        newest = written.groupBy("sensor_id", "bucket_start_ms").agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
        return newest.select("sensor_id", "bucket_start_ms", "newest.*")

    def _table(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], SCHEMAS[name])
        return spark.read.schema(SCHEMAS[name]).parquet(f"{self.base}/{name}/batch_id={batch_id}")

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.base}/{name}/batch_id={batch_id}")
        return self._table(rows.sparkSession, name, batch_id)

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clocks = self._table(spark, "clocks", batch_id - 1)
        rows = batch.withColumn("is_new", F.lit(True)).unionByName(
            clocks.drop("is_newest").withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        marked = with_watermarks(rows)
        quorums = self._write(self.quorums(marked.where("is_new"), clocks, batch_id), "quorums", batch_id)
        self._write(self.clocks(marked), "clocks", batch_id)

        last = F.max_by(F.struct("data_id", "ts_ms", "emitted_ts"), "rank").alias("last")
        buckets = quorums.groupBy("sensor_id", "bucket_start_ms").agg(
            F.count("*").alias("size"), F.max("is_new").alias("is_new"), last, *[F.avg(f).alias(f) for f in FEATURES]
        )
        complete = buckets.where((F.col("size") == self.replicas) & F.col("is_new"))
        self._write(complete.select("sensor_id", "bucket_start_ms", "last.*", *FEATURES), "averaged", batch_id)

    def clocks(self, marked: DataFrame) -> DataFrame:
        """Two rows per sensor that stand for all its forecasts so far: the newest emission, and all before it."""
        newest = F.max(F.struct("emitted_ts", "ts_ms", "watermark_ms")).alias("newest")
        instant = F.timestamp_micros(F.unix_micros("newest.emitted_ts") - 1)
        both = F.array(
            F.struct(F.col("newest.emitted_ts").alias("emitted_ts"), F.col("newest.ts_ms").alias("ts_ms"), F.lit(True).alias("is_newest")),
            F.struct(instant.alias("emitted_ts"), F.col("newest.watermark_ms").alias("ts_ms"), F.lit(False).alias("is_newest")),
        )
        per_sensor = marked.groupBy("sensor_id").agg(newest).select("sensor_id", F.explode(both).alias("clock"))
        return per_sensor.select("sensor_id", "clock.*").where(F.col("ts_ms").isNotNull())

    def quorums(self, marked: DataFrame, clocks: DataFrame, batch_id: int) -> DataFrame:
        """The first forecasts of each bucket, of this batch's timely ones and those of buckets still open before it."""
        interval, late = self.params.interval_ms, is_late(self.params.lateness_ms)
        end = (F.col("bucket_start_ms") + interval).alias("bucket_end_ms")
        columns = ["sensor_id", "bucket_start_ms", "data_id", "ts_ms", *FEATURES, "emitted_ts", "replica", "is_new"]
        timely = tumbling_buckets(marked, interval).select("*", end).where(~late).select(*columns)
        # A later forecast can't be emitted before the newest one, so its watermark is at least this.
        passed = clocks.where(~F.col("is_newest")).select("sensor_id", F.col("ts_ms").alias("watermark_ms"))
        before = self._table(marked.sparkSession, "quorums", batch_id - 1).withColumn("is_new", F.lit(False))
        still_open = before.join(passed, "sensor_id", "left").select("*", end).where(~late).select(*columns)
        order = Window.partitionBy("sensor_id", "bucket_start_ms").orderBy("emitted_ts", "ts_ms", "data_id", "replica", *FEATURES)
        ranked = timely.unionByName(still_open).withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= self.replicas)
