"""The job's five text outputs hold exactly the formatted rows, and a new run replaces them."""

import datetime
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from gaugewatch import queries as Q
from gaugewatch.functions.formats import alert_header, alert_line, reading_line, score_line
from gaugewatch.plans.detect import detect_anomalies, run_detection
from gaugewatch.schema import FEATURES, RAW_READINGS_SCHEMA
from gaugewatch.sinks import text
from gaugewatch.sources.readings import ingest_readings, read_sensor_readings


def _expected(spark, path):
    det = detect_anomalies(ingest_readings(read_sensor_readings(spark, path)))
    lines = {
        "clean": det.clean.select("sensor_id", reading_line().alias("line")),
        "outliers": det.outliers.select("sensor_id", reading_line().alias("line")),
        "predictions": det.forecasts.select("sensor_id", reading_line().alias("line")),
        "scores": det.scores.select("sensor_id", score_line().alias("line")),
        "alerts": det.alerts.select("sensor_id", F.explode(F.array(alert_header(), alert_line())).alias("line")),
    }
    return {k: Counter((r.sensor_id, r.line) for r in v.collect()) for k, v in lines.items()}


def _read_back(spark, out):
    got = {}
    for r in Q.read_run_outputs(spark, out).collect():
        got.setdefault(r.output, Counter())[(r.sensor_id, r.line)] += 1
    return got


def test_run_outputs_and_fresh_run(spark, data_root, scratch):
    path = f"{data_root}/sf0.001/sensor_readings.parquet"
    out = f"{scratch}/out"
    first = f"{scratch}/first"
    # A different first input: the same rows with pressure raised, so that most become outliers.
    read_sensor_readings(spark, path).withColumn("pressure", F.col("pressure") + 20).write.parquet(first)
    run_detection(spark, first, out)
    spark.createDataFrame([("keep me",)], "value string").write.text(f"{out}/notes")
    run_detection(spark, path, out)
    got = _read_back(spark, out)
    want = _expected(spark, path)
    for name in want:
        assert got.get(name, Counter()) == want[name], name
    assert [r.value for r in spark.read.text(f"{out}/notes").collect()] == ["keep me"]


def test_alert_pairs_are_adjacent(spark, data_root):
    rows = Q.sink_alerts(spark, f"{data_root}/sf0.01").collect()
    assert rows and Counter(r.seq for r in rows)[1] == Counter(r.seq for r in rows)[2]
    assert all(r.line.startswith("[WARNING]") == (r.seq == 1) for r in rows)


def test_text_files_are_compressed(spark, scratch):
    lines = spark.range(2000).select(F.lit(1).alias("sensor_id"), reading_text().alias("line"))
    text.write_lines(lines, f"{scratch}/out")
    written = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/out/*/part-*"))
    back = text.read_lines(spark, f"{scratch}/out")
    assert Counter(r.line for r in back.collect()) == Counter(r.line for r in lines.collect())
    assert written < back.agg(F.sum(F.length("line"))).first()[0] / 2


def test_lines_of_stored_tables_are_written_where_they_are_read(spark, scratch):
    rows = spark.range(0, 4000, 1, 4).select(F.floor(F.col("id") / 1000).alias("sensor_id"), reading_text().alias("line"))
    text.write_lines(rows, f"{scratch}/out", gathered=True)
    # Each of the four tasks held one sensor, and wrote it.
    parts = [os.path.basename(f).split("-")[1] for f in sorted(glob.glob(f"{scratch}/out/*/part-*"))]
    assert parts == ["00000", "00001", "00002", "00003"]
    back = text.read_lines(spark, f"{scratch}/out")
    assert Counter((r.sensor_id, r.line) for r in back.collect()) == Counter((r.sensor_id, r.line) for r in rows.collect())


def reading_text():
    return F.format_string("%d, %d, [1.00, 2.00, 3.00, 4.00, 5.00]", F.col("id"), F.col("id") * 100)


def test_readings_are_staged_without_unused_columns(spark, scratch):
    rows = [(1, 1, i, 100 * i, *[2.0] * len(FEATURES), datetime.datetime(2026, 3, 2)) for i in range(5)]
    spark.createDataFrame(rows, RAW_READINGS_SCHEMA).write.parquet(f"{scratch}/sensor_readings.parquet")
    staged = Q._staged_readings(spark, scratch)
    assert staged.columns == ["sensor_id", "data_id", "ts_ms", *FEATURES]
    assert sorted(r.data_id for r in staged.collect()) == list(range(5))
