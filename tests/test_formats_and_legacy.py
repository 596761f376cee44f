"""Text line formats, and reading old text outputs back."""

from pyspark.sql import functions as F

from gaugewatch.functions.formats import alert_line, reading_line, score_line
from gaugewatch.schema import FEATURES, PRED_FEATURES
from gaugewatch.sources import legacy
from gaugewatch.sinks import text


def _one(spark, values: dict):
    cols = ", ".join(f"{k} {'bigint' if isinstance(v, int) else 'double'}" for k, v in values.items())
    return spark.createDataFrame([tuple(values.values())], cols)


def test_reading_line(spark):
    df = _one(spark, {"data_id": 4, "ts_ms": 400, **dict(zip(FEATURES, [9.0, 9.0, 9.0, 9.0, 43.0]))})
    assert df.select(reading_line()).first()[0] == "4, 400, [9.00, 9.00, 9.00, 9.00, 43.00]"


def test_two_decimals_round_half_away_from_zero(spark):
    df = _one(spark, {"data_id": 1, "ts_ms": 2, **dict(zip(FEATURES, [23.125, 1.005, -0.001, float("nan"), 0.0]))})
    assert df.select(reading_line()).first()[0] == "1, 2, [23.13, 1.01, -0.00, NaN, 0.00]"


def test_score_and_alert_lines(spark):
    row = {"data_id": 5, "pred_data_id": 3, "ts_ms": 500,
           **dict(zip(FEATURES, [5.0, 7.0, 4.0, 5.0, 6.0])), **dict(zip(PRED_FEATURES, [2.0, 3.0, 4.0, 5.0, 6.0])),
           "distance": 5.0}
    df = _one(spark, row)
    assert df.select(score_line()).first()[0] == (
        "[5 : 3] [500 : 500] [5.00, 7.00, 4.00, 5.00, 6.00 : 2.00, 3.00, 4.00, 5.00, 6.00] => 5.000000"
    )
    assert df.select(alert_line()).first()[0] == "[5 : 3] [5.00,7.00,4.00,5.00,6.00 : 2.00,3.00,4.00,5.00,6.00] => 5.000000"


# Lines made up for the test: good ones, padded ones and broken ones.
LINES = [
    ("run-1/inputData.txt", 1, "1, 100, [1.00, 2.00, 3.00, 4.00, 5.00]"),
    ("run-1/inputData.txt", 2, "  2, 200, [1.00, 2.00, 3.00, 4.00, 5.00]\r"),
    ("run-1/inputData.txt", 3, "3, 300, [1.00, 2.00, 3.00, 4."),
    ("run-1/inputData.txt", 4, ""),
    ("run-1/inputData.txt", 5, "５, 500, [1.00, 2.00, 3.00, 4.00, 5.00]"),
    ("run-1/outlierData.txt", 1, "6, 600, [NaN, 2.00, -3.50, 4.00, 45.00]"),
    ("run-1/predictionData.txt", 1, "7, 700, (1.00, 2.00, 3.00, 4.00, 5.00]"),
    ("run-1/inputData.txt", 6, "99999999999999999999, 1, [1.00, 2.00, 3.00, 4.00, 5.00]"),
    ("run-1/scoreData.txt", 1, "[31 : 1] [3100 : 3100] [2.40, 8.94, 39.91, 39.81, 10.37 : 0.66, 9.18, 40.38, 41.63, 9.37] => 2.760163"),
    ("run-1/console.log", 1, "\x1b[31m[WARNING] Distance between two feature vectors is outside the allowable range.\x1b[0m"),
    ("run-1/console.log", 2, "[60 : 30] [30.52,36.62,24.07,37.52,2.39 : 54.27,55.16,59.17,74.83,37.43] => 68.987278\r"),
    ("run-1/console.log", 3, "1772432529300 INFO checkpoint 965 complete"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_parse_reading_lines(spark):
    good, bad = legacy.parse_reading_lines(_lines(spark))
    got = {(r.file_name, r.line_no): r for r in good.collect()}
    assert sorted(got) == [("run-1/inputData.txt", 1), ("run-1/inputData.txt", 2), ("run-1/outlierData.txt", 1)]
    o = got[("run-1/outlierData.txt", 1)]
    assert o.kind == "outlier" and o.data_id == 6 and o.moisture == -3.5 and o.temperature != o.temperature
    quarantined = {(r.file_name, r.line_no) for r in bad.collect()}
    assert ("run-1/inputData.txt", 3) in quarantined and ("run-1/inputData.txt", 4) in quarantined
    assert ("run-1/inputData.txt", 5) in quarantined and ("run-1/predictionData.txt", 1) in quarantined
    assert ("run-1/inputData.txt", 6) in quarantined


def test_parse_score_lines(spark):
    rows = {r.kind: r for r in legacy.parse_score_lines(_lines(spark)).collect()}
    assert set(rows) == {"score", "alert"}
    assert rows["score"].ts_ms == 3100 and rows["score"].distance == 2.760163
    assert rows["alert"].ts_ms is None and rows["alert"].pred_data_id == 30 and rows["alert"].pred_pressure == 37.43


def test_alert_text_round_trip(spark, scratch):
    row = {"sensor_id": 7, "data_id": 9, "pred_data_id": 7,
           **dict(zip(FEATURES, [45.0] * 4 + [1.0])), **dict(zip(PRED_FEATURES, [7.0, 7.67, 6.33, 7.0, 18.67])),
           "distance": 78.032045}
    cols = ", ".join(f"{k} {'bigint' if isinstance(v, int) else 'double'}" for k, v in row.items())
    df = spark.createDataFrame([tuple(row.values())], cols)
    text.write_lines(text.alert_records(df), f"{scratch}/alerts")
    back = sorted(text.read_alert_lines(spark, f"{scratch}/alerts").collect(), key=lambda r: r.seq)
    assert [(r.sensor_id, r.seq) for r in back] == [(7, 1), (7, 2)]
    assert back[0].line.startswith("[WARNING]")
    assert back[1].line == "[9 : 7] [45.00,45.00,45.00,45.00,1.00 : 7.00,7.67,6.33,7.00,18.67] => 78.032045"
