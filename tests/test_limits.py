"""Alert limits against sorted lists."""

import datetime
import math
import random

from pyspark.sql import functions as F

from gaugewatch import queries as Q
from gaugewatch.plans.limits import SCORE_COLUMNS, alert_limits, nth_largest
from gaugewatch.schema import FEATURES, RAW_READINGS_SCHEMA


def test_nth_largest_of_crowded_and_extreme_values(spark):
    rng = random.Random(2)
    groups = {
        "close": [5 + rng.randrange(300) * 1e-13 for _ in range(2000)],
        "alike": [3.25] * 900 + [0.0] * 100,
        "wide": [10.0 ** rng.randrange(-300, 300) for _ in range(500)] + [math.inf] * 3,
        "one": [0.0],
    }
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, value double")
    counted = rows.groupBy("g", "value").count()
    for skipped, of in ((F.lit(0), lambda n: 0), (F.floor(F.col("total") / 7), lambda n: n // 7), (F.col("total") - 1, lambda n: n - 1)):
        got = {r.g: r.value for r in nth_largest(counted, ["g"], skipped).collect()}
        assert got == {g: sorted(v, reverse=True)[of(len(v))] for g, v in groups.items()}


def test_limits_without_calibration_rows(spark):
    schema = "sensor_id long, distance double, calibrates boolean"
    (row,) = alert_limits(spark.createDataFrame([(1, 50.0, False)], schema)).collect()
    assert tuple(row) == (1, 0, 1, None, None, 1, None, None)
    rows = [(1, 50.0, False)] + [(2, float(i), True) for i in range(2500)] + [(2, 2497.0, False), (2, 2498.0, False), (2, 1.0, False)]
    got = {r.sensor_id: tuple(r)[1:] for r in alert_limits(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (0, 1, None, 2497.0, 1, None, 0), 2: (2500, 3, 2497.0, 2497.0, 2, 1, 1)}
    assert alert_limits(spark.createDataFrame([], schema)).count() == 0


def test_calibration_stages_only_what_it_needs_of_scores(spark, scratch, monkeypatch):
    rows = [(1, 1, i, 100 * i, *[2.0] * len(FEATURES), datetime.datetime(2026, 3, 2)) for i in range(1, 141)]
    spark.createDataFrame(rows, RAW_READINGS_SCHEMA).write.parquet(f"{scratch}/sensor_readings.parquet")
    staged, stage = {}, Q._staged
    monkeypatch.setattr(Q, "_staged", lambda spark, rows, name: staged.setdefault(name, stage(spark, rows, name)))
    (row,) = Q.calibrate_alert_limits(spark, scratch).collect()
    assert staged["staged_scores"].columns == list(SCORE_COLUMNS)
    assert (row.n_calibration, row.n_test, row.own_limit) == (5, 6, 0.0)
