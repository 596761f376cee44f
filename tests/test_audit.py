"""Audited runs against plain sets of parsed lines."""

import math

import pytest

from gaugewatch import queries as Q
from gaugewatch.plans.audit import audit_runs
from gaugewatch.schema import FEATURES, PRED_FEATURES
from gaugewatch.sources import legacy


def expected(lines, scores):
    """run -> counts in the result's order."""
    nan = lambda values: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)
    run = lambda r: r.file_name.rpartition("/")[0]
    of = lambda rows, kind, names: {(run(r), *nan(r[n] for n in names)) for r in rows if r.kind == kind}
    pair = ["data_id", "pred_data_id", *FEATURES, *PRED_FEATURES, "distance"]
    reading = ["data_id", "ts_ms", *FEATURES]
    inputs, forecasts = of(lines, "input", reading), of(lines, "prediction", reading)
    alerts, found = of(scores, "alert", pair), of(scores, "score", [*pair, "ts_ms"])
    out = {run(r): [0] * 7 for r in [*lines, *scores]}
    for name, i, j, *values, d, ts in found:
        measured, predicted = values[:5], values[5:]
        true = "NaN" if "NaN" in values else math.dist(measured, predicted)
        wrong = (true == "NaN") != (d == "NaN") or (d != "NaN" and abs(true - d) > 0.03)
        missing = (name, i, ts, *measured) not in inputs, (name, j, ts, *predicted) not in forecasts
        unannounced = d != "NaN" and d > 41 and (name, i, j, *values, d) not in alerts
        for k, add in ((0, 1), (2, missing[0]), (3, missing[1]), (4, wrong), (5, unannounced)):
            out[name][k] += add
    for alert in alerts:
        out[alert[0]][1] += 1
        out[alert[0]][6] += alert not in {f[:-1] for f in found}
    return {k: tuple(v) for k, v in out.items()}


def test_made_up_run(spark):
    reading, forecast = "[1.00, 2.00, 3.00, 4.00, {}]", "[1.00, 2.00, 3.00, 4.00, 5.00]"
    score = "[{} : 1] [3100 : 3100] [1.00, 2.00, 3.00, 4.00, {} : 1.00, 2.00, 3.00, 4.00, 5.00] => {}"
    alert = "[{} : 1] [1.00,2.00,3.00,4.00,{} : 1.00,2.00,3.00,4.00,5.00] => {}"
    files = {
        "a/inputData.txt": [f"31, 3100, {reading.format('42.00')}", f"32, 3100, {reading.format('NaN')}"],
        "a/predictionData.txt": [f"1, 3100, {forecast}"],
        "a/scoreData.txt": [
            score.format(31, "42.00", "37.000000"), score.format(31, "42.00", "37.000000"),  # a repeated line
            score.format(31, "42.00", "41.500000"),  # wrong, and no alert
            score.format(32, "NaN", "NaN"), score.format(33, "NaN", "3.000000"),  # no reading, and a number for NaN
        ],
        "a/console.log": [alert.format(31, "42.00", "37.000000"), alert.format(31, "42.00", "99.000000")],
        "b/scoreData.txt": [score.format(31, "42.00", "37.020000")],
        "inputData.txt": [f"1, 100, {forecast}"],
    }
    rows = spark.createDataFrame([(f, i, line) for f, lines in files.items() for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    lines, scores = legacy.parse_reading_lines(rows)[0], legacy.parse_score_lines(rows)
    want = {"a": (4, 2, 1, 0, 2, 1, 1), "b": (1, 0, 1, 1, 0, 0, 0), "": (0,) * 7}
    assert {r.run: tuple(r)[1:] for r in audit_runs(lines, scores).collect()} == want
    assert {r.run: tuple(r)[1:] for r in audit_runs(lines.union(lines), scores.union(scores)).collect()} == want
    assert expected(lines.collect(), scores.collect()) == want
    assert audit_runs(lines.limit(0), scores.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_runs(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = expected(Q.ingest_legacy_lines(spark, tables).collect(), Q.ingest_legacy_scores(spark, tables).collect())
    assert {r.run: tuple(r)[1:] for r in Q.audit_legacy_runs(spark, tables).collect()} == want
