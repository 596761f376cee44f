"""Old-output parsing and rescoring against plain Python over the same lines."""

import math
import re

import numpy as np
import pytest

from gaugewatch import queries as Q
from gaugewatch.schema import FEATURES
from tests.compare import duck

ASCII_INT = r"[+-]?[0-9]+"
VALUE = r"(?:[+-]?[0-9]+(?:\.[0-9]+)?|NaN|Infinity|-Infinity)"
KINDS = {"inputData.txt": "input", "outlierData.txt": "outlier", "predictionData.txt": "prediction"}


def _lines(tables):
    return duck("SELECT file_name, line_no, line FROM reading_lines", tables).itertuples(index=False)


def _reading_rows(tables):
    pat = re.compile(rf"({ASCII_INT}), ({ASCII_INT}), \[{', '.join([f'({VALUE})'] * 5)}\]")
    out = {}
    for f, n, line in _lines(tables):
        kind = KINDS.get(f.rsplit("/", 1)[-1])
        m = pat.fullmatch(line.strip()) if kind else None
        if m and abs(int(m.group(1))) < 2**63 and abs(int(m.group(2))) < 2**63:
            out[(f, n)] = (kind, int(m.group(1)), int(m.group(2)), *[float(m.group(3 + j)) for j in range(5)])
    return out


def _same(a, b):
    return all((x == y) or (isinstance(x, float) and math.isnan(x) and math.isnan(y)) for x, y in zip(a, b))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reading_lines(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = _reading_rows(tables)
    got = {(r.file_name, r.line_no): (r.kind, r.data_id, r.ts_ms, *[r[f] for f in FEATURES])
           for r in Q.ingest_legacy_lines(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(_same(got[k], want[k]) for k in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_lines(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    def v5(sep):
        return sep.join([f"({VALUE})"] * 5)

    score = re.compile(rf"\[({ASCII_INT}) : ({ASCII_INT})\] \[({ASCII_INT}) : ({ASCII_INT})\] \[{v5(', ')} : {v5(', ')}\] => ({VALUE})")
    alert = re.compile(rf"\[({ASCII_INT}) : ({ASCII_INT})\] \[{v5(',')} : {v5(',')}\] => ({VALUE})")
    want = {}
    for f, n, line in _lines(tables):
        base = f.rsplit("/", 1)[-1]
        s = re.sub(r"\x1b\[[0-9;]*m", "", line.strip()).strip()
        if base == "scoreData.txt" and (m := score.fullmatch(s)):
            want[(f, n)] = ("score", int(m.group(1)), int(m.group(2)), int(m.group(3)), *map(float, m.groups()[4:]))
        elif base == "console.log" and (m := alert.fullmatch(s)):
            want[(f, n)] = ("alert", int(m.group(1)), int(m.group(2)), None, *map(float, m.groups()[2:]))
    cols = ["kind", "data_id", "pred_data_id", "ts_ms", *FEATURES, *[f"pred_{f}" for f in FEATURES], "distance"]
    got = {(r.file_name, r.line_no): tuple(r[c] for c in cols) for r in Q.ingest_legacy_scores(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(_same(got[k], want[k]) for k in got)


def test_rescore_runs(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = _reading_rows(tables)
    first = {}
    for (f, n), (kind, data_id, ts, *feats) in sorted(rows.items()):
        if kind in ("input", "outlier"):
            first.setdefault((f.rsplit("/", 1)[0], data_id), (ts, feats))
    want = {}
    runs = sorted({r for r, _ in first})
    for run in runs:
        series = sorted((d, v) for (r, d), v in first.items() if r == run)
        clean = [(d, ts, f) for d, (ts, f) in series if not (f[4] > 42 and not math.isnan(f[4]))]
        x = np.array([c[2] for c in clean], dtype=np.float32).reshape(-1, 5)
        by_ts = {}
        for d, ts, f in clean:
            by_ts.setdefault(ts, []).append((d, f))
        for end in range(100, len(clean) + 1):
            mean = (x[end - 100:end].astype(np.float64).sum(axis=0) / 100).astype(np.float32).astype(np.float64)
            target = clean[end - 1][1] + 3000
            for d, f in by_ts.get(target, []):
                dist = math.sqrt(sum((a - b) * (a - b) for a, b in zip(f, mean)))
                want[(run, d, clean[end - 1][0])] = dist
    got = {(r.run, r.data_id, r.pred_data_id): r.distance for r in Q.rescore_legacy_runs(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9) or (math.isnan(got[k]) and math.isnan(want[k]))
