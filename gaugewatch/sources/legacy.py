"""Read back the text outputs of earlier runs.

Old runs left text files: readings, outliers and predictions as
``I, T, [v, v, v, v, v]`` lines, scores as ``[I : J] [T : U] [m, ... : p, ...] => d``
and a console log whose alerts read ``[I : J] [m,... : p,...] => d``.  The files
are dirty (padding, carriage returns, truncation, non-ASCII digits, stack
traces), so each line is matched whole against its format with a native regular
expression; well-formed lines become typed rows and the rest are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.schema import FEATURES, PRED_FEATURES

INT = r"[+-]?[0-9]+"
NUM = r"(?:[+-]?[0-9]+(?:\.[0-9]+)?|NaN|Infinity|-Infinity)"
READING_LINE = rf"^({INT}), ({INT}), \[({NUM}), ({NUM}), ({NUM}), ({NUM}), ({NUM})\]$"
SCORE_LINE = (
    rf"^\[({INT}) : ({INT})\] \[({INT}) : ({INT})\] "
    rf"\[({NUM}), ({NUM}), ({NUM}), ({NUM}), ({NUM}) : ({NUM}), ({NUM}), ({NUM}), ({NUM}), ({NUM})\] => ({NUM})$"
)
ALERT_LINE = (
    rf"^\[({INT}) : ({INT})\] "
    rf"\[({NUM}),({NUM}),({NUM}),({NUM}),({NUM}) : ({NUM}),({NUM}),({NUM}),({NUM}),({NUM})\] => ({NUM})$"
)
ANSI_COLOUR = r"\x1b\[[0-9;]*m"
# Text file names of the reading-like outputs, and the kind each holds.
READING_FILES = {"inputData.txt": "input", "outlierData.txt": "outlier", "predictionData.txt": "prediction"}
SCORE_FILE = "scoreData.txt"
CONSOLE_FILE = "console.log"


def base_name(c: str = "file_name") -> Column:
    return F.regexp_extract(F.col(c), r"([^/]*)$", 1)


def run_of(c: str = "file_name") -> Column:
    """The run folder: the file name before its last '/'."""
    return F.regexp_extract(F.col(c), r"^(.*)/[^/]*$", 1)


def stripped(c: str = "line") -> Column:
    """The line without surrounding white space (carriage returns included)."""
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def _group(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i)


def _long(s: Column) -> Column:
    return s.try_cast("long")


def _double(s: Column) -> Column:
    return s.try_cast("double")


def parse_reading_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed reading, outlier and prediction lines as rows, and the quarantined rest."""
    kinds = F.create_map(*[x for k, v in READING_FILES.items() for x in (F.lit(k), F.lit(v))])
    src = lines.select("file_name", "line_no", "line", kinds[base_name()].alias("kind")).filter(
        F.col("kind").isNotNull()
    )
    s = stripped()
    ok = s.rlike(READING_LINE)
    fields = [_long(_group(s, READING_LINE, 1)).alias("data_id"), _long(_group(s, READING_LINE, 2)).alias("ts_ms")]
    fields += [_double(_group(s, READING_LINE, 3 + j)).alias(f) for j, f in enumerate(FEATURES)]
    parsed = src.filter(ok).select("file_name", "line_no", "kind", "line", *fields)
    # An integer too long for 64 bits does not make a reading either.
    good = parsed.filter(F.col("data_id").isNotNull() & F.col("ts_ms").isNotNull()).drop("line")
    bad = src.filter(~ok).select(
        "file_name", "line_no", "line", F.when(s == "", F.lit("empty")).otherwise(F.lit("malformed")).alias("reason")
    ).unionByName(
        parsed.filter(F.col("data_id").isNull() | F.col("ts_ms").isNull()).select(
            "file_name", "line_no", "line", F.lit("out_of_range").alias("reason")
        )
    )
    return good, bad


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Score lines and console alert lines as typed score rows; other lines are skipped."""
    name = base_name()
    s = F.regexp_replace(stripped(), ANSI_COLOUR, "")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    src = lines.select("file_name", "line_no", name.alias("_base"), s.alias("_s"))
    sc = F.col("_s")

    def rows(pattern: str, kind: str, has_ts: bool) -> DataFrame:
        g = (lambda i: _group(sc, pattern, i))
        off = 4 if has_ts else 2
        ts = _long(g(3)) if has_ts else F.lit(None).cast("long")
        cols = [
            "file_name",
            "line_no",
            F.lit(kind).alias("kind"),
            _long(g(1)).alias("data_id"),
            _long(g(2)).alias("pred_data_id"),
            ts.alias("ts_ms"),
            *[_double(g(off + 1 + j)).alias(f) for j, f in enumerate(FEATURES)],
            *[_double(g(off + 6 + j)).alias(f) for j, f in enumerate(PRED_FEATURES)],
            _double(g(off + 11)).alias("distance"),
        ]
        base = SCORE_FILE if kind == "score" else CONSOLE_FILE
        out = src.filter((F.col("_base") == base) & sc.rlike(pattern)).select(*cols)
        valid = F.col("data_id").isNotNull() & F.col("pred_data_id").isNotNull()
        if has_ts:
            valid = valid & F.col("ts_ms").isNotNull()
        return out.filter(valid)

    return rows(SCORE_LINE, "score", True).unionByName(rows(ALERT_LINE, "alert", False))


def recovered_readings(parsed: DataFrame) -> DataFrame:
    """Readings of each old run: input and outlier lines, first copy of each data_id.

    A run that restarted repeats lines; the first by (file_name, line_no) wins.
    """
    first = F.min(F.struct("file_name", "line_no", "ts_ms", *FEATURES)).alias("_first")
    return (
        parsed.filter(F.col("kind").isin("input", "outlier"))
        .withColumn("run", run_of())
        .groupBy("run", "data_id")
        .agg(first)
        .select("run", "data_id", "_first.ts_ms", *[F.col(f"_first.{f}").alias(f) for f in FEATURES])
    )
