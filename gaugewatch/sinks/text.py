"""Text outputs of the detector: one line per row, one folder per series.

A run writes five outputs under its output folder: ``clean``, ``outliers``,
``predictions``, ``scores`` and ``alerts``.  Starting a run replaces those five
folders and nothing else; within a run the writer appends.  Files are compressed with
gzip, to about a third of their lines' size; ``spark.read.text`` reads them as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.functions.formats import alert_header, alert_line, reading_line, score_line

OUTPUTS = ("clean", "outliers", "predictions", "scores", "alerts")
# Upper bound on lines per text file.
MAX_LINES_PER_FILE = 1_000_000


def write_lines(lines: DataFrame, path: str, keys: Sequence[str] = ("sensor_id",), mode: str = "append",
                gathered: bool = False) -> None:
    """Write a ``line`` column as text, under one folder per series key.

    ``gathered`` says that the lines come from a stored table in which long stretches of a
    series lie together, as ingested readings and their forecasts do.  They are then written where
    they are read.  Otherwise the ``rebalance`` hint groups each series' rows into few tasks before the
    write, so the file count stays near the number of series; adaptive
    execution splits the partition of a very large series and merges small ones.
    """
    keys = list(keys)
    if keys and not gathered:
        lines = lines.hint("rebalance", *keys)
    writer = lines.select(*keys, "line").write.mode(mode).option("maxRecordsPerFile", MAX_LINES_PER_FILE)
    writer = writer.option("compression", "gzip")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.text(path)


def reading_lines(readings: DataFrame, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    return readings.select(*keys, "data_id", reading_line().alias("line"))


def score_lines(scores: DataFrame, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    return scores.select(*keys, "data_id", score_line().alias("line"))


def alert_records(alerts: DataFrame, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """One text record per alert: the header and the alert line, adjacent."""
    return alerts.select(*keys, "data_id", F.concat_ws("\n", alert_header(), alert_line()).alias("line"))


def _key_columns(df: DataFrame, keys: Sequence[str]) -> list:
    """Series keys from the folder names; an output with no rows has no folders."""
    return [(F.col(k) if k in df.columns else F.lit(None)).cast("long").alias(k) for k in keys]


def read_lines(spark: SparkSession, path: str, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Read a text output back: its series keys and each line."""
    df = spark.read.text(path)
    cols = _key_columns(df, keys)
    return df.select(*cols, F.col("value").alias("line"))


def read_alert_lines(spark: SparkSession, path: str, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Read the alert output back with ``seq`` 1 for each header and 2 for its line."""
    lines = read_lines(spark, path, keys)
    seq = F.when(F.col("line") == alert_header(), 1).otherwise(2)
    return lines.select(*keys, seq.alias("seq"), "line")
