"""Row predicates of the detector: outliers, clean readings and alerts.

Both thresholds are strict and one-sided, and NaN never passes them: Spark
orders NaN above every number, so each test is guarded with ``isnan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.schema import DEFAULTS


def above(c: str | Column, threshold: float) -> Column:
    """``c > threshold`` where NaN and null are never above."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce((col > F.lit(threshold)) & ~F.isnan(col), F.lit(False))


def is_outlier(threshold: float = DEFAULTS.outlier_threshold) -> Column:
    """Only pressure decides: strictly above the threshold, NaN excluded."""
    return above("pressure", threshold)


def clean_readings(readings: DataFrame, threshold: float = DEFAULTS.outlier_threshold) -> DataFrame:
    return readings.filter(~is_outlier(threshold))


def outlier_readings(readings: DataFrame, threshold: float = DEFAULTS.outlier_threshold) -> DataFrame:
    return readings.filter(is_outlier(threshold))


def split_readings(readings: DataFrame, threshold: float = DEFAULTS.outlier_threshold) -> DataFrame:
    """Every reading once, flagged; clean and outlier outputs are filters of it."""
    return readings.withColumn("is_outlier", is_outlier(threshold))


def is_alert(threshold: float = DEFAULTS.alert_threshold) -> Column:
    return above("distance", threshold)


def alerts(scores: DataFrame, threshold: float = DEFAULTS.alert_threshold) -> DataFrame:
    return scores.filter(is_alert(threshold))
