"""Pair forecasts with the readings they aimed at, and score the miss.

The pairing is an inner equi-join on the series keys and the exact target time:
sharing a bucket is not enough.  Duplicate times give every pairing.  The
shuffle key (series, ts_ms) spreads a hot series over all reducers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.operators.filters import is_alert
from gaugewatch.schema import DEFAULTS, FEATURES, PRED_FEATURES


def distance(measured: Sequence[str] = FEATURES, predicted: Sequence[str] = PRED_FEATURES) -> Column:
    """Unscaled Euclidean distance, squares added in feature order; a null operand gives NaN."""
    total = None
    for m, p in zip(measured, predicted):
        d = F.col(m) - F.col(p)
        total = d * d if total is None else total + d * d
    return F.coalesce(F.sqrt(total), F.lit(float("nan")))


def as_predictions(forecasts: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return forecasts.select(
        *keys,
        "ts_ms",
        F.col("data_id").alias("pred_data_id"),
        *extra,
        *[F.col(f).alias(p) for f, p in zip(FEATURES, PRED_FEATURES)],
    )


def join_forecasts(
    readings: DataFrame, forecasts: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """Readings paired with forecasts of equal keys and ts_ms: reading columns, then the forecast's."""
    keys = list(keys)
    left = readings.select(*keys, "data_id", "ts_ms", *FEATURES)
    right = as_predictions(forecasts, keys, extra)
    return left.join(right, [*keys, "ts_ms"], "inner").select(
        *keys, "data_id", "ts_ms", *FEATURES, "pred_data_id", *extra, *PRED_FEATURES
    )


def score(
    readings: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str],
    alert_threshold: float = DEFAULTS.alert_threshold,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Scores: each pairing with its distance and whether it alerts."""
    return (
        join_forecasts(readings, forecasts, keys, extra)
        .withColumn("distance", distance())
        .withColumn("is_alert", is_alert(alert_threshold))
    )


def unscored_forecasts(
    forecasts: DataFrame, clean: DataFrame, outliers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Forecasts with no clean reading at their target, and why: 'outlier' or 'missing'.

    The anti join needs no distinct on the clean side; only the (few) outlier
    times are made distinct, so that the left join cannot repeat a forecast.
    """
    keys = list(keys)
    targets_clean = clean.select(*keys, "ts_ms")
    targets_out = outliers.select(*keys, "ts_ms").distinct().withColumn("_outlier", F.lit(True))
    return (
        forecasts.select(*keys, "data_id", "ts_ms")
        .join(targets_clean, [*keys, "ts_ms"], "left_anti")
        .join(targets_out, [*keys, "ts_ms"], "left")
        .select(
            *keys,
            "data_id",
            "ts_ms",
            F.when(F.col("_outlier"), F.lit("outlier")).otherwise(F.lit("missing")).alias("reason"),
        )
    )
