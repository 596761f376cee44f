"""Check old runs' text outputs against one another before relying on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.operators.filters import is_alert
from gaugewatch.operators.scoring import distance
from gaugewatch.schema import DEFAULTS, FEATURES, PRED_FEATURES
from gaugewatch.sources.legacy import run_of

# Text outputs round features to two decimals, which moves a distance by less than this.
ROUNDING = 0.03
_PAIR = ["run", "data_id", "pred_data_id", *FEATURES, *PRED_FEATURES, "distance"]


def _differs(written: Column, computed: Column) -> Column:
    """Apart by more than rounding, or NaN on one side only."""
    one_nan = F.isnan(written) != F.isnan(computed)
    return one_nan | (~F.isnan(written) & (written != computed) & (F.abs(written - computed) > ROUNDING))


def audit_runs(lines: DataFrame, scores: DataFrame, alert_threshold: float = DEFAULTS.alert_threshold) -> DataFrame:
    """Per run how many scores and alerts it has, and how many don't fit its other outputs.

    ``lines`` and ``scores`` are the parsed lines of ``sources.legacy``.  Equal lines count once,
    since a run that restarted repeats them; NaN equals NaN.
    """
    lines, scores = lines.withColumn("run", run_of()), scores.withColumn("run", run_of())
    alerts = scores.where("kind = 'alert'").select(*_PAIR).distinct()
    scores = scores.where("kind = 'score'").select(*_PAIR, "ts_ms").distinct()
    reading = ["run", "data_id", "ts_ms", *FEATURES]
    inputs = lines.where("kind = 'input'").select(*reading).distinct().withColumn("has_reading", F.lit(True))
    forecasts = lines.where("kind = 'prediction'").select(
        "run", F.col("data_id").alias("pred_data_id"), "ts_ms", *[F.col(f).alias(p) for f, p in zip(FEATURES, PRED_FEATURES)]
    )
    checked = (
        scores.join(inputs, reading, "left")
        .join(forecasts.distinct().withColumn("has_forecast", F.lit(True)), ["run", "pred_data_id", "ts_ms", *PRED_FEATURES], "left")
        .join(alerts.withColumn("has_alert", F.lit(True)), _PAIR, "left")
    )
    of_scores = checked.groupBy("run").agg(
        F.count("*").alias("n_scores"),
        F.count_if(F.col("has_reading").isNull()).alias("n_no_reading"),
        F.count_if(F.col("has_forecast").isNull()).alias("n_no_forecast"),
        F.count_if(_differs(F.col("distance"), distance())).alias("n_wrong_distance"),
        F.count_if(is_alert(alert_threshold) & F.col("has_alert").isNull()).alias("n_no_alert"),
    )
    known = scores.select(*_PAIR).distinct().withColumn("has_score", F.lit(True))
    of_alerts = alerts.join(known, _PAIR, "left").groupBy("run").agg(
        F.count("*").alias("n_alerts"), F.count_if(F.col("has_score").isNull()).alias("n_stray_alerts")
    )
    runs = lines.select("run").union(alerts.select("run")).union(scores.select("run")).distinct()
    counts = ("n_scores", "n_alerts", "n_no_reading", "n_no_forecast", "n_wrong_distance", "n_no_alert", "n_stray_alerts")
    found = runs.join(of_scores, "run", "left").join(of_alerts, "run", "left")
    return found.select("run", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
