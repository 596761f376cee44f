"""Alert limits learned from past scores: one for each sensor, and one for the fleet.

A limit is an exact order statistic of very many distances.  No task sorts them: they are
counted in coarse, then in fine classes of size, and only the distances of one fine class
are put in order.  Equal distances are one row with a count throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.operators.windows import number_series
from gaugewatch.schema import DEFAULTS

# What a calibration needs of the scores.
SCORE_COLUMNS = ("sensor_id", "ts_ms", "data_id", "pred_data_id", "distance")
# Of this many calibration scores, one may lie above the limit.
SCORES_PER_ALERT = 1000
# Classes per unit of log(1 + value), coarse ones first.
CLASSES = (1 << 12, 1 << 28)
# Time span of a series numbered by one task.
BLOCK_MS = 1 << 22


def nth_largest(counted: DataFrame, keys: Sequence[str], skipped: Column) -> DataFrame:
    """Per key the value that has ``skipped`` others before it, largest first; null keys form no group.

    ``counted`` holds keys, ``value`` (not negative, not NaN) and ``count``, how often it occurs;
    ``skipped`` is an expression of ``total``, the number of a key's values.
    """
    keys = list(keys)
    totals = counted.groupBy(*keys).agg(F.sum("count").alias("total")).select(*keys, skipped.alias("skipped"))
    left = counted.join(totals, keys)
    for size in (*[F.floor(F.log1p("value") * c) for c in CLASSES], F.col("value")):
        left = left.withColumn("class", size)
        classes = left.groupBy(*keys, "class", "skipped").agg(F.sum("count").alias("held"))
        larger = Window.partitionBy(*keys).orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
        classes = classes.withColumn("larger", F.coalesce(F.sum("held").over(larger), F.lit(0)))
        hit = classes.where((F.col("larger") <= F.col("skipped")) & (F.col("skipped") < F.col("larger") + F.col("held")))
        hit = hit.select(*keys, "class", (F.col("skipped") - F.col("larger")).alias("skipped"))
        left = left.drop("skipped").join(hit, [*keys, "class"]).drop("class")
    return left.select(*keys, "value")


def calibration_rows(scores: DataFrame) -> DataFrame:
    """Scores with a distance, and whether each is in the earlier half of its sensor's, which calibrates."""
    rows = scores.where(~F.isnan("distance")).select(*SCORE_COLUMNS)
    numbered = number_series(rows, ["sensor_id"], ["ts_ms", "data_id", "pred_data_id"], F.floor(F.col("ts_ms") / BLOCK_MS))
    totals = rows.groupBy("sensor_id").agg(F.count("*").alias("total"))
    calibrates = F.col("n") <= F.floor(F.col("total") / 2)
    return numbered.join(totals, "sensor_id").select("sensor_id", "distance", calibrates.alias("calibrates"))


def alert_limits(rows: DataFrame, alert_threshold: float = DEFAULTS.alert_threshold) -> DataFrame:
    """Per sensor its own limit and the fleet's, and how often its later scores exceed them and today's.

    ``rows`` are stored ``calibration_rows``.  Without calibration rows a limit and its count are null.
    """
    counted = rows.where("calibrates").groupBy("sensor_id", F.col("distance").alias("value")).agg(F.count("*").alias("count"))
    skipped = F.floor(F.col("total") / SCORES_PER_ALERT)
    own = nth_largest(counted, ["sensor_id"], skipped).withColumnRenamed("value", "own_limit")
    everywhere = counted.groupBy(F.lit(0).alias("fleet"), "value").agg(F.sum("count").alias("count"))
    fleet = nth_largest(everywhere, ["fleet"], skipped).first()
    limits = rows.join(own, "sensor_id", "left").withColumn("fleet_limit", F.lit(fleet and fleet["value"]).cast("double"))

    def alerts(limit: Column) -> Column:
        return F.when(F.first(limit).isNotNull(), F.count_if(~F.col("calibrates") & (F.col("distance") > limit)))

    return limits.groupBy("sensor_id").agg(
        F.count_if("calibrates").alias("n_calibration"), F.count_if(~F.col("calibrates")).alias("n_test"),
        F.first("own_limit").alias("own_limit"), F.first("fleet_limit").alias("fleet_limit"),
        alerts(F.lit(alert_threshold)).alias("alerts_now"), alerts(F.col("own_limit")).alias("alerts_own"),
        alerts(F.col("fleet_limit")).alias("alerts_fleet"),
    )
