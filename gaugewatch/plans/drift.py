"""Whether deployed models still beat the window mean, hour by hour, and whether their errors have changed.

Drift is the greatest distance between two cumulative distributions: an hour's and that of
all hours before it.  A model's values are put in order over many tasks: each takes a stretch
of them with the counts of what lies below, and compares every hour at every value in it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.operators.windows import number_series
from gaugewatch.plans.reports import HOUR_MS

# Counts (values times hours) that a task holds at once.
STRETCH_CELLS = 1 << 20


def excess_errors(deployed: DataFrame, baseline: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings that both detectors scored, with both distances, the sensor's model and the hour.

    Sensors without a model are left out, and so are NaN distances.
    """
    def distances(scores: DataFrame, name: str) -> DataFrame:
        return scores.where(~F.isnan("distance")).select("sensor_id", "data_id", "ts_ms", F.col("distance").alias(name))

    both = distances(deployed, "deployed").join(distances(baseline, "baseline").drop("ts_ms"), ["sensor_id", "data_id"])
    models = sensors.where(F.col("model_id").isNotNull()).select("sensor_id", "model_id").distinct()
    hour = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR_MS))
    return both.join(models, "sensor_id").select("model_id", hour.alias("hour_ms"), "deployed", "baseline")


def greatest_gaps(counted: DataFrame, hours: DataFrame, cells: int = STRETCH_CELLS) -> DataFrame:
    """Per model and hour the greatest difference between its cumulative shares and those of all earlier hours.

    ``counted`` has model_id, hour_ms, value and count; ``hours`` has each hour's ``n_readings`` and ``n_before``.
    """
    longest = hours.groupBy("model_id").count().agg(F.max("count")).first()[0] or 1
    values = counted.groupBy("model_id", "value").agg(F.collect_list(F.struct("hour_ms", "count")).alias("held"))
    numbered = number_series(values, ["model_id"], ["value"], F.floor(F.col("value") * 1024))
    stretch = F.floor((F.col("n") - 1) / max(1, cells // longest)).alias("stretch")
    rows = numbered.select("model_id", stretch, "n", F.explode("held").alias("held")).select("model_id", "stretch", "n", "held.*")

    sums = rows.groupBy("model_id", "stretch", "hour_ms").agg(F.sum("count").alias("count"))
    grid = sums.select("model_id", "stretch").distinct().join(hours, "model_id").join(sums, ["model_id", "stretch", "hour_ms"], "left")
    lower = Window.partitionBy("model_id", "hour_ms").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("below", F.coalesce(F.sum("count").over(lower), F.lit(0))).drop("count")

    def compare(key: tuple, values: pd.DataFrame, grid: pd.DataFrame) -> pd.DataFrame:
        grid = grid.sort_values("hour_ms")
        at = values["n"].to_numpy() - values["n"].min()
        counts = np.zeros((at.max() + 1, len(grid)))
        counts[at, np.searchsorted(grid["hour_ms"], values["hour_ms"])] = values["count"]
        counts = counts.cumsum(axis=0) + grid["below"].to_numpy()
        earlier = counts.cumsum(axis=1) - counts
        before = grid["n_before"].to_numpy()
        gaps = np.abs(counts / grid["n_readings"].to_numpy() - earlier / np.maximum(before, 1)).max(axis=0)
        return pd.DataFrame({"model_id": key[0], "hour_ms": grid["hour_ms"], "gap": gaps})[before > 0]

    keys = ["model_id", "stretch"]
    grid = grid.withColumnsRenamed({c: f"grid_{c}" for c in keys}).groupBy(*[f"grid_{c}" for c in keys])
    gaps = rows.groupBy(*keys).cogroup(grid).applyInPandas(compare, "model_id long, hour_ms long, gap double")
    return gaps.groupBy("model_id", "hour_ms").agg(F.max("gap").alias("drift"))


def model_drift(errors: DataFrame) -> DataFrame:
    """One row per model and hour: mean distances, the readings before it, and how far its excess errors have moved.

    ``errors`` are stored ``excess_errors``; a reading's excess is its deployed minus its baseline
    distance.  A model's first hour has no drift (null).
    """
    hours = errors.groupBy("model_id", "hour_ms").agg(
        F.count("*").alias("n_readings"), F.avg("deployed").alias("mean_deployed"), F.avg("baseline").alias("mean_baseline")
    )
    earlier = Window.partitionBy("model_id").orderBy("hour_ms").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("n_before", F.coalesce(F.sum("n_readings").over(earlier), F.lit(0)))
    excess = (F.col("deployed") - F.col("baseline")).alias("value")
    counted = errors.groupBy("model_id", "hour_ms", excess).agg(F.count("*").alias("count"))
    gaps = greatest_gaps(counted, hours.select("model_id", "hour_ms", "n_readings", "n_before"))
    return hours.join(gaps, ["model_id", "hour_ms"], "left").select(
        "model_id", "hour_ms", "n_readings", "mean_deployed", "mean_baseline", "n_before", "drift"
    )
