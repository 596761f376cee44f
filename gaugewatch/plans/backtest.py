"""Try every registered model on every sensor's stored readings.

All models forecast the same chunk of a series in one pass, which returns a few sums
per chunk instead of a forecast per reading and model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugewatch.models.registry import load_registry, runnable
from gaugewatch.operators.trials import chunked_trials, trials_of
from gaugewatch.schema import DEFAULTS

RESULT_SCHEMA = (
    "sensor_id long, model_id long, n_usable long, n_common long, mean_distance double, alert_rate double, "
    "model_rank int, is_assigned boolean"
)


def backtest_models(
    clean: DataFrame,
    sensors: DataFrame,
    models: DataFrame,
    horizon_ms: int = DEFAULTS.horizon_ms,
    alert_threshold: float = DEFAULTS.alert_threshold,
) -> DataFrame:
    """One row per sensor and model: how far its forecasts miss, and its rank for that sensor.

    Models are compared over the common trials, those in which every model has a forecast and
    a distance; a sensor without any has nulls.  Equal means rank by the lower model_id.
    """
    registry = load_registry(runnable(models))
    if not registry:
        return clean.sparkSession.createDataFrame([], RESULT_SCHEMA)
    ids = sorted(registry)
    runners = [registry[i].batch_model() for i in ids]
    sums = T.StructType(
        [T.StructField("sensor_id", T.LongType()), T.StructField("n_common", T.LongType())]
        + [T.StructField(f"{c}_{i}", t) for i in ids for c, t in
           (("usable", T.LongType()), ("alerts", T.LongType()), ("total", T.DoubleType()))]
    )

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        trials = trials_of(group)
        distances = np.full((len(ids), len(trials.n)), np.nan)
        for row, model in zip(distances, runners):
            picked = np.flatnonzero(trials.n >= model.window_size)
            if len(picked):
                miss = trials.targets[picked] - model.predict(trials.windows(model.window_size, picked))
                row[picked] = np.sqrt((miss * miss).sum(axis=1))
        usable = ~np.isnan(distances)
        common = distances[:, usable.all(axis=0)]
        out = {"sensor_id": key[0], "n_common": common.shape[1]}
        for i, ok, d in zip(ids, usable, common):
            out |= {f"usable_{i}": ok.sum(), f"alerts_{i}": (d > alert_threshold).sum(), f"total_{i}": d.sum()}
        return pd.DataFrame([out])

    largest = max(m.window_size for m in runners)
    chunks = chunked_trials(clean, ["sensor_id"], largest, horizon_ms)
    per_chunk = chunks.groupBy("sensor_id", "_chunk").applyInPandas(run, sums)
    # Each sensor's models are summed side by side, in the same order, so models that forecast alike tie exactly.
    per_sensor = per_chunk.groupBy("sensor_id").agg(*[F.sum(c).alias(c) for c in sums.names[1:]])
    per_model = F.explode(F.array(*[
        F.struct(F.lit(i).cast("long").alias("model_id"), *[F.col(f"{c}_{i}").alias(c) for c in ("usable", "alerts", "total")])
        for i in ids
    ]))
    found = per_sensor.select("sensor_id", "n_common", per_model.alias("m")).select("sensor_id", "n_common", "m.*")
    compared = F.col("n_common") > 0
    found = found.withColumn("mean_distance", F.when(compared, F.col("total") / F.col("n_common")))
    rank = F.row_number().over(Window.partitionBy("sensor_id").orderBy("mean_distance", "model_id"))
    assigned = sensors.select("sensor_id", "model_id").distinct().withColumn("is_assigned", F.lit(True))
    return found.withColumn("model_rank", F.when(compared, rank)).join(assigned, ["sensor_id", "model_id"], "left").select(
        "sensor_id", "model_id", F.col("usable").alias("n_usable"), "n_common", "mean_distance",
        F.when(compared, F.col("alerts") / F.col("n_common")).alias("alert_rate"),
        "model_rank", F.coalesce("is_assigned", F.lit(False)).alias("is_assigned"),
    )
