"""Apply a model to every full window of clean readings and stamp the forecast.

A forecast keeps the id of its newest reading (the origin) and is stamped with
that reading's time plus the horizon (the target).  Native models are column
expressions over the sliding frame.  Batch models run in ``applyInPandas`` over
one (series, chunk) group at a time: the group holds at most C + W - 1 rows,
so its windows are a strided view of a small array and only the five feature
columns cross from the JVM to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugewatch.models.arrays import BatchModel
from gaugewatch.operators.windows import is_evaluated, number_series, own_rows, window_frame
from gaugewatch.schema import DEFAULTS, FEATURES


def series_order(df: DataFrame) -> list[str]:
    return [c for c in ("data_id", "ts_ms", *FEATURES) if c in df.columns]


def nan_features(df: DataFrame) -> DataFrame:
    """Arrow carries a pandas NaN back as null; a model output is never null, so restore NaN."""
    return df.select(*[F.coalesce(F.col(c), F.lit(float("nan"))).alias(c) if c in FEATURES else c for c in df.columns])


def stamp(df: DataFrame, horizon_ms: int) -> DataFrame:
    return df.withColumn("ts_ms", F.col("ts_ms") + F.lit(horizon_ms))


def _with_replica(keys: Sequence[str], replicas: int) -> list[str]:
    return [*keys, "replica"] if replicas > 1 else list(keys)


def forecast_native(
    numbered: DataFrame,
    keys: Sequence[str],
    model,
    size: int = DEFAULTS.window_size,
    stride: int = DEFAULTS.stride,
    horizon_ms: int = DEFAULTS.horizon_ms,
    extra: Sequence[str] = (),
    chunk_rows: int | None = None,
    replicas: int = 1,
) -> DataFrame:
    """Forecasts of a native model from numbered clean readings."""
    framed, frame = window_frame(numbered, keys, size, chunk_rows, replicas)
    keys = _with_replica(keys, replicas)
    out = framed.select(*keys, *extra, "data_id", "ts_ms", "n", *model.columns(frame, size), "_chunk", "_own_chunk")
    return stamp(own_rows(out).filter(is_evaluated(size, stride)), horizon_ms)


def forecast_batch(
    numbered: DataFrame,
    keys: Sequence[str],
    model: BatchModel | dict,
    stride: int = DEFAULTS.stride,
    horizon_ms: int = DEFAULTS.horizon_ms,
    extra: Sequence[str] = (),
    by: str | None = None,
    chunk_rows: int | None = None,
    replicas: int = 1,
) -> DataFrame:
    """Forecasts of a batch (NumPy) model from numbered clean readings.

    With ``by``, ``model`` maps each value of that column to a model of the same
    window size; the column must be constant within a series.
    """
    extra = list(extra)
    models = model if isinstance(model, dict) else None
    size = next(iter(models.values())).window_size if models else model.window_size
    framed, _ = window_frame(numbered, keys, size, chunk_rows, replicas)
    keys = _with_replica(keys, replicas)
    cols = [*keys, *extra, "data_id", "ts_ms", "n", *FEATURES, "_chunk", "_own_chunk"]
    framed = framed.select(*cols)
    in_fields = {f.name: f for f in framed.schema.fields}
    out_schema = T.StructType(
        [in_fields[c] for c in [*keys, *extra, "data_id", "ts_ms", "n"]]
        + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    )
    n_feat = len(FEATURES)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("n", kind="stable").reset_index(drop=True)
        n = pdf["n"].to_numpy()
        own = (pdf["_chunk"] == pdf["_own_chunk"]).to_numpy()
        pick = own & (n >= size)
        if stride != 1:
            pick &= n % stride == 0
        # The window ending at row i starts at row i - size + 1 of this group;
        # ``window_frame`` guarantees those rows are present for picked rows.
        rows = np.flatnonzero(pick)
        rows = rows[rows >= size - 1]
        result = pdf.loc[rows, [*keys, *extra, "data_id", "ts_ms", "n"]].reset_index(drop=True)
        if len(rows) == 0:
            for f in FEATURES:
                result[f] = pd.Series(dtype="float64")
            return result
        x = pdf[list(FEATURES)].to_numpy(dtype=np.float32)
        windows = np.lib.stride_tricks.sliding_window_view(x, size, axis=0)[rows - (size - 1)]
        chosen = models[pdf[by].iloc[0]] if models else model
        pred = chosen.predict(np.ascontiguousarray(windows)).astype(np.float64)
        for j, f in enumerate(FEATURES[:n_feat]):
            result[f] = pred[:, j]
        return result

    out = framed.groupBy(*keys, "_chunk").applyInPandas(run, schema=out_schema)
    return stamp(nan_features(out), horizon_ms)


def forecast(
    clean: DataFrame,
    keys: Sequence[str],
    model,
    size: int | None = None,
    stride: int = DEFAULTS.stride,
    horizon_ms: int = DEFAULTS.horizon_ms,
    numbered: bool = False,
    replicas: int = 1,
) -> DataFrame:
    """One forecast per evaluated window: keys, data_id, ts_ms (target), n and the features.

    With more than one of ``replicas`` each makes its own, told apart by the column ``replica``.

    Readings are ordered by data_id; repeated ids (which valid readings do not
    have) are ordered by time and then features, so the result is deterministic.
    """
    if isinstance(model, BatchModel):
        # Batch models read float32, which is half the size to shuffle.
        clean = clean.select(*[F.col(c).cast("float").alias(c) if c in FEATURES else c for c in clean.columns])
    df = clean if numbered else number_series(clean, keys, series_order(clean))
    if isinstance(model, BatchModel):
        return forecast_batch(df, keys, model, stride=stride, horizon_ms=horizon_ms, replicas=replicas)
    return forecast_native(
        df, keys, model, size=size or DEFAULTS.window_size, stride=stride, horizon_ms=horizon_ms, replicas=replicas
    )
