"""Tell late replica forecasts from timely ones, the same way wherever a stream is cut.

A sensor's watermark is the latest target time among its forecasts emitted strictly
before.  A forecast is too late once that has passed its bucket's end by the allowed
lateness.  State per sensor is two target times and one emission time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from gaugewatch.operators.forecast import nan_features
from gaugewatch.schema import DEFAULTS, FEATURES, REPLICA_FORECASTS_SCHEMA

_BEFORE = np.iinfo(np.int64).min
JUDGED_SCHEMA = T.StructType(
    [*REPLICA_FORECASTS_SCHEMA.fields, T.StructField("bucket_end_ms", T.LongType()), T.StructField("watermark_ms", T.LongType())]
)
# Emission time of the newest forecasts, the latest target time among them, and that among all before.
_STATE = T.StructType([T.StructField(c, T.LongType()) for c in ("emitted_us", "newest_ms", "earlier_ms")])


def watermarks(emitted: np.ndarray, ts_ms: np.ndarray) -> np.ndarray:
    """For rows in emission order, the largest ``ts_ms`` of those emitted strictly earlier."""
    so_far = np.concatenate([[_BEFORE], np.maximum.accumulate(ts_ms)])
    return so_far[np.searchsorted(emitted, emitted, "left")]


def _judge(interval_ms: int):
    def fn(key, pdfs, state):
        rows = pd.concat(list(pdfs), ignore_index=True).sort_values("emitted_ts", kind="stable", ignore_index=True)
        emitted = rows["emitted_ts"].to_numpy("datetime64[us]").astype(np.int64)
        ts_ms = rows["ts_ms"].to_numpy(np.int64)
        if state.exists:
            last, newest, earlier = state.get
            emitted, ts_ms = np.concatenate([[_BEFORE, last], emitted]), np.concatenate([[earlier, newest], ts_ms])
        marks = watermarks(emitted, ts_ms)
        latest = emitted == emitted[-1]
        state.update((int(emitted[-1]), int(ts_ms[latest].max()), int(marks[-1])))
        marks = marks[-len(rows) :]
        rows["bucket_end_ms"] = rows["ts_ms"] // interval_ms * interval_ms + interval_ms
        rows["watermark_ms"] = pd.array(marks, "Int64")
        rows.loc[marks == _BEFORE, "watermark_ms"] = pd.NA
        yield rows[JUDGED_SCHEMA.names]

    return fn


def judged_forecasts(forecasts: DataFrame, interval_ms: int = DEFAULTS.interval_ms) -> DataFrame:
    """A stream of replica forecasts without null features, with ``bucket_end_ms`` and ``watermark_ms``."""
    complete = forecasts
    for f in FEATURES:
        complete = complete.filter(F.col(f).isNotNull())
    judged = complete.groupBy("sensor_id").applyInPandasWithState(
        _judge(interval_ms), outputStructType=JUDGED_SCHEMA, stateStructType=_STATE, outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return nan_features(judged)


def is_late(lateness_ms: int = DEFAULTS.lateness_ms):
    """The lateness counts from the bucket's last millisecond; without an earlier forecast none is late."""
    return F.coalesce(F.col("watermark_ms") >= F.col("bucket_end_ms") - 1 + lateness_ms, F.lit(False))
