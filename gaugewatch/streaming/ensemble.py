"""The replica ensemble on a stream: emit a bucket as soon as P forecasts arrived.

A bucket's state is the count and per-feature sums of its first P usable forecasts and the
id and time of the newest of them.  A bucket is emitted once, when its P-th forecast
arrives, without waiting for the watermark.  Once the watermark has passed the bucket's end
by ``KEPT_MS`` its state is freed, and forecasts that come after that are dropped.
``streaming.lateness`` applies a tighter limit first, where one is wanted.

Buckets are small and many, so those of one series in ``BLOCK_MS`` of event time share a
state and are averaged together, as arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from gaugewatch.operators.ensemble import bucket_start, usable
from gaugewatch.operators.forecast import nan_features
from gaugewatch.schema import DEFAULTS, FEATURES

# How long a bucket's state outlives the bucket, in event time.
KEPT_MS = 15 * 60 * 1000
# Event time of one series whose buckets share a state.
BLOCK_MS = 6 * 60 * 60 * 1000

STATE_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.ArrayType(T.LongType())) for c in ("bucket_start_ms", "count", "data_id", "ts_ms")],
        *[T.StructField(f"s_{f}", T.ArrayType(T.DoubleType())) for f in FEATURES],
    ]
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("bucket_start_ms", T.LongType()),
        T.StructField("data_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
    ]
)


def _in_order(pdfs) -> pd.DataFrame:
    """Forecasts by bucket and, within it, in the order in which they count."""
    rows = pd.concat(list(pdfs), ignore_index=True)
    order = ["bucket_start_ms", "emitted_ts", "ts_ms", "data_id", "replica", *FEATURES]
    # NaN sorts last, as the highest value.
    return rows.iloc[np.lexsort([rows[c].to_numpy() for c in reversed(order)])]


def quorum_state_fn(replicas: int, interval_ms: int, kept_ms: int):
    def fn(key, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        # Buckets that start at or before this have been freed.
        freed = state.getCurrentWatermarkMs() - interval_ms - kept_ms
        rows = _in_order(pdfs)
        rows = rows[rows["bucket_start_ms"].to_numpy() > freed]
        old = [np.asarray(c) for c in state.get] if state.exists else [np.zeros(0, np.int64)] * 4 + [np.zeros(0)] * len(FEATURES)
        kept = old[0] > freed
        known = old[0][kept].astype(np.int64)
        of_row = rows["bucket_start_ms"].to_numpy(np.int64)
        starts = np.union1d(known, of_row)
        if not len(starts):
            if state.exists:
                state.remove()
            return
        count, data_id, ts_ms = np.zeros((3, len(starts)), np.int64)
        sums, added = np.zeros((2, len(starts), len(FEATURES)))
        at = np.searchsorted(starts, known)
        count[at], data_id[at], ts_ms[at] = (c[kept] for c in old[1:4])
        sums[at] = np.column_stack([c[kept] for c in old[4:]])

        bucket = np.searchsorted(starts, of_row)
        rank = np.arange(len(rows)) - np.searchsorted(of_row, of_row, "left")
        taken = rank < replicas - count[bucket]
        was_open = count < replicas
        values, ids, times = rows[list(FEATURES)].to_numpy(np.float64), rows["data_id"].to_numpy(np.int64), rows["ts_ms"].to_numpy(np.int64)
        for r in range(replicas):
            (nth,) = np.nonzero(taken & (rank == r))
            b = bucket[nth]
            added[b] += values[nth]
            count[b] += 1
            data_id[b], ts_ms[b] = ids[nth], times[nth]
        sums += added
        state.update((*(c.tolist() for c in (starts, count, data_id, ts_ms)), *sums.T.tolist()))
        state.setTimeoutTimestamp(int(starts[-1]) + interval_ms + kept_ms)

        done = was_open & (count >= replicas)
        if done.any():
            means = sums[done] / replicas
            yield pd.DataFrame(
                {"sensor_id": int(key[0]), "bucket_start_ms": starts[done], "data_id": data_id[done], "ts_ms": ts_ms[done],
                 **{f: means[:, j] for j, f in enumerate(FEATURES)}}
            )

    return fn


def stream_ensemble(
    forecasts: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    replicas: int = 3,
    interval_ms: int = DEFAULTS.interval_ms,
    kept_ms: int = KEPT_MS,
) -> DataFrame:
    """Averaged forecasts of a stream of replica forecasts, one per (series, bucket) with a quorum."""
    b = forecasts.filter(usable(forecasts)).withColumn("bucket_start_ms", bucket_start(interval_ms))
    b = b.withColumn("bucket_end", F.timestamp_millis(F.col("bucket_start_ms") + F.lit(interval_ms)))
    b = b.withWatermark("bucket_end", f"{kept_ms} milliseconds")
    b = b.withColumn("block", F.floor(F.col("bucket_start_ms") / BLOCK_MS))
    out = b.groupBy(*keys, "block").applyInPandasWithState(
        quorum_state_fn(replicas, interval_ms, kept_ms),
        outputStructType=OUTPUT_SCHEMA,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    return nan_features(out)
