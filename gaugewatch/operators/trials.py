"""Model windows next to the readings that their forecasts aim at.

A trial is a clean reading with a full window behind it and a clean reading of the
same series exactly one horizon later.  Targets are joined on (series, time) and
windows cut into chunks of ordinals, so a hot series is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.operators.forecast import series_order
from gaugewatch.operators.windows import number_series, window_frame
from gaugewatch.schema import FEATURES

TARGETS = tuple(f"target_{f}" for f in FEATURES)


class Trials(NamedTuple):
    """The trials of one chunk: a stretch of its series, and where in it each window ends."""

    series: np.ndarray  # rows x features, float32, oldest first
    ends: np.ndarray  # per trial, the row of ``series`` that is its window's newest
    n: np.ndarray  # per trial, the ordinal of that reading
    targets: np.ndarray  # trials x features, double

    def windows(self, size: int, picked: np.ndarray) -> np.ndarray:
        """Windows of ``size`` readings of the picked trials, shaped (trials, features, size)."""
        views = np.lib.stride_tricks.sliding_window_view(self.series, size, axis=0)
        return np.ascontiguousarray(views[self.ends[picked] - (size - 1)])


def chunked_trials(clean: DataFrame, keys: Sequence[str], size: int, horizon_ms: int) -> DataFrame:
    """Numbered clean readings with their targets, chunked for windows of up to ``size`` readings.

    Group by the keys and ``_chunk``, and read a group with ``trials_of``.  A reading without a
    target has nulls there; one with several (repeated times) comes once for each.
    """
    keys = list(keys)
    readings = clean.select(*keys, "data_id", "ts_ms", *FEATURES)
    targets = readings.select(
        *keys, (F.col("ts_ms") - F.lit(horizon_ms)).alias("ts_ms"), F.lit(True).alias("has_target"),
        *[F.col(f).alias(t) for f, t in zip(FEATURES, TARGETS)],
    )
    numbered = number_series(readings, keys, series_order(readings)).join(targets, [*keys, "ts_ms"], "left")
    framed, _ = window_frame(numbered, keys, size)
    own = (F.col("_chunk") == F.col("_own_chunk")) & F.col("has_target").isNotNull()
    return framed.select(*keys, "_chunk", "n", own.alias("is_trial"), *FEATURES, *TARGETS)


def trials_of(group: pd.DataFrame) -> Trials:
    n = group["n"].to_numpy()
    ordinals, first = np.unique(n, return_index=True)
    is_trial = group["is_trial"].to_numpy(bool)
    return Trials(
        series=group[list(FEATURES)].to_numpy(np.float32)[first],
        ends=np.searchsorted(ordinals, n[is_trial]),
        n=n[is_trial],
        targets=group[list(TARGETS)].to_numpy(np.float64)[is_trial],
    )
