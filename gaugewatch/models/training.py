"""Learn a dense forecast network from stored readings, for the model registry.

The network starts as the window mean and learns what to add to it.  Its other hidden units
compare readings within a window, never their level, so it carries over to sensors that it
has not seen.  Each round solves the output layer exactly and moves the hidden layer down
its gradient; a step that doesn't help is halved.

Windows are built on the executors from staged chunks.  A pass over them returns a few sums
per partition, which are added up in a tree of tasks before the driver sees them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.models.arrays import DenseWeights, window_mean_batch
from gaugewatch.operators.trials import chunked_trials, trials_of
from gaugewatch.schema import DEFAULTS, FEATURES, MODELS_SCHEMA

N = len(FEATURES)
# The hidden layer starts by comparing the mean of this many newest readings with the window's.
RECENT = (1, 5, 20)
# Weight of the penalty on what is added to the window mean, relative to each unit's own size.
PENALTY = 1e-3
ROUNDS = 4
# Windows held in memory at once, and partitions whose sums one task adds up.
BATCH = 1024
FAN_IN = 64
CHUNK_SCHEMA = "is_test boolean, size int, series binary, ends binary, targets binary"


@dataclass(frozen=True)
class TrainedModel:
    """Weights with the number of examples and the squared errors, network and window mean, summed over features."""

    weights: DenseWeights
    n_train: int
    n_test: int
    train_error: float
    test_error: float
    base_train_error: float
    base_test_error: float

    def summary(self) -> dict:
        """The network's weights as lists, its examples and its root mean squared errors."""

        def rmse(error: float, count: int) -> float | None:
            return float(np.sqrt(error / (count * N))) if count else None

        return {
            **weight_lists(self.weights), "n_train": self.n_train, "n_test": self.n_test,
            "train_rmse": rmse(self.train_error, self.n_train), "test_rmse": rmse(self.test_error, self.n_test),
            "base_train_rmse": rmse(self.base_train_error, self.n_train),
            "base_test_rmse": rmse(self.base_test_error, self.n_test),
        }


def weight_lists(w: DenseWeights) -> dict:
    lists = {c: getattr(w, c).reshape(-1).tolist() for c in ("w1", "b1", "w2", "b2")}
    return {"hidden": len(w.b1), **lists}


def registry_row(
    weights: DenseWeights, model_id: int, name: str, version: int, registered_ts: datetime,
    horizon_ms: int = DEFAULTS.horizon_ms,
) -> tuple:
    """The network as a row of the model registry, in ``MODELS_SCHEMA``'s order."""
    row = dict.fromkeys(MODELS_SCHEMA.names) | weight_lists(weights) | {
        "model_id": model_id, "model_name": name, "version": version, "signature": "serving_default",
        "backend": "JAVAAPI", "kind": "dense", "n_features": N, "window_size": weights.window_size,
        "horizon_ms": horizon_ms, "input_name": "input", "output_name": "output", "registered_ts": registered_ts,
    }
    return tuple(row[c] for c in MODELS_SCHEMA.names)


def example_chunks(clean: DataFrame, size: int, horizon_ms: int, test_share: int) -> DataFrame:
    """Examples packed by chunk of a series; those that hold NaN are left out.

    Sensors whose id is divisible by ``test_share`` are for testing.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        trials = trials_of(group)
        bad = np.concatenate([[0], np.cumsum(np.isnan(trials.series).any(axis=1))])
        full = (trials.n >= size) & ~np.isnan(trials.targets).any(axis=1)
        full[full] = bad[trials.ends[full] + 1] == bad[trials.ends[full] + 1 - size]
        if not full.any():
            return pd.DataFrame({c.split()[0]: [] for c in CHUNK_SCHEMA.split(", ")})
        return pd.DataFrame({
            "is_test": [group["sensor_id"].iloc[0] % test_share == 0], "size": [int(full.sum())],
            "series": [trials.series.tobytes()], "ends": [trials.ends[full].astype(np.int64).tobytes()],
            "targets": [trials.targets[full].tobytes()],
        })

    chunks = chunked_trials(clean, ["sensor_id"], size, horizon_ms)
    return chunks.groupBy("sensor_id", "_chunk").applyInPandas(pack, CHUNK_SCHEMA)


def summed(
    chunks: DataFrame, size: int, sums_of: Callable[[np.ndarray, np.ndarray], np.ndarray], fan_in: int = FAN_IN
) -> np.ndarray | None:
    """The sum of ``sums_of(windows, targets)`` over all examples, or None without any."""

    def per_partition(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for group in groups:
            for series, ends, targets in zip(group["series"], group["ends"], group["targets"]):
                views = np.lib.stride_tricks.sliding_window_view(np.frombuffer(series, np.float32).reshape(-1, N), size, axis=0)
                starts, targets = np.frombuffer(ends, np.int64) - (size - 1), np.frombuffer(targets).reshape(-1, N)
                for i in range(0, len(starts), BATCH):
                    part = sums_of(np.ascontiguousarray(views[starts[i : i + BATCH]]), targets[i : i + BATCH])
                    total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "sums": [total.tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(s) for s in group["sums"]], axis=0)
        return pd.DataFrame({"part": [group["part"].iloc[0] // fan_in], "sums": [total.tobytes()]})

    sums, width = chunks.mapInPandas(per_partition, "part long, sums binary"), chunks.rdd.getNumPartitions()
    while width > fan_in:
        sums = sums.groupBy(F.floor(F.col("part") / fan_in)).applyInPandas(add, "part long, sums binary")
        width = -(-width // fan_in)
    rows = [np.frombuffer(r.sums) for r in sums.orderBy("part").collect()]
    return np.sum(rows, axis=0) if rows else None


def first_hidden_layer(size: int) -> np.ndarray:
    """Two units of opposite sign for each feature and each entry of ``RECENT``."""
    rows = []
    for feature in range(N):
        for recent in RECENT:
            w = np.zeros((N, size))
            w[feature] = -1 / size
            w[feature, -min(recent, size):] += 1 / min(recent, size)
            rows += [w.reshape(-1), -w.reshape(-1)]
    return np.array(rows)


def _with_window_mean(w1: np.ndarray, b1: np.ndarray, out: np.ndarray, size: int) -> DenseWeights:
    """The whole network: two units per feature that carry its mean, then the learned ones."""
    mean = np.repeat(np.eye(N), size, axis=1)
    keep = np.concatenate([np.eye(N), -np.eye(N)], axis=1) / size
    f32 = np.float32
    return DenseWeights(
        np.concatenate([mean, -mean, w1]).astype(f32), np.concatenate([np.zeros(2 * N), b1]).astype(f32),
        np.concatenate([keep, out[:-1].T], axis=1).astype(f32), out[-1].astype(f32), N, size,
    )


def _activations(x: np.ndarray, w1: np.ndarray, b1: np.ndarray) -> np.ndarray:
    """Hidden values of flat windows, with a constant 1 for the output's bias."""
    return np.concatenate([np.maximum(x @ w1.T + b1, 0), np.ones((len(x), 1))], axis=1)


def _residual(windows: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return windows.reshape(len(windows), -1).astype(np.float64), targets - windows.mean(axis=2, dtype=np.float64)


def _solve(train: DataFrame, size: int, w1: np.ndarray, b1: np.ndarray) -> tuple[np.ndarray, float] | None:
    """The best output layer for a hidden layer, and its penalised squared error."""
    units = len(b1) + 1

    def sums_of(windows, targets):
        x, rest = _residual(windows, targets)
        both = np.concatenate([_activations(x, w1, b1), rest], axis=1)
        return (both.T @ both).reshape(-1)

    sums = summed(train, size, sums_of)
    if sums is None:
        return None
    sums = sums.reshape(units + N, units + N)
    gram, cross = sums[:units, :units], sums[:units, units:]
    penalised = gram + np.diag(PENALTY * np.diag(gram))
    out = np.linalg.lstsq(penalised, cross, rcond=1e-10)[0]
    return out, float(np.trace(sums[units:, units:]) - 2 * (out * cross).sum() + (out * (penalised @ out)).sum())


def _gradient(train: DataFrame, size: int, w1: np.ndarray, b1: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the squared error for the hidden layer, kept blind to a window's level."""

    def sums_of(windows, targets):
        x, rest = _residual(windows, targets)
        hidden = _activations(x, w1, b1)
        back = ((hidden @ out - rest) @ out[:-1].T) * (hidden[:, :-1] > 0)
        return np.concatenate([(back.T @ x).reshape(-1), back.sum(axis=0)])

    sums = summed(train, size, sums_of)
    slope = sums[: w1.size].reshape(len(b1), N, size)
    return (slope - slope.mean(axis=2, keepdims=True)).reshape(w1.shape), sums[w1.size :]


def train_dense(chunks: DataFrame, size: int, rounds: int = ROUNDS) -> TrainedModel | None:
    """Train on stored ``example_chunks``; None when there is nothing to train on."""
    train = chunks.filter(~F.col("is_test"))
    w1 = first_hidden_layer(size)
    b1 = np.zeros(len(w1))
    solved = _solve(train, size, w1, b1)
    if solved is None:
        return None
    out, error = solved
    step, slope = 0.1, None
    for _ in range(rounds):
        slope = slope or _gradient(train, size, w1, b1, out)
        length = np.sqrt(sum((s * s).sum() for s in slope))
        if not length:
            break
        scale = step * np.linalg.norm(w1) / length
        tried = w1 - scale * slope[0], b1 - scale * slope[1]
        tried_out, tried_error = _solve(train, size, *tried)
        if tried_error < error:
            (w1, b1), out, error, slope = tried, tried_out, tried_error, None
        else:
            step /= 2
    return evaluated(chunks, _with_window_mean(w1, b1, out, size))


def evaluated(chunks: DataFrame, weights: DenseWeights) -> TrainedModel:
    """Errors of the network exactly as the detector runs it, and of the window mean."""

    def errors(windows, targets):
        return np.array([len(targets), *[((f(windows) - targets) ** 2).sum() for f in (weights, window_mean_batch)]])

    train, test = (summed(chunks.filter(F.col("is_test") == t), weights.window_size, errors) for t in (False, True))
    train, test = (np.zeros(3) if s is None else s for s in (train, test))
    return TrainedModel(weights, int(train[0]), int(test[0]), train[1], test[1], train[2], test[2])
