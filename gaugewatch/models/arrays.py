"""Forecast models that run on batches of NumPy windows.

A batch model is a function from float32 windows shaped (B, N, W), features
first and oldest reading first, to forecasts shaped (B, N).  The dense network
of the model registry and any user Python model take this form.
"""

from __future__ import annotations

from collections.abc import Callable
import uuid
from dataclasses import dataclass, field

import numpy as np

BatchFn = Callable[[np.ndarray], np.ndarray]
_LOADED: dict[str, BatchFn] = {}


def window_mean_batch(x: np.ndarray) -> np.ndarray:
    return (x.astype(np.float64).sum(axis=2) / x.shape[2]).astype(np.float32)


def last_value_batch(x: np.ndarray) -> np.ndarray:
    return x[:, :, -1].astype(np.float32)


def ramp_batch(x: np.ndarray) -> np.ndarray:
    """sum t * x[t] / sum t over t = 1..W, oldest first, in double."""
    w = x.shape[2]
    t = np.arange(1, w + 1, dtype=np.float64)
    acc = np.zeros(x.shape[:2], dtype=np.float64)
    for i in range(w):
        acc = acc + x[:, :, i].astype(np.float64) * t[i]
    return (acc / t.sum()).astype(np.float32)


def saved_dense_model(path: str, window_size: int) -> BatchModel:
    """A dense network read from a saved ``.npz`` file on the executors, once per worker.

    The path must be readable from every executor (a shared or distributed file system).
    """
    return BatchModel(load=lambda: DenseWeights.load_file(path), window_size=window_size, kind="dense")


def mean_of(*fns: BatchFn) -> BatchFn:
    """Several batch models run as replicas on the same windows, averaged in double."""

    def run(x: np.ndarray) -> np.ndarray:
        total = None
        for fn in fns:
            y = np.asarray(fn(x)).astype(np.float64)
            total = y if total is None else total + y
        return total / len(fns)

    return run


@dataclass(frozen=True)
class DenseWeights:
    """One hidden ReLU layer: out = b2 + w2 . relu(w1 . x + b1).

    Inputs, weights and both layers' values are float32.  Each sum is taken in double and
    rounded once, so it doesn't depend on the order in which a machine adds.

    x is the window flattened feature-major (x[f * W + t]); w1 is H x N*W and w2
    is N x H, both row-major.
    """

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    n_features: int
    window_size: int

    @classmethod
    def from_lists(cls, w1, b1, w2, b2, hidden: int, n_features: int, window_size: int) -> DenseWeights:
        n_in = n_features * window_size
        w1a = np.asarray(w1, dtype=np.float32).reshape(hidden, n_in)
        w2a = np.asarray(w2, dtype=np.float32).reshape(n_features, hidden)
        return cls(w1a, np.asarray(b1, dtype=np.float32), w2a, np.asarray(b2, dtype=np.float32), n_features, window_size)

    def save(self, path: str) -> None:
        """Write the weights as a NumPy ``.npz`` file (a saved model)."""
        with open(path, "wb") as f:
            np.savez(f, w1=self.w1, b1=self.b1, w2=self.w2, b2=self.b2,
                     shape=np.array([self.n_features, self.window_size], dtype=np.int64))

    @classmethod
    def load_file(cls, path: str) -> DenseWeights:
        with np.load(path) as z:
            n_features, window_size = (int(v) for v in z["shape"])
            return cls(z["w1"], z["b1"], z["w2"], z["b2"], n_features, window_size)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        flat = x.reshape(x.shape[0], -1).astype(np.float32).astype(np.float64)
        hidden = (flat @ self.w1.T.astype(np.float64) + self.b1).astype(np.float32)
        hidden = np.maximum(hidden, np.float32(0)).astype(np.float64)
        return (hidden @ self.w2.T.astype(np.float64) + self.b2).astype(np.float32)


@dataclass(frozen=True)
class BatchModel:
    """A batch function with the window size it expects.

    ``load`` builds the function; it is called once per Python worker process
    and the result is reused for every batch, like a loaded saved model.
    """

    load: Callable[[], BatchFn]
    window_size: int
    kind: str = "python"
    batch_size: int = 4096
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def fn(self) -> BatchFn:
        # Python workers are reused across tasks, so a module-level cache keeps
        # one loaded model per worker process rather than one per task.
        if self.key not in _LOADED:
            _LOADED[self.key] = self.load()
        return _LOADED[self.key]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Apply in batches of ``batch_size``; results do not depend on it.

        The function's own dtype is kept: models return float32, an average of
        models returns the double mean of their float32 outputs.
        """
        fn = self.fn()
        out = [np.asarray(fn(x[i : i + self.batch_size])) for i in range(0, len(x), self.batch_size)]
        if not out:
            return np.zeros((0, x.shape[1]), dtype=np.float32)
        return np.concatenate(out, axis=0)


def window_mean_model(window_size: int) -> BatchModel:
    """The window mean as a batch model, the detector's default.

    Spark's sliding row frame recomputes an aggregate over all W rows for every
    row it emits; a NumPy sum over the strided windows of a chunk gives the same
    float32 means and measured about twice as fast for W = 100.
    """
    return BatchModel(load=lambda: window_mean_batch, window_size=window_size, kind="window_mean", key="window_mean")
