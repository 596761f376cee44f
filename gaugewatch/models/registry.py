"""The model registry: look models up and turn registry rows into runnable models.

A registry row names a model (name, version, signature), its backend and kind,
its window size W and horizon, and for a dense network its weights.  Every
backend runs on the executors: a dense model's weights travel with the task
(a few thousand floats), a native kind becomes a column expression.  The
registry is configuration, so it is read whole, after checking that it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.models.arrays import BatchModel, DenseWeights



@dataclass(frozen=True)
class RegisteredModel:
    model_id: int
    model_name: str
    version: int
    signature: str | None
    backend: str
    kind: str
    n_features: int
    window_size: int
    horizon_ms: int
    hidden: int | None
    w1: tuple | None
    b1: tuple | None
    w2: tuple | None
    b2: tuple | None

    @property
    def is_dense(self) -> bool:
        return self.kind == "dense"

    def dense_weights(self) -> DenseWeights:
        return DenseWeights.from_lists(
            self.w1, self.b1, self.w2, self.b2, self.hidden, self.n_features, self.window_size
        )

    def batch_model(self) -> BatchModel:
        """The model as a NumPy batch function, built once per Python worker."""
        if self.is_dense:
            weights = self.dense_weights()
            return BatchModel(load=lambda: weights, window_size=self.window_size, kind=self.kind)
        from gaugewatch.models import arrays

        fn = {"window_mean": arrays.window_mean_batch, "last_value": arrays.last_value_batch, "ramp": arrays.ramp_batch}[
            self.kind
        ]
        return BatchModel(load=lambda: fn, window_size=self.window_size, kind=self.kind)


def _rows(models: DataFrame) -> list[RegisteredModel]:
    out = []
    for r in models.collect():
        d = r.asDict()
        out.append(
            RegisteredModel(
                model_id=d["model_id"],
                model_name=d["model_name"],
                version=d["version"],
                signature=d.get("signature"),
                backend=d["backend"],
                kind=d["kind"],
                n_features=d["n_features"],
                window_size=d["window_size"],
                horizon_ms=d["horizon_ms"],
                hidden=d.get("hidden"),
                w1=tuple(d["w1"]) if d.get("w1") is not None else None,
                b1=tuple(d["b1"]) if d.get("b1") is not None else None,
                w2=tuple(d["w2"]) if d.get("w2") is not None else None,
                b2=tuple(d["b2"]) if d.get("b2") is not None else None,
            )
        )
    return out


def runnable(models: DataFrame) -> DataFrame:
    """Registry rows that can run: a dense network needs all its weight lists."""
    weights = F.lit(True)
    for c in ("w1", "b1", "w2", "b2"):
        weights = weights & F.col(c).isNotNull()
    return models.filter((F.col("kind") != "dense") | weights)


def load_registry(models: DataFrame, model_ids: DataFrame | None = None) -> dict[int, RegisteredModel]:
    """Registry rows by model_id; with ``model_ids``, only those in use."""
    if model_ids is not None:
        models = models.join(model_ids.select("model_id").distinct(), "model_id", "left_semi")
    return {m.model_id: m for m in _rows(models)}


def find_model(models: DataFrame, name: str, version: int, signature: str) -> RegisteredModel:
    """The one registry row with this name, version and signature; anything else is an error."""
    found = _rows(
        models.filter(
            (F.col("model_name") == name) & (F.col("version") == version) & (F.col("signature") == signature)
        )
    )
    if len(found) != 1:
        raise LookupError(f"expected one model {name} v{version} '{signature}', found {len(found)}")
    return found[0]
