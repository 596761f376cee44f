"""Feature vectors as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugewatch.schema import FEATURES


def feature_vector(prefix: str = "") -> Column:
    """The five features of a row, in vector order, as one array."""
    return F.array(*[F.col(prefix + f) for f in FEATURES])


def unpack_prediction(c: str | Column) -> list[Column]:
    """A model's output array spread into double feature columns."""
    col = F.col(c) if isinstance(c, str) else c
    return [col[j].cast("double").alias(f) for j, f in enumerate(FEATURES)]


def vector_distance(a: str | Column, b: str | Column) -> Column:
    """Euclidean distance of two feature arrays, squares added in order."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    squares = F.zip_with(ca, cb, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, x: acc + x))
