"""Embeddings as exact integer vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest integer component kept as it is; with it, sums of squares over 500 components fit 64 bits.
LIMIT = 2**26


def usable(vector: Column) -> Column:
    """True where a vector has components and all of them are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def integers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x, held within LIMIT."""
    whole = lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x.cast("double") * scale))).cast("int")
    return F.transform(vector, whole)


@dataclass(frozen=True)
class Shape:
    """Number of vectors, their length, and the largest and the mean square of their components."""

    rows: int
    length: int
    most: int
    square: float


def shape(rows: DataFrame) -> Shape:
    """The shape of the integer column ``vector``; the smallest ``vec_id`` gives the length."""
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    most = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    found = rows.agg(F.count("*"), F.min_by(F.size("vector"), "vec_id"), F.max(most), F.avg(squares / F.size("vector"))).first()
    return Shape(found[0], found[1] or 0, found[2] or 0, found[3] or 0.0)


def exact_kind(bound: int) -> type:
    """The fastest number type in which whole numbers up to ``bound`` are exact."""
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return np.stack(vectors.to_numpy()).astype(np.int32)
