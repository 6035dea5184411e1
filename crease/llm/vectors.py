"""Vectors as numpy matrices: which rows can be compared, and cosines that repeat exactly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable(vectors: DataFrame, id_column: str, vector_column: str, *more: Column) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``size`` of the comparable rows."""
    vector = F.col(vector_column).cast("array<double>")
    own = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size"), *more)
    return own.where(comparable(F.col("vector")) & F.col("id").isNotNull())


def matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def unit(m: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that very large or small components stay finite."""
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def exact_cosines(rows: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Cosines of unit rows with one unit vector, equal for equal rows wherever they stand."""
    return (rows * one).sum(axis=1)
