"""Helpers for tables of embeddings: usable vectors, cosine, copies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Neither NULL nor empty nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors of equal length, in double precision; rows may differ in length."""

    @F.arrow_udf("double")
    def measure(left: pa.Array, right: pa.Array) -> pa.Array:
        lengths = left.value_lengths().to_numpy(zero_copy_only=False)
        out = np.empty(len(left))
        for n in np.unique(lengths):
            here = np.flatnonzero(lengths == n)
            x, y = matrix(left.take(pa.array(here))), matrix(right.take(pa.array(here)))
            out[here] = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        return pa.array(out)

    return measure(a, b)


def distinct_vectors(vectors: DataFrame, within: list[str]) -> DataFrame:
    """One row per distinct (``within``, embedding): its smallest vec_id as ``node``, and how many rows share it."""
    return vectors.groupBy(*within, "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
