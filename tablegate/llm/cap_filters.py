"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector belongs to the ``CAPS`` filters that it is
closest to. Vectors with a high cosine share filters. Directions come from
random product codes: after a random rotation a vector is cut in two blocks,
each block has its own list of code words, and every pair of code words is a
direction. The closest pairs are made of the closest words of each block, so
most directions are never looked at.

The number of directions follows the number of vectors, so filters do not fill
up as the table grows. Vectors that share a filter and a label are compared
exactly.

A rotation is random, so how often one code parts two vectors depends on their
cosine alone, and codes miss independently. The rate is measured on random
pairs that lie exactly at the threshold, and there are as many codes as bring
the chance that all of them part such a pair below ``MISSED``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.vectors import cosine, distinct_vectors, matrix, usable
from tablegate.operators.graph import component_labels

CAPS = 8
MISSED = 1e-7


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


class ProductCode:
    """A random rotation and ``words`` code words for each half of a vector."""

    def __init__(self, dimensions: int, words: int, seed: int):
        random = np.random.default_rng(seed)
        self.turn = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0].astype(np.float32)
        self.half = (dimensions + 1) // 2
        self.first = _unit(random.normal(size=(words, self.half))).astype(np.float32)
        self.second = _unit(random.normal(size=(words, max(1, dimensions - self.half)))).astype(np.float32)

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = x @ self.turn
        rest = x[:, self.half :] if x.shape[1] > self.half else np.zeros((len(x), 1), np.float32)
        return x[:, : self.half] @ self.first.T, rest @ self.second.T

    def closest(self, x: np.ndarray) -> np.ndarray:
        """For each row of ``x`` the ``CAPS`` directions it is closest to, or all if there are fewer."""
        words = len(self.first)
        k = min(CAPS, words)
        a, b = self._scores(x)
        i, j = (np.argpartition(-s, k - 1, axis=1)[:, :k] for s in (a, b))
        sums = np.take_along_axis(a, i, 1)[:, :, None] + np.take_along_axis(b, j, 1)[:, None, :]
        best = np.argsort(-sums.reshape(len(x), -1), axis=1, kind="stable")[:, :CAPS]
        return np.take_along_axis(i, best // k, 1) * words + np.take_along_axis(j, best % k, 1)


@lru_cache(maxsize=16)
def _code(dimensions: int, words: int, seed: int) -> ProductCode:
    return ProductCode(dimensions, words, seed)


def _parted(dimensions: int, words: int, threshold: float, pairs: int = 4096) -> float:
    """Upper estimate of the share of vector pairs at cosine ``threshold`` that have no direction of a code in common."""
    random = np.random.default_rng(1)
    missed = 0
    for _ in range(0, pairs, 256):
        x, away = _unit(random.normal(size=(2, 256, dimensions)))
        away = _unit(away - (away * x).sum(axis=1, keepdims=True) * x)
        y = threshold * x + np.sqrt(1 - threshold**2) * away
        a, b = (_code(dimensions, words, 0).closest(v.astype(np.float32)) for v in (x, y))
        missed += int((~(a[:, :, None] == b[:, None, :]).any(axis=(1, 2))).sum())
    return (missed + 3 * np.sqrt(missed) + 5) / pairs


def codes_for(dimensions: int, size: int, threshold: float) -> tuple[int, int]:
    """Code words and number of codes for ``size`` vectors: fewer, wider filters where one code would part most pairs."""
    words = max(16, int(np.ceil(np.sqrt(8 * size))))
    if dimensions == 1:
        return words, 1
    threshold = min(1.0, max(-1.0, threshold))
    while (parted := _parted(dimensions, words, threshold)) > 0.5 and words > 1:
        words //= 2
    return words, 1 if words == 1 else int(np.ceil(np.log(MISSED) / np.log(parted)))


def near_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """(a, b) with a < b for all rows of ``nodes`` (node, label, embedding) found at cosine >= threshold."""
    sizes = nodes.groupBy(F.size("embedding").alias("length")).count().collect()
    codes = {r["length"]: codes_for(r["length"], r["count"], threshold) for r in sizes}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 256) for b in batches for k in range(0, b.num_rows, 256)):
            lengths = np.array([len(v) for v in batch["embedding"]])
            for n in np.unique(lengths).tolist():
                some = batch.take(pa.array(np.flatnonzero(lengths == n)))
                x = _unit(matrix(some["embedding"])).astype(np.float32)
                words, many = codes[n]
                for seed in range(many):
                    caps = _code(n, words, seed).closest(x)
                    kept = some.select(["node", "label"]).take(pa.array(np.repeat(np.arange(len(x)), caps.shape[1])))
                    columns = [*kept.columns, pa.array(np.full(caps.size, n, np.int32)), pa.array(caps.ravel() * many + seed)]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "label", "length", "cap"])

    label = nodes.schema["label"].dataType.simpleString()
    caps = nodes.select("node", "label", "embedding").mapInArrow(decode, f"node long, label {label}, length int, cap long").checkpoint()
    left, right = caps.withColumnRenamed("node", "a"), caps.withColumnRenamed("node", "b")
    pairs = left.join(right, ["label", "length", "cap"]).where("a < b").select("a", "b").distinct()
    vectors = nodes.select("node", "embedding")
    both = pairs.join(vectors.toDF("a", "x"), "a").join(vectors.toDF("b", "y"), "b")
    return both.where(cosine(F.col("x"), F.col("y")) >= threshold).select("a", "b")


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``. Unusable vectors (NULL, zero, NULL or non-finite components) and
    rows without a label link with nothing. Equal vectors are compared once and
    counted in full. An empty table gives an empty result.
    """
    able = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull()).select("vec_id", "label", "embedding")
    nodes = distinct_vectors(able, ["label"]).checkpoint()
    pairs = near_pairs(nodes, threshold).checkpoint()
    ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = nodes.select("node", "copies")
    others = ways.join(copies.toDF("b", "n"), "b").groupBy("a").agg(F.sum("n").alias("near"))
    # The larger end of a pair is the meeting point of both.
    components = component_labels(pairs.select("a", "b").union(pairs.select("b", "b")), "a", "b")
    found = nodes.join(others, F.col("node") == F.col("a"), "left").drop("a").join(components, F.col("node") == F.col("a"), "left")
    found = found.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = able.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~(usable(F.col("embedding")) & F.col("label").isNotNull())).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
