"""Nearest neighbours by exact comparison of every query with every vector.

Queries are taken in parts of bounded size. Each part goes to all executors,
which hold it against their vectors a tile at a time, as products of matrices,
and keep the nearest of each query. The nearest of all tasks then meet in one
window for each query. No neighbour is missed, however large the table grows.

The work is the number of queries times the number of vectors. Copies of a
vector are compared once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.vectors import cosine, distinct_vectors, matrix, usable

#: Components of the queries that are sent to the executors at a time.
PART = 4_000_000
TILE = 2048
#: Scores closer than this are ties, which go to the smaller node.
TIE = 1e-12
#: Vectors for each task, fewer if that would leave cores idle.
TASK = 100_000


def _unit(vectors: pa.Array) -> np.ndarray:
    x = matrix(vectors)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, nodes, unit vectors) for each length of the vectors in ``rows`` (node, embedding)."""
    lengths = rows["embedding"].value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths).tolist():
        some = rows.take(pa.array(np.flatnonzero(lengths == n)))
        yield n, some["node"].to_numpy(), _unit(some["embedding"])


class Nearest:
    """The ``most`` nearest nodes seen so far of each query; queries are unit vectors of one length."""

    def __init__(self, queries: np.ndarray, most: int):
        self.queries, self.most = queries, most
        self.score = np.full((len(queries), most), -np.inf)
        self.node = np.full((len(queries), most), -1, np.int64)

    def see(self, nodes: np.ndarray, vectors: np.ndarray) -> None:
        for first in range(0, len(self.queries), TILE):
            here = slice(first, first + TILE)
            scores = self.queries[here] @ vectors.T
            least = self.score[here, -1]
            if len(nodes) > self.most:
                # Only the best of this tile can be among the best of all.
                new = np.isinf(least)
                if new.any():
                    least = least.copy()
                    least[new] = np.partition(scores[new], len(nodes) - self.most, axis=1)[:, len(nodes) - self.most]
            query, at = np.nonzero(scores >= least[:, None] - TIE)
            if len(query):
                self._keep(first + query, nodes[at], scores[query, at])

    def _keep(self, query: np.ndarray, node: np.ndarray, score: np.ndarray) -> None:
        changed = np.unique(query)
        query = np.concatenate([query, np.repeat(changed, self.most)])
        node = np.concatenate([node, self.node[changed].ravel()])
        score = np.concatenate([score, self.score[changed].ravel()])
        order = np.lexsort((node, -np.round(score / TIE), query))
        query, node, score = query[order], node[order], score[order]
        starts = np.searchsorted(query, changed)
        best = starts[:, None] + np.arange(self.most)
        self.node[changed], self.score[changed] = node[best], score[best]


def _nearest_nodes(nodes: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    """(query, node): the ``most`` nearest of all ``nodes`` (node, embedding) for each of ``asked``, itself included."""
    context = nodes.sparkSession.sparkContext
    components = asked.agg(F.sum(F.size("embedding"))).first()[0] or 0
    parts = components // PART + 1
    spread = nodes.repartition(max(context.defaultParallelism, nodes.count() // TASK))
    found = None
    for part in range(parts):
        some = asked.where(F.pmod(F.xxhash64("node"), F.lit(parts)) == part).toArrow().combine_chunks()
        queries = context.broadcast({n: (ids, x) for batch in some.to_batches() for n, ids, x in _by_length(batch)})

        def search(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            best = {n: Nearest(x, most) for n, (_, x) in queries.value.items()}
            for batch in (b.slice(k, TILE) for b in batches for k in range(0, b.num_rows, TILE)):
                for n, ids, x in _by_length(batch):
                    if n in best:
                        best[n].see(ids, x)
            for n, b in best.items():
                held = b.score > -np.inf
                columns = [np.repeat(queries.value[n][0], held.sum(axis=1)), b.node[held], b.score[held]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "node", "score"])

        seen = spread.mapInArrow(search, "query long, node long, score double")
        order = Window.partitionBy("query").orderBy(F.desc(F.round(F.col("score") / TIE)), "node")
        best = seen.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).select("query", "node").checkpoint()
        queries.destroy()
        found = best if found is None else found.union(best)
    return found


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows for each row where ``is_query`` holds.

    Nearness is the cosine of the original vectors in double precision, ties go
    to the smaller vec_id. Unusable vectors (NULL, zero, NULL or non-finite
    components) neither ask nor answer. Vectors are near only to those of their
    own length. Equal vectors are separate answers. Fewer than ``k`` other rows are all returned.
    """
    able = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    nodes = distinct_vectors(able, []).select("node", "embedding").checkpoint()
    rows = able.join(nodes, "embedding").select("vec_id", "node").checkpoint()
    queries = rows.where(is_query(F.col("vec_id")))
    asked = nodes.join(queries.select("node").distinct(), "node").checkpoint()

    # The query's own node comes first; its copies are answers too.
    best = _nearest_nodes(nodes, asked, k + 1)
    members = Window.partitionBy("node").orderBy("vec_id")
    first = rows.withColumn("_n", F.row_number().over(members)).where(F.col("_n") <= k + 1).drop("_n")
    answers = best.join(first, "node").join(nodes.toDF("node", "y"), "node").join(asked.toDF("query", "x"), "query")
    answers = answers.select("query", "vec_id", cosine(F.col("x"), F.col("y")).alias("score"))
    own = queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    pairs = own.join(answers, "query").where(F.col("query_id") != F.col("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
