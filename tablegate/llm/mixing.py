"""Mixing sources to target weights with exact quotas.

Targets: each source asks for its share of all words by weight, but at most
``most_repeats`` times its own size; what it can't fill is shared among the
others by weight until no source is above its limit.

Draw: a source's documents lie in a random but repeatable order, and passes
over that order follow one another until the target is reached. A document is
taken once for each pass in which its middle lies before the target.

Output shards: the drawn words of each source are cut into blocks. A splitting
tree halves the shards again and again, and at each node a multivariate
hypergeometric draw decides how many blocks of each source go left. Leaves thus
hold exact quotas that add up to every source's blocks, as if all blocks had
been shuffled together. Each shard takes its own consecutive blocks of every
source's random order and shuffles them locally.

The driver holds one row per source, as the weights do, and one number per
source and shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a source that are ordered on their own.
CELLS = 1024
#: Words of an output shard in a large mix, and the number of shards of a small one.
SHARD_WORDS = 100_000_000
LEAST_SHARDS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Words that each source gives; together as many as all sources have, if the caps allow it."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = most_repeats * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def split_quotas(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows); shard totals differ by one at most."""
    random = np.random.default_rng(seed)
    out = np.zeros((shards, len(blocks)), np.int64)

    def split(first: int, end: int, quota: np.ndarray) -> None:
        if end - first == 1:
            out[first] = quota
            return
        middle = (first + end) // 2
        n = int(quota.sum()) * (middle - first) // (end - first)
        left = random.multivariate_hypergeometric(quota, n, method="marginals")
        split(first, middle, left)
        split(middle, end, quota - left)

    split(0, shards, np.array(blocks, np.int64))
    return out


def draw(
    docs: DataFrame, weights: Sequence[float], shards: int | None = None, most_repeats: float = 3.0, block_words: int = 10_000, seed: int = 1
) -> DataFrame:
    """``docs`` with size, source_size, target and ``shards``: the output shard of each time a document is taken.

    ``weights`` go to the sources in code-point order, repeating; rows without
    a source form a source of their own, the last. Without ``shards`` their
    number follows from the words drawn. A NULL or empty text has no
    words and is never taken. Repeated rows count one by one. An empty table
    stays empty. Columns with the four names are replaced, all others kept.
    """
    spark = docs.sparkSession
    own = ["size", "source_size", "target", "shards"]
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.drop(*own).withColumns({"size": word_count(docs["text"]), "_place": place})
    sized = sized.withColumn("_cell", F.pmod("_place", F.lit(CELLS)))
    cells = sized.groupBy("source", "_cell").agg(F.sum("size").alias("_words")).checkpoint()
    totals = {r["source"]: r["n"] for r in cells.groupBy("source").agg(F.sum("_words").alias("n")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s))
    sizes = [totals[s] for s in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most_repeats)
    blocks = [int(-(-t // block_words)) for t in targets]
    shards = shards or max(LEAST_SHARDS, round(sum(targets) / SHARD_WORDS))
    ends = np.cumsum(split_quotas(blocks, shards, seed), axis=0).T.tolist()
    rows = list(zip(names, sizes, targets, ends, strict=True))
    shape = "_source string, source_size long, target double, _ends array<long>"
    sources = F.broadcast(spark.createDataFrame(rows, shape))

    before = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = cells.select("source", "_cell", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_base"))
    bases = bases.select(F.col("source").alias("_s"), F.col("_cell").alias("_c"), "_base")
    inside = Window.partitionBy("source", "_cell").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(F.broadcast(bases), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_cell") == F.col("_c")))
        .join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_middle", F.col("_base") + F.col("_before") + F.col("size") / 2)
    )
    times = F.when(F.col("size") > 0, F.ceil((F.col("target") - F.col("_middle")) / F.col("source_size"))).otherwise(0)
    passes = F.when(times > 0, F.sequence(F.lit(0), (times - 1).cast("int"))).otherwise(F.array().cast("array<int>"))

    def shard(k: Column) -> Column:
        block = F.floor((F.col("_middle") + k * F.col("source_size")) / block_words)
        return F.size(F.filter("_ends", lambda end: end <= block))

    kept = [c for c in docs.columns if c not in own]
    return placed.select(*kept, "size", "source_size", "target", F.transform(passes, shard).alias("shards"))


def mixed(docs: DataFrame, weights: Sequence[float], shards: int | None = None, seed: int = 1, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document is taken, in shuffled shards."""
    # What ``draw`` adds must not replace columns that the documents bring along.
    names = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "source", "text")}
    taken = draw(docs.withColumnsRenamed(names), weights, shards, seed=seed, **options)
    rows = taken.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns], F.posexplode("shards").alias("_pass", "_shard"))
    order = F.xxhash64(F.lit(seed), "_pass", "doc_id", "text")
    return rows.repartition("_shard").sortWithinPartitions("_shard", order).drop("_pass", "_shard")
