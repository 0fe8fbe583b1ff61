"""Jaccard similarity join on word shingles by pivots and the triangle inequality.

Jaccard distance is a metric, but texts that don't resemble each other all lie
at distance 1, so pivots drawn from the corpus can't divide it by themselves.
Regions are therefore cells of random orders of all shingles: in each of
``BANDS`` divisions, documents share a region when their first shingle is the
same in ``ROWS`` independent orders. Two documents at the threshold of 0.8 miss
each other in every division with a chance below one in a billion; texts that
only share a passage rarely meet.

Each region is then joined by pivots. The first pivot is the most central member:
the one whose regions are the most crowded over all divisions. Edited copies of a text are
often nearer to the original than to each other, and the original shares a
region with most of them in every division. A pivot is compared exactly with
every member that sizes and one-bit samples leave open. Members within the
radius form one group with it and need no comparison among
themselves. Regions that still hold several groups take a new pivot from a random group, for
``PIVOTS`` rounds. In what is left then, members of different groups are compared directly
where the triangle inequality over their distances to the first pivot and the
parities of their shingles leave a link open. Parities never rule out a link:
each of ``PARITIES`` bits tells whether an odd number of shingles falls on it, so
two texts differ in at least as many shingles as bits.

Documents with equal shingle sets are one node, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.words import SHORT_SLICE, slices
from tablegate.operators.graph import component_labels

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 40, 4
#: Rounds in which each open region takes a new pivot.
PIVOTS = 2
#: Of 128 one-bit samples, so many may differ; pairs at the threshold stay below but for one in 10^8.
DIFFERING_BITS = 38
RADIUS = 1 - PERCENT / 100
PARITIES = 1024
PRIME = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.default_rng(20)
BYTE_VALUE = _random.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]  # capitals count as small letters
ORDERS = _random.integers(0, 1 << 31, (BANDS * ROWS, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1)).astype(np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    Words are runs of anything but ASCII white space. A text of fewer than
    ``SHINGLE`` words is one shingle, a text without words has none.
    """
    encoded = [t.encode() for t in texts.to_pylist()]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers = np.cumprod(np.full(len(data), PRIME))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[data] * powers)])
    # Dividing by the power at its start makes a word's hash independent of its place.
    inverse = np.cumprod(np.full(len(data), np.uint64(pow(int(PRIME), -1, 1 << 64))))
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    borders = np.searchsorted(starts, np.cumsum([0] + [len(e) + 1 for e in encoded]) + 1)
    run = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        run = _mixed(run * PRIME + words[k : k + len(run)])
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            yield np.unique(run[a : b - SHINGLE + 1])
        else:
            whole = np.array([b - a], np.uint64)
            for w in words[a:b]:
                whole = _mixed(whole * PRIME + w)
            yield whole[: b - a]


def _regions(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The region of a shingle set in each of the divisions, and its one-bit samples in two numbers."""
    low = np.full((BANDS * ROWS, 1), np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 4096):
        ranks = (short[k : k + 4096] ^ SHIFTS) * ORDERS
        low = np.minimum(low, (ranks ^ (ranks >> np.uint32(15))).min(axis=1, keepdims=True))
    region = np.arange(BANDS, dtype=np.uint64)
    for row in low.reshape(BANDS, ROWS).T:
        region = _mixed(region * PRIME + row)
    return region.astype(np.int64), np.packbits(low[:128, 0] & 1).view(np.int64)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITIES`` bits, whether an odd number of shingles falls on it."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % PARITIES, minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in slices(batch["text"], SHORT_SLICE):
            sizes, digests, regions, bits, parities = [], [], [], [], []
            for s in shingle_sets(texts):
                sizes.append(len(s))
                digests.append(int(_mixed(s).sum(dtype=np.uint64).astype(np.int64)))
                region, sample = _regions(s) if len(s) else (np.empty(0, np.int64), np.zeros(2, np.int64))
                regions.append(region)
                bits.append(sample)
                parities.append(_parities(s))
            columns = [batch["doc_id"].slice(done, len(texts)), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in (regions, bits, parities))]
            done += len(texts)
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "regions", "bits", "parities"])


def jaccard(a: Column, b: Column) -> Column:
    """Shingles that two texts share, and that they have together."""

    @F.arrow_udf("struct<shared: long, together: long>")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        shared, together = [], []
        for some in slices(left, SHORT_SLICE):
            for others in slices(right.slice(len(shared), len(some)), SHORT_SLICE):
                same_rows = left.slice(len(shared), len(others))
                for x, y in zip(shingle_sets(same_rows), shingle_sets(others), strict=True):
                    shared.append(len(np.intersect1d(x, y, assume_unique=True)))
                    together.append(len(x) + len(y) - shared[-1])
        return pa.StructArray.from_arrays([pa.array(shared, pa.int64()), pa.array(together, pa.int64())], ["shared", "together"])

    return compare(a, b)


def _may_link(a: str, b: str) -> Column:
    """Whether the sizes and samples of two members (structs) leave a link open."""
    similar_size = 100 * F.least(f"{a}.size", f"{b}.size") >= PERCENT * F.greatest(f"{a}.size", f"{b}.size")
    differing = sum(F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in (0, 1))
    return similar_size & (F.col(f"{a}.group") != F.col(f"{b}.group")) & (differing <= DIFFERING_BITS)


def _may_differ_little(a: str, b: str) -> Column:
    """Whether the parities of two members (structs) leave a link open; false only where there is none."""
    differing = sum(F.bit_count(F.col(f"{a}.parities")[k].bitwiseXOR(F.col(f"{b}.parities")[k])) for k in range(PARITIES // 64))
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _pivot(turn: int) -> Column:
    """The member that a region is measured from in this turn: its most central one, later that of a random group."""
    group = F.lit(0) if turn == 0 else F.xxhash64("m.group", F.lit(turn))
    return F.min_by("m", F.struct(group.alias("group"), (-F.col("m.crowd")).alias("crowd"), F.col("m.node").alias("node")))


def _measured(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, distance, linked) of distinct ``pairs`` (a, b) of documents."""
    both = pairs.distinct().join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    found = both.select("a", "b", jaccard(F.col("x"), F.col("y")).alias("j"))
    linked = 100 * F.col("j.shared") >= PERCENT * F.col("j.together")
    return found.select("a", "b", (1 - F.col("j.shared") / F.col("j.together")).alias("distance"), linked.alias("linked")).checkpoint()


def _components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked document; the second end of a link is where both meet."""
    return component_labels(links.select("a", "b").union(links.select("b", "b")), "a", "b").toDF("node", "component")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link when they share at least 80 % of all their distinct
    five-word shingles. ``component_id`` is the smallest doc_id reachable by links.
    NULL, empty and blank texts link with nothing. Rows without a doc_id have no
    component; rows with the same doc_id must have the same text. An empty table
    gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    profiles = texts.mapInArrow(_profiles, "doc_id long, n_shingles long, digest long, regions array<long>, bits array<long>, parities array<long>").checkpoint()
    key = ["digest", "n_shingles"]
    sets = profiles.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy(*key)
    sets = sets.agg(F.min("doc_id").alias("node"), F.min_by(F.struct("regions", "bits", "parities"), "doc_id").alias("s")).checkpoint()

    own = F.struct("node", F.col("n_shingles").alias("size"), "s.bits", F.col("node").alias("group")).alias("m")
    members = sets.select(F.explode("s.regions").alias("region"), own)
    shared = members.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowd = F.sum("n").over(Window.partitionBy("m.node"))
    members = members.join(shared, "region").select("region", F.col("m").withField("crowd", crowd).alias("m")).checkpoint()
    # Only texts that share a region are ever compared.
    needed = members.select(F.col("m.node").alias("doc_id")).distinct()
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(needed.hint("merge"), "doc_id").checkpoint()

    links, nearness = None, None
    for turn in range(PIVOTS):
        # A region whose members are all of one group is done.
        pivots = members.groupBy("region").agg(_pivot(turn).alias("pivot"), F.min("m.group").alias("a"), F.max("m.group").alias("b")).where("a != b").drop("a", "b")
        near = members.join(pivots, "region").where(_may_link("m", "pivot"))
        measured = _measured(near.select(F.col("m.node").alias("a"), F.col("pivot.node").alias("b")), texts)
        links = measured if links is None else links.union(measured)
        components = _components(links.where("linked"))
        nearness = measured if nearness is None else nearness
        grouped = members.join(components, F.col("m.node") == F.col("node"), "left")
        members = grouped.select("region", F.col("m").withField("group", F.coalesce("component", "m.group")).alias("m")).checkpoint()

    # What the triangle inequality over the first pivot leaves open is compared directly.
    still = members.groupBy("region").agg(_pivot(0)["node"].alias("b"), F.min("m.group").alias("x"), F.max("m.group").alias("y")).where("x != y").select("region", "b")
    rest = members.join(still, "region").withColumn("a", F.col("m.node")).join(nearness.select("a", "b", "distance"), ["a", "b"], "left")
    rest = rest.join(sets.select(F.col("node").alias("a"), "s.parities"), "a")
    rest = rest.select("region", F.col("m").withField("parities", F.col("parities")).alias("m"), "distance")
    window = F.coalesce(F.abs(F.col("d") - F.col("e")) <= RADIUS + 1e-9, F.lit(True))
    open_pairs = rest.toDF("region", "m", "d").join(rest.toDF("region", "o", "e"), "region").where((F.col("m.node") < F.col("o.node")) & window & _may_link("m", "o") & _may_differ_little("m", "o"))
    open_pairs = open_pairs.select(F.col("m.node").alias("a"), F.col("o.node").alias("b"))
    more = _measured(open_pairs, texts)

    components = _components(links.union(more).where("linked"))
    found = sets.select(*key, "node").join(components, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return profiles.join(found, key, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
