"""The prefix trie of conversations: what a shared prefix cache would save.

Conversations that start with the same turns share a path from the root. A
node stands for one distinct sequence of first turns. Its name is the pair
(smallest member's id, depth), which no other node has.

Sums over subtrees come from an Euler tour. Every node has an arc that enters
it and one that leaves it; each arc knows the arc before it. Ranking that
linked list gives every arc's position and the totals of all arcs up to it,
and a node's subtree is what the totals gain between its two arcs. The list
is ranked in two steps: tasks follow the links inside fixed blocks of arcs,
then the few arcs that other blocks lead to are ranked by doubling, where the
distance that a link covers grows twofold each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.operators.sorted_groups import running_totals

#: Arcs that one task follows by itself, about 1 MB of numbers.
BLOCK = 1 << 15
#: Fingerprint of the empty sequence of turns.
ROOT = (0, 0, 0)
TOTALS = ("position", "leaves", "saved")


def _turn_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, said, bytes): role and text of each turn as one digest, and the text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"))
    return turns.where("conv_id IS NOT NULL").select("conv_id", "turn", said.alias("said"), F.octet_length(text).cast("long").alias("bytes"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the fingerprint (depth, a, b) of the turns up to it and that of the turns before.

    A fingerprint XORs 128 bits drawn from each turn and its position, so it
    needs no more than a running total.
    """
    placed = running_totals(_turn_digests(turns), ["conv_id"], ["turn", "said"], {"depth": F.lit(1)})
    placed = placed.withColumns({"x": F.xxhash64(F.lit(1), "depth", "said"), "y": F.xxhash64(F.lit("2"), "said", "depth")})
    narrow = placed.select("conv_id", "depth", "bytes", "x", "y")
    summed = running_totals(narrow, ["conv_id"], ["depth"], {}, {"a": F.col("x"), "b": F.col("y")})
    before = {"up_a": F.col("a").bitwiseXOR(F.col("x")), "up_b": F.col("b").bitwiseXOR(F.col("y"))}
    return summed.withColumns(before).drop("x", "y")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with one fingerprint, as one text of their ids each."""
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("depth", "a", "b")])
        ids = batch["conv_id"].to_numpy()
        if not len(ids):
            continue
        starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
        texts = [",".join(map(str, run.tolist())) for run in np.split(ids, starts[1:])]
        yield pa.RecordBatch.from_arrays([*map(pa.array, keys[:, starts]), pa.array(ids[starts]), pa.array(texts)], names=["depth", "a", "b", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined texts of each fingerprint, which come in order; holds one text at a time."""
    current, digest = None, None
    for batch in batches:
        done = []
        for *key, text in zip(*[batch[c].to_pylist() for c in ("depth", "a", "b", "ids")], strict=True):
            if key == current:
                digest.update(b",")
            else:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["depth", "a", "b", "ends_sha256"])
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*current, digest.hexdigest())], names=["depth", "a", "b", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256) of the conversations that end at each node.

    The ids of one node may fill several tasks; each joins its share, and only
    these texts, a few for millions of ids, meet in one task to be hashed in order.
    """
    key = ["depth", "a", "b"]
    sorted_ends = ends.repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    texts = sorted_ends.mapInArrow(_joined_ids, "depth long, a long, b long, first long, ids string")
    texts = texts.repartition(*key).sortWithinPartitions(*key, "first")
    return texts.mapInArrow(_hashed_ids, "depth long, a long, b long, ends_sha256 string")


def _nodes(prefixes: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, own saving and the digest of its ends."""
    key = ["depth", "a", "b"]
    nodes = prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("bytes").alias("bytes"),
        F.first("up_a").alias("up_a"),
        F.first("up_b").alias("up_b"),
    )
    everyone = conv_ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = everyone.select(*[F.lit(v).cast("long").alias(k) for k, v in zip(key, ROOT, strict=True)], "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"))
    nodes = nodes.unionByName(root, allowMissingColumns=True)

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end"))
    nowhere = F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(key, ROOT, strict=True)])
    ends = conv_ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("end", nowhere).alias("end")).select("conv_id", "end.*")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(_end_digests(ends), key, "left").join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("own_saving"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _follow_block(arcs: pa.Table) -> pa.Table:
    """Follow the links of one block until they leave it, adding up the totals on the way."""
    arc, before, sure = (arcs[c].to_numpy() for c in ("arc", "before", "sure"))
    order = np.lexsort((sure, arc))
    kept = order[np.concatenate([arc[order][1:] != arc[order][:-1], [True]])]
    arc, before = arc[kept], before[kept]
    at = np.searchsorted(arc, before)
    inside = (before >= 0) & (at < len(arc))
    inside[inside] = arc[at[inside]] == before[inside]
    here = np.arange(len(arc))
    to = np.where(inside, at, here)
    own = np.stack([np.ones(len(arc), np.int64), arcs["leaves"].to_numpy()[kept], arcs["saved"].to_numpy()[kept]])
    total = np.where(inside, own, 0)
    while (to[to] != to).any():
        total += total[:, to]
        to = to[to]
    total += own[:, to]
    return pa.table({"arc": arc, "before": before[to], **dict(zip(TOTALS, total, strict=True))})


def ranked(arcs: DataFrame) -> DataFrame:
    """(arc, position, leaves, saved): totals from the head of the linked list up to each arc.

    ``arcs`` has (arc, before, sure, leaves, saved), where ``before`` is the arc
    before, -1 for the head. Of several rows for one arc the surest counts.
    """
    whole = ", ".join(f"{t} long" for t in TOTALS)
    blocks = arcs.groupBy((F.col("arc") / BLOCK).cast("long").alias("block"))
    short = blocks.applyInArrow(_follow_block, f"arc long, before long, {whole}").checkpoint()

    left = short.join(short.where("before >= 0").select(F.col("before").alias("arc")).distinct(), "arc", "left_semi").checkpoint()
    while left.where("before >= 0").limit(1).count():
        farther = left.select(F.col("arc").alias("before"), F.col("before").alias("next"), *[F.col(t).alias(f"_{t}") for t in TOTALS])
        sums = [(F.col(t) + F.coalesce(f"_{t}", F.lit(0))).alias(t) for t in TOTALS]
        left = left.join(farther, "before", "left").select("arc", F.coalesce("next", F.lit(-1)).alias("before"), *sums).checkpoint()
    heads = left.select(F.col("arc").alias("before"), *[F.col(t).alias(f"_{t}") for t in TOTALS])
    return short.join(heads, "before", "left").select("arc", *[(F.col(t) + F.coalesce(f"_{t}", F.lit(0))).alias(t) for t in TOTALS])


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by ``turn``, NULL first, ties by a checksum of role and text. A
    NULL role or text counts as empty, rows without a conv_id count for
    nothing, and repeated rows are turns of their own. ``conv_ids`` may name
    more conversations, which have no turns. Without any conversation the result is empty.

    Columns: conv_id (smallest member), depth, parent_conv_id (NULL for the
    root), n_convs, n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (bytes of text that the subtree's members need not repeat),
    ends_sha256 (SHA-256 of the comma-joined ids of the conversations that end
    here, in ascending order), and the positions tour_from and tour_to, between
    which lie those of all nodes of the subtree.
    """
    known = turns.select("conv_id")
    if conv_ids is not None:
        known = known.unionByName(conv_ids.select("conv_id"))
    known = known.where("conv_id IS NOT NULL").distinct()

    # Siblings get neighbouring numbers, the oldest conversation first.
    nodes = running_totals(_nodes(_prefixes(turns).checkpoint(), known), [], ["parent_conv_id", "depth", "conv_id"], {"node": F.lit(1)}).checkpoint()
    families = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n_children")
    )
    nodes = nodes.join(families, ["conv_id", "depth"], "left").checkpoint()

    def arc(number, before, sure: int, leaf=F.lit(0), saved=F.lit(0)):
        values = {"arc": number, "before": before, "sure": F.lit(sure), "leaves": leaf, "saved": saved}
        return F.struct(*[v.cast("long").alias(k) for k, v in values.items()])

    # Node k is entered by arc 2k and left by arc 2k + 1. An eldest child follows its parent, the others a sibling.
    node, first = F.col("node") - 1, F.col("first") - 1
    enter = arc(2 * node, 2 * node - 1, 0)
    leave = arc(2 * node + 1, F.coalesce(2 * F.col("last") - 1, 2 * node), 0, F.col("first").isNull(), F.col("own_saving"))
    eldest = F.when(first.isNotNull(), arc(2 * first, 2 * node, 1))
    arcs = nodes.select(F.explode(F.array(enter, leave, eldest)).alias("arc")).where("arc IS NOT NULL").select("arc.*")

    gained = [F.sum(F.when(F.col("arc") % 2 == 0, -F.col(t)).otherwise(F.col(t))).alias(t) for t in TOTALS[1:]]
    subtrees = ranked(arcs).groupBy((F.floor(F.col("arc") / 2) + 1).alias("node")).agg(
        F.min("position").alias("tour_from"), F.max("position").alias("tour_to"), *gained
    )
    return nodes.join(subtrees, "node").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        "ends_sha256",
        "tour_from",
        "tour_to",
    )
