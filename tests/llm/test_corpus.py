"""Sharding, mixing and joins against plain versions on small tables made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablegate.llm import cap_filters, mixing, neighbour_graph, ring, shingle_join, toxicity
from tablegate.plans.workspace import ensure_checkpoint_dir


def test_ring_balances_rows_and_moves_few(spark):
    rows = spark.range(5003).withColumnRenamed("id", "doc_id")
    before = ring.assign_shards(rows, ["doc_id"], 8)
    counts = [r["count"] for r in before.groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 1
    assert before.groupBy("shard").agg((F.max("slot") + 1 == F.count_distinct("slot")).alias("ok")).where("not ok").count() == 0
    after = ring.assign_shards(rows, ["doc_id"], 9).select("doc_id", F.col("shard").alias("new"))
    moved = before.join(after, "doc_id").where("shard != new")
    # A ninth shard must take at least a ninth of the rows; few others may move.
    assert 5003 / 9 - 1 < moved.count() < 5003 / 5
    assert ring.assign_shards(rows.limit(0), ["doc_id"], 8).count() == 0


def test_sharding_keeps_all_columns(spark):
    rows = spark.range(40).selectExpr("id AS doc_id", "id * 2 AS _place", "'x' AS row", "id AS slot", "NULL AS _cell")
    found = ring.assign_shards(rows, ["doc_id"], 3)
    assert found.columns == ["doc_id", "_place", "row", "_cell", "shard", "slot"]
    assert found.where("_place = doc_id * 2 AND row = 'x' AND _cell IS NULL").count() == 40


def test_mix_equals_a_plain_draw_and_keeps_all_columns(spark):
    ensure_checkpoint_dir(spark)
    chance = random.Random(3)
    docs = [(i, chance.choice(["a", "a", "a", "b", None]), " w" * chance.randrange(40), i * 3, "kept") for i in range(900)] + [(None, "b", None, 0, "kept")]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string, size long, shards string")
    drawn = mixing.draw(table, [1, 2, 3], block_words=50).collect()
    sizes = {s: sum(d[2].count("w") for d in docs if d[1] == s and d[2]) for s in ("a", "b", None)}
    targets = dict(zip(sizes, mixing.capped_targets([*sizes.values()], [1, 2, 3], 3.0), strict=True))
    for source, size in sizes.items():
        rows = [r for r in drawn if r["source"] == source]
        taken = sum(r["size"] * len(r["shards"]) for r in rows)
        assert {(r["source_size"], r["target"]) for r in rows} == {(size, targets[source])} and abs(taken - targets[source]) <= 40
        assert max(len(r["shards"]) for r in rows) <= 3
        # Passes follow one another: nothing comes twice before all have come once.
        times = {len(r["shards"]) for r in rows if r["size"]}
        assert max(times) - min(times) <= 1
    out = mixing.mixed(table, [1, 2, 3], block_words=50)
    assert out.columns == table.columns and out.where("size != doc_id * 3 OR shards != 'kept'").count() == 0
    assert out.count() == sum(len(r["shards"]) for r in drawn)
    assert mixing.mixed(table.limit(0), [1]).count() == 0


def test_large_mixes_have_more_shards(spark, monkeypatch):
    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 100)
    table = spark.createDataFrame([(i, "a", "w " * 20) for i in range(2000)], "doc_id long, source string, text string")
    assert mixing.draw(table, [1], block_words=20).selectExpr("max(shards[0])").first()[0] == 399


def test_quotas_add_up_and_targets_respect_their_caps():
    quotas = mixing.split_quotas([5, 0, 1000, 77], 7, seed=3)
    assert quotas.sum(axis=0).tolist() == [5, 0, 1000, 77]
    assert np.ptp(quotas.sum(axis=1)) <= 1
    targets = mixing.capped_targets([10, 1000, 0], [3, 1, 2], 3.0)
    assert targets == [30.0, 980.0, 0.0]


def test_shingle_groups_equal_all_pairs(spark):
    ensure_checkpoint_dir(spark)
    chance = random.Random(4)
    texts = [None, "", " \n", "Two words", "two WORDS"]
    for _ in range(12):
        words = [str(chance.randrange(10**6)) for _ in range(chance.choice([4, 30, 200]))]
        for _ in range(4):
            changed = list(words)
            changed[chance.randrange(len(words))] = "other"
            texts += [" ".join(words), " ".join(changed)]
    sets = [frozenset(s.tolist()) for s in shingle_join.shingle_sets(pa.array([t or "" for t in texts]))]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["component_id"] for r in found.orderBy("doc_id").collect()] == component


def test_parities_never_overstate_a_difference():
    chance = np.random.default_rng(6)
    for size in (0, 1, 50, 5000):
        a = np.unique(chance.integers(0, 1 << 63, size, np.uint64))
        b = np.unique(np.concatenate([a[size // 10 :], chance.integers(0, 1 << 63, size // 10, np.uint64)]))
        bits = np.bitwise_count(shingle_join._parities(a) ^ shingle_join._parities(b)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_near_vectors_link_and_odd_ones_do_not(spark):
    ensure_checkpoint_dir(spark)
    x = np.random.default_rng(2).normal(size=(60, 16))
    x[30:] = x[:30] + 0.01
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(60, None, 1), (61, [0.0] * 16, 1), (62, [float("nan")] * 16, 1), (63, x[0].tolist(), None), (64, x[1].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in cap_filters.near_duplicates(table).collect()}
    assert len(found) == 65
    assert [found[i]["component_id"] for i in (30, 59, 64, 63, 61)] == [0, 29, 1, 63, 61]
    assert (found[1]["n_links"], found[2]["n_links"], found[60]["n_links"]) == (2, 1, 0)
    answers = neighbour_graph.nearest(table, lambda v: v == 1, k=2).orderBy("rank").collect()
    assert [r["vec_id"] for r in answers] == [64, 31]


def test_no_pair_just_above_the_threshold_is_missed(spark):
    ensure_checkpoint_dir(spark)
    x, away = np.random.default_rng(8).normal(size=(2, 10_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    y = 0.9801 * x + np.sqrt(1 - 0.9801**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    vectors = pa.array(np.concatenate([x, y]).astype(np.float32).tolist(), pa.list_(pa.float32()))
    nodes = spark.createDataFrame(pa.table({"node": np.arange(20_000), "label": np.ones(20_000, np.int32), "embedding": vectors}))
    assert cap_filters.near_pairs(nodes, 0.98).where("b = a + 10000").count() == 10_000


def test_unseen_spellings_never_borrow_evidence(spark):
    ensure_checkpoint_dir(spark)
    # Random letters made up for the test; the labels mean nothing.
    chance = random.Random(9)
    texts = [" ".join("".join(chance.choices("abcdefghijklm", k=8)) for _ in range(400)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.ToxicityModel(docs, labels, folds=4, held_out=2)
    unseen = spark.createDataFrame([("".join(chance.choices("nopqrstuvwxyz", k=8)),) for _ in range(2000)], "text string")
    assert unseen.select(model.evidence(F.col("text")).alias("e")).distinct().count() == 1


def test_nearest_neighbours_equal_brute_force(spark):
    ensure_checkpoint_dir(spark)
    x = np.random.default_rng(10).normal(size=(8000, 64)).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(8000), "embedding": pa.array(x.tolist(), pa.list_(pa.float32()))}))
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    scores = unit[::10] @ unit.T
    scores[np.arange(800), np.arange(0, 8000, 10)] = -2
    found = neighbour_graph.nearest(table, lambda v: v % 10 == 0, k=5).orderBy("query_id", "rank").toArrow()
    assert np.array_equal(found["vec_id"].to_numpy().reshape(800, 5), np.argsort(-scores, axis=1)[:, :5])


def test_vectors_of_every_length_find_their_own_kind(spark):
    ensure_checkpoint_dir(spark)
    chance = np.random.default_rng(11)
    rows = [(i, chance.normal(size=3 + i % 3).tolist(), 1) for i in range(70)]
    rows += [(i + 70, [2.0 * c for c in v], 1) for i, v, _ in rows]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = neighbour_graph.nearest(table, lambda v: v < 70, k=1).collect()
    assert {r["query_id"]: r["vec_id"] for r in found} == {i: i + 70 for i in range(70)}
    assert cap_filters.near_duplicates(table).where("vec_id >= 70 AND component_id = vec_id").count() == 0
