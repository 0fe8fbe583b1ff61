"""The quality classifier and every pipeline stage on small corpora; all texts and labels are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablegate.llm import passages
from tablegate.llm.words import slices
from tablegate.plans.workspace import run_folder

COLUMNS = ["doc_id", "source", "text", "size"]


_letters = random.Random(11)
WORDS = ["".join(_letters.choices("aeioulnrst", k=_letters.randrange(2, 9))) for _ in range(1000)]


def prose(chance: random.Random, sentences: int = 12) -> str:
    return " ".join(" ".join(chance.sample(WORDS, 9)).capitalize() + "." for _ in range(sentences))


def junk(chance: random.Random) -> str:
    return " | ".join(chance.choice(["BUY NOW!!!", "CLICK 777", "$$$ 100%"]) for _ in range(60))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Ids below 400 are labelled: every fourth text is junk, every fourth holds an invented insult. The last rows are odd."""
    chance = random.Random(12)
    rows, labels = [], []
    for i in range(600):
        text = junk(chance) if i % 4 == 0 else prose(chance)
        if i % 4 == 1:
            text = text.replace(". ", ", zqwgrubx. ")
        rows.append((i, "abc"[i % 3], text, -i))
        if i < 400:
            labels.append((i, int(i % 4 != 0), int(i % 4 == 1)))
    rows += [(600, None, None, 0), (601, "a", "", 0), (None, "b", prose(chance), 0), rows[2], rows[2]]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size long"), folder


def ids(docs) -> list[int]:
    return sorted(r["doc_id"] for r in docs.where("doc_id < 600").collect())


def test_quality_stage_drops_junk_only(spark, corpus):
    docs, folder = corpus
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == COLUMNS
    assert ids(kept) == sorted([i for i in range(600) if i % 4] + [2, 2])


def test_toxicity_stage_drops_insults_only(spark, corpus):
    docs, folder = corpus
    kept = corpus_pipeline.drop_toxic(spark, docs.where("doc_id % 4 != 0 OR doc_id IS NULL"), folder)
    assert kept.columns == COLUMNS
    assert ids(kept) == sorted([i for i in range(600) if i % 4 > 1] + [2, 2])


def test_one_text_of_each_group_stays(spark, corpus):
    docs, folder = corpus
    prosaic = docs.where("doc_id % 4 > 1 OR doc_id IS NULL")
    edited = prosaic.where("doc_id >= 500").withColumns({"doc_id": F.col("doc_id") + 1000, "text": F.concat("text", F.lit(" Another end."))})
    kept = corpus_pipeline.one_of_each_group(spark, prosaic.union(edited), folder)
    assert kept.columns == COLUMNS
    assert kept.where("doc_id >= 1000").count() == 0 and kept.where("doc_id IS NULL").count() == 1
    assert sorted(set(ids(kept))) == [i for i in range(600) if i % 4 > 1]


def test_mixed_documents_are_encoded_whole(spark, corpus):
    docs, folder = corpus
    mix = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mix.columns == COLUMNS and mix.where("size != -doc_id AND doc_id < 600").count() == 0
    coded = corpus_pipeline.encode(spark, mix, folder)
    assert coded.count() == mix.count()
    assert coded.where("n_tokens = 0 OR octet_length(token_ids) != 4 * n_tokens").count() == 0


def test_stages_take_an_empty_table(spark, corpus):
    docs, folder = corpus
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_a_run_keeps_its_result_only(spark, corpus, monkeypatch):
    docs, folder = corpus
    docs.write.parquet(f"{folder}/documents.parquet")
    made = []
    monkeypatch.setattr(corpus_pipeline, "run_folder", lambda *a: made.append(run_folder(*a)) or made[0])
    coded = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] % 4 for r in coded.where("doc_id IS NOT NULL").select("doc_id").distinct().collect()} == {2, 3}
    assert os.listdir(made[0].removeprefix("file:")) == ["4-tokens"]
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == docs.count()


def test_attention_finds_the_passage_that_tells():
    # One passage of junk among good ones decides the label of the whole document.
    chance = random.Random(13)
    spoilt = np.arange(500) % 2 == 1
    texts = pa.array([prose(chance, 40) + (" " + junk(chance) if bad else "") for bad in spoilt])
    x, count = passages.measured(texts)
    starts = np.cumsum(count) - count
    net = passages.AttentionNet().fit(x[: starts[400]], count[:400], (~spoilt[:400]).astype(float))
    assert ((net.score(x[starts[400] :], count[400:]) > 0.5) == ~spoilt[400:]).mean() >= 0.95


def test_gradients_equal_small_steps():
    random_ = np.random.default_rng(14)
    net = passages.AttentionNet(width=4, gate=3)
    x, count, label = random_.normal(size=(9, passages.FEATURES)), np.array([2, 4, 3]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        p = net.score(x, count)
        return float(-np.mean(label * np.log(p) + (1 - label) * np.log(1 - p)))

    for name, gradient in net._gradients(x, count, label).items():
        weights = net.weights[name]
        for at in np.ndindex(weights.shape):
            was = weights[at]
            weights[at] = was + 1e-5
            above = loss()
            weights[at] = was - 1e-5
            assert abs((above - loss()) / 2e-5 - gradient[at]) < 1e-6
            weights[at] = was


def test_passages_do_not_depend_on_the_slices():
    chance = random.Random(15)
    texts = pa.array(["", " ", prose(chance, 900), *(prose(chance) for _ in range(50)), junk(chance)])
    whole, count = passages.measured(texts)
    parts = [passages.measured(s) for s in slices(texts, 2000)]
    assert len(parts) > 5 and count.min() == 1
    assert np.array_equal(np.concatenate([p[0] for p in parts]), whole) and np.array_equal(np.concatenate([p[1] for p in parts]), count)
