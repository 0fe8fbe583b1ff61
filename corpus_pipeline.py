"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

``STAGES`` lists the steps. Each takes (spark, docs, tables_dir), works on all
documents that the step before it kept, and returns a DataFrame. All but the
last return the columns of ``docs``. ``run`` writes every result as Parquet
under the session's shared checkpoint folder and reads it back for the next
step, so a lost executor costs one step's work at most. Once a step's result is
written, the one before it is removed; the last one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm import byte_pairs, mixing, passages, shingle_join, toxicity
from tablegate.llm.queries import ACCEPT, tokenizer_file
from tablegate.plans.workspace import ensure_checkpoint_dir, run_folder
from tablegate.sources.files import fs_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    net = passages.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), folds=5, held_out=0)
    return docs.where(passages.quality_score(net, docs["text"]) >= ACCEPT)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that read as toxic."""
    ensure_checkpoint_dir(spark)
    model = toxicity.ToxicityModel(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), folds=4, held_out=2)
    return docs.where(model.score(docs["text"]) < ACCEPT)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies; rows without a doc_id stay."""
    ensure_checkpoint_dir(spark)
    found = shingle_join.similar_documents(docs)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources by weights 1, 2, 3 into shuffled shards; a document may come up to three times."""
    ensure_checkpoint_dir(spark)
    return mixing.mixed(docs, weights=[1, 2, 3])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    coded = byte_pairs.with_token_ids(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "source", F.col("n_tokens").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", one_of_each_group),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    written = None
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}{k}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            fs, done = fs_path(spark, written)
            fs.delete(done, True)
        written = path
    return docs
