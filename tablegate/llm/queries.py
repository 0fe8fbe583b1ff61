"""Ready-made jobs over the tables of a folder: documents, embeddings and labels.

Each function takes (spark, tables_dir) and applies one operator to its whole
table. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm import byte_pairs, cap_filters, licences, mixing, neighbour_graph, passages, piece_counts, ring, shingle_join, token_records, toxicity
from tablegate.llm.labelled import fold
from tablegate.plans.workspace import ensure_checkpoint_dir, run_folder


#: Least score at which a classifier says yes.
ACCEPT = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie among all ids, read back from its record file."""
    docs = _table(spark, tables_dir, "documents")
    folder = run_folder(spark, "token-records").rstrip("/")
    token_records.write_token_records(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    read = token_records.read_token_records(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards whose row counts differ by one at most."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    placed = ring.assign_shards(docs, ["doc_id", "text_crc32"], shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 1, 2, 3 takes of each document."""
    drawn = mixing.draw(_table(spark, tables_dir, "documents"), weights=[1, 2, 3])
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return drawn.select("doc_id", "size", "source_size", "target", taken, "shards")


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, and which documents exceed a context of 4096 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = piece_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"), limit=4096)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_pairs.with_token_ids(docs, ranks).select("doc_id", "n_tokens", "token_ids")
    return byte_pairs.with_decoded(coded, ranks).select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; every fifth one by id checksum is never learnt from."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    net = passages.fit_quality(docs, labels, folds=5, held_out=0)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), passages.quality_score(net, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; every fourth one by id checksum is never learnt from."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.ToxicityModel(docs, labels, folds=4, held_out=2)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), model.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of 0.98 or more."""
    return cap_filters.near_duplicates(_table(spark, tables_dir, "embeddings"), threshold=0.98)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector by id, among all vectors."""
    return neighbour_graph.nearest(_table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0, k=5)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return shingle_join.similar_documents(_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names by a phrase or quotes by half of a notice or more."""
    found = licences.licences(_table(spark, tables_dir, "documents")).select("doc_id", "found.*")
    labels = F.array_sort(F.array_union("named", "notices.label"))
    covered = F.coalesce(F.array_max("notices.covered"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_named").alias("n_base"),
        F.col("first_named").alias("first_word"),
        F.col("last_named").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_named") > 0, 1.0).otherwise(covered).alias("score"),
    )
