"""Token counts of a SentencePiece BPE model, without materialising token ids.

A text's pieces never span a space: a space becomes a mark that only ever
starts a piece. The model therefore cuts each distinct space-delimited word
once, and a document's count is the sum over its word frequencies times the
pieces of each word. Words are joined with their piece counts inside the task
that reads the text, so nothing is shuffled.

Runs of spaces, leading and trailing spaces and the mark itself inside a text
can merge across that border; such texts are cut whole by the model.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablegate.llm.words import WordTable, cut, slices

SPACE_MARK = "▁"
#: Stands for a word whose pieces depend on its neighbours.
DEPENDS = -(1 << 40)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> tuple[SentencePieceProcessor, WordTable]:
    cutter = SentencePieceProcessor(model_proto=model)

    def pieces(words: list[str]) -> list[int]:
        found = cutter.encode(words, num_threads=1)
        return [DEPENDS if not w or SPACE_MARK in w else len(f) for w, f in zip(words, found, strict=True)]

    return cutter, WordTable(pieces)


def count_pieces(texts: pa.Array, model: bytes) -> np.ndarray:
    """Number of tokens of each text."""
    cutter, table = _counter(model)
    words = cut(texts)
    pieces = np.array(table.look_up(words.distinct), np.int64)
    total = np.concatenate([[0], np.cumsum(pieces[words.index])])
    counts = total[words.borders[1:]] - total[words.borders[:-1]]
    for i in np.flatnonzero(counts < 0).tolist():
        counts[i] = len(cutter.encode(texts[i].as_py(), num_threads=1))
    return counts


def piece_count(spark: SparkSession, model_file: str, text: Column) -> Column:
    """Column with the token count of ``text``; NULL counts as the empty text, 0.

    ``model_file`` is read here and sent to the executors, which need no copy.
    """
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = [count_pieces(some, model.value) for some in slices(texts)]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    Every row is kept, repeated rows too. A NULL text counts as empty. Columns
    of ``docs`` with those three names are replaced.
    """
    counted = docs.withColumn("n_tokens", piece_count(docs.sparkSession, model_file, docs["text"]))
    return counted.withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "over_limit": F.col("n_tokens") > limit,
    })
