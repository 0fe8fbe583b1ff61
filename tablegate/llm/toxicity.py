"""Toxicity by class-conditional Kneser-Ney models of the spelling of words.

Two character models are estimated from labelled documents, one from toxic and
one from ordinary texts. Both discount their own counts of five-character
sequences and give what is left to one shared backoff distribution, counted
over both classes by the number of contexts that a sequence completes. A rare
sequence thus says little for either class, while an insult that was seen with
many endings is still known with a new one.

A word's evidence is the difference of its two log-likelihoods. A document's
score comes from its strongest word and from the mean over its words, so
neither grows with the length of the text by itself. A logistic curve
turns both into a probability; it is fitted on labelled documents that the
counts have not seen.

Counting is a distributed job over all labelled texts. The executors receive
the evidence of every distinct sequence under its 64-bit hash, 12 bytes each, so
what they know grows with the spellings that the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm.labelled import fold, labels_of, logistic
from tablegate.llm.words import SHORT_SLICE, CutTexts, cut, slices

ORDER = 5
DISCOUNT = 0.9
GRAMS = "gram string, code long, context_code long, toxic long, ordinary long"
#: Width of the cells in which document features are counted for the curve.
STEPS = (0.5, 0.05)


class Spelling(NamedTuple):
    """Character sequences of a word list: where each ends and begins, its word and its hashes."""

    text: str
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    gram: np.ndarray
    context: np.ndarray


def spelling(words: list[str]) -> Spelling:
    """Every character of every word and its closing space, with up to ORDER - 1 characters before it."""
    text = f" {' '.join(words)} "
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    at = np.arange(1, len(codes))
    space = codes == 32
    opened = np.maximum.accumulate(np.where(space, np.arange(len(codes)), 0))[:-1]
    start = np.maximum(opened, at - ORDER + 1)
    context = np.full(len(at), 7, np.uint64)
    for back in range(ORDER - 1, 0, -1):
        inside = at - back >= start
        context = np.where(inside, _mixed(context, codes[np.maximum(at - back, 0)]), context)
    return Spelling(text, start, at + 1, np.cumsum(space)[:-1] - 1, _mixed(context, codes[1:]), context)


def _mixed(hashed: np.ndarray, codes: np.ndarray) -> np.ndarray:
    hashed = (hashed ^ codes) * np.uint64(0x9E3779B97F4A7C15)
    return hashed ^ (hashed >> np.uint64(29))


def _words(texts: pa.Array) -> CutTexts:
    return cut(pc.replace_substring(pc.utf8_lower(texts), "\n", " "))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every sequence in some of the texts, by class."""
    for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
        words = _words(batch["text"])
        toxic = np.repeat(batch["label"].to_numpy() == 1, np.diff(words.borders))
        of_word = [np.bincount(words.index[here], minlength=len(words.distinct)) for here in (toxic, ~toxic)]
        s = spelling(words.distinct)
        _, first, same = np.unique(s.gram, return_index=True, return_inverse=True)
        counts = [np.bincount(same, n[s.word]).astype(np.int64) for n in of_word]
        grams = [s.text[a:b] for a, b in zip(s.start[first].tolist(), s.end[first].tolist(), strict=True)]
        columns = [grams, s.gram[first].view(np.int64), s.context[first].view(np.int64), *counts]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "code", "context_code", "toxic", "ordinary"])


def kneser_ney(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Evidence (log-likelihood toxic minus ordinary) of each seen sequence, and of a new one by its context."""
    context = F.expr("left(gram, length(gram) - 1)")
    grams = grams.withColumns({"context": context, "shorter": F.expr("substring(gram, 2)")})
    grams = grams.withColumn("short_context", F.expr("left(shorter, length(shorter) - 1)"))
    contexts = grams.groupBy("context", "context_code").agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("toxic", "ordinary")),
        *(F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in ("toxic", "ordinary")),
    )
    left = {c: F.when(F.col(f"all_{c}") > 0, DISCOUNT * F.col(f"kinds_{c}") / F.col(f"all_{c}")).otherwise(1.0) for c in ("toxic", "ordinary")}
    contexts = contexts.withColumns({f"left_{c}": x for c, x in left.items()})
    completed = grams.groupBy("shorter", "short_context").agg(F.count(F.lit(1)).alias("n"))
    total = completed.groupBy("short_context").agg(F.sum("n").alias("of"))
    shared = completed.join(total, "short_context").select("shorter", (F.col("n") / F.col("of")).alias("shared"))
    known = grams.join(contexts.drop("context_code"), "context").join(shared, "shorter")

    def likelihood(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(f"all_{c}", F.lit(1))
        return own + F.col(f"left_{c}") * F.col("shared")

    seen = known.select("code", F.ln(likelihood("toxic") / likelihood("ordinary")).alias("evidence"))
    new = contexts.select(F.col("context_code").alias("code"), F.ln(F.col("left_toxic") / F.col("left_ordinary")).alias("evidence"))
    return seen, new


class Evidence(NamedTuple):
    """Evidence by the hash of a sequence, in the order of the hashes."""

    codes: np.ndarray
    values: np.ndarray

    def of(self, hashed: np.ndarray) -> np.ndarray:
        """Evidence of each hash, NaN for those never counted."""
        if not len(self.codes):
            return np.full(len(hashed), np.nan, np.float32)
        codes = hashed.view(np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.values[at], np.float32(np.nan))


def _gathered(evidence: DataFrame) -> Evidence:
    found = evidence.select("code", F.col("evidence").cast("float")).toArrow()
    codes = found["code"].to_numpy()
    order = np.argsort(codes)
    return Evidence(codes[order], found["evidence"].to_numpy()[order])


def _text_evidence(texts: pa.Array, seen: Evidence, new: Evidence) -> list[np.ndarray]:
    """Strongest word of each text and mean over its words."""
    words = _words(texts)
    s = spelling(words.distinct)
    evidence = seen.of(s.gram)
    unseen = np.isnan(evidence)
    evidence[unseen] = np.nan_to_num(new.of(s.context[unseen]))
    of_word = np.bincount(s.word, evidence, len(words.distinct))[words.index]
    starts = words.borders[:-1]
    return [np.maximum.reduceat(of_word, starts), np.add.reduceat(of_word, starts) / np.diff(words.borders)]


class ToxicityModel:
    """Kneser-Ney evidence and the curve that turns it into a probability."""

    def __init__(self, docs: DataFrame, labels: DataFrame, folds: int, held_out: int):
        """Learn from labelled ``docs`` outside fold ``held_out`` of ``folds``.

        The fold before it sets the curve, all others give the counts. With
        labels of one class only, every score is the share of toxic labels.
        """
        self.spark = docs.sparkSession
        curve_fold = (held_out - 1) % folds
        known = labels_of(labels, "toxic").where(fold(F.col("doc_id"), folds) != held_out)
        counted = known.where(fold(F.col("doc_id"), folds) != curve_fold)
        # Labels grow with the corpus, so they are not broadcast at any size.
        texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(counted.hint("merge"), "doc_id").select("text", "label")
        grams = texts.mapInArrow(_count_grams, GRAMS).groupBy("gram", "code", "context_code")
        grams = grams.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).checkpoint()
        seen, new = kneser_ney(grams)
        self.weights = self.spark.sparkContext.broadcast((_gathered(seen), _gathered(new)))
        self._fit_curve(docs, known.where(fold(F.col("doc_id"), folds) == curve_fold))

    def evidence(self, text: Column) -> Column:
        weights = self.weights

        @F.arrow_udf("struct<strongest: double, mean: double>")
        def measure(texts: pa.Array) -> pa.Array:
            parts = [_text_evidence(some, *weights.value) for some in slices(texts, SHORT_SLICE)]
            columns = [pa.array(np.concatenate([np.empty(0), *(p[k] for p in parts)])) for k in (0, 1)]
            return pa.StructArray.from_arrays(columns, ["strongest", "mean"])

        return measure(F.coalesce(text, F.lit("")))

    def _fit_curve(self, docs: DataFrame, known: DataFrame) -> None:
        here = docs.select("doc_id", self.evidence(docs["text"]).alias("e")).join(known, "doc_id")
        cells = [F.round(F.col(f"e.{c}") / s).cast("int").alias(c) for c, s in zip(("strongest", "mean"), STEPS, strict=True)]
        counts = here.groupBy(*cells, "label").count().collect()
        label, n = np.array([r["label"] for r in counts]), np.array([r["count"] for r in counts], float)
        self.curve = np.zeros(3)
        if len(set(label.tolist())) == 2:
            cells = np.array([[r["strongest"] * STEPS[0], r["mean"] * STEPS[1]] for r in counts])
            self.curve = logistic(cells, label, n)
        else:
            self.curve[2] = 30.0 if label.any() else -30.0

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is toxic; NULL scores as the empty text."""
        found = self.evidence(text)
        strongest, mean, base = (float(w) for w in self.curve)
        return F.transform(F.array(found), lambda e: 1 / (1 + F.exp(-(e["strongest"] * strongest + e["mean"] * mean + base))))[0]
