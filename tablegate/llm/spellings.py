"""Spelling variants of words, found by sorting their rotations.

A word is closed with a mark and rotated to start at each of its letters.
Leave out the last letter of a rotation and the rest names the word with a
gap at one place: every word that differs by another letter there has the
same rest, and the word that lacks the letter has it as a whole rotation. So
after sorting by that rest, near words lie side by side. Such a group holds at
most one word for each letter of the alphabet and the one that is shorter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.words import lower_ascii, pieces, slices
from tablegate.plans.workspace import ensure_checkpoint_dir

#: Runs of Latin letters, accented ones included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Closes a word; no letter sorts before it.
MARK = "$"
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000


def word_counts(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """(word, n): how often each word of at least ``shortest`` letters occurs in all texts.

    Only A-Z are lower-cased. NULL and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w: n for w, n in found.items() if len(w) >= shortest}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for some in slices(batch["text"]):
                for piece in pieces(lower_ascii("\n".join(filter(None, some.to_pylist()))), LETTERS):
                    found.update(LETTERS.findall(piece))
                if len(found) > HELD_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """(rest, letter, leads, n): each word's rotations, whole (``letter`` is empty) and without their last letter.

    ``leads`` is false where the letter left out equals the one before it:
    leaving out either "l" of "ll" gives the same shorter word, which counts once.
    """
    cut = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    start, letter = F.expr("left(word, i)"), F.expr("substr(word, i + 1, 1)")
    first_of_run = (F.col("i") == 0) | (F.expr("substr(word, i, 1)") != letter)

    def closed(end: str, letter, leads):
        return F.struct(F.concat(F.expr(end), F.lit(MARK), start).alias("rest"), letter.alias("letter"), leads.alias("leads"))

    whole = closed("substr(word, i + 1)", F.lit(""), F.lit(True))
    gapped = F.when(F.col("i") < F.length("word"), closed("substr(word, i + 2)", letter, first_of_run))
    return cut.select("n", F.explode(F.array(whole, gapped)).alias("r")).where("r IS NOT NULL").select("r.*", "n")


def _near_in_group(rest: str, group: list[tuple]) -> Iterator[tuple]:
    """(word, near words, the largest n among them, its word) for each word with this rest."""
    after, before = rest.split(MARK)
    ranked = sorted((-n, before + letter + after, letter, leads) for _, letter, leads, n in group)
    shorter = sum(not letter for _, _, letter, _ in ranked)
    longer = sum(bool(letter) and leads for _, _, letter, leads in ranked)
    for _, word, letter, leads in ranked:
        near = len(ranked) - 1 - (0 if leads else shorter) if letter else longer
        if near:
            n, form = next((n, w) for n, w, x, first in ranked if w != word and (x or leads) and (letter or first))
            yield word, near, -n, form


def _with_neighbours(sorted_rows: pa.RecordBatch) -> pa.RecordBatch:
    """Drop the rows whose rest is unlike both neighbours'. The first and the last row may go on in other batches."""
    rest = sorted_rows["rest"]
    same = pc.equal(rest[1:], rest[:-1]).to_numpy(zero_copy_only=False)
    edge = np.ones(min(1, len(rest)), bool)
    return sorted_rows.filter(pa.array(np.concatenate([edge, same]) | np.concatenate([same, edge])))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted rotations and keep the groups with more than one word."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["word", "near", "form_n", "form"])

    columns = ("rest", "letter", "leads", "n")
    rows = chain.from_iterable(zip(*(b[c].to_pylist() for c in columns), strict=True) for b in map(_with_neighbours, batches))
    found = []
    for rest, group in groupby(rows, itemgetter(0)):
        members = list(group)
        if len(members) > 1:
            found += _near_in_group(rest, members)
            if len(found) > 20_000:
                yield table(found)
                found = []
    if found:
        yield table(found)


def spelling_variants(counts: DataFrame, least: int = 10) -> DataFrame:
    """Which word each word is probably a misspelling or variant of.

    ``counts`` has one row (word, n) per distinct word. Two words are near if
    one inserted, deleted or replaced letter turns one into the other. A
    word's form is its most frequent near word, the first in code-point order
    among equals, if that occurs at least ``least`` times as often; ``least``
    must exceed 1, so that forms never lead back to a word.

    Returns one row per word: word, form (or NULL), root (where following forms
    ends; the word itself without a form), n, n_near, form_n (the form's n, or
    NULL). NULL words are left out. Without words the result is empty.
    """
    if least <= 1:
        raise ValueError("a form must be more frequent than its word")
    ensure_checkpoint_dir(counts.sparkSession)
    words = counts.where("word IS NOT NULL").select("word", "n")
    turned = rotations(words).repartition("rest").sortWithinPartitions("rest")
    near = turned.mapInArrow(_near_words, "word string, near long, form_n long, form string")
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    best = best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    joined = words.join(best, "word", "left")
    formed = F.col("form_n") >= least * F.col("n")
    known = joined.select(
        "word", F.when(formed, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, F.col("form_n")).alias("form_n")
    ).checkpoint()

    # Roots by doubling: every round goes twice as far along the forms.
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        farther = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(farther, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return known.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
