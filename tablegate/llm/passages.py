"""Text quality by attention over passages (multiple-instance learning).

A document is a bag of passages of ``PASSAGE`` words. Each passage is measured
(which signs it holds, how long its words are, how often they repeat) and
encoded by a small network. Only whole documents have labels: gated attention
learns from them how much each passage tells, and the classifier sees the
weighted mean of the encoded passages. A page that turns to junk half way is
thus judged by its junk, not by its average.

The network is fitted on a bounded sample of labelled documents, ``SAMPLE`` at
most; scoring reads every document in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm.labelled import fold, labels_of
from tablegate.llm.words import SHORT_SLICE, cut, slices

PASSAGE = 64
SAMPLE = 6000
#: Kinds of bytes: capitals, small letters, digits, sentence signs, exclamation marks, bars, other ASCII signs, the rest.
KINDS = 8
FEATURES = KINDS + 7


def _kinds_of_bytes() -> np.ndarray:
    kind = np.full(256, 7)
    kind[33:127] = 6
    kind[65:91], kind[97:123], kind[48:58] = 0, 1, 2
    kind[[ord(c) for c in ".,;:?'\"()-"]] = 3
    kind[ord("!")], kind[ord("|")] = 4, 5
    return kind


BYTE_KIND = _kinds_of_bytes()


def measured(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (one at least)."""
    words = cut(pc.replace_substring(texts, "\n", " "))
    joined = pa.array(words.distinct, pa.large_string())
    sizes = pc.binary_length(joined).to_numpy()
    data = np.frombuffer("".join(words.distinct).encode(), np.uint8)
    n = len(words.distinct)
    kinds = np.bincount(np.repeat(np.arange(n), sizes) * KINDS + BYTE_KIND[data], minlength=n * KINDS).reshape(n, KINDS)
    signs = kinds[:, 3:7].sum(axis=1)
    per_word = np.column_stack([
        kinds, sizes, (kinds[:, 0] > 1) & (kinds[:, 1] == 0), signs > 0, signs > 1, kinds[:, :2].sum(axis=1) == 0
    ]).astype(np.float32)

    count = np.diff(words.borders)
    passages = np.maximum(1, (count + PASSAGE // 2) // PASSAGE)
    # The last passage takes a short rest along.
    nth = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
    starts = np.repeat(words.borders[:-1], passages) + nth * PASSAGE
    length = np.diff(np.append(starts, words.borders[-1]))
    sums = np.column_stack([np.add.reduceat(per_word[words.index, k], starts) for k in range(per_word.shape[1])])
    again = np.zeros(len(words.index), bool)
    again[1:] = words.index[1:] == words.index[:-1]
    again[starts] = False
    passage = np.repeat(np.arange(len(starts)), length)
    distinct = np.bincount(np.unique(passage * np.int64(n) + words.index) // n, minlength=len(starts))
    share = sums[:, :KINDS] / np.maximum(sums[:, KINDS : KINDS + 1], 1)
    mean = sums[:, KINDS:] / length[:, None]
    mean[:, 0] = np.log1p(mean[:, 0])
    repeats = np.column_stack([np.add.reduceat(again, starts, dtype=np.float32) / length, distinct / length])
    return np.hstack([share, mean, repeats]).astype(np.float32), passages


class AttentionNet:
    """Encoder, gated attention and classifier; ``fit`` uses Adam on whole documents."""

    def __init__(self, width: int = 16, gate: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        shapes = {"E": (FEATURES + 1, width), "V": (width, gate), "U": (width, gate), "a": (gate,), "c": (width + 1,)}
        self.weights = {k: random.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.centre, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, passages: np.ndarray) -> tuple:
        w = self.weights
        x = np.column_stack([np.clip((x - self.centre) / self.scale, -8, 8), np.ones(len(x))])
        code = np.tanh(x @ w["E"])
        v, u = np.tanh(code @ w["V"]), 1 / (1 + np.exp(-(code @ w["U"])))
        starts = np.cumsum(passages) - passages
        told = (v * u) @ w["a"]
        told = np.exp(told - np.repeat(np.maximum.reduceat(told, starts), passages))
        attention = told / np.repeat(np.add.reduceat(told, starts), passages)
        bag = np.add.reduceat(attention[:, None] * code, starts)
        logit = np.clip(bag @ w["c"][:-1] + w["c"][-1], -30, 30)
        return x, code, v, u, attention, bag, 1 / (1 + np.exp(-logit)), starts

    def score(self, x: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self._forward(x, passages)[6]

    def _gradients(self, x: np.ndarray, passages: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x, code, v, u, attention, bag, p, starts = self._forward(x, passages)
        error = (p - label) / len(label)
        to_code = np.repeat(error, passages)[:, None] * w["c"][:-1]
        to_attention = (to_code * code).sum(axis=1)
        mean = np.repeat(np.add.reduceat(attention * to_attention, starts), passages)
        to_told = (attention * (to_attention - mean))[:, None]
        to_v, to_u = to_told * w["a"] * u * (1 - v**2), to_told * w["a"] * v * u * (1 - u)
        to_code = attention[:, None] * to_code + to_v @ w["V"].T + to_u @ w["U"].T
        return {
            "E": x.T @ (to_code * (1 - code**2)),
            "V": code.T @ to_v,
            "U": code.T @ to_u,
            "a": (to_told * v * u).sum(axis=0),
            "c": np.append(error @ bag, error.sum()),
        }

    def fit(self, x: np.ndarray, passages: np.ndarray, label: np.ndarray, rounds: int = 40, batch: int = 128) -> AttentionNet:
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        random = np.random.default_rng(1)
        starts = np.cumsum(passages) - passages
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(label))
            for some in np.array_split(order, max(1, len(order) // batch)):
                rows = np.concatenate([np.arange(starts[i], starts[i] + passages[i]) for i in some])
                step += 1
                for k, g in self._gradients(x[rows], passages[some], label[some]).items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int, held_out: int, sample: int = SAMPLE) -> AttentionNet:
    """A net fitted on up to ``sample`` labelled documents outside fold ``held_out``.

    The sample is drawn by a hash of the id, so it is the same on every run.
    NULL labels and labels without a document are left out. Without any
    labelled document the net scores everything 1.
    """
    known = labels_of(labels, "quality").where(fold(F.col("doc_id"), folds) != held_out)
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.arrow_udf("array<array<float>>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = [measured(some) for some in slices(texts, SHORT_SLICE)] or [(np.empty((0, FEATURES), np.float32), np.empty(0, int))]
        x, passages = (np.concatenate(p) for p in zip(*parts, strict=True))
        rows = pa.ListArray.from_arrays(np.arange(0, x.size + 1, FEATURES, dtype=np.int32), pa.array(x.ravel()))
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(passages)).astype(np.int32), rows)

    found = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = found.orderBy("doc_id").select(measure("text").alias("x"), "label").toArrow()
    net = AttentionNet()
    if not rows.num_rows:
        net.weights["c"][:] = 0
        net.weights["c"][-1] = 30
        return net
    x = rows["x"].combine_chunks()
    passages = pc.list_value_length(x).to_numpy().astype(np.int64)
    flat = x.flatten().flatten().to_numpy().reshape(-1, FEATURES)
    return net.fit(flat, passages, rows["label"].to_numpy().astype(float))


def quality_score(net: AttentionNet, text: Column) -> Column:
    """Probability that ``text`` is good; NULL scores as the empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(net.score(*measured(some)) for some in slices(texts, SHORT_SLICE))]))

    return score(F.coalesce(text, F.lit("")))
