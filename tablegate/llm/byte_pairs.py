"""Byte-level BPE over rank files, merged in numpy for many words at once.

A text is split by the vocabulary's pattern and each distinct match is encoded
once. Matches of similar length form one padded matrix with a symbol id per
cell. In every round each row merges its leftmost pair of lowest rank: the
pair's left cell takes the merged id and the cells behind it move up by one.
Pair ranks come from a hashed table, and rows without a mergeable pair leave
the matrix.

Matches longer than ``LONGEST_ROW`` bytes (text without spaces, long runs of
one sign) would take as many rounds as they have bytes; they go through a heap
of pairs instead, with the same result.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.llm.words import WordTable, cut, gathered, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_ROW = 256
NO_MERGE = np.int64(1) << 40


class BytePairs:
    """Encoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ids = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.split = regex.compile(pattern).findall
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self._hash_pairs()
        self.matches = WordTable(self._encode_matches, most=200_000)
        self.inner = WordTable(lambda words: self._encode_words(words, " "), most=200_000)
        self.first = WordTable(lambda words: self._encode_words(words, ""), most=50_000)

    def _hash_pairs(self) -> None:
        """Open-addressing table from a pair of ids to the id that it merges to."""
        pairs = {
            (self.ids[t[:k]] << 32) | self.ids[t[k:]]: i
            for t, i in self.ids.items()
            for k in range(1, len(t))
            if t[:k] in self.ids and t[k:] in self.ids
        }
        self.bits = max(10, (8 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_MERGE, np.int64)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each pair merges to, which is also its rank; NO_MERGE without one."""
        shape, keys = left.shape, ((left << 32) | right).ravel()
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.merged[slots], NO_MERGE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return np.where((left < 0) | (right < 0), NO_MERGE, out.reshape(shape))

    def _merge_matrix(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of similar length, each as little-endian uint32."""
        size = np.array([len(w) for w in words])
        width = int(size.max())
        cells = np.full((len(words), width + 1), -1, np.int64)
        filled = np.arange(width + 1) < size[:, None]
        cells[filled] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.ranks(cells[:, :-1], cells[:, 1:])
        out: list[bytes] = [b""] * len(words)
        row = np.arange(len(words))
        columns = np.arange(width + 1)
        while len(row):
            at = ranks.argmin(axis=1)
            every = np.arange(len(row))
            best = ranks[every, at]
            done = best == NO_MERGE
            if done.any():
                ids, n = cells[done].astype("<u4"), (cells[done] >= 0).sum(axis=1)
                for r, line, k in zip(row[done], ids, n, strict=True):
                    out[r] = line[:k].tobytes()
                cells, ranks, row, at, best = (x[~done] for x in (cells, ranks, row, at, best))
                every = every[: len(row)]
                if not len(row):
                    break
            cells[every, at] = best
            # Close the gap behind the merged pair.
            source = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            cells = np.take_along_axis(cells, source, axis=1)
            cells[:, -1] = -1
            ranks = np.take_along_axis(ranks, source[:, :-1].clip(max=ranks.shape[1] - 1), axis=1)
            ranks[:, -1] = NO_MERGE
            ranks[every, at] = self.ranks(cells[every, at], cells[every, at + 1])
            before = np.maximum(at - 1, 0)
            left = self.ranks(cells[every, before], cells[every, before + 1])
            ranks[every, before] = np.where(at > 0, left, ranks[every, before])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """Ids of one long word: a heap of pairs over a linked list of symbols."""
        symbols = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        n, ids, tokens = len(symbols), self.ids, self.tokens
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j < n and (r := ids.get(tokens[symbols[i]] + tokens[symbols[j]])) is not None:
                heapq.heappush(heap, (r, i, symbols[i], symbols[j]))

        for i in range(n - 1):
            offer(i)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has merged with another neighbour
            symbols[i], symbols[j] = r, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def _encode_matches(self, matches: list[str]) -> list[bytes]:
        words = [m.encode() for m in matches]
        out: list[bytes] = [b""] * len(words)
        buckets: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            if len(w) > LONGEST_ROW:
                out[i] = self._merge_long(w)
            else:
                buckets.setdefault((len(w) + 3) // 4 if len(w) <= 32 else len(w).bit_length() + 8, []).append(i)
        for rows in buckets.values():
            for k in range(0, len(rows), 16_384):
                part = rows[k : k + 16_384]
                for i, ids in zip(part, self._merge_matrix([words[i] for i in part]), strict=True):
                    out[i] = ids
        return out

    def _encode_words(self, words: list[str], lead: str) -> list[bytes | None]:
        """Ids of words with ``lead`` before them; None if white space touches a border."""
        matches: list[str] = []
        ends = []
        for w in words:
            if w and not (w[0].isspace() or w[-1].isspace()):
                matches += self.split(lead + w)
            ends.append(len(matches))
        ids = self.matches.look_up(matches)
        starts = [0, *ends[:-1]]
        return [b"".join(ids[a:b]) if b > a else None for a, b in zip(starts, ends, strict=True)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text.

        A border between a space and the sign after it always separates two
        matches unless white space lies on either side, so words can be looked
        up one by one; other texts are split whole.
        """
        words = cut(texts)
        inner = self.inner.look_up(words.distinct)
        at, heads = np.unique(words.index[words.borders[:-1]], return_inverse=True)
        first = self.first.look_up([words.distinct[i] for i in at.tolist()])
        # The word that starts a text has no space before it: a result of its own.
        index = words.index.astype(np.int64)
        index[words.borders[:-1]] = len(inner) + heads
        found = inner + first
        odd = np.concatenate([[0], np.cumsum(np.array([f is None for f in found])[index])])
        odd = odd[words.borders[1:]] > odd[words.borders[:-1]]
        ids = gathered(words._replace(index=index), [f or b"" for f in found], "<u4")
        for text, whole, line in zip(texts, odd.tolist(), ids, strict=True):
            if whole:
                line = np.frombuffer(b"".join(self.matches.look_up(self.split(text.as_py()))), "<u4")
            yield line


@lru_cache(maxsize=2)
def _coder(rank_file: bytes, pattern: str) -> BytePairs:
    return BytePairs(rank_file, pattern)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {int(i): base64.b64decode(t) for t, i in map(bytes.split, rank_file.splitlines())}


def decode(ids: bytes, rank_file: bytes) -> bytes:
    """The UTF-8 bytes behind little-endian uint32 token ids."""
    return b"".join(map(_tokens(rank_file).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _with_binary(rows: DataFrame, source: str, target: str, convert: Callable[[pa.Array], Iterable[bytes]]) -> DataFrame:
    """``rows`` with a binary column made from another one, in slices that bound a task's memory."""
    kept = rows.drop(target)
    at = kept.columns.index(source)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in slices(batch.column(at)):
                made = pa.array(convert(some), pa.binary())
                columns = [c.slice(done, len(some)) for c in batch.columns]
                done += len(some)
                yield pa.RecordBatch.from_arrays([*columns, made], [*batch.schema.names, target])

    return kept.mapInArrow(extend, T.StructType([*kept.schema.fields, T.StructField(target, T.BinaryType())]))


def with_token_ids(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian uint32) and ``n_tokens``.

    Every row is kept, repeated rows too; NULL and empty texts have no tokens.
    Columns of ``docs`` with those two names are replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def encode(texts: pa.Array) -> Iterable[bytes]:
        return (ids.tobytes() for ids in _coder(ranks.value, pattern).encode(pc.fill_null(texts, "")))

    coded = _with_binary(docs.drop("n_tokens"), "text", "token_ids", encode)
    return coded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


def with_decoded(rows: DataFrame, rank_file: str) -> DataFrame:
    """``rows`` with ``decoded``, the UTF-8 bytes behind their ``token_ids``; NULL decodes as no ids."""
    ranks = rows.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    return _with_binary(rows, "token_ids", "decoded", lambda ids: (decode(i.as_py() or b"", ranks.value) for i in ids))
