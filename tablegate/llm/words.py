"""Results computed once per distinct word and gathered back into texts.

Running text repeats its words, so a tokenizer spends most of its time on
words it has just seen. Here a batch of texts is cut at spaces, each distinct
word is solved once, and whole-array operations put the results in order
again. A ``WordTable`` keeps results for later batches of the same Python
worker. It holds a bounded number of entries and starts afresh when full,
which costs time but never changes a result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


#: Bytes of text in a slice for work that needs many numbers per character.
SHORT_SLICE = 1_000_000


class WordTable(dict):
    """word -> result, with ``solve([word, ...])`` for new words, many at a time."""

    def __init__(self, solve: Callable[[list[str]], Iterable], most: int = 400_000):
        super().__init__()
        self.solve, self.most = solve, most

    def look_up(self, words: list[str]) -> list:
        new = set(filterfalse(self.__contains__, words))
        if len(self) + len(new) > self.most:
            self.clear()
            new = set(words)
        if new:
            ordered = list(new)
            self.update(zip(ordered, self.solve(ordered), strict=True))
        return list(map(self.__getitem__, words))


def slices(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about so many bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield texts.slice(first, end - first)
        first = end


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return text.encode().lower().decode()


def pieces(text: str, word: re.Pattern, length: int = 2_000_000) -> Iterator[str]:
    """``text`` in parts of about ``length`` characters, never cut inside a ``word``."""
    start = 0
    while start < len(text):
        end = start + length
        going_on = word.match(text, end) if end < len(text) else None
        end = going_on.end() if going_on else end
        yield text[start:end]
        start = end


class CutTexts(NamedTuple):
    """Texts cut at spaces: text i has the words ``distinct[index[borders[i]:borders[i + 1]]]``."""

    distinct: list[str]
    index: np.ndarray
    borders: np.ndarray


def cut(texts: pa.Array) -> CutTexts:
    words = pc.split_pattern(texts.cast(pa.large_string()), " ")
    coded = words.flatten().dictionary_encode()
    borders = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return CutTexts(distinct, coded.indices.to_numpy(), borders.astype(np.int64))


def gathered(texts: CutTexts, results: list[bytes], dtype: str, words: int = 1 << 18) -> Iterator[np.ndarray]:
    """For each text the numbers of type ``dtype`` in the results of its words, one after the other.

    About ``words`` words are put in order at a time, which bounds the memory.
    """
    numbers = np.frombuffer(b"".join(results), dtype)
    sizes = np.fromiter(map(len, results), np.int64, len(results)) // np.dtype(dtype).itemsize
    starts = np.cumsum(sizes) - sizes
    first, last = 0, len(texts.borders) - 1
    while first < last:
        end = int(np.searchsorted(texts.borders, texts.borders[first] + words))
        end = min(max(end, first + 1), last)
        index = texts.index[texts.borders[first] : texts.borders[end]]
        size = sizes[index]
        ends = np.concatenate([[0], np.cumsum(size)])
        out = numbers[np.repeat(starts[index] - ends[:-1], size) + np.arange(ends[-1])]
        at = ends[texts.borders[first : end + 1] - texts.borders[first]]
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            yield out[a:b]
        first = end
