"""Licence notices in texts, whole or in parts.

All notices are indexed in one suffix automaton over their words. Reading a
text word by word through it gives, at each word, the longest run of words up
to there that stands in any notice. Long runs are chained where they continue
each other in the same notice, so a notice with changed or inserted words is
still recognised, and the share of it that a chain covers tells how sure that is.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.words import lower_ascii, pieces

#: Runs of ASCII digits, letters in lower case and everything beyond ASCII.
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that name a licence, with the licence's label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The usual notices of widespread licences, by label.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of this
        license, visit http://creativecommons.org/licenses/by/4.0/""",
}


@dataclass
class NoticeIndex:
    """A generalised suffix automaton of word sequences.

    A state stands for the sequences that end at the same places. Its longest
    one has ``length`` words, and ``link`` leads to the state of its longest
    suffix that ends at more places.
    """

    notices: Mapping[str, str]
    phrases: Mapping[str, str]
    #: Shortest run of words that counts as part of a notice.
    least: int = 5
    #: Most words between two runs of one chain.
    gap: int = 30
    #: Share of a notice that a chain must cover.
    share: float = 0.5
    numbers: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.steps, self.link, self.length = [{}], [-1], [0]
        self.places = defaultdict(list)  # state -> (notice, words up to there)
        self.sizes, named = {}, {}
        for label, text in self.notices.items():
            words = self._numbered(text)
            self.sizes[label] = len(words)
            for i, state in enumerate(self._add(words)):
                self.places[state].append((label, i + 1))
        for phrase, label in self.phrases.items():
            *_, named[phrase] = self._add(self._numbered(phrase))
        # A state's sequences end wherever those of the states that link to it end.
        ends = {state: (len(WORDS.findall(phrase)), self.phrases[phrase]) for phrase, state in named.items()}
        self.named = [()] * len(self.link)
        order = sorted(range(len(self.link)), key=self.length.__getitem__)
        for state in order[1:]:
            self.named[state] = self.named[self.link[state]] + ((ends[state],) if state in ends else ())
        for state in reversed(order[1:]):
            self.places[self.link[state]] += self.places[state]

    def _numbered(self, text: str) -> list[int]:
        return [self.numbers.setdefault(w, len(self.numbers)) for w in WORDS.findall(lower_ascii(text))]

    def _state(self, length: int, steps: dict, link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to from the longest sequence of ``state``, made apart if need be."""
        to = self.steps[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        apart = self._state(self.length[state] + 1, dict(self.steps[to]), self.link[to])
        self.link[to] = apart
        while state >= 0 and self.steps[state].get(word) == to:
            self.steps[state][word] = apart
            state = self.link[state]
        return apart

    def _add(self, words: list[int]) -> list[int]:
        """Add a sequence; returns the state after each word."""
        states, last = [], 0
        for word in words:
            if word in self.steps[last]:
                last = self._split(last, word)
            else:
                new, at = self._state(self.length[last] + 1, {}, 0), last
                while at >= 0 and word not in self.steps[at]:
                    self.steps[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._split(at, word)
                last = new
            states.append(last)
        return states

    def scan(self, text: str) -> dict:
        """What ``licences`` returns for one text."""
        known = [np.empty(0, np.int32)]
        for piece in pieces(lower_ascii(text), WORDS):
            known.append(np.array([self.numbers.get(w, -1) for w in WORDS.findall(piece)], np.int32))
        known = np.concatenate(known)
        named, runs = [], []
        # Only runs of at least two words that occur in a notice or phrase can match anything.
        borders = np.flatnonzero(np.diff(np.concatenate([[False], known >= 0, [False]])))
        for first, end in borders.reshape(-1, 2).tolist():
            if end - first > 1:
                self._follow(known[first:end].tolist(), first, named, runs)
        spans = self._chains(runs)
        starts = [at for at, _ in named]
        return {
            "n_words": len(known),
            "n_named": len(named),
            "first_named": min(starts, default=None),
            "last_named": max(starts, default=None),
            "named": sorted({label for _, label in named}),
            "notices": spans,
        }

    def _follow(self, words: list[int], first: int, named: list, runs: list) -> None:
        """Matching statistics of ``words``: add the phrases and the longest runs found."""
        state = length = 0
        for i, word in enumerate([*words, -1], first):
            stepped = self.steps[state].get(word)
            if stepped is None:
                if length >= self.least:
                    runs.append((i - length, length, state))
                while state > 0 and word not in self.steps[state]:
                    state = self.link[state]
                    length = self.length[state]
                stepped = self.steps[state].get(word)
                if stepped is None:
                    continue
            state, length = stepped, length + 1
            for size, label in self.named[state]:
                if size <= length:
                    named.append((i + 1 - size, label))

    def _chains(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """The best-covered notice of each stretch of text without a long gap, if covered enough."""
        found, stretch, reached = [], [], 0
        for run in [*runs, None]:
            if stretch and (run is None or run[0] > reached + self.gap):
                best = max((self._covered(label, stretch), label) for label in self.sizes)
                if best[0] >= self.share:
                    found.append({"label": best[1], "first_word": stretch[0][0], "end_word": reached, "covered": best[0]})
                stretch = []
            if run:
                stretch.append(run)
                reached = run[0] + run[1]
        return found

    def _covered(self, label: str, runs: list[tuple[int, int, int]]) -> float:
        """Largest share of a notice that runs cover in the notice's own order."""
        # ends[k] is where a chain ends in the notice, most[k] the words it covers; both ascend.
        ends, most, text_end = [0], [0], 0
        for start, length, state in runs:
            overlap = max(0, text_end - start)
            text_end = start + length
            gained = []
            for at in {at for name, at in self.places[state] if name == label}:
                before = bisect_right(ends, at - length + overlap) - 1
                gained.append((at, most[before] + length - overlap))
            for at, words in gained:
                if words > most[bisect_right(ends, at) - 1]:
                    first = stop = bisect_left(ends, at)
                    while stop < len(ends) and most[stop] <= words:
                        stop += 1
                    ends[first:stop], most[first:stop] = [at], [words]
        return most[-1] / self.sizes[label]


NOTICE = {"label": pa.string(), "first_word": pa.int64(), "end_word": pa.int64(), "covered": pa.float64()}
FOUND = {c: pa.int64() for c in ("n_words", "n_named", "first_named", "last_named")} | {
    "named": pa.list_(pa.string()),
    "notices": pa.list_(pa.struct(NOTICE)),
}
FOUND_SQL = """struct<n_words: bigint, n_named: bigint, first_named: bigint, last_named: bigint, named: array<string>,
    notices: array<struct<label: string, first_word: bigint, end_word: bigint, covered: double>>>"""


def licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """(doc_id, found): the licences that each text names or quotes.

    ``found`` holds n_words; n_named, first_named and last_named, the number of
    places where a phrase stands and the first word of the first and last one;
    named, the labels of these phrases; and notices, the stretches of text that
    cover at least half of a notice, with the covered share. Words count from
    0. Every row is kept, repeated ones too. A NULL text counts as empty and
    has no words. Columns besides doc_id and text are ignored.
    """
    indexes = []

    @F.arrow_udf(FOUND_SQL)
    def found(texts: pa.Array) -> pa.Array:
        if not indexes:
            indexes.append(NoticeIndex(notices, phrases))
        return pa.array([indexes[0].scan(t.as_py() or "") for t in texts], pa.struct(FOUND))

    return docs.select("doc_id", found("text").alias("found"))
