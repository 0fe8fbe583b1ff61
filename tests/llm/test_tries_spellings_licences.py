"""Prefix tries, spelling variants and licence notices against plain versions.

All turns, words and texts are made up for the tests, damaged notices included.
"""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablegate.llm import licences, prefix_trie, spellings
from tablegate.llm.words import pieces
from tablegate.operators.sorted_groups import running_totals


def test_running_totals_carry_over_partitions(spark):
    chance = random.Random(1)
    rows = [(chance.choice(["hot", "hot", "hot", "a", None]), i, chance.randrange(1 << 40)) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, i long, v long")
    found = running_totals(df, ["g"], ["i"], {"total": F.col("v")}, {"mixed": F.col("v")}).collect()
    sums, xors, want = defaultdict(int), defaultdict(int), set()
    for g, i, v in rows:
        sums[g] += v
        xors[g] ^= v
        want.add((g, i, v, sums[g], xors[g]))
    assert len(found) == 900 and {tuple(r) for r in found} == want


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = {node: [m for m in members if m[: len(node)] == node] for node in members}
    parents = {m[:-1] for m in members if m}
    found = set()
    for node, who in members.items():
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[node] if m)
        ends = ",".join(str(c) for c in who if len(conversations[c]) == len(node))
        found.add((
            who[0], len(node), members[node[:-1]][0] if node else None, len(who),
            sum(len(m) == len(node) + 1 for m in below[node]), sum(m not in parents for m in below[node]),
            saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("block", [4, prefix_trie.BLOCK])
def test_trie_equals_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    chance = random.Random(5)
    said = [("user", "Hi"), ("user", "Grüße"), ("assistant", ""), ("assistant", "Yes, 10 €")]
    conversations = {c: [said[0]] * (c % 3) + chance.choices(said, k=chance.randrange(6)) for c in range(60)}
    conversations |= {c: conversations[7] for c in range(100, 130)} | {200: [], 201: said * 10}
    rows = [(c, i or None, r, t or None, "extra") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no one", "extra")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(200,), (3,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids).collect()
    # A conversation without rows and not named in ``ids`` is unknown.
    known = {c: t for c, t in conversations.items() if t or c == 200}
    if not conversations[3]:
        known[3] = []
    assert {tuple(r)[:8] for r in found} == _plain_trie(known)
    root = next(r for r in found if r["depth"] == 0)
    assert (root["tour_from"], root["tour_to"]) == (1, 2 * len(found))


def test_trie_of_nothing_is_empty(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_equal_all_pairs(spark):
    chance = random.Random(2)
    words = {"".join(chance.choices("abé", k=chance.randrange(1, 6))): chance.choice([1, 2, 12, 150, 1800]) for _ in range(150)}
    words |= {"balloon": 5000, "baloon": 40, "balon": 3, "bballoon": 7, "far": 1}
    want = set()
    forms = {}
    for word, n in words.items():
        near = sorted((-m, w) for w, m in words.items() if _near(word, w))
        forms[word] = (near[0][1] if near and -near[0][0] >= 10 * n else None, len(near))
    for word, n in words.items():
        root, (form, n_near) = word, forms[word]
        while forms[root][0]:
            root = forms[root][0]
        want.add((word, form, root, n, n_near, words.get(form)))
    counts = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")
    found = [tuple(r) for r in spellings.spelling_variants(counts).collect()]
    assert len(found) == len(want) and set(found) == want
    assert spellings.spelling_variants(counts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spellings.spelling_variants(counts, least=1)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Don't stop", "ÉTÉ été DON", "stop " * 900_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r["word"]: r["n"] for r in spellings.word_counts(docs).collect()}
    assert found == {"don": 2, "t": 1, "stop": 900_001, "ÉtÉ": 1, "été": 1}
    assert spellings.word_counts(docs.limit(0)).count() == 0
    cut = list(pieces("one two  three", spellings.LETTERS, 2))
    assert "".join(cut) == "one two  three" and [spellings.LETTERS.findall(c) for c in cut if c.strip()] == [["one"], ["two"], ["three"]]


def test_licence_phrases_equal_a_plain_search(spark):
    chance = random.Random(3)
    vocabulary = "gnu General public license apache CC by mit free été 4".split()
    texts = [None, "", "mit", "CC-BY-4.0", *(" ".join(chance.choices(vocabulary, k=chance.randrange(300))) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    found = {r["doc_id"]: r["found"] for r in licences.licences(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").lower().replace("-", " ").replace(".", " ").split()
        places = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words)) if " ".join(words[k : k + phrase.count(" ") + 1]) == phrase]
        at = [k for k, _ in places]
        want = (len(words), len(places), min(at, default=None), max(at, default=None), sorted({label for _, label in places}))
        assert tuple(found[i])[:5] == want
    assert licences.licences(docs.limit(0)).count() == 0


def test_matching_statistics_equal_a_plain_search():
    chance = random.Random(4)
    notices = {str(k): " ".join(chance.choices("abc", k=30)) for k in range(4)}
    index = licences.NoticeIndex(notices, {}, least=1)
    words = chance.choices("abcd", k=400)
    runs = []
    numbers = [index.numbers.get(w, -1) for w in words]
    index._follow(numbers, 0, [], runs)
    inside = {(i, j) for i in range(400) for j in range(i + 1, min(i + 31, 401)) if any(" ".join(words[i:j]) in t for t in notices.values())}
    longest = {(i, j) for i, j in inside if (i - 1, j) not in inside and (i, j + 1) not in inside}
    assert {(start, start + length) for start, length, _ in runs} == longest


def test_damaged_notices_are_recognised():
    index = licences.NoticeIndex(licences.NOTICES, licences.PHRASES)
    for label, text in licences.NOTICES.items():
        words = text.split()
        damaged = ["before", *(w for i, w in enumerate(words) if i % 12 != 6), "after"]
        found = index.scan(" ".join(damaged))["notices"]
        assert [n["label"] for n in found] == [label] and 0.5 <= found[0]["covered"] < 1
        assert index.scan(" ".join(words[: len(words) // 3]))["notices"] == []
    twice = index.scan(licences.NOTICES["isc"] + " other" * 50 + " " + licences.NOTICES["mpl"])["notices"]
    assert [(n["label"], n["covered"]) for n in twice] == [("isc", 1.0), ("mpl", 1.0)]
    shuffled = licences.NOTICES["mit"].split()
    random.Random(1).shuffle(shuffled)
    assert index.scan(" ".join(shuffled))["notices"] == []
    assert Counter(n["label"] for n in index.scan((licences.NOTICES["bsd"] + " x" * 40 + " ") * 30)["notices"]) == {"bsd": 30}
