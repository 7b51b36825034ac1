"""Spelling variants against a comparison of all words. The misspellings are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from certloom.llm import spelling
from certloom.llm.spelling import near_words, spelling_variants, word_counts

from .corpora import documents, odd_rows, with_clashes


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def expected(texts, min_letters=5, min_count=3):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), words[form] if form else None))
    return rows


def corpus(rng):
    """Words of few letters, so that many are near each other, and some accented ones."""
    words = ["".join(rng.choices("abcé", k=rng.randint(4, 9))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(len(words))]
    return ["-".join(w.title() if rng.random() < 0.2 else w for w in rng.choices(words, weights, k=200)) for _ in range(60)]


def test_near_words():
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(200)} | {"日本語", "日本", "x" * 500, "x" * 501})
    asked, filed = near_words(words, words[::-1])
    found = {(words[::-1][a], words[f]) for a, f in zip(asked.tolist(), filed.tolist())}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(asked)


def test_variants(spark, monkeypatch):
    texts = corpus(random.Random(9))
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + odd_rows()
    docs = with_clashes(documents(spark, rows), "word", "n", "root")
    want = expected([r[1] for r in rows])
    assert len({r[2] for r in want}) < len(want)
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want


def test_large_groups_are_dealt_into_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP_WORDS", 7)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 5)
    texts = corpus(random.Random(10))
    found = spelling_variants(documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]))
    assert {tuple(r) for r in found.collect()} == expected(texts)


def test_without_words(spark):
    assert spelling_variants(documents(spark, [])).collect() == []
    assert spelling_variants(documents(spark, [(1, None, None, None, None), (2, "one two", None, None, None)])).collect() == []


def test_derived_texts_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        computed.add(1)
        return text

    docs = documents(spark, [(i, None if i == 3 else "Harbour", None, None, None) for i in range(8)])
    assert [tuple(r) for r in word_counts(docs.select(noted("text").alias("text"))).collect()] == [("harbour", 7)]
    assert computed.value == 8
