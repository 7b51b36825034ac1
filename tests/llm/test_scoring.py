"""Scores of the language model against the same model in plain Python."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from certloom.llm import scoring
from certloom.llm.scoring import DISCOUNT, PRIOR, score_texts

from .corpora import documents, odd_rows, prose, with_clashes


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        lower = lower.replace(space, " ")
    return [w for w in lower.split(" ") if w] + [None]


def plain_scores(texts, learned, order):
    counts = Counter()
    for words in (tokens(t) for t, known in zip(texts, learned) if known):
        counts.update(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    known = sum(len(gram) == 1 for gram in counts)

    def chance(history, word):
        if not history:
            n = counts[(word,)]
            return (n - DISCOUNT if n else DISCOUNT * known + 1) / (total + 1)
        return (counts[(*history, word)] + PRIOR * chance(history[1:], word)) / (counts[history] + PRIOR)

    for text in texts:
        words = tokens(text)
        score = sum(math.log10(chance(tuple(words[max(0, i - order + 1) : i]), w)) for i, w in enumerate(words))
        base = sum(math.log10((counts[(w,)] + 1) / (total + known + 1)) for w in words)
        yield len(words), sum((w,) in counts for w in words), total, pytest.approx(base), pytest.approx(score)


@pytest.mark.parametrize("order, chunk", [(1, 10_000), (2, 300), (3, 300), (4, 10_000)])
def test_scores(spark, monkeypatch, order, chunk):
    monkeypatch.setattr(scoring, "CHUNK_TOKENS", chunk)
    rng = random.Random(order)
    rows = [(i, prose(rng, rng.randint(0, 80), "aeio").title(), None, None, None) for i in range(80)]
    rows = [*rows, *[(100 + i, *rows[i][1:]) for i in range(9)], *odd_rows()[:-1]]
    docs = with_clashes(documents(spark, rows), "score", "chunk")
    found = {r.doc_id: tuple(r)[1:] for r in score_texts(docs, F.col("doc_id") % 5 != 0, order).collect()}
    want = plain_scores([r[1] for r in rows], [r[0] % 5 != 0 for r in rows], order)
    for row, scores in zip(rows, want, strict=True):
        assert found[row[0]] == scores, row[0]


def test_probabilities_add_up(spark):
    rows = [(1, "to be or not to be", None, None, None), *[(10 + i, w, None, None, None) for i, w in enumerate(["to", "be", "or", "not", "", "new"])]]
    scores = {r.doc_id: r.score for r in score_texts(documents(spark, rows), F.col("doc_id") == 1, order=1).collect()}
    end = 10 ** scores[14]
    assert sum(10 ** scores[10 + i] / end for i in range(6) if i != 4) + end == pytest.approx(1)


def test_empty_tables_and_nothing_to_learn(spark):
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
    rows = score_texts(documents(spark, odd_rows()), F.lit(None)).collect()
    assert len(rows) == 8 and all(r.train_tokens == r.n_known == r.score == 0 for r in rows)
