"""Learned operators: accuracy on rows they did not learn from, and odd rows."""

import random
import time
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from certloom.llm import extraction, grading, language, toxicity
from certloom.llm.labelled_pages import labelled_pages

from .corpora import documents, odd_rows, prose, with_clashes

LETTERS = {"aa": "aeiobdg", "bb": "aeiorst", "cc": "uöäßklm"}
#: Stand-ins for insults.
BAD = ["grumbik", "grumbiks", "zlopp"]


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents of three languages; some hold a bad word, some end all words in signs."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(600):
        lang = rng.choice(list(LETTERS))
        words = prose(rng, rng.randint(10, 80), LETTERS[lang]).split()
        toxic, quality = int(rng.random() < 0.3), rng.choice([1, 2, 3])
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(BAD)
        marks = {1: "$$$", 2: "!", 3: ""}[quality]
        docs.append((i, " ".join(w + marks for w in words), lang if i % 10 else None, "s", None))
        labels.append((i, quality, toxic))
    return docs + odd_rows(), labels, {d[0]: d[2] for d in docs}


def held_out_rows(df, *columns):
    return df.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).select("doc_id", *columns).collect()


def test_language(spark, corpus):
    docs, _, langs = corpus
    found = language.identify_languages(with_clashes(documents(spark, docs), "code", "score"))
    rows = [r for r in held_out_rows(found, "language.lang") if langs.get(r.doc_id)]
    assert len(rows) > 50 and np.mean([r.lang == langs[r.doc_id] for r in rows]) > 0.97
    odd = {r.doc_id: (r.lang, r.score) for r in found.select("doc_id", "language.*").collect() if r.doc_id >= 900}
    assert all(odd[i] == ("und", 0.0) for i in (900, 901, 902, 904)) and odd[906][0] in LETTERS
    assert found.count() == len(docs)


def test_language_without_labels(spark):
    found = language.identify_languages(documents(spark, odd_rows()))
    assert {r.language.lang for r in found.collect()} == {"und"}


def test_toxicity(spark, corpus):
    docs, labels, _ = corpus
    rated = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = toxicity.score_toxicity(documents(spark, docs), rated)
    toxic = {r[0]: r[2] for r in labels}
    rows = [r for r in held_out_rows(found, "toxicity") if r.doc_id in toxic]
    assert np.mean([(r.toxicity >= 0.5) == toxic[r.doc_id] for r in rows]) > 0.9
    assert all(0 <= r.toxicity <= 1 for r in found.collect())


def test_threshold_is_placed_in_the_gap():
    logits, labels = np.array([0.0, 1.0, 4.0, 5.0]), np.array([0, 0, 1, 1])
    assert toxicity.best_threshold(logits, labels) == 2.5


def test_quality_orders_three_grades(spark, corpus):
    docs, labels, _ = corpus
    rated = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = grading.grade_quality(documents(spark, docs), rated)
    quality = {r[0]: r[1] for r in labels}
    rows = [r for r in held_out_rows(found, "grade.expected", "grade.top") if r.doc_id in quality]
    assert np.mean([round(r.expected) == quality[r.doc_id] for r in rows]) > 0.85
    assert np.mean([(r.top >= 0.5) == (quality[r.doc_id] == 3) for r in rows]) > 0.9
    none = grading.grade_quality(documents(spark, docs), rated.limit(0))
    assert none.where("grade is not null").count() == 0


@pytest.fixture(scope="module")
def chain():
    return extraction.train_chain(labelled_pages())


def test_extraction_on_unseen_pages(chain):
    pages = labelled_pages(100, seed=99)
    right = [
        extraction.main_text(html, chain) == "\n\n".join(b.text for b in extraction.page_blocks(html) if b.text in wanted)
        for html, wanted in pages
    ]
    assert np.mean(right) > 0.97


def test_extraction_of_broken_markup(chain):
    html = """<html><head><title>Not this</title><script>var a = "</p>";</script></head><body>
    <nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>
    <article><h1>A &amp; B</h1><p><b>First  line<br>goes&nbsp;on.<p>Second.</p></i><p>Third
    <!-- hidden --> one.</article><div class="comments"><p>I liked this article very much.</p></div><footer>&copy; me"""
    assert extraction.main_text(html, chain) == "A & B\n\nFirst line goes on.\n\nSecond.\n\nThird one."


def test_extraction_of_odd_pages(spark, chain):
    rows = [(1, None), (2, ""), (3, "<p"), (4, "<div>" * 3000), (5, "<article><p>x</p></article>")]
    df = spark.createDataFrame(rows, "page_id bigint, html string").withColumn("text", F.lit("old"))
    assert {r.page_id: r.text for r in extraction.extract_main_text(df).collect()} == {1: "", 2: "", 3: "", 4: "", 5: "x"}


def texts_of(html):
    return [block.text for block in extraction.page_blocks(html)]


def test_blocks_of_pages_that_leave_out_end_tags():
    assert texts_of("<head><title>Tea</title><script>x()</script><body><p>Pour <b>hot</b> water.") == ["Pour hot water."]
    assert texts_of("<head><meta charset=utf-8><title>Tea</title><p>Stir.<p>Drink.") == ["Stir.", "Drink."]
    assert texts_of("<head><noscript><p>Turn scripts on.</p></noscript></head><p>Sip.") == ["Sip."]


def test_hidden_elements_inside_a_paragraph():
    assert texts_of("<p>Choose <select><option>Apples<option>Pears</select> now.<p>Pay.") == ["Choose now.", "Pay."]
    assert texts_of("<p>Up <svg><g><title>arrow</title><text>x</text></g></svg>and <svg/>down.</p>") == ["Up and down."]
    assert texts_of("<div><p>Ask <button><div>Send</p>Later.</div>") == ["Ask", "Later."]


def test_unclosed_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert len(texts_of("<div><font>x<p><i>" * n + "</i>" * n)) == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(20_000) < 60 * seconds(1000)


def test_toxicity_learns_from_long_texts_alone(spark):
    # "vrax" stands for an insult; every text is long.
    rng = random.Random(12)
    rows = [(i, f"{prose(rng, 14_000)} {'vrax ' * 40 * (i % 2)}{prose(rng, 500)}", None, None, None) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1)] * 50, "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(documents(spark, rows), labels).select("doc_id", "toxicity").collect()
    assert min(r.toxicity for r in scored if r.doc_id % 2) > max(r.toxicity for r in scored if not r.doc_id % 2)


def test_training_texts_are_bounded_by_size(spark):
    # Only by the size of the table: every labelled text that is not held out is learned from.
    docs = documents(spark, [(i, "a" * (5000 if i % 3 else 50), None, None, None) for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id bigint, toxic int")
    chosen = toxicity.training_documents(docs, labels)
    learned = [i for i in range(300) if crc32(str(i).encode()) % 5]
    assert sorted((r.doc_id, r.toxic, r.size) for r in chosen.collect()) == [(i, i % 2, 5000 if i % 3 else 50) for i in learned]


def test_toxicity_learns_from_every_document(spark, monkeypatch):
    # "vrax" stands for an insult; a network that learned from a part of the texts would count fewer.
    monkeypatch.setattr(toxicity, "TASK_DOCS", 40)
    counted = []
    evidence = toxicity.class_evidence
    monkeypatch.setattr(toxicity, "class_evidence", lambda rows, n: counted.append(n.tolist()) or evidence(rows, n))
    docs = documents(spark, [(i, "tea and cake" + " vrax" * (i % 2), None, None, None) for i in range(9000)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(9000)], "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(docs, labels)
    aside = toxicity.hash_share(F.lit("threshold"), F.col("doc_id")) < 0.25
    learned = labels.where(~aside & (F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    assert counted == [[learned.where(f"toxic = {t}").count() for t in (0, 1)]]
    assert found.where("(toxicity >= 0.5) <> (doc_id % 2 = 1)").isEmpty()
