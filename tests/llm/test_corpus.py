"""Mixing, decontamination and the whole pipeline."""

import random
import re
from collections import defaultdict

import corpus_pipeline
from certloom.llm import decontamination, mixing

from .corpora import documents, odd_rows, prose, with_clashes


def test_targets_are_reshared_until_none_is_above(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 10), ("d", 0), (None, 80)]
    got = {r.source: (r.source_size, round(r.target, 6)) for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, size bigint")).collect()}
    # Weights are a 1, b 2, c 3, d 1, null 2. a, c, d and null stop at three times their size; b takes the rest.
    assert got == {"a": (10, 30), "b": (1000, 800), "c": (10, 30), "d": (0, 0), None: (80, 240)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("abcdef") if i % 9 else None, rng.randint(0, 50)) for i in range(3000)]
    rows += [(0, "a", 7), (0, "a", 7)]
    df = with_clashes(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint"), "turn", "place")
    first, again = mixing.mix_sources(df).collect(), mixing.mix_sources(df.repartition(5)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == len(rows)
    taken, target = defaultdict(int), {}
    for r in first:
        assert 0 <= r.repeats <= 3
        taken[r.source] += r.repeats * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert abs(sum(target.values()) - sum(r[2] for r in rows)) < 1e-6


def test_word_count(spark):
    got = {r[0]: r[1] for r in mixing.document_sizes(documents(spark, odd_rows())).select("doc_id", "size").collect()}
    assert got == {900: 0, 901: 0, 902: 0, 903: 36000, 904: 2, 905: 5, 906: 1}


def contamination_by_definition(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        k = min(10, len(item))
        for s in range(len(item) - k + 1 if item else 0):
            for at in range(len(words) - k + 1):
                if words[at : at + k] == item[s : s + k]:
                    hit.update(range(at, at + k))
                    found.add(str(item_id))
    return len(words), sorted(hit), sorted(found)


def test_contamination_in_one_and_in_many_blocks(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, n)) for i, n in enumerate([1, 2, 3, 9, 10, 11, 30, 30])] + [(8, None), (9, "?!"), (7, prose(rng, 12))]
    rows = []
    for i in range(60):
        item = (rng.choice(items)[1] or "").split()
        cut = item[rng.randint(0, 3) :] if i % 3 else item
        rows.append((i, f"{prose(rng, rng.randint(0, 9))} {', '.join(cut).upper()}! {prose(rng, 5)}", None, None, None))
    rows += odd_rows()[:3] + odd_rows()[4:]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = {r[0]: contamination_by_definition(r[1], items) for r in rows}
    for block_bytes in (1 << 20, 200):
        found = decontamination.find_contamination(with_clashes(documents(spark, rows), "hit", "items"), benchmark, block_bytes)
        assert {r.doc_id: (r.contamination.n_words, sorted(r.contamination.hit), sorted(r.contamination.items)) for r in found.collect()} == want
    clean = decontamination.find_contamination(documents(spark, rows), benchmark.limit(0))
    assert clean.where("size(contamination.hit) > 0").count() == 0


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(6)
    item, line = prose(rng, 20), prose(rng, 12)
    rows = [(i, f"{prose(rng, 60)}\n{line}", "xx", "ab"[i % 2], None) for i in range(20)]
    rows += [(100, rows[3][1], "xx", "a", None), (101, f"{prose(rng, 20)} {item}", "xx", "b", None)]
    rows += [(200, f"{prose(rng, 40)}\n{line}", "xx", "a", None)] + odd_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept.append({r.doc_id for r in docs.collect()})
    everything = {r[0] for r in rows}
    assert kept[0] == kept[1] == everything - {900, 901, 902, 904}
    assert kept[2] == kept[1] - {100} and kept[3] == kept[2] - {101}
    assert docs.where(docs.text.contains(line)).count() == 1 and docs.count() == len(kept[3])
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*docs.columns, "repeats"]
    repeats = [(r.doc_id, r.repeats) for r in mixing.mix_sources(mixing.document_sizes(docs)).collect()]
    assert {n for _, n in repeats} > {0, 1}
    assert sorted((r.doc_id, r.repeats) for r in mix.collect()) == sorted(r for r in repeats if r[1])
    assert {(r.doc_id, r.text) for r in mix.collect()} <= {(r.doc_id, r.text) for r in docs.collect()}


def test_mix_of_documents_with_missing_and_repeated_ids(spark):
    rng = random.Random(8)
    rows = [(None if i % 2 else 7, prose(rng, 10), None, "ab"[i % 3 == 0], i) for i in range(60)]
    mix = corpus_pipeline.mix_by_source(spark, documents(spark, rows), "").collect()
    assert len({r.n_chars for r in mix}) == len(mix) and {tuple(r)[:-1] for r in mix} <= set(rows)
    assert abs(sum(r.repeats for r in mix) - 60) <= 2


def test_documents_without_any_language_label_stay(spark):
    rows = [(i, f"text {i}", None, "a", None) for i in range(20)] + odd_rows()
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows), "").collect()
    assert sorted(r.doc_id for r in kept) == [*range(20), 903, 905, 906, 906]


def test_one_row_stays_of_each_near_duplicate_group(spark):
    rng = random.Random(10)
    a, b, c, d = (prose(rng, 40) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (None, c), (3, c), (5, d)]
    docs = documents(spark, [(i, t, None, None, None) for i, t in rows])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (3, c), (5, d)])


def test_pipeline_on_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
