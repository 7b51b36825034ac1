"""Duplicate lines, documents, passages and vectors against brute force."""

import hashlib
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from certloom.llm import components, embeddings, lines, simhash, substrings

from .corpora import documents, odd_rows, prose, with_clashes


def groups(nodes, links):
    """Smallest reachable node of every node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def copies_corpus():
    """Exact copies, copies with a changed word, shared passages and shared lines."""
    rng = random.Random(1)
    shared_line, passage = prose(rng, 15), prose(rng, 30)
    rows = []
    for i in range(60):
        text = "\n".join(prose(rng, 25) for _ in range(4))
        if i % 3 == 0:
            text = f"{text}\n  {shared_line.upper() if i % 2 else shared_line}\t"
        if i % 4 == 0:
            text = f"{prose(rng, 3)} {passage} {text}"
        rows.append((i, text, "xx", "s", 1))
        if i % 5 == 0:
            rows.append((100 + i, text, "xx", "s", 1))
            rows.append((200 + i, text + " " + prose(rng, 1), "xx", "s", 1))
    return rows


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    rest = [(5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(chain + star + rest, "a bigint, b bigint"))
    want = groups({n for link in chain + star for n in link}, chain + star)
    assert Counter(map(tuple, found.collect())) == Counter(want.items())


def test_components_without_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_line_dedup_matches_sql(spark, data_dir, extract):
    root = os.path.join(data_dir, extract)
    con = duckdb.connect()
    con.sql(f"create view documents as from '{root}/documents.parquet'")
    sql = open(os.path.join(os.path.dirname(lines.__file__), "line_dedup.sql")).read()
    assert Counter(map(tuple, lines.line_dedup_job(spark, root).collect())) == Counter(con.sql(sql).fetchall())


def test_lines_stay_in_the_largest_document_only(spark):
    long = "This line is exactly forty chars long ok"
    assert len(long) == 40
    rows = [(i, f"a{i}\n {long.upper()}\n{long}\nz", None, None, None) for i in range(5)]
    rows += [(i, long[1:], None, None, None) for i in range(10, 20)] + odd_rows()
    df = with_clashes(documents(spark, rows), "n_lines", "version")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.version) for r in lines.drop_repeated_lines(df).collect()}
    assert got[3] == ("a3\nz", 4, 2, "extra")
    assert got[4] == (f"a4\n {long.upper()}\n{long}\nz", 4, 0, "extra")
    assert got[10][0] == long[1:] and got[900] == ("", 1, 0, "extra") and got[903][1] == 3000


def test_lines_of_rows_that_share_an_id(spark):
    line = "x" * 50
    rows = [(1, line, None, None, None)] * 3 + [(1, f"b\n{line}", None, None, None), (None, line, None, None, None)]
    rows += [(i, line, None, None, None) for i in (2, 3, 4)]
    assert lines.drop_repeated_lines(documents(spark, rows)).agg(F.sum("n_dropped")).first()[0] == 0
    more = lines.drop_repeated_lines(documents(spark, rows + [(5, line, None, None, None)]))
    assert {(r.doc_id, r.text) for r in more.collect()} == {(1, ""), (1, "b"), (2, ""), (3, ""), (4, ""), (5, line), (None, line)}


def simhash_by_definition(text):
    words = (text or "").translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rows = copies_corpus() + odd_rows()
    found = simhash.near_duplicate_groups(with_clashes(documents(spark, rows), "fp", "node", "a")).collect()
    prints = {r[0]: simhash_by_definition(r[1]) for r in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = groups(prints, links)
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fp % 2**64, r.component_id) for r in found} == {(d, prints[d], want[d]) for d in prints}


def test_fingerprints_are_never_broadcast(spark, capsys):
    prints = spark.range(100).select(F.xxhash64("id").alias("fp"), F.col("id").alias("node"))
    simhash.fingerprint_links(prints).explain()
    simhash.near_duplicate_groups(documents(spark, [(i, f"text {i}", None, None, None) for i in range(9)])).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_every_pair_within_three_bits_is_linked(spark):
    rng = random.Random(3)
    base = rng.getrandbits(64)
    prints = {base}
    for bits in range(1, 5):
        for _ in range(60):
            prints.add(base ^ sum(1 << k for k in rng.sample(range(64), bits)))
    prints = sorted(prints)
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)], "fp bigint, node bigint")
    got = {tuple(sorted(r)) for r in simhash.fingerprint_links(df).collect()}
    assert got == {(j, i) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3}


def passages_by_definition(rows, size=13):
    texts = {d: (t or "").encode().split() for d, t, *_ in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - size + 1):
            first.setdefault(tuple(texts[d][i : i + size]), d)
    out = {}
    for d, words in texts.items():
        gone = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < d for k in range(size)}
        out[d] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_passages(spark, monkeypatch):
    monkeypatch.setattr(substrings, "UNIT", 500)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 10_000)
    rows = copies_corpus() + odd_rows()
    df = with_clashes(documents(spark, rows), "hashes", "bucket").repartition(4)
    found = substrings.drop_repeated_passages(df)
    assert {r.doc_id: tuple(r.passages) for r in found.collect()} == passages_by_definition(rows)
    assert found.count() == len(rows)


def test_repeats_of_one_passage_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 500)
    passage = prose(random.Random(9), 13)
    df = documents(spark, [(i, passage, None, None, None) for i in range(800)]).repartition(2)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = substrings.repeated_windows(df).select(F.spark_partition_id(), F.octet_length("hashes")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    per_task = Counter()
    for task, size in found:
        per_task[task] += size // 8
    assert sum(per_task.values()) == 799 and max(per_task.values()) < 400


def test_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    rows = []
    for i in range(400):
        v = centres[i % 40] + rng.normal(size=16) * 0.15 * (i % 3)
        rows.append((i, [float(x) for x in v.astype(np.float32)], i % 2))
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(0, 400, 20)]
    usable = {r[0]: (np.array(r[1]) / np.linalg.norm(r[1]), r[2]) for r in rows}
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(with_clashes(df, "node", "links", "cell")).collect()}

    links = [(a, b) for a in usable for b in usable if a != b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93]
    degree, want = Counter(a for a, _ in links), groups([r[0] for r in rows], links)
    assert sum(r.n_links for r in found.values()) >= 0.9 * len(links)
    assert all(r.n_links <= degree[v] for v, r in found.items())
    assert np.mean([r.component_id == want[v] for v, r in found.items()]) >= 0.95
    assert all(found[r[0]].n_links == 0 and found[r[0]].component_id == r[0] for r in rows if r[0] >= 2000)


def test_full_cells_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART", 7)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in [5 + rng.normal() * 0.1, *rng.normal(size=7) * 0.1]], 1) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = embeddings.near_duplicate_vectors(df, recall=1.0).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(59, 0)}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert lines.drop_repeated_lines(docs).count() == 0
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert substrings.drop_repeated_passages(docs).count() == 0
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert embeddings.near_duplicate_vectors(empty).count() == 0


def test_both_vectors_of_a_pair_count_the_link(spark):
    rng = np.random.default_rng(4)
    first = rng.normal(size=(3000, 16))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = rng.normal(size=first.shape)
    aside -= (aside * first).sum(1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    second = 0.935 * first + np.sqrt(1 - 0.935**2) * aside
    vectors = np.concatenate([first, second])
    rows = [(i, v.tolist(), i % 3000 % 2) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(df).collect()}
    near = (vectors @ vectors.T >= 0.93) & (np.arange(6000)[:, None] % 3000 % 2 == np.arange(6000) % 3000 % 2)
    alone = [i for i in range(3000) if near[i].sum() == near[i + 3000].sum() == 2]
    assert len(alone) > 2000
    assert all(found[i].n_links == found[i + 3000].n_links for i in alone)
    assert sum(found[i].n_links for i in alone) >= 0.9 * len(alone)
