"""Range-bucketed ranking and run merging agree with brute force, hot keys included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from certloom.operators import ordered
from certloom.operators.ordered import assign_ids, counts_by_range, islands, number_by_range, rank_within
from certloom.plans import quality
from certloom.sources.tables import Tables


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # One hot group holding most rows, many small ones, and a null group.
    for i in range(3000):
        g = "hot" if rnd.random() < 0.6 else (None if rnd.random() < 0.02 else f"g{rnd.randint(1, 40)}")
        start = rnd.randint(0, 5000)
        rows.append((i, g, start, start + rnd.randint(0, 40)))
    return rows


def test_rank_within_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, s long, e long")
    got = {r["id"]: (r["rank"], r["total"]) for r in
           rank_within(df, ["g"], ["s", "id"], "rank", "total", buckets=7).collect()}
    by_group = {}
    for i, g, s, _ in rows:
        by_group.setdefault(g, []).append((s, i))
    for g, members in by_group.items():
        for k, (_, i) in enumerate(sorted(members), start=1):
            assert got[i] == (k, len(members))


def test_assign_ids_are_dense_and_ordered(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "id long, g string, s long, e long").repartition(5)
    got = assign_ids(df, ["s", "id"], "new_id", start_after=100, buckets=6).collect()
    order = [i for _, i in sorted((s, i) for i, _, s, _ in rows)]
    assert {r["id"]: r["new_id"] for r in got} == {i: 101 + k for k, i in enumerate(order)}


def test_islands_match_sequential_merge(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "id long, g string, s long, e long")
    out = islands(df, ["g"], "s", "e", lambda m: m + F.lit(2), buckets=9)
    spans = out.groupBy("g", "island").agg(F.min("s").alias("a"), F.max("e").alias("b"), F.count("*").alias("n"))
    got = sorted((r["g"] or "", r["a"], r["b"], r["n"]) for r in spans.collect())
    expected = []
    by_group = {}
    for _, g, s, e in rows:
        by_group.setdefault(g, []).append((s, e))
    for g, members in by_group.items():
        cur = None
        for s, e in sorted(members):
            if cur is None or s > cur[1] + 2:
                if cur:
                    expected.append((g or "", cur[0], cur[1], cur[2]))
                cur = [s, e, 1]
            else:
                cur[1], cur[2] = max(cur[1], e), cur[2] + 1
        expected.append((g or "", cur[0], cur[1], cur[2]))
    assert got == sorted(expected)


def test_islands_on_dates_touching_merge(spark):
    d = dt.date
    rows = [(1, "a", d(2020, 1, 1), d(2020, 6, 30)), (2, "a", d(2020, 7, 1), d(2020, 12, 31)),
            (3, "a", d(2021, 1, 5), d(2021, 2, 1)), (4, "b", d(2020, 1, 1), d(2020, 1, 1))]
    df = spark.createDataFrame(rows, "id long, g string, s date, e date")
    out = islands(df, ["g"], "s", "e", lambda m: F.date_add(m, 1), buckets=3)
    got = sorted((r["g"], r["island"]) for r in out.select("g", "island").collect())
    assert got == [("a", 1), ("a", 1), ("a", 2), ("b", 1)]


def test_number_by_range_from_counts_of_batches(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.random() < 0.7) for i in rnd.sample(range(5000), 900)]
    batches = [spark.createDataFrame(rows[i::4], "id long, ok boolean") for i in range(4)]
    counts = batches[0].sparkSession.createDataFrame([], "range long, n long")
    for batch in batches:
        counts = counts.unionByName(counts_by_range(batch, "id", F.col("ok").cast("int"), 100))
    got = number_by_range(spark.createDataFrame(rows, "id long, ok boolean"), "id", F.col("ok"), counts, 100)
    accepted = sorted(i for i, ok in rows if ok)
    want = {i: accepted.index(i) + 1 if ok else None for i, ok in rows}
    assert {r["id"]: r["rank"] for r in got.collect()} == want


def test_tasks_follow_the_number_of_rows(spark, data_dir, monkeypatch, capsys):
    monkeypatch.setattr(ordered, "TASK_ROWS", 10)
    assert ordered.spread(spark.range(95), "id").rdd.getNumPartitions() == 10
    quality.unique_key_violations(Tables(spark, f"{data_dir}/sf0.001")).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
