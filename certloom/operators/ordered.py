"""Order-dependent operators that stay balanced when one key is huge.

A window partitioned by a key sends every row of that key to one task, so a
single hot key (one shared login making a third of all calls, one mandatory
course holding a tenth of all requests) serialises the job.  The operators here
first range-partition the rows on ``(group, order)`` keys, so a hot group is cut
into several contiguous buckets, work inside each bucket, and then stitch the
buckets together with a prefix over a small table of per-bucket summaries
(at most ``groups + buckets`` rows, never one row per input row).

* ``rank_within`` numbers rows 1, 2, ... inside each group (``row_number``) and
  can also return the group's size.
* ``assign_ids`` gives rows consecutive surrogate keys in a global order.
* ``number_by_range`` does so for rows that keep arriving, from stored counts per key range.
* ``islands`` merges ordered intervals into gap-separated runs: sessions of
  calls, continuous certificate coverage.

Order columns sort ascending with nulls first; pass negated columns for a
descending order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certloom.session import reliable_checkpoint

Key = str | Column

_B = "_bucket"


def _names(cols: Sequence[Key], prefix: str) -> tuple[list[str], list[Column]]:
    names, exprs = [], []
    for i, c in enumerate(cols):
        if isinstance(c, str):
            names.append(c)
            exprs.append(F.col(c))
        else:
            name = f"{prefix}{i}"
            names.append(name)
            exprs.append(c.alias(name))
    return names, exprs


def bucket_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


#: Rows that ``spread`` gives to a task.
TASK_ROWS = 500_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into as many tasks as its rows need.

    What a task then holds to group, join or order rows by these keys does not grow
    with the table. The rows are counted first, so ``df`` should be cheap to read.
    """
    return df.repartition(df.count() // TASK_ROWS + 1, *keys)


def _bucketed(df: DataFrame, keys: Sequence[str], buckets: int | None) -> DataFrame:
    """Range-partition on ``keys`` and record each row's bucket number.

    The range bounds come from a sample of the input, and the bucketed rows are
    read twice (per-row work and per-bucket summaries), so the assignment is
    written once with a reliable checkpoint: both reads then see the same
    buckets, and a lost executor cannot make a recomputed partition disagree
    with the summaries already taken from it.
    """
    n = buckets or bucket_count(df)
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
    return reliable_checkpoint(ranged.withColumn(_B, F.spark_partition_id()))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` treating nulls as equal; the right side's keys are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"_r_{k}" for k in keys])


def rank_within(
    df: DataFrame,
    group: Sequence[Key],
    order: Sequence[Key],
    rank_col: str = "rank",
    total_col: str | None = None,
    buckets: int | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... by ``order`` within each ``group``.

    Ties in ``order`` are broken arbitrarily, so include a unique column last
    when the numbering must be deterministic.  With ``total_col`` the group's
    row count is added as well.
    """
    gnames, gexprs = _names(group, "_g")
    onames, oexprs = _names(order, "_o")
    base = df.select("*", *[e for e, c in zip(gexprs, group) if not isinstance(c, str)],
                     *[e for e, c in zip(oexprs, order) if not isinstance(c, str)])
    b = _bucketed(base, gnames + onames, buckets)
    local = Window.partitionBy(_B, *gnames).orderBy(*[F.col(o).asc_nulls_first() for o in onames])
    b = b.withColumn("_local", F.row_number().over(local))

    counts = b.groupBy(*gnames, _B).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*gnames).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0)))
    if total_col:
        counts = counts.withColumn("_total", F.sum("_n").over(Window.partitionBy(*gnames)))
    counts = counts.drop("_n")

    out = _null_safe_join(b, counts, gnames + [_B])
    out = out.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast(rank_type))
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast(rank_type))
    helpers = [_B, "_local", "_offset", "_total"]
    helpers += [n for n, c in zip(gnames, group) if not isinstance(c, str)]
    helpers += [n for n, c in zip(onames, order) if not isinstance(c, str)]
    return out.drop(*helpers)


def assign_ids(
    df: DataFrame,
    order: Sequence[Key],
    id_col: str,
    start_after: int | Column = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Give rows consecutive ids ``start_after + 1, start_after + 2, ...`` in ``order``.

    Unlike ``monotonically_increasing_id`` the ids do not depend on how the
    input happens to be partitioned, and unlike a global ``row_number`` no
    single task sees all rows.
    """
    ranked = rank_within(df, [], order, rank_col="_rank", buckets=buckets, rank_type="bigint")
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return ranked.withColumn(id_col, (start.cast("bigint") + F.col("_rank")).cast("bigint")).drop("_rank")


def counts_by_range(df: DataFrame, key: str, change: Column, width: int) -> DataFrame:
    """Rows (range, n): the sum of ``change`` over every range of ``width`` keys that has rows."""
    return df.groupBy(F.floor(F.col(key) / width).alias("range")).agg(F.sum(change).cast("bigint").alias("n"))


def number_by_range(
    df: DataFrame, key: str, counted: Column, counts: DataFrame, width: int, rank_col: str = "rank"
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... by ``key`` to the rows for which ``counted`` holds, null to others.

    ``counts`` holds rows (range, n) as ``counts_by_range`` returns them, with any
    number of rows to a range: a stream adds those of each batch. A range starts
    after the total of all ranges before it, so a late row moves later ranges by
    changing one count, and rows are ordered within their range only. Keys must not
    repeat. The offsets are one row per range.
    """
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy(F.col("range").alias("_range")).agg(F.sum("n").alias("_n"))
    offsets = offsets.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(key)
    place = F.sum(counted.cast("int")).over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranged = df.withColumn("_range", F.floor(F.col(key) / width)).join(offsets, "_range", "left")
    rank = F.coalesce("_offset", F.lit(0)) + place
    return ranged.withColumn(rank_col, F.when(counted, rank).cast("bigint")).drop("_range", "_offset")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest value of ``id_col`` (0 for an empty table): one scalar for id assignment."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def islands(
    df: DataFrame,
    group: Sequence[str],
    start: str,
    end: str,
    reach: Callable[[Column], Column],
    island_col: str = "island",
    buckets: int | None = None,
) -> DataFrame:
    """Label each row with the number of its gap-separated run inside ``group``.

    Rows are taken in ``(start, end)`` order.  A row opens a new run when its
    ``start`` lies beyond ``reach(m)``, where ``m`` is the largest ``end`` of
    all earlier rows of the group; otherwise it joins the current run.  Runs are
    numbered 1, 2, ... per group.  Aggregate by ``group + [island_col]`` to get
    one row per run.
    """
    order = [start, end]
    b = _bucketed(df, list(group) + order, buckets)
    within = Window.partitionBy(_B, *group).orderBy(F.col(start).asc_nulls_first(), F.col(end).asc_nulls_first())
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_prev_local", F.max(end).over(earlier))

    # Largest end in all earlier buckets of the same group.
    bmax = b.groupBy(*group, _B).agg(F.max(end).alias("_bmax"))
    prior = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    bmax = bmax.withColumn("_carry", F.max("_bmax").over(prior)).drop("_bmax")
    b = _null_safe_join(b, bmax, list(group) + [_B])

    prev = F.greatest(F.col("_prev_local"), F.col("_carry"))
    b = b.withColumn("_new", F.when(prev.isNull() | (F.col(start) > reach(prev)), 1).otherwise(0))
    b = b.withColumn("_local_runs", F.sum("_new").over(within.rowsBetween(Window.unboundedPreceding, 0)))

    runs = b.groupBy(*group, _B).agg(F.sum("_new").alias("_bn"))
    runs = runs.withColumn("_run_offset", F.coalesce(F.sum("_bn").over(prior), F.lit(0))).drop("_bn")
    b = _null_safe_join(b, runs, list(group) + [_B])
    b = b.withColumn(island_col, (F.col("_run_offset") + F.col("_local_runs")).cast("bigint"))
    return b.drop(_B, "_prev_local", "_carry", "_new", "_local_runs", "_run_offset")


def islands_of_small_groups(
    df: DataFrame,
    group: Sequence[str],
    start: str,
    end: str,
    reach: Callable[[Column], Column],
    island_col: str = "island",
) -> DataFrame:
    """``islands`` in one shuffle, for groups that always fit in a task, such as one person's records."""
    in_order = Window.partitionBy(*group).orderBy(F.col(start).asc_nulls_first(), F.col(end).asc_nulls_first())
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col(start) > reach(before)), 1).otherwise(0)
    numbered = df.withColumn("_opens", opens)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return numbered.withColumn(island_col, F.sum("_opens").over(so_far).cast("bigint")).drop("_opens")


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "before_",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``prefix + v``: the sum of ``v`` over all earlier rows of the group (in ``order``).

    Earlier means strictly before in the row order, so ties must be broken by
    the order columns.  Like ``rank_within`` the work runs on range buckets:
    sums inside each bucket plus the totals of the group's earlier buckets.
    """
    b = _bucketed(df, list(group) + list(order), buckets)
    within = Window.partitionBy(_B, *group).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    for v in values:
        b = b.withColumn(f"_loc_{v}", F.coalesce(F.sum(v).over(earlier), F.lit(0)))
    totals = b.groupBy(*group, _B).agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    prior = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    for v in values:
        totals = totals.withColumn(f"_off_{v}", F.coalesce(F.sum(f"_bt_{v}").over(prior), F.lit(0)))
    totals = totals.drop(*[f"_bt_{v}" for v in values])
    out = _null_safe_join(b, totals, list(group) + [_B])
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.col(f"_loc_{v}"))
    return out.drop(_B, *[f"_loc_{v}" for v in values], *[f"_off_{v}" for v in values])
