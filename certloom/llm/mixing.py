"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash of their ids. A document finishes
at the virtual time ``tokens of its source up to it / target of its source``, so
every source has served its share of the mix at time 1. All copies of documents,
ordered by finish time, are then cut off at the total budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import SPACE, read_corpus, staged
from certloom.operators.ordered import assign_ids, running_sums

MAX_REPEATS = 3


def queue_turn(doc_id: Column) -> Column:
    """The place of a document in its source's queue."""
    return F.xxhash64(F.lit("mix"), doc_id)


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACE.replace("[", "[^") + "+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float = 1.0, cycle: int = 3, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Rows (source, source_size, target) from rows (source, size).

    Sources in code point order, null last, weigh 1, 2, ... ``cycle`` and again,
    and split ``share`` of all tokens by weight. A target stops at
    ``max_repeats`` times its source's size, and what is left over is split among
    the others by weight until no target is above. Only sums over sources come to
    the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("unnamed", F.col("source").isNull())
    totals = staged(assign_ids(totals, ["unnamed", "source"], "place"), "sources")
    totals = totals.withColumn("weight", (F.col("place") - 1) % cycle + 1)
    most = max_repeats * F.col("source_size")

    level, full = 0.0, -1
    while True:
        below = most < F.lit(level) * F.col("weight")
        row = totals.agg(
            F.sum("source_size"), F.sum(F.when(below, most)), F.sum(F.when(~below, F.col("weight"))), F.count_if(below)
        ).first()
        if row[3] == full or not row[2]:
            break
        full = row[3]
        level = (share * (row[0] or 0) - (row[1] or 0)) / row[2]
    target = F.least(most.cast("double"), F.lit(level) * F.col("weight"))
    return totals.select("source", "source_size", target.alias("target"))


def mix_sources(
    sizes: DataFrame, share: float = 1.0, cycle: int = 3, max_repeats: int = MAX_REPEATS, keep: Sequence[str] = ()
) -> DataFrame:
    """Rows (doc_id, source, size, source_size, target, repeats) from rows (doc_id, source, size).

    ``repeats`` says how often the mix takes the document, from 0 to
    ``max_repeats``. Only whole documents are taken, so a source ends within one
    document of its target. Copies that finish at the same time are taken together
    or not at all. Documents of size 0 are never taken. The order depends on ids
    and sizes alone, so reruns agree. Columns of ``sizes`` named in ``keep`` come first and order rows
    that are equal otherwise.
    """
    targets = source_targets(sizes, share, cycle, max_repeats)
    shuffled = sizes.select("doc_id", "source", "size", *keep).withColumn("turn", queue_turn(F.col("doc_id")))
    queued = running_sums(shuffled, ["source"], ["turn", "doc_id", "size", *keep], ["size"], prefix="earlier_")
    same = F.col("source").eqNullSafe(F.col("target_source"))
    queued = queued.join(targets.withColumnRenamed("source", "target_source"), same).drop("target_source", "turn")
    queued = staged(queued, "queue")

    # A copy is a candidate when it starts before its source's target is served.
    rounds = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("round")
    copies = queued.where("size > 0 and target > 0").select("doc_id", "size", "earlier_size", "source_size", "target", rounds)
    start = F.col("round") * F.col("source_size") + F.col("earlier_size")
    copies = copies.where(start < F.col("target")).select("doc_id", "size", ((start + F.col("size")) / F.col("target")).alias("finish"))
    budget = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    served = running_sums(copies, [], ["finish", "doc_id", "size"], ["size"], prefix="earlier_")
    over = served.where(F.col("earlier_size") + F.col("size") > budget).agg(F.min("finish")).first()[0]

    end = F.lit(float("inf") if over is None else over)
    taken = [
        F.when(
            ((F.lit(r) * F.col("source_size") + F.col("earlier_size")) < F.col("target"))
            & ((F.lit(r) * F.col("source_size") + F.col("earlier_size") + F.col("size")) / F.col("target") < end)
            & (F.col("size") > 0),
            1,
        ).otherwise(0)
        for r in range(max_repeats)
    ]
    return queued.select(*keep, "doc_id", "source", "size", "source_size", "target", sum(taken, F.lit(0)).alias("repeats"))


def take_mix(docs: DataFrame, doc_id: Column | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents that the mix takes, all columns kept, and ``repeats``: how often it takes each.

    A source's queue is served in order, so the last document taken at least once,
    twice and so on say all about it: texts are filtered by a few values for each
    source and never shuffled. Rows equal in ``doc_id`` and text are taken together.
    Columns named ``repeats`` are replaced.
    """
    doc_id = F.col("doc_id") if doc_id is None else doc_id
    size, version = word_count(F.col("text")), F.xxhash64("text")
    sizes = staged(docs.select(doc_id.alias("doc_id"), "source", size.alias("size"), version.alias("version")), "sizes")
    mixed = mix_sources(sizes, max_repeats=max_repeats, keep=["version"]).where("repeats > 0")
    place = F.struct(queue_turn(F.col("doc_id")), "doc_id", "size", "version")
    last = [F.max(F.when(F.col("repeats") >= n, place)) for n in range(1, max_repeats + 1)]
    served = mixed.groupBy(F.col("source").alias("_source")).agg(F.array(*last).alias("_last"))
    joined = docs.join(staged(served, "served"), F.col("source").eqNullSafe(F.col("_source")))
    own = F.struct(queue_turn(doc_id), doc_id, size, version)
    taken = sum((F.coalesce(own <= F.col("_last")[n], F.lit(False)).cast("int") for n in range(max_repeats)), F.lit(0))
    return joined.where(size > 0).withColumn("repeats", taken).where("repeats > 0").drop("_source", "_last")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, source, size) with the number of words of each document."""
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mix = mix_sources(document_sizes(read_corpus(spark, root, "documents")))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).cast("bigint").alias("taken"), "source"
    )
