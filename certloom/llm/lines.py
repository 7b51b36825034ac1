"""Remove lines that many documents repeat.

Long lines are reduced to a 128-bit hash. The hashes are range-partitioned
together with a slice of their documents, so that a line found everywhere is
spread over many partitions, and sorted by document and position: a pass over the
sorted rows finds each line's first occurrence per document. What comes back per
document is a sparse bitmap of the lines to keep; texts are read once more only
to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certloom.llm.common import SPACE_CHARS, read_corpus, staged

MIN_CHARS = 40
MIN_DOCS = 5
#: Parts into which the documents of one line are dealt.
SLICES = 1024

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _version(text: Column) -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64(text)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Rows (doc_id, version, keep) for the documents that lose lines.

    ``keep`` lists (word, bits) for each run of 64 lines that loses any: bit
    ``i`` of ``word`` is set when line ``64 * word + i`` stays. A line is
    compared without white space at its ends and with A-Z in lower case. Lines
    of at least ``min_chars`` characters found in at least ``min_docs`` documents
    stay only in the document with the largest id. Rows that share a doc_id count
    as one document; rows with a null doc_id are neither counted nor cut.
    """
    lines = docs.where("doc_id is not null").select(
        "doc_id", _version(F.col("text")).alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line")
    )
    key = F.btrim("line", F.lit(SPACE_CHARS))
    lines = lines.where(F.char_length(key) >= min_chars)
    key = F.translate(key, _UPPER, _UPPER.lower())
    lines = staged(
        lines.select("doc_id", "version", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")),
        "line-hashes",
    )

    dealt = lines.select("h1", "h2", "doc_id", "pos", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
    in_order = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc("doc_id"), "pos")
    firsts = (
        dealt.repartitionByRange("h1", "h2", "slice")
        .withColumn("before", F.lag("doc_id").over(in_order))
        .where("before is null or before != doc_id")
    )
    repeated = firsts.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    # Written first, so that the join below shuffles both sides for itself and
    # Spark can split the partition of a line found everywhere.
    repeated = staged(repeated.where(F.col("n_docs") >= min_docs), "repeated-lines")

    dropped = lines.join(repeated, ["h1", "h2"]).where("doc_id != keeper")
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = dropped.groupBy("doc_id", "version", F.expr("pos div 64").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    return words.groupBy("doc_id", "version").agg(F.collect_list(F.struct("word", "bits")).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and the columns n_lines and n_dropped.

    ``n_lines`` counts lines before dropping; a null or empty text is one empty
    line and comes back as an empty text. Columns of these names are replaced,
    all others pass through. See ``keep_bitmaps`` for what is cut.
    """
    maps = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_map_doc"), F.col("version").alias("_map_version"), F.col("keep").alias("_keep")
    )
    same = (F.col("doc_id") == F.col("_map_doc")) & (_version(F.col("text")) == F.col("_map_version"))
    gone = F.expr(
        "flatten(transform(_keep, w -> transform(filter(sequence(0, 63), i -> shiftright(w.bits, i) & 1 = 0),"
        " i -> int(w.word * 64 + i))))"
    )
    out = docs.join(maps, same, "left").withColumn("_gone", gone).withColumn("_lines", _lines(F.col("text")))
    kept = F.expr(
        "array_join(transform(array_except(sequence(0, size(_lines) - 1), _gone), i -> _lines[i]), '\n')"
    )
    return (
        out.withColumn("text", F.when(F.col("_gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept))
        .withColumn("n_lines", F.size("_lines").cast("bigint"))
        .withColumn("n_dropped", F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint"))
        .drop("_map_doc", "_map_version", "_keep", "_gone", "_lines")
    )


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines, dropped lines and the hash of the remaining text of every document."""
    docs = drop_repeated_lines(read_corpus(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
