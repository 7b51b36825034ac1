"""Prepare a training corpus: a fixed sequence of stages over the documents table.

Each stage takes ``(spark, docs, root)`` and works on everything its predecessor
kept. All return the columns of documents; the last adds ``repeats``, which says how
often the final mix takes each document. ``run`` applies them in order and writes
each stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import read_corpus, staged
from certloom.llm.decontamination import find_contamination
from certloom.llm.language import UNDETERMINED, has_letter, language_column, learn_profiles
from certloom.llm.lines import drop_repeated_lines
from certloom.llm.mixing import take_mix
from certloom.llm.simhash import near_duplicate_groups


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``_row``, which is never null and never repeated.

    A row is named by its place in its file; what isn't read from files is written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = staged(docs, "numbered")
    return docs.withColumn("_row", F.struct(F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter.

    The same documents go when no labelled document is there to learn languages from.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(has_letter(F.col("text")))
    return docs.where(language_column(F.col("text"), profiles)["lang"] != UNDETERMINED)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many documents repeat; ``n_chars`` follows the text."""
    cut = drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id.

    Rows without an id are compared like all others and stay only when no row of
    their group has one. Of rows that share an id, one stays of each group.
    """
    rows = number_rows(docs)
    # Ordered by id, nulls last; the row number makes every key different.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"), "_row")
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select("doc_id._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_contamination(docs, read_corpus(spark, root, "benchmark"))
    return found.where(F.size("contamination.hit") == 0).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the mix takes; ``repeats`` says how often it takes each.

    A document without an id has its place in the mix by its text.
    """
    return take_mix(docs, F.coalesce("doc_id", F.xxhash64("text"))).select(*docs.columns, "repeats")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
