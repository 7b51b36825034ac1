"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Cut into 32 segments of two bits, it maps to the
vector of the segments' bit counts, and the Manhattan distance of two vectors is
never above the number of differing bits. Fingerprints within ``3`` bits
therefore lie within distance 1 of each other in at least one half of the
vector: the halves are the cells of a grid, and each fingerprint is joined with
its own cell and the cells one step up. Pairs that meet are then compared bit by
bit, so the links are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import read_corpus, staged, text_pieces
from certloom.llm.components import connected_components

MAX_BITS = 3
SHINGLE_WORDS = 3


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """Bit k is set when more than half of the shingles' hashes have it set; 0 without words."""
    votes, total, words = np.zeros(64, np.int64), 0, []
    for piece in text_pieces((text or b"").lower()):
        # Shingles may begin in the last words of the piece before.
        words += piece.split()
        if len(words) < shingle_words:
            continue
        joined = b" ".join(words)
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
        starts = [0, *(blanks + 1).tolist()]
        ends = [*blanks.tolist(), len(joined)]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[s:e], seed) for s, e in zip(starts, ends[shingle_words - 1 :])), "<u8"
        )
        for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
            votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        words = words[len(words) - shingle_words + 1 :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), seed) if words else 0
    return int.from_bytes(np.packbits(2 * votes > total, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) bigint."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text.cast("binary"))


def _cells(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint twice, with one half of its packed vector of segment bit counts."""
    x, next_bit, low_bits = F.col("fp"), F.shiftrightunsigned("fp", 1), F.lit(0x5555555555555555)
    one_set = x.bitwiseXOR(next_bit).bitwiseAND(low_bits)
    both_set = F.shiftleft(x.bitwiseAND(next_bit).bitwiseAND(low_bits), 1)
    counts = one_set.bitwiseOR(both_set)
    halves = F.array(counts.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(counts, 32))
    return fingerprints.select("fp", "node", F.posexplode(halves).alias("half", "cell"))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes whose distinct fingerprints (fp, node) differ in at most 3 bits."""
    cells = _cells(fingerprints)
    # A segment holds 0, 1 or 2 set bits; one step up is possible below 2.
    steps = [
        F.when(F.shiftright("cell", 2 * i).bitwiseAND(F.lit(3)) < 2, F.col("cell") + F.lit(1 << (2 * i)))
        for i in range(16)
    ]
    probes = cells.select(
        F.col("fp").alias("other"), F.col("node").alias("b"), "half",
        F.explode(F.array_compact(F.array("cell", *steps))).alias("cell"),
    )
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_BITS
    return (
        cells.join(probes.hint("merge"), ["half", "cell"])
        .where(near & (F.col("node") != F.col("b")))
        .select(F.col("node").alias("a"), "b")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fp, component_id) for every document with an id.

    Documents whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links. Copies share a
    fingerprint and are compared once, so a large group of copies costs no more
    than one document. Null texts and texts without words have fingerprint 0 and
    link like any other. Rows that repeat a doc_id each give a row. A row with a
    null doc_id joins the group of its fingerprint but never names one.
    """
    prints = staged(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.where("node is not null")))
    # Fingerprints take many times the size of their files in memory, so these joins never go through the driver.
    groups = distinct.join(roots.hint("merge"), "node", "left").select(
        F.col("fp").alias("group_fp"), F.coalesce("root", "node").alias("component_id")
    )
    return prints.join(groups.hint("merge"), F.col("fp") == F.col("group_fp")).select("doc_id", "fp", "component_id")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
