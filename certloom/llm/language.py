"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, words padded with a blank) by rank. A document is given the language
whose profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

from codecs import getincrementaldecoder
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certloom.llm.common import held_out, read_corpus, sample_by_class, text_pieces

#: N-grams in a profile.
PROFILE_SIZE = 300
#: Documents of each language that a profile is learned from.
DOCS_PER_LANGUAGE = 500
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Total count of each code."""
    distinct, places = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(places, np.concatenate(counts), len(distinct)).astype(np.int64)


def ngram_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's n-grams; a code packs up to three code points."""
    text = text or b""
    decode = getincrementaldecoder("utf-8")("replace").decode
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    last, after_letter, found, read = np.array([32]), False, False, 0
    for piece in text_pieces(text, within_words=True):
        read += len(piece)
        points = np.frombuffer(decode(piece, read == len(text)).lower().encode("utf-32-le"), "<u4")
        letter = _letters()[points]
        # Any run of other characters between letters becomes one blank.
        inner = letter | np.concatenate([[after_letter], letter[:-1]])[: len(letter)]
        new = np.where(letter, points, 32)[inner]
        if read == len(text):
            new = np.append(new, 32)
        # N-grams that end in this piece; the last two characters before it may begin them.
        chars = np.concatenate([last, new]).astype(np.int64)
        pairs = chars[:-1] << 21 | chars[1:]
        grams = np.concatenate([new[new != 32], pairs[len(last) - 1 :], chars[:-2] << 42 | pairs[1:]]).astype(np.int64)
        part = np.unique(grams, return_counts=True)
        codes, counts = _merged([codes, part[0]], [counts, part[1]]) if len(codes) else part
        last, found = chars[-2:], found or bool(letter.any())
        after_letter = bool(letter[-1]) if len(letter) else after_letter
    return (codes, counts) if found else (codes[:0], counts[:0])


class Profiles(NamedTuple):
    """Learned profiles: ``ranks[l, g]`` is the place of n-gram ``codes[g]`` in language ``l``."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: bytes | None) -> tuple[str, float]:
        """The language and 1 minus the share of the greatest possible distance; ties to the first name."""
        codes, counts = ngram_counts(text)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        top = codes[np.lexsort((codes, -counts))[:PROFILE_SIZE]]
        at = np.searchsorted(self.codes, top).clip(max=len(self.codes) - 1)
        ranks = np.where(self.codes[at] == top, self.ranks[:, at], 2 * PROFILE_SIZE)
        places = np.abs(ranks - np.arange(len(top))).clip(max=PROFILE_SIZE).sum(1)
        best = int(places.argmin())
        return self.languages[best], 1.0 - float(places[best]) / (PROFILE_SIZE * len(top))


def learn_profiles(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Profiles:
    """Profiles from about ``docs_per_language`` documents of each value of ``lang``.

    Held-out documents and documents without a language are not learned from.
    """

    @F.arrow_udf("array<struct<code:bigint,n:bigint>>")
    def grams(texts: pa.Array) -> pa.Array:
        found = [ngram_counts(t.as_py()) for t in texts]
        pairs = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([f[i] for f in found]).astype(np.int64)) for i in (0, 1)], ["code", "n"]
        )
        return pa.ListArray.from_arrays(np.cumsum([0] + [len(f[0]) for f in found]).astype(np.int32), pairs)

    learn = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    learn = sample_by_class(learn, "lang", ["doc_id"], docs_per_language)
    counts = learn.select("lang", F.explode(grams(F.col("text").cast("binary"))).alias("gram"))
    counts = counts.groupBy("lang", "gram.code").agg(F.sum("gram.n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = counts.select("lang", "code", place.alias("place")).where(F.col("place") <= PROFILE_SIZE).collect()

    languages = sorted({r.lang for r in rows})
    codes = np.unique(np.array([r.code for r in rows], np.int64))
    ranks = np.full((len(languages), len(codes)), 2 * PROFILE_SIZE)
    for r in rows:
        ranks[languages.index(r.lang), np.searchsorted(codes, r.code)] = r.place - 1
    return Profiles(languages, codes, ranks)


def language_column(text: Column, profiles: Profiles) -> Column:
    """A struct (lang, score) for a text column; ``und`` with score 0 for texts without a letter."""

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"],
        )

    return identify(text.cast("binary"))


def has_letter(text: Column) -> Column:
    """True for texts with a letter, false for all others and for null."""

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, (t.as_py() or b"").decode("utf-8", "replace"))) for t in texts], pa.bool_())

    return found(text.cast("binary"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``language``: a struct of lang and score (0 to 1).

    Learns from the labelled part of ``docs`` itself. Null texts and texts without
    a letter are ``und``, as is everything when no document has a language. All
    other columns and repeated rows pass through; a column named ``language`` is
    replaced.
    """
    return docs.withColumn("language", language_column(F.col("text"), learn_profiles(docs)))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = identify_languages(read_corpus(spark, root, "documents").select("doc_id", "text", "lang"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )
