"""Quality classifier: ordinal regression on graded ratings.

One weight vector over hashed character trigrams gives each text a position on a
line; ordered thresholds cut the line into grades. The model is a cumulative
logit, ``P(grade >= k) = sigmoid(weights . text - threshold_k)``, so it yields an
expected grade and the probability of the upper grades from the same weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import held_out, read_corpus, sample_by_class

#: Rated documents of each grade that the model learns from.
DOCS_PER_GRADE = 3000
BUCKETS = 4096
#: Long texts are counted in parts of this many bytes, to bound memory.
PART_BYTES = 1 << 20


def trigram_features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams: a vector of length 1, or 0 if empty."""
    data, counts = np.frombuffer(b"  " + (text or b"") + b" ", np.uint8), np.zeros(BUCKETS)
    for start in range(0, len(data) - 2, PART_BYTES):
        part = data[start : start + PART_BYTES + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> 20, minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32) if text else np.zeros(BUCKETS, np.float32)


class QualityModel(NamedTuple):
    """``grades`` in rising order, shared weights, and one rising threshold for each grade but the first."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, features: np.ndarray) -> np.ndarray:
        """For each row of features, the probability of reaching each grade but the first."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (features @ self.weights)[:, None], -30, 30)))

    def expected(self, tails: np.ndarray) -> np.ndarray:
        return self.grades[0] + tails @ np.diff(self.grades)


def fit_ordinal(features: np.ndarray, ratings: np.ndarray, steps: int = 200, decay: float = 1e-4) -> QualityModel:
    """Maximum likelihood by gradient steps with momentum; each grade has the same total weight."""
    grades, level = np.unique(ratings, return_inverse=True)
    weights, thresholds = np.zeros(features.shape[1], np.float32), np.linspace(-1, 1, len(grades) + 1)[1:-1]
    share = 1 / (np.bincount(level)[level] * len(grades)) if len(grades) else np.zeros(0)
    pace, pace_thresholds = np.zeros_like(weights), np.zeros_like(thresholds)
    for _ in range(steps if len(grades) > 1 else 0):
        tails = 1 / (1 + np.exp(np.clip(thresholds - (features @ weights)[:, None], -30, 30)))
        padded = np.hstack([np.ones((len(level), 1)), tails, np.zeros((len(level), 1))])
        # d log(P(>= k) - P(>= k + 1)) for the own grade k, by the two tails' positions.
        own = np.arange(len(level))
        upper, lower = padded[own, level], padded[own, level + 1]
        mass = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / mass, -lower * (1 - lower) / mass
        d_thresholds = np.zeros((len(level), len(grades) + 1))
        d_thresholds[own, level] -= d_upper * share
        d_thresholds[own, level + 1] -= d_lower * share
        pace = 0.9 * pace + ((d_upper + d_lower) * share).astype(np.float32) @ features - decay * weights
        pace_thresholds = 0.9 * pace_thresholds + d_thresholds.sum(0)[1:-1]
        weights, thresholds = weights + 5 * pace, np.sort(thresholds + 0.5 * pace_thresholds)
    return QualityModel(grades.astype(float), weights, thresholds)


def learn_quality(docs: DataFrame, ratings: DataFrame, docs_per_grade: int = DOCS_PER_GRADE) -> QualityModel:
    """Train on about ``docs_per_grade`` rated documents of each grade, none held out."""

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([trigram_features(t.as_py()).astype(np.float16).tobytes() for t in texts], pa.binary())

    chosen = ratings.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    # The sample has a bounded number of rows, whatever the size of the tables.
    chosen = F.broadcast(sample_by_class(chosen, "quality", ["doc_id"], docs_per_grade))
    rows = docs.select("doc_id", F.col("text").cast("binary")).join(chosen, "doc_id")
    rows = sorted(rows.select("doc_id", "quality", features("text").alias("x")).collect(), key=lambda r: r.doc_id)
    matrix = np.frombuffer(b"".join(r.x for r in rows), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return fit_ordinal(matrix, np.array([r.quality for r in rows]))


def quality_column(text: Column, model: QualityModel) -> Column:
    """A struct (expected, top): the expected grade and the probability of the highest grade."""

    @F.arrow_udf("expected double, top double")
    def grade(texts: pa.Array) -> pa.Array:
        tails = [model.at_least(trigram_features(t.as_py())[None])[0] for t in texts]
        tails = np.array(tails).reshape(len(texts), len(model.thresholds))
        top = tails[:, -1] if len(model.thresholds) else np.ones(len(texts))
        return pa.StructArray.from_arrays([pa.array(model.expected(tails)), pa.array(top)], ["expected", "top"])

    return grade(text.cast("binary"))


def grade_quality(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """``docs`` with the column ``grade`` (expected, top), learned from rated documents.

    ``ratings`` holds doc_id and an integer ``quality`` with any number of grades.
    Null and empty texts get the position 0 on the scale. Without any rating the
    column is null. All other columns and repeated rows pass through; a column
    named ``grade`` is replaced.
    """
    model = learn_quality(docs, ratings)
    if not len(model.grades):
        return docs.withColumn("grade", F.lit(None).cast("struct<expected:double,top:double>"))
    return docs.withColumn("grade", quality_column(F.col("text"), model))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is selected for training."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    docs = grade_quality(docs, read_corpus(spark, root, "labels"))
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("grade.expected").alias("expected_grade"),
        F.col("grade.top").alias("top_probability"),
        F.coalesce(F.col("grade.top") >= 0.5, F.lit(True)).alias("selected"),
    )
