"""Toxicity classifier: a small convolutional network over hashed words.

A word's embedding is the sum of the embeddings of its hash and of its first
bytes' hash, so that inflected forms share what was learned. Filters of one to
three words slide over the whole text, each keeps its strongest response, and a
logistic output weighs these. It learns from every labelled document that is not
held out. In each round the tasks train copies of the network on their own documents
and Spark averages what they changed, so only the network itself, whose size is fixed,
passes through the driver. A quarter of the documents is set aside to place the decision
threshold for each language, where the language is itself predicted from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import WORD_BYTES, hash_share, held_out, read_corpus, staged, text_pieces
from certloom.llm.language import Profiles, learn_profiles

#: Labelled documents that a task trains on, about; more documents make more tasks.
TASK_DOCS = 4000
BUCKETS = 1 << 18
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
STEM_BYTES = 5
#: Words that the filters slide over at a time.
WORDS_AT_ONCE = 1 << 17
EPOCHS = 6
RATE = 0.05
#: Shapes of the output weights, the filters, the biases and the offset, which fills a row.
SHAPES = [(FILTERS * len(WIDTHS),), *[(w, DIMENSIONS, FILTERS) for w in WIDTHS], *[(FILTERS,) for _ in WIDTHS], (DIMENSIONS,)]


def hashed_words(text: bytes | None) -> np.ndarray:
    """Two bucket numbers for each word: of the word and of its stem."""
    parts = [np.zeros((2, 0), np.int32)]
    for piece in text_pieces((text or b"").translate(WORD_BYTES)):
        words = piece.split()
        hashes = [crc32(w) for w in words], [crc32(w[:STEM_BYTES], 1) for w in words]
        parts.append((np.array(hashes, np.int64).reshape(2, -1) % BUCKETS).astype(np.int32))
    return np.concatenate(parts, 1)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float = 0.0
    #: Decision threshold on the network's output for each language; "" stands for all others.
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.0})

    def responses(self, ids: np.ndarray):
        """Strongest response of every filter, and where it was."""
        words = self.embeddings.take(ids[0], 0) + self.embeddings.take(ids[1], 0)
        if len(words) < max(WIDTHS):
            words = np.pad(words, ((0, max(WIDTHS) - len(words)), (0, 0)))
        # Each filter's response to each word, by the word's place in the filter.
        single = np.concatenate(self.filters).transpose(0, 2, 1).reshape(-1, DIMENSIONS) @ words.T
        strongest, places = [], []
        for width, bias in zip(WIDTHS, self.biases):
            last = len(words) - width + 1
            response = single[:FILTERS, :last]
            for i in range(1, width):
                response = response + single[i * FILTERS : (i + 1) * FILTERS, i : i + last]
            single = single[width * FILTERS :]
            at = response.argmax(1)
            places.append(at)
            strongest.append(response[np.arange(FILTERS), at] + bias)
        return np.concatenate(strongest), places

    def peaks(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter to a text of any length, and where it was."""
        # Long texts pass in parts that overlap by all but one word of the widest filter.
        overlap = max(WIDTHS) - 1
        strongest, places = np.full(FILTERS * len(WIDTHS), -np.inf), np.zeros(FILTERS * len(WIDTHS), int)
        for start in range(0, max(ids.shape[1] - overlap, 1), WORDS_AT_ONCE):
            found, at = self.responses(ids[:, start : start + WORDS_AT_ONCE + overlap])
            places = np.where(found > strongest, np.concatenate(at) + start, places)
            strongest = np.maximum(strongest, found)
        return strongest, places

    def logit(self, ids: np.ndarray) -> float:
        return float(np.maximum(self.peaks(ids)[0], 0) @ self.output + self.offset)

    def score(self, text: bytes | None, profiles: Profiles) -> float:
        """Toxicity from 0 to 1, shifted so that 0.5 is the threshold of the text's language."""
        threshold = self.thresholds.get(profiles.nearest(text)[0], self.thresholds[""])
        return float(1 / (1 + np.exp(np.clip(threshold - self.logit(hashed_words(text)), -30, 30))))


def _arrays(table: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The weights of ``SHAPES`` and the sums of their squared steps, which follow the embeddings in ``table``."""
    flat, arrays = table[BUCKETS:].reshape(-1), []
    for shape in SHAPES * 2:
        size = int(np.prod(shape))
        arrays.append(flat[:size].reshape(shape))
        flat = flat[size:]
    return arrays[: len(SHAPES)], arrays[len(SHAPES) :]


def _network(table: np.ndarray) -> ToxicityModel:
    output, *rest, offset = _arrays(table)[0]
    return ToxicityModel(table[:BUCKETS], rest[: len(WIDTHS)], rest[len(WIDTHS) :], output, float(offset[0]))


def _untrained(evidence: np.ndarray) -> np.ndarray:
    """The table of a new network.

    The first dimension of the embeddings starts from class frequencies: with one
    telling word in a long text, a filter rarely finds it from random vectors.
    """
    rng = np.random.default_rng(0)
    rows = BUCKETS + 2 * sum(int(np.prod(shape)) for shape in SHAPES) // DIMENSIONS
    table = rng.normal(0, 0.01, (rows, DIMENSIONS)).astype(np.float32)
    table[:BUCKETS, 0] = evidence
    (output, *rest, offset), history = _arrays(table)
    for weights in rest[: len(WIDTHS)]:
        weights[:] = rng.normal(0, 0.1, weights.shape)
        weights[:, 0] = np.abs(weights[:, 0]) + 0.5 / len(weights)
    for bias in rest[len(WIDTHS) :]:
        bias[:] = -0.5
    output[:], offset[:] = 0.1, -1.0
    for seen in history:
        seen[:] = 1e-2
    return table


def _learn(model: ToxicityModel, arrays: tuple, ids: np.ndarray, label: int, weight: float) -> None:
    """Change the model's table, of which ``arrays`` are parts, by a gradient step for one document.

    Every weight has a step size of its own.
    """
    weights, history = arrays
    strongest, places = model.peaks(ids)
    active = np.maximum(strongest, 0)
    error = weight * (1 / (1 + np.exp(-np.clip(active @ model.output + weights[-1][0], -30, 30))) - label)
    back = (error * model.output * (strongest > 0)).reshape(len(WIDTHS), FILTERS)
    places = places.reshape(len(WIDTHS), FILTERS)
    steps, read = [error * active], []
    for width, at, g in zip(WIDTHS, places, back):
        spots = at + np.arange(width)[:, None]
        inside = spots < ids.shape[1]
        words = np.zeros((width, FILTERS, DIMENSIONS), np.float32)
        words[inside] = model.embeddings[ids[:, spots[inside]]].sum(0)
        steps.append((words * g[:, None]).transpose(0, 2, 1))
        read.append((spots, inside & (g != 0)))
    for value, step, seen in zip(weights, (*steps, *back, error), history):
        seen += step * step
        value -= RATE * step / np.sqrt(seen)
    for filters, g, (spots, used) in zip(model.filters, back, read):
        change = (0.1 * RATE * g * filters).transpose(0, 2, 1)[used]
        for row in ids:
            np.subtract.at(model.embeddings, row[spots[used]], change)


def _examples(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int]]:
    """Hashed words and label of each row (ids, size, toxic)."""
    for ids, size, toxic in zip(*(batch[name].to_pylist() for name in ("ids", "size", "toxic"))):
        yield np.frombuffer(_unpacked(ids, size), np.int32).reshape(2, -1), toxic


def class_evidence(examples: DataFrame, n: np.ndarray) -> np.ndarray:
    """How much more often toxic documents hold a bucket than others, damped for rare buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for ids, toxic in _examples(batch):
                holds[toxic, np.unique(ids)] += 1
        held = np.flatnonzero(holds.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, holds[:, held])], ["bucket", "clean", "toxic"])

    counts = examples.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, BUCKETS))
    seen[:, counts["bucket"].to_numpy()] = counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    share = (seen + 1) / (n[:, None] + 2)
    return np.log(share[1] / share[0]) * seen.sum(0) / (seen.sum(0) + 10)


def train(examples: DataFrame, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit the network to all rows (ids, size, toxic).

    Both classes weigh the same, however rare one is. A round averages each changed
    row of the network's table over the tasks that changed it.
    """
    n = np.zeros(2)
    for toxic, count in examples.groupBy("toxic").count().collect():
        n[toxic] = count
    table = _untrained(class_evidence(examples, n))
    weight = n.sum() / np.maximum(2 * n, 1)
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def practise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = table.copy()
        model, arrays = _network(own), _arrays(own)
        for batch in batches:
            for ids, toxic in _examples(batch):
                _learn(model, arrays, ids, toxic, weight[toxic])
        changed = np.flatnonzero((own != table).any(1))
        yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, own[changed].T.copy())], ["row", *names])

    for _ in range(epochs if n.all() else 0):
        changes = examples.mapInArrow(practise, "row long, " + ", ".join(f"{v} float" for v in names))
        changes = changes.groupBy("row").agg(*[F.avg(v).cast("float").alias(v) for v in names]).toArrow()
        table = table.copy()
        table[changes["row"].to_numpy()] = np.stack([changes[v].to_numpy() for v in names], 1)
    return _network(table)


def best_threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray | None = None) -> float:
    """The middle of the gap between neighbouring outputs that splits the labels with the fewest errors.

    ``toxic`` and ``clean`` count the documents with each output; without ``clean``
    there is one document each.
    """
    clean = 1 - toxic if clean is None else clean
    order = np.argsort(logits, kind="stable")
    logits, toxic, clean = logits[order], toxic[order], clean[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    errors[1:-1][logits[1:] == logits[:-1]] = toxic.sum() + clean.sum() + 1
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    gaps = edges[1:] - edges[:-1]
    best = np.flatnonzero(errors == errors.min())
    cut = best[gaps[best].argmax()]
    return float((edges[cut] + edges[cut + 1]) / 2)


def _unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True) if size else b""


def training_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, toxic, packed, size) of all documents to learn from: those with a label and a text, none held out.

    The texts are compressed before they are shuffled to their labels.
    """

    @F.arrow_udf("packed binary, size long")
    def pack(texts: pa.Array) -> pa.Array:
        texts = [t.as_py() for t in texts]
        packed = pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())
        return pa.StructArray.from_arrays([packed, pa.array(map(len, texts), pa.int64())], ["packed", "size"])

    texts = docs.where(F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    texts = texts.select("doc_id", pack(F.col("text").cast("binary")).alias("text"))
    named = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    return texts.join(named.hint("merge"), "doc_id").select("doc_id", "toxic", "text.*")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[ToxicityModel, Profiles]:
    """Train on all labelled documents that are not held out."""
    profiles = learn_profiles(docs)

    @F.arrow_udf("ids binary, size long, lang string")
    def prepare(packed: pa.Array, size: pa.Array, aside: pa.Array) -> pa.Array:
        ids, sizes, langs = [], [], []
        for data, length, apart in zip(packed, size.to_pylist(), aside.to_pylist()):
            text = _unpacked(data.as_py(), length)
            words = hashed_words(text).tobytes()
            ids.append(pa.compress(words, "zstd", asbytes=True))
            sizes.append(len(words))
            langs.append(profiles.nearest(text)[0] if apart else None)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(langs, pa.string())], ["ids", "size", "lang"])

    aside = hash_share(F.lit("threshold"), F.col("doc_id")) < 0.25
    rows = training_documents(docs, labels).withColumn("aside", aside)
    rows = rows.select("doc_id", "toxic", "aside", prepare("packed", "size", "aside").alias("x")).select("doc_id", "toxic", "aside", "x.*")
    # Every task gets a random part of the documents, in random order.
    turn = hash_share(F.lit("training"), F.col("doc_id"))
    rows = rows.repartition(labels.count() // TASK_DOCS + 1, turn).sortWithinPartitions(turn, "doc_id", "toxic")
    rows = staged(rows, "labelled")
    model = train(rows.where("not aside").select("ids", "size", "toxic"))

    @F.arrow_udf("double")
    def logit(ids: pa.Array, size: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([ids, size, size], ["ids", "size", "toxic"])
        return pa.array([model.logit(words) for words, _ in _examples(batch)], pa.float64())

    # Outputs are counted to two decimals, so that few numbers come to the driver.
    outputs = rows.where("aside").select("lang", "toxic", F.round(logit("ids", "size"), 2).alias("logit")).groupBy("lang", "logit")
    found = outputs.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).collect()
    langs = np.array([r.lang for r in found], str)
    logits, toxic, clean = np.array([(r.logit, r.toxic, r.clean) for r in found]).reshape(-1, 3).T
    for lang in ["", *sorted(set(langs))]:
        own = (langs == lang) | (lang == "")
        if min(toxic[own].sum(), clean[own].sum()) >= (1 if lang == "" else 10):
            model.thresholds[str(lang)] = best_threshold(logits[own], toxic[own], clean[own])
    return model, profiles


def toxicity_column(text: Column, model: ToxicityModel, profiles: Profiles) -> Column:
    """Toxicity score from 0 to 1 of a text column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py(), profiles) for t in texts], pa.float64())

    return score(text.cast("binary"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the column ``toxicity``, learned from the labelled part of ``docs``.

    Null and empty texts are scored as texts without words. Without any label all
    documents get the untrained network's score. All other columns and repeated
    rows pass through; a column named ``toxicity`` is replaced.
    """
    model, profiles = learn_toxicity(docs, labels)
    return docs.withColumn("toxicity", toxicity_column(F.col("text"), model, profiles))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = score_toxicity(
        read_corpus(spark, root, "documents").select("doc_id", "text", "lang"), read_corpus(spark, root, "labels")
    )
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
