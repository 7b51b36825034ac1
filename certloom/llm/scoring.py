"""Score texts with a smoothed n-gram language model, as a weighted backoff automaton.

Every n-gram that was learned is a state or an arc of the automaton. An arc carries the
probability of a word after the state's words; a state without an arc for a word falls
back to the state of its later words, at the weight of its failure arc. A text is read
once from left to right: the state is carried along and log-probabilities add up.

The model of a large corpus fits no single machine. Texts are therefore packed into
chunks, and each chunk asks for the corpus counts of just its own n-grams: requests meet
in buckets by hash, where counts are added up, and the totals return to the chunk. Its
automaton holds every state and arc that its texts can reach.

Two different n-grams share a 64-bit hash with a chance of 1 in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import read_corpus, staged

ORDER = 2
#: Occurrences by which the shorter history's prediction counts.
PRIOR = 30.0
#: What every known word gives up for unknown ones.
DISCOUNT = 0.75
#: Tokens of a chunk; a longer text is a chunk by itself.
CHUNK_TOKENS = 1 << 19
#: Chunks whose n-grams would fill one bucket.
BUCKET_CHUNKS = 4

END = b"\n"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: first all lowest bytes, then all second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Grams(NamedTuple):
    """The different n-grams of one length in a chunk."""

    hashes: np.ndarray
    #: Numbers of the n-gram without its last word, of its last word, and of the n-gram without its first word.
    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    #: How often texts to learn from hold each.
    counts: np.ndarray


def ngrams(words: np.ndarray, vocabulary: np.ndarray, sizes: np.ndarray, learned: np.ndarray, order: int) -> list[Grams]:
    """The n-grams up to length ``order`` of texts of the given ``sizes``, none across two texts."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    learned = np.repeat(learned, sizes)
    none = np.zeros(len(vocabulary), np.int64)
    levels = [Grams(vocabulary, none, np.arange(len(vocabulary)), none, np.bincount(words[learned], minlength=len(vocabulary)))]
    numbers = words.astype(np.int64)
    for length in range(2, order + 1):
        ends = np.flatnonzero(place >= length - 1)
        pairs = numbers[ends - 1] * len(vocabulary) + words[ends]
        _, first, found = np.unique(pairs, return_index=True, return_inverse=True)
        first = ends[first]
        history, word, suffix = numbers[first - 1], words[first], numbers[first]
        hashes = levels[-1].hashes[history] * _FACTOR + vocabulary[word]
        hashes = (hashes ^ hashes >> np.uint64(32)) * _FACTOR
        levels.append(Grams(hashes, history, word, suffix, np.bincount(found[learned[ends]], minlength=len(first))))
        numbers = np.zeros(len(words), np.int64)
        numbers[ends] = found
    return levels


class Automaton:
    """States for the learned n-grams shorter than ``order``; state 0 has no history."""

    def __init__(self, levels: list[Grams], totals: list[np.ndarray], tokens: int, known_words: int) -> None:
        self.size = len(levels[0].hashes)
        self.unknown = (DISCOUNT * known_words + 1) / (tokens + 1)
        self.arcs: dict[int, int] = {}
        weights, targets, failures, backoffs = [], [], [np.zeros(1)], [np.zeros(1, np.int64)]
        chance = np.where(totals[0] > 0, (totals[0] - DISCOUNT) / (tokens + 1), self.unknown)
        states, first_state = np.zeros(1, np.int64), 1
        for length, (grams, counts) in enumerate(zip(levels, totals), 1):
            if length > 1:
                chance = (counts + PRIOR * chance[grams.suffix]) / (totals[length - 2][grams.history] + PRIOR)
            histories, shorter = states[grams.history], states[grams.suffix]
            # The longest n-grams are arcs alone and lead to the state of their later words.
            states = first_state + np.arange(len(counts)) if length < len(levels) else shorter
            learned = np.flatnonzero(counts > 0)
            keys = histories[learned] * self.size + grams.word[learned]
            self.arcs.update(zip(keys.tolist(), count(len(self.arcs))))
            weights.append(np.log10(chance[learned]))
            targets.append(states[learned])
            if length < len(levels):
                failures.append(np.log10(PRIOR / (counts + PRIOR)))
                backoffs.append(shorter)
                first_state += len(counts)
        self.weights, self.targets = np.concatenate(weights).tolist(), np.concatenate(targets).tolist()
        self.failures, self.backoffs = np.concatenate(failures).tolist(), np.concatenate(backoffs).tolist()

    def score(self, words: np.ndarray) -> float:
        """log10 of the probability of a text, given as word numbers."""
        arcs, size, weights, targets = self.arcs, self.size, self.weights, self.targets
        unknown = float(np.log10(self.unknown))
        total, state = 0.0, 0
        for word in words.tolist():
            arc = arcs.get(state * size + word)
            while arc is None and state:
                total += self.failures[state]
                state = self.backoffs[state]
                arc = arcs.get(state * size + word)
            if arc is None:
                total += unknown
            else:
                total += weights[arc]
                state = targets[arc]
        return total


def _chunks(docs: DataFrame, learn: Column) -> DataFrame:
    """Texts as word numbers, about ``CHUNK_TOKENS`` tokens to a row."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            sizes = np.array([len(w) for w in words], np.int64)
            row = {
                "ids": pa.array([ids], pa.list_(id_field.type)), "learned": [learned], "sizes": [_packed(sizes)],
                "words": [_packed(np.concatenate(words))], "vocabulary": [hashes.tobytes()],
                "tokens": [int(sizes[np.array(learned)].sum())],
            }
            return pa.RecordBatch.from_pydict(row)

        numbers, words, ids, learned, tokens = {}, [], [], [], 0
        for batch in batches:
            id_field = batch.schema.field(0)
            for doc_id, learns, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                tokens_of_text = (text.as_py() or b"").lower().split()
                tokens_of_text.append(END)
                for word in tokens_of_text:
                    if word not in numbers:
                        numbers[word] = len(numbers)
                words.append(np.fromiter(map(numbers.__getitem__, tokens_of_text), np.int32, len(tokens_of_text)))
                ids.append(doc_id)
                learned.append(learns)
                tokens += len(tokens_of_text)
                if tokens >= CHUNK_TOKENS:
                    yield packed()
                    numbers, words, ids, learned, tokens = {}, [], [], [], 0
        if ids:
            yield packed()

    rows = docs.select("doc_id", F.coalesce(learn, F.lit(False)), F.col("text").cast("binary"))
    columns = f"ids array<{id_type}>, learned array<boolean>, sizes binary, words binary, vocabulary binary, tokens bigint"
    return rows.mapInArrow(pack, columns).withColumn("chunk", F.monotonically_increasing_id())


def _levels(chunk: dict, order: int) -> tuple[np.ndarray, np.ndarray, list[Grams]]:
    words, sizes = _unpacked(chunk["words"], np.int32), _unpacked(chunk["sizes"], np.int64)
    vocabulary = np.frombuffer(chunk["vocabulary"], np.uint64)
    return words, sizes, ngrams(words, vocabulary, sizes, np.array(chunk["learned"]), order)


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from all rows for which ``learn`` holds. Tokens are the words of a
    text, split at ASCII white space with A-Z in lower case, and one end; a null text
    has the end alone. ``n_known`` counts tokens that were learned, ``train_tokens`` all
    learned ones. ``score`` is log10 of the text's probability and ``base_score`` the
    same by single words with one added to each count. All words that were never
    learned share the probability of one unknown word. Extra columns are not read, and
    rows that share a doc_id each give a row.
    """
    chunks = staged(_chunks(docs, learn), "chunks")
    n_chunks, tokens = chunks.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    # Buckets are ranges of hashes, so that a chunk's hashes lie close together and pack well.
    bucket_width = np.uint64((1 << 64) // (n_chunks // BUCKET_CHUNKS + 1) - 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                *_, levels = _levels(chunk, order)
                for length, grams in enumerate(levels, 1):
                    if not len(grams.hashes):
                        continue
                    in_order = grams.hashes.argsort(kind="stable")
                    hashes, counts = grams.hashes[in_order], grams.counts[in_order].astype(np.uint32)
                    found, starts = np.unique(hashes // bucket_width, return_index=True)
                    steps = [np.diff(part, prepend=np.uint64(0)) for part in np.split(hashes, starts[1:])]
                    yield pa.RecordBatch.from_pydict({
                        "bucket": found.astype(np.int64), "length": pa.array([length] * len(found), pa.int32()),
                        "chunk": [chunk["chunk"]] * len(found), "hashes": [_packed(part) for part in steps],
                        "counts": [_packed(part) for part in np.split(counts, starts[1:])],
                    })

    def add_up(bucket: pa.Table) -> pa.Table:
        hashes = [_unpacked(part.as_py(), np.uint64).cumsum() for part in bucket["hashes"]]
        counts = np.concatenate([_unpacked(part.as_py(), np.uint32) for part in bucket["counts"]])
        found, places = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(places, counts, len(found)).astype(np.int64)
        ends = np.cumsum([len(part) for part in hashes])[:-1]
        return pa.table({
            "chunk": bucket["chunk"], "length": bucket["length"], "bucket": bucket["bucket"],
            "totals": [_packed(t) for t in np.split(totals[places], ends)],
            "known": pa.array([int((totals > 0).sum())] + [0] * len(ends), pa.int64()),
        })

    requests = chunks.mapInArrow(ask, "bucket bigint, length int, chunk bigint, hashes binary, counts binary")
    totals = requests.groupBy("bucket", "length").applyInArrow(
        add_up, "chunk bigint, length int, bucket bigint, totals binary, known bigint"
    )
    totals = staged(totals, "totals")
    known_words = totals.where("length = 1").agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = left.to_pylist()[0]
        words, sizes, levels = _levels(chunk, order)
        answers = right.sort_by([("length", "ascending"), ("bucket", "ascending")])
        answered = np.concatenate([_unpacked(part.as_py(), np.int64) for part in answers["totals"]])
        totals, start = [], 0
        for grams in levels:
            totals.append(np.empty(len(grams.hashes), np.int64))
            totals[-1][grams.hashes.argsort(kind="stable")] = answered[start : start + len(grams.hashes)]
            start += len(grams.hashes)
        automaton = Automaton(levels, totals, tokens, known_words)
        starts = np.cumsum(sizes) - sizes
        base = np.log10((totals[0] + 1) / (tokens + known_words + 1))
        return pa.table({
            "doc_id": left["ids"].combine_chunks().flatten(), "n_tokens": sizes,
            "n_known": np.add.reduceat((totals[0] > 0).astype(np.int64)[words], starts),
            "base_score": np.add.reduceat(base[words], starts),
            "score": [automaton.score(w) for w in np.split(words, starts[1:])],
        })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def text_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them."""
    docs = read_corpus(spark, root, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(docs, ~apart)
    return scores.select("doc_id", apart.alias("held_out"), *scores.columns[1:])
