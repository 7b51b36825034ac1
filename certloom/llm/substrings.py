"""Remove passages that an earlier document already holds.

A passage repeats when a window of consecutive words also starts in a document
with a smaller id. Every window is hashed; a task first settles the windows that
repeat among its own documents, so that of a passage found everywhere only one
copy is left to compare with other tasks. These open windows are sent to buckets
by hash, packed as binary arrays, where the smallest document of each window is
found. A window's bucket follows from the smallest hash of a few words within it,
which neighbouring windows mostly share, so a passage stays together. Settled
windows meet no others: they are dealt by document, so that the repeats of one
passage spread over all buckets. Each document then gets the hashes of its
repeated windows back and drops the words they cover.

Two different windows share a 64-bit hash with a chance of 1 in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import read_corpus

WINDOW_WORDS = 13
#: Windows that a task compares at once.
UNIT = 1_500_000
#: Bytes of text whose windows meet in one bucket.
BUCKET_BYTES = 2 << 20
#: Words of a window's part that decides its bucket.
ANCHOR_WORDS = 4

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _rolling(single: np.ndarray, size: int) -> np.ndarray:
    last = len(single) - size + 1
    mixed = single[:last].copy()
    for i in range(1, size):
        mixed *= _FACTOR
        mixed += single[i : i + last]
    mixed ^= mixed >> np.uint64(32)
    return mixed * _FACTOR


def window_hashes(words: list[bytes], size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every ``size`` consecutive words, and the smallest hash of a part of each."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    parts = _rolling(single, min(ANCHOR_WORDS, size))
    last = len(words) - size + 1
    anchors = parts[:last].copy()
    for i in range(1, len(parts) - last + 1):
        np.minimum(anchors, parts[i : i + last], out=anchors)
    return _rolling(single, size), anchors


def _split_repeats(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each hash's smallest document, and of all larger ones that hold it."""
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    first = np.concatenate([[True], h[1:] != h[:-1]])
    smallest = d[np.maximum.accumulate(np.where(first, np.arange(len(h)), 0))]
    return order[first], order[d > smallest]


def _by_document(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes ordered by document, the documents, and where each one's hashes start."""
    order = docs.argsort(kind="stable")
    found, starts = np.unique(docs[order], return_index=True)
    return hashes[order], found, np.append(starts, len(docs))


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Rows (doc_id, hashes): windows of the document that also start in one with a smaller id.

    ``hashes`` packs 64-bit hashes; a document can have several rows.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def pack(hashes: np.ndarray, ids: np.ndarray, keys: np.ndarray, settled: bool) -> pa.RecordBatch:
        # Ids and the smallest of several hashes are small: mix them anew before dealing.
        bucket = (keys * _FACTOR >> np.uint64(20)) % np.uint64(buckets)
        order = bucket.argsort(kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        rows = []
        for number, part in zip(found.tolist(), np.split(order, starts[1:])):
            own, names, edges = _by_document(hashes[part], ids[part])
            rows.append((number, settled, names.tobytes(), np.diff(edges).astype(np.uint32).tobytes(), own.tobytes()))
        kinds = [pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "settled", "docs", "counts", "hashes"])

    def hash_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle() -> Iterator[pa.RecordBatch]:
            hashes, anchors = (np.concatenate(part) for part in zip(*held))
            ids = np.repeat(names, [len(h) for h, _ in held])
            first, larger = _split_repeats(hashes, ids)
            yield pack(hashes[first], ids[first], anchors[first], False)
            yield pack(hashes[larger], ids[larger], ids[larger].astype(np.uint64), True)

        held, names, count = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(window_hashes(text.as_py().split(), size))
                names.append(doc_id)
                count += len(held[-1][0])
                if count >= UNIT:
                    yield from settle()
                    held, names, count = [], [], 0
        if count:
            yield from settle()

    def compare(bucket: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(bucket[name].to_pylist()), kind)

        hashes, counts = column("hashes", np.uint64), column("counts", np.uint32)
        ids = np.repeat(column("docs", np.int64), counts)
        settled = np.repeat(np.asarray(bucket["settled"]), [len(h) // 8 for h in bucket["hashes"].to_pylist()])
        open_hashes, open_ids = hashes[~settled], ids[~settled]
        _, larger = _split_repeats(open_hashes, open_ids) if len(open_ids) else (None, np.zeros(0, int))
        own, names, edges = _by_document(
            np.concatenate([hashes[settled], open_hashes[larger]]), np.concatenate([ids[settled], open_ids[larger]])
        )
        packed = [own[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        return pa.table({"doc_id": pa.array(names, pa.int64()), "hashes": pa.array(packed, pa.binary())})

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    packed = texts.mapInArrow(hash_documents, "bucket bigint, settled boolean, docs binary, counts binary, hashes binary")
    return packed.groupBy("bucket").applyInArrow(compare, "doc_id bigint, hashes binary")


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``passages``: n_words, n_removed and the text that is left.

    Words are split at ASCII white space and compared as they are. A word goes
    when any window over it repeats; the words that stay are joined by one blank.
    Texts shorter than a window lose nothing, null texts have no words, and rows
    with a null doc_id are neither compared nor cut. Rows that share a doc_id
    count as one document. All other columns pass through; a column named
    ``passages`` is replaced.
    """

    @F.arrow_udf("n_words bigint, n_removed bigint, text string")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        totals, removed, left = [], [], []
        for text, packed in zip(texts, repeated):
            words = (text.as_py() or b"").split()
            totals.append(len(words))
            if packed.is_valid:
                gone = np.isin(window_hashes(words, size)[0], np.frombuffer(b"".join(packed.as_py()), np.uint64))
                # A word is covered when one of the last ``size`` windows that started is gone.
                started = np.concatenate([np.zeros(size, int), np.cumsum(gone), np.full(size - 1, gone.sum())])
                covered = started[size:] > started[:-size] if len(gone) else np.zeros(len(words), bool)
                words = [w for w, c in zip(words, covered.tolist()) if not c]
            removed.append(totals[-1] - len(words))
            left.append(b" ".join(words))
        columns = [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])

    found = repeated_windows(docs, size).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("hashes").alias("_repeated"))
    joined = docs.join(found, F.col("doc_id") == F.col("_doc"), "left")
    return joined.withColumn("passages", cut(F.col("text").cast("binary"), F.col("_repeated"))).drop("_doc", "_repeated")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and the hash of the remaining text of every document."""
    docs = drop_repeated_passages(read_corpus(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.text", 256).alias("kept_sha256"))
